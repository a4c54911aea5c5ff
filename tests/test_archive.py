"""Differences between stored decoded blocks. All blocks are made up; some are corrupted on purpose."""

from __future__ import annotations

import datetime as dt
import json

from chainloom.operators.archive import decoded_block_diff

ARCHIVE = "version_id bigint, run_name string, block_number bigint, stored_at timestamp, body string"
A, B = {"tx_hash": "0xa", "index": 0, "logs": {"x": 1, "y": None}}, {"tx_hash": "0xb", "index": 1, "logs": {}}


def block(*transactions, **more) -> dict:
    return {"block_number": 1, "transactions": list(transactions), **more}


def test_blocks_compare_as_values(spark):
    turned = '{ "transactions" : [ {"logs": {}, "index": 1, "tx_hash": "0xb"}, {"logs": {"y": null, "x": 1}, "tx_hash": "\\u0030xa", "index": 0}],\n"block_number":1}'
    pairs = {
        1: (block(A, B), turned),  # same value, other order, blanks and escapes
        2: (block(A, B), block(A, {**B, "index": 2, "new": 1})),
        3: (block(A), block(A, B)),
        4: (block(A, note="é"), block(A, note="é")),
        5: (block(A), None),
        6: (None, block(A)),
        7: (block(A), json.dumps(block(A))[:-9]),
        8: (block(A), block({**A, "logs": {"x": 1}})),  # a missing key is not a null
        9: (block(A, A), block(A)),
        10: (block(A), "[1]"),
        11: ({"transactions": 5}, {"transactions": 6}),
        12: (block(A), block(A)),
    }
    rows, at = [], dt.datetime(2026, 1, 1)
    for number, versions in pairs.items():
        for run, body in zip(("run-1", "run-2"), versions):
            if body is not None:
                rows.append((len(rows), run, number, at, body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)))
    rows.append((-1, "run-2", 12, at, json.dumps(block())))  # stored at the same time, but an earlier version
    rows.append((99, "run-0", 13, at, "{}"))
    archive = spark.createDataFrame(rows, ARCHIVE)
    want = {
        2: ("changed", ["0xb"], ["index", "new"]), 3: ("changed", ["0xb"], []), 4: ("changed", [], []), 5: ("removed", None, None),
        6: ("added", None, None), 7: ("unreadable", None, None), 8: ("changed", ["0xa"], ["logs"]),
        9: ("changed", ["0xa"], ["index", "logs", "tx_hash"]), 10: ("unreadable", None, None), 11: ("changed", [], []),
    }
    assert {r[0]: tuple(r)[1:] for r in decoded_block_diff(archive).collect()} == want
    swapped = {"added": "removed", "removed": "added"}
    back = {r[0]: tuple(r)[1:] for r in decoded_block_diff(archive, "run-2", "run-1").collect()}
    assert back == {n: (swapped.get(c, c), *rest) for n, (c, *rest) in want.items()}
    assert decoded_block_diff(archive.limit(0)).collect() == []
