"""Validation profiles, in-document pairing and flattening on made-up documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chainloom.operators.documents import LENIENT, STRICT, latest_valid_per_block, validate_blocks
from chainloom.operators.flatten import flatten_logs
from chainloom.operators.pairing import join_tx_receipts, reconcile_tx_receipts
from chainloom.operators.documents import valid_typed_documents
from tests.blocks import V1, block_doc, nft_transfer, txhash, wallet

A, B = wallet(1), wallet(2)


def base() -> dict:
    return json.loads(block_doc(5, 1772323200, [
        {"hash": txhash(1), "from": A, "to": V1, "logs": [nft_transfer(V1, A, B, 1)]},
        {"hash": txhash(2), "from": B, "to": V1, "logs": []},
    ]))


def _edit(fn):
    d = base()
    fn(d)
    return json.dumps(d)


CASES = [
    ("ok", json.dumps(base()), None, None),
    ("missing nonce", _edit(lambda d: d["transactions"][0].pop("nonce")), "missing_key:transactions[0].nonce",
     "missing_key:transactions[0].nonce"),
    ("null to", _edit(lambda d: d["transactions"][1].update(to=None)), "null_value:transactions[1].to", None),
    ("legacy fees", _edit(lambda d: [d["transactions"][0].pop(k) for k in ("maxFeePerGas", "maxPriorityFeePerGas")]),
     "missing_key:transactions[0].maxFeePerGas", None),
    ("number block", _edit(lambda d: d.update(block=5)), "wrong_type:block", "wrong_type:block"),
    ("extra key", _edit(lambda d: d["transactions"][0].update(yParity="0x0")), None, None),
    ("null contract", _edit(lambda d: d["receipts"][0].update(contractAddress=None)), None, None),
    ("removed text", _edit(lambda d: d["receipts"][0]["logs"][0].update(removed="false")),
     "wrong_type:receipts[0].logs[0].removed", "wrong_type:receipts[0].logs[0].removed"),
    ("null chainId", _edit(lambda d: d["transactions"][0].update(chainId=None)), None, None),
    ("duplicate keys", '{"block":"0x5","block":"0x6","timestamp":"0x1","transactions":[],"receipts":[]}',
     "invalid_json:document", "invalid_json:document"),
    ("truncated", json.dumps(base())[:80], "invalid_json:document", "invalid_json:document"),
    ("array", "[1, 2]", "not_object:document", "not_object:document"),
]


@pytest.mark.parametrize("profile", [STRICT, LENIENT])
def test_validation_errors(spark, profile):
    rows = [(f"raw/{i}.json", 0, body, None) for i, (_, body, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "path string, line_no int, body string, landed_at timestamp")
    got = {r["path"]: r for r in validate_blocks(df, profile).collect()}
    for i, (label, _, strict_err, lenient_err) in enumerate(CASES):
        want = strict_err if profile == STRICT else lenient_err
        r = got[f"raw/{i}.json"]
        assert r["error"] == want, label
        assert r["valid"] == (want is None), label


def test_pairing_last_duplicate_wins_and_reconcile(spark):
    d = base()
    dup = dict(d["transactions"][0], nonce="0x9")
    d["transactions"].append(dup)                         # hash 1 again, last
    d["receipts"].append(dict(d["receipts"][1], transactionHash=txhash(3)))   # receipt without transaction
    d["transactions"].append(dict(d["transactions"][1], hash=txhash(4)))      # transaction without receipt
    df = spark.createDataFrame([("raw/5.json", 0, json.dumps(d), None)],
                               "path string, line_no int, body string, landed_at timestamp")
    docs = valid_typed_documents(df, LENIENT)
    pairs = {r["tx_hash"]: (r["tx_position"], r["receipt_position"]) for r in join_tx_receipts(docs).collect()}
    assert pairs == {txhash(1): (2, 0), txhash(2): (1, 1)}
    rec = {(r["tx_hash"], r["side"]) for r in reconcile_tx_receipts(docs).collect()}
    assert rec == {(txhash(4), "tx_only"), (txhash(3), "receipt_only")}


def test_latest_document_per_block(spark):
    a = json.dumps(base())
    d = base()
    d["transactions"][0]["nonce"] = "0x77"
    b = json.dumps(d)
    broken = b[:50]
    rows = [("raw/5.json", 0, a, "2026-03-01 00:00:00"), ("raw/block_5.json", 0, b, "2026-03-02 00:00:00"),
            ("raw/x_5.json", 0, broken, "2026-03-03 00:00:00")]
    df = spark.createDataFrame(rows, "path string, line_no int, body string, landed_at string").withColumn(
        "landed_at", F.to_timestamp("landed_at"))
    docs = latest_valid_per_block(df).collect()
    assert len(docs) == 1 and docs[0]["path"] == "raw/block_5.json"
    logs = flatten_logs(latest_valid_per_block(df)).collect()
    assert [(r["tx_hash"], r["log_index"], r["address"], r["n_topics"]) for r in logs] == [(txhash(1), 0, V1, 4)]
