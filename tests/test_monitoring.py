"""Percentiles, ingestion delays and the check of landed transactions against plain counts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chainloom.operators.documents import typed_documents, valid_typed_documents
from chainloom.operators.monitoring import exact_percentiles, ingestion_delays, reconcile_feed_landings
from tests.blocks import V1, block_doc, nft_transfer, txhash, wallet

START = dt.datetime(2026, 3, 1)
FILES = "path string, line_no int, body string, landed_at timestamp"


def smallest_covering(values: list, percent: int):
    return next((v for n, v in enumerate(sorted(values), 1) if n * 100 >= percent * len(values)), None)


def test_percentiles_equal_sorting(spark):
    pick = random.Random(8)
    rows = [("hot", pick.choice([5, 5, 5, pick.randrange(-200, 9000)])) for _ in range(999)]
    rows += [("few", 3), ("few", 1), ("one", -7), ("few", None), ("none", None)]
    got = exact_percentiles(spark.createDataFrame(rows, "k string, v bigint"), ["k"], "v", {"a": 1, "b": 50, "c": 95, "d": 100}, 100)
    values = defaultdict(list)
    for k, v in rows:
        if v is not None:
            values[k].append(v)
    assert {r["k"]: tuple(r)[1:] for r in got.collect()} == {k: tuple(smallest_covering(v, p) for p in (1, 50, 95, 100)) for k, v in values.items()}


def transactions(*hashes: int) -> list[dict]:
    return [{"hash": txhash(h), "from": wallet(1), "to": V1, "logs": [nft_transfer(V1, wallet(1), wallet(2), h)]} for h in hashes]


def test_delays_of_late_repeated_and_open_blocks(spark):
    at = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    hour = lambda h: START + dt.timedelta(hours=h, microseconds=500_000)
    rows = [(f"raw/{b}.json", 0, block_doc(b, at + b, transactions(b)), hour(b)) for b in range(1, 7)]
    rows += [("raw/block_1.json", 0, block_doc(1, at + 86_400, transactions(1)), hour(30)), rows[1], ("raw/9.json", 0, "{", hour(1))]
    ledger = [(1, "valid", hour(40)), (2, "invalid", hour(1)), (3, "pending", hour(9)), (4, "processing", hour(9)), (5, "valid", hour(8)), (99, "valid", hour(9))]
    found = ingestion_delays(typed_documents(spark.createDataFrame(rows, FILES)), spark.createDataFrame(ledger, "block_number bigint, status string, updated_at timestamp"))
    days = {r["day"]: tuple(r)[1:] for r in found.collect()}
    landing = sorted(3600 * b + 0.5 - b for b in range(2, 7))
    # block 1 has the time of its later document, a day later, and lands with its first
    assert days == {
        START.date(): (5, landing[2], landing[4], 2, -3600.0, 3 * 3600.0, 2, 1),
        START.date() + dt.timedelta(days=1): (1, 3600.5 - 86_400, 3600.5 - 86_400, 1, 39 * 3600.0, 39 * 3600.0, 0, 0),
    }


def test_delivered_transactions_that_never_landed(spark):
    files = [("raw/1.json", 0, block_doc(1, 1772323200, transactions(1, 2)), START), ("raw/block_1.json", 0, block_doc(1, 1772323200, transactions(3)), START),
             ("raw/2.json", 0, block_doc(2, 1772323200, transactions(4)), START), ("raw/3.json", 0, block_doc(3, 1772323200, transactions(5))[:-3], START)]
    upper = lambda n: txhash(n).upper().replace("X", "x")
    kept = [("d1", 1, [txhash(1), upper(2)], None), ("d2", 1, [txhash(3), txhash(2)], None), ("d2", 2, [txhash(4), txhash(1), upper(171)], None),
            ("d3", 3, [txhash(5)], None), ("d4", None, None, "unreadable")]
    filtered = spark.createDataFrame(kept, "delivery_id string, block_number bigint, kept_tx_hashes array<string>, error string")
    found = reconcile_feed_landings(filtered, valid_typed_documents(spark.createDataFrame(files, FILES)))
    assert {r["block_number"]: tuple(r)[1:] for r in found.collect()} == {
        1: ("complete", 3, []), 2: ("partial", 3, [txhash(1), txhash(171)]), 3: ("absent", 1, [txhash(5)])}
    assert reconcile_feed_landings(filtered.where(F.lit(False)), valid_typed_documents(spark.createDataFrame(files, FILES))).count() == 0
