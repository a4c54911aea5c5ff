"""The event stream against the batch tables, with late, repeated and replaced documents. All blocks are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from chainloom import jobs
from chainloom.operators import events
from chainloom.plans.context import Indexer
from tests.blocks import POOL, V1, V2, ZERO, block_doc, nft_transfer, sale, txhash, wallet

START = dt.datetime(2026, 3, 1)
COLUMNS = ["kind", "tx_hash", "log_index", "timestamp", "nft_address", "nft_id", "from_address", "to_address", "price"]


def trade(n: int, token: int, price: int = 5) -> dict:
    return {"hash": txhash(n), "from": wallet(2), "to": POOL, "logs": [
        nft_transfer(V1, wallet(3), wallet(2), token), sale(V1, wallet(2), wallet(3), token, price)]}


def mint(n: int, token: int, **more) -> dict:
    return {"hash": txhash(n), "from": wallet(1), "to": V2, "value": 7, "logs": [nft_transfer(V2, ZERO, wallet(1), token)], **more}


def documents() -> list[tuple]:
    """Ten blocks; some land again with other, fewer or no events, some copies and broken documents."""
    rows = [(f"raw/{b}.json", 0, block_doc(b, 1772323200 + b, [trade(2 * b, b), mint(2 * b + 1, b)]), b) for b in range(1, 11)]
    rows += [
        ("raw/block_3.json", 0, block_doc(3, 1772323203, [trade(6, 3, price=9)]), 40),  # another price, no mint
        ("raw/block_4.json", 0, block_doc(4, 1772323204, [{"hash": txhash(8), "from": wallet(2), "to": POOL, "logs": []}]), 41),
        ("raw/block_5.json", 0, block_doc(5, 1772323205, [trade(10, 55)]), 0),  # landed before the other
        ("raw/6.json", 0, rows[5][2], 6),
        ("raw/7.json", 0, rows[6][2], 7),
        ("raw/block_8.json", 0, rows[7][2] + " trailing", 50),
        ("raw/block_9.json", 0, "", 51),
        ("raw/12.json", 0, block_doc(12, 1772323212, [mint(90, 90, status="0x2"), mint(91, 91, status="0x0")]), 12),
        ("raw/13.json", 0, block_doc(13, 1772323213, [mint(9, 4)]), 13),  # a transaction of block 4, now in a higher one
    ]
    return rows


def land(spark, folder: str, rows: list[tuple]) -> None:
    """One file per document, each in its own write, as blocks land."""
    for path, line, body, hours in rows:
        row = (path, line, body, START + dt.timedelta(hours=hours))
        spark.createDataFrame([row], "path string, line_no int, body string, landed_at timestamp").coalesce(1).write.mode("append").parquet(
            f"{folder}/block_files.parquet")


def contents(df) -> list[tuple]:
    return sorted((tuple(str(v) for v in r) for r in df.select(*COLUMNS).collect()))


def batch_events(ix: Indexer):
    """The five batch tables in the stream's columns."""
    null = F.lit(None).cast("decimal(38,0)")
    parts = [
        ix.transfers.select(F.lit("transfer").alias("kind"), *COLUMNS[1:-1], null.alias("price")),
        ix.mints.select(F.lit("mint"), *COLUMNS[1:6], F.lit(ZERO), "minter", "price"),
        ix.trades.select(F.lit("trade"), *COLUMNS[1:6], "seller", "buyer", "price"),
        ix.royalties.select(F.lit("royalty"), *COLUMNS[1:6], "seller", "buyer", "price"),
        ix.upgrades.select(F.lit("upgrade"), "tx_hash", "pair_index", "timestamp", "to_nft", "to_id", "from_address", "to_address", "price"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def test_streams_on_a_folder_table_equal_the_batch(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.01")
    for name in ("block_files", "config_files"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert contents(jobs.stream_nft_events(spark, str(tmp_path))) == contents(batch_events(Indexer(spark, source)))


def test_large_values_are_divided_exactly(spark):
    cases = [(10**38 - 1, 7), (10**35, 3), (10**19, 999), (5, 9), (0, 1)]
    df = spark.createDataFrame([(str(v), n) for v, n in cases], "v string, n int")
    got = df.select(events.whole_quotient(F.col("v").cast("decimal(38,0)"), F.col("n").cast("decimal(38,0)"))).collect()
    assert [int(r[0]) for r in got] == [v // n for v, n in cases]
