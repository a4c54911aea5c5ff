"""Repairs that outlast decoding, incremental runs and notified blocks, on blocks made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainloom.plans import pipeline
from chainloom.plans.context import Indexer
from tests.blocks import V1, block_doc, nft_transfer, txhash, wallet, write_tables

START = dt.datetime(2026, 3, 1)
OBJECTS = ("listed_at timestamp, name string, size bigint, updated timestamp, time_created timestamp, md5_hash string, "
           "generation bigint, metageneration bigint")


def document(number: int) -> str:
    return block_doc(number, 1772323200, [{"hash": txhash(number), "from": wallet(1), "to": V1, "logs": [nft_transfer(V1, wallet(1), wallet(2), number)]}])


@pytest.fixture()
def deployment(spark, data_dir):
    """Blocks 1 to 6, of which 3 is broken; 5 is stored under another number's name."""
    folder = tempfile.mkdtemp(prefix="repairs-")
    broken = json.dumps({k: v for k, v in json.loads(document(3)).items() if k != "timestamp"})
    rows = [("raw/1.json", 0, document(1), 1), ("raw/2.json", 0, document(2), 1), ("raw/3.json", 0, broken, 1),
            ("raw/4.json", 0, "[]", 1), ("raw/50.json", 0, document(5), 1), ("raw/6.json", 0, document(6), 1)]
    write_tables(spark, folder, rows, os.path.join(data_dir, "sf0.001"))
    return Indexer(spark, folder, store_root=tempfile.mkdtemp(prefix="store-"))


def test_repairs_outlast_a_rebuild(spark, deployment):
    ix = deployment
    ledger = spark.createDataFrame([(n, p) for n, p in ((1, "raw/1.json"), (2, " "), (3, "raw/3.json"), (4, "raw/4.json"), (50, "raw/50.json"), (7, "raw/7.json"))],
                                   "block_number bigint, gcs_path string").select("*", F.lit("pending").alias("status"), F.lit(None).cast("string").alias("errors"),
                                                                                  F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    patches = [
        (1, 1, "raw", "{}"), (2, 1, "decoded", '{"note": null, "transactions": 5}'),
        (3, 3, "raw", '{"timestamp": "0x1"}'), (4, 3, "raw", '{"timestamp": "0x69a38200"}'), (5, 3, "raw", "[1]"), (6, 3, "decoded", "{}"),
        (7, 4, "raw", '{"block": "0x4"}'), (8, 50, "decoded", '{"transactions": [], "a": 1}'), (9, 7, "raw", "{}"), (10, 2, "decoded", "{broken"), (11, 88, "raw", "{}"),
    ]
    patches = spark.createDataFrame(patches, "patch_id bigint, block_number bigint, target string, patch string")
    plain = ["block_number", "timestamp", "transactions"]
    want = {
        1: ("valid", None, 1, 1, ["block_number", "note", "timestamp", "transactions"], None), 2: ("valid", None, 0, 0, plain, 1),
        3: ("valid", None, 2, 1, plain, 1), 4: ("invalid", "validation", 0, 0, None, None),
        50: ("valid", None, 0, 1, ["a", *plain], 0), 7: ("invalid", "download", 0, 0, None, None),
    }
    for _ in range(2):
        rows = pipeline.rebuild_decoded_blocks(spark, ix.tables.block_files, ledger, patches, ix.catalog, ix.store).collect()
        assert {r["block_number"]: tuple(r)[1:] for r in rows} == want
    # decoded once more without the patches at hand, the repairs still stand
    pipeline.reprocess_blocks(spark, ix.tables.block_files, ledger, ix.catalog, ix.store, numbers=ledger)
    documents = {r["block_number"]: json.loads(r["body"]) for r in ix.store.decoded_documents().collect()}
    assert documents[1]["transactions"] == 5 and "note" in documents[1] and documents[5]["a"] == 1 and documents[3]["timestamp"].startswith("2026-03-01")
    assert {r["block_number"]: r["status"] for r in ix.store.current_ledger(ledger).collect()} == {n: w[0] for n, w in want.items()}
    # an empty patch makes a patched document too
    assert {r["block_number"] for r in pipeline.patched_documents(ix.tables.block_files, ledger, patches).collect()} >= {1, 3}


def test_only_changed_objects_are_processed(spark, deployment):
    ix = deployment
    at = lambda day: START + dt.timedelta(days=day)
    entry = lambda day, name, generation: (at(day), name, 1, at(0), at(0), None, generation, 1)
    before = [entry(1, n, 1) for n in ("raw/1.json", "raw/2.json", "raw/9.json", "decoded/2.json", "decoded/6.json")]
    after = [entry(2, "raw/1.json", 1), entry(2, "raw/2.json", 2), entry(2, "raw/3.json", 1), entry(2, "raw/6.json", 1), entry(2, "raw/8.json", 1),
             entry(2, "decoded/2.json", 1), entry(2, "decoded/6.json", 1), entry(2, "exports/x", 1), entry(2, "raw/3.json", 1)]
    listing = spark.createDataFrame(before + after, OBJECTS)
    catalog = spark.createDataFrame([], "path string, block_number bigint, file_type string, size bigint, updated_at timestamp")
    rows = pipeline.process_changed_objects(spark, ix.tables.block_files, catalog, listing, ix.catalog, ix.store).collect()
    assert {r["name"]: tuple(r)[1:] for r in rows} == {
        "raw/2.json": (0, "changed", 2, "valid", None), "raw/3.json": (0, "new", 3, "invalid", "validation"), "raw/6.json": (0, "new", 6, "skipped", None),
        "raw/8.json": (None, "new", 8, "invalid", "download"), "raw/9.json": (None, "deleted", 9, "deleted", None),
    }
    assert len(rows) == 5 and [r["block_number"] for r in ix.store.decoded_numbers().collect()] == [2]


def test_new_and_changed_objects_are_processed_in_one_run(spark, deployment):
    """A new object is skipped if its block is decoded, a changed one isn't; both are recorded by the same run."""
    ix = deployment
    entry = lambda day, name, generation: (START + dt.timedelta(days=day), name, 1, START, START, None, generation, 1)
    listing = spark.createDataFrame(
        [entry(1, "raw/2.json", 1), entry(2, "raw/2.json", 2), entry(2, "raw/1.json", 1), entry(2, "raw/6.json", 1), entry(2, "decoded/2.json", 1),
         entry(2, "decoded/6.json", 1)], OBJECTS)
    catalog = spark.createDataFrame([], "path string, block_number bigint, file_type string, size bigint, updated_at timestamp")
    rows = pipeline.process_changed_objects(spark, ix.tables.block_files, catalog, listing, ix.catalog, ix.store).collect()
    assert {(r["name"], r["change"], r["outcome"]) for r in rows} == {
        ("raw/1.json", "new", "valid"), ("raw/2.json", "changed", "valid"), ("raw/6.json", "new", "skipped")}
    log = ix.store.ledger_log().where("status = 'valid'").collect()
    assert {r["block_number"] for r in log} == {1, 2} and len({r["run_id"] for r in log}) == 1
