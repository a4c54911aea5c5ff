"""Processing runs: outcomes per stage, ledger and error rows, reruns, force and reprocessing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainloom.plans import pipeline
from chainloom.plans.context import Indexer
from chainloom.sources.store import BlockStore
from tests.blocks import V1, block_doc, nft_transfer, txhash, wallet, write_tables

A, B = wallet(1), wallet(2)


@pytest.fixture()
def setup(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    good = block_doc(16, 1772323200, [{"hash": txhash(1), "from": A, "to": V1, "logs": [nft_transfer(V1, A, B, 1)]},
                                      {"hash": txhash(2), "from": A, "to": V1, "status": "0x2"}])
    empty_txs = json.loads(block_doc(17, 1772323212, []))
    bad_hex = json.loads(good)
    bad_hex["timestamp"] = "0xzz"
    bad_hex["block"] = hex(18)
    missing = json.loads(good)
    del missing["receipts"][0]["logsBloom"]
    missing["block"] = hex(19)
    rows = [
        ("raw/16.json", 0, good, 1),
        ("raw/17.json", 0, json.dumps(empty_txs), 1),
        ("raw/block_18.json", 0, json.dumps(bad_hex), 1),
        ("raw/19.json", 0, json.dumps(missing), 1),
        ("raw/20.json", 0, "", 1),
        ("raw/stream_16_v2.json", 0, good, 2),
    ]
    write_tables(spark, folder, rows, os.path.join(data_dir, "sf0.001"))
    empty = os.path.join(data_dir, "sf0.001")
    cat = spark.read.parquet(f"{empty}/object_catalog.parquet").limit(0)
    objs = spark.read.parquet(f"{empty}/bucket_objects.parquet").limit(0)
    ix = Indexer(spark, folder, store_root=tempfile.mkdtemp(prefix="store-"))
    return ix, cat, objs


def test_stages_ledger_errors_and_rerun(spark, setup):
    ix, cat, objs = setup
    out = pipeline.process_blocks(spark, ix.tables.block_files, cat, objs, ix.catalog, ix.store)
    got = {r["path"]: r for r in out.collect()}
    assert got["raw/16.json"]["outcome"] == "valid" and got["raw/16.json"]["block_number"] == 16
    assert got["raw/17.json"]["stage"] == "decoding"
    assert got["raw/block_18.json"]["stage"] == "decoding"
    assert got["raw/19.json"]["stage"] == "validation"
    assert got["raw/20.json"]["stage"] == "download"
    s = got["raw/stream_16_v2.json"]
    assert s["block_number"] == 2 and s["path_mismatch"] and s["outcome"] == "valid"
    ledger = {r["block_number"]: r["status"] for r in ix.store.ledger_log().where("seq = 2").collect()}
    assert ledger[16] == "valid" and ledger[19] == "invalid"
    errs = {(r["block_number"], r["error_type"]) for r in ix.store.errors().collect()}
    assert (19, "VALIDATION") in errs and (20, "DOWNLOAD") in errs and (16, "TRANSACTION") in errs
    decoded = ix.store.read_decoded().where(F.col("block_number") == 16).collect()
    assert len(decoded) == 1
    assert [t["tx_hash"] for t in decoded[0]["transactions"]] == [txhash(1)]   # status 0x2 dropped

    again = {r["path"]: r["outcome"] for r in
             pipeline.process_blocks(spark, ix.tables.block_files, cat, objs, ix.catalog, ix.store).collect()}
    assert again["raw/16.json"] == "skipped" and again["raw/19.json"] == "invalid"
    forced = {r["path"]: r["outcome"] for r in pipeline.process_blocks(
        spark, ix.tables.block_files, cat, objs, ix.catalog, ix.store, force=True).collect()}
    assert forced["raw/16.json"] == "valid"


def test_reprocess_from_ledger_paths(spark, setup):
    ix, _, _ = setup
    ledger = spark.createDataFrame(
        [(16, "raw/16.json", "invalid", "x"), (19, " ", "invalid", "y")],
        "block_number bigint, gcs_path string, status string, errors string",
    ).withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.current_timestamp())
    nums = spark.createDataFrame([(16,), (19,), (99,), (16,)], "block_number bigint")
    got = {r["block_number"]: r for r in pipeline.reprocess_blocks(
        spark, ix.tables.block_files, ledger, ix.catalog, ix.store, numbers=nums).collect()}
    assert set(got) == {16, 19, 99}
    assert got[16]["outcome"] == "valid"
    assert got[19]["outcome"] == "invalid" and got[19]["stage"] == "validation"    # blank path: raw/19.json
    assert (got[99]["found"], got[99]["outcome"], got[99]["stage"]) == (False, "failed", "not_in_ledger")
    current = {r["block_number"]: r["status"] for r in ix.store.current_ledger(ledger).collect()}
    assert current[16] == "valid" and current[19] == "invalid"


def test_storage_listing_and_document_export(spark, setup):
    import tempfile as _t

    from chainloom.sources.objects import list_storage_objects

    ix, cat, objs = setup
    pipeline.process_blocks(spark, ix.tables.block_files, cat, objs, ix.catalog, ix.store)
    out = _t.mkdtemp(prefix="export-") + "/docs"
    ix.store.export_documents(out)
    lines = spark.read.text(out).collect()
    docs = [json.loads(r["value"]) for r in lines]
    assert {d["block_number"] for d in docs} == {16}
    listed = list_storage_objects(spark, out, with_md5=True).collect()
    assert listed and all(r["size"] > 0 for r in listed if r["name"].endswith(".json"))
    assert all(len(r["md5_hash"]) == 24 for r in listed)


def test_blocks_keep_their_own_number_and_faults(spark, setup):
    """Stream-named files share the path number 2; their payloads name different blocks."""
    ix, cat, objs = setup
    transfer = [{"hash": txhash(5), "from": A, "to": V1, "logs": [nft_transfer(V1, A, B, 5)]}]
    oversized = json.loads(block_doc(32, 1772323300, transfer))
    oversized["transactions"][0]["transactionIndex"] = "0xffffffff"
    rows = [("raw/stream_1_v2.json", 0, block_doc(31, 1772323300, transfer)), ("raw/stream_2_v2.json", 0, json.dumps(oversized))]
    files = spark.createDataFrame(rows, "path string, line_no int, body string").withColumn("landed_at", F.current_timestamp())
    first = pipeline.process_blocks(spark, files.where("path like '%_1_%'"), cat, objs, ix.catalog, ix.store)
    assert [r["outcome"] for r in first.collect()] == ["valid"]
    second = {r["path"]: r["outcome"] for r in pipeline.process_blocks(spark, files, cat, objs, ix.catalog, ix.store).collect()}
    assert second == {"raw/stream_1_v2.json": "skipped", "raw/stream_2_v2.json": "valid"}
    assert {r["block_number"] for r in ix.store.read_decoded().collect()} == {31, 32}


LEDGER = "block_number bigint, gcs_path string, status string, errors string, created_at timestamp, updated_at timestamp"


def test_backfill_takes_only_the_listed_blocks_of_a_file(spark, setup):
    ix, cat, objs = setup
    transfer = [{"hash": txhash(6), "from": A, "to": V1, "logs": [nft_transfer(V1, A, B, 6)]}]
    path = "raw/backfill_50.jsonl"
    rows = [(path, n, block_doc(50 + n, 1772323300, transfer) if n != 2 else "{", None) for n in range(4)]
    files = spark.createDataFrame(rows, "path string, line_no int, body string, landed_at timestamp")
    now = F.current_timestamp()
    ledger = spark.createDataFrame([(50, path, "pending"), (51, path, "pending"), (52, path, "pending"), (53, path, "valid")],
                                   "block_number bigint, gcs_path string, status string")
    ledger = ledger.select("*", F.lit(None).cast("string").alias("errors"), now.alias("created_at"), now.alias("updated_at"))
    worklists = spark.createDataFrame([], "list_name string, line_no int, line string")
    entries, _ = pipeline.run_backfill(spark, files, objs, cat, ledger, worklists, ix.catalog, ix.store,
                                       {"status": {"status": "pending"}}, sync_first=False)
    got = {r["block_number"]: (r["position"], r["outcome"], r["stage"]) for r in entries.collect()}
    assert got == {52: (1, "invalid", "download"), 51: (2, "valid", None), 50: (3, "valid", None)}
    assert {r["block_number"] for r in ix.store.read_decoded().collect()} == {50, 51}


def test_later_runs_use_patched_documents(spark, setup):
    ix, cat, objs = setup
    ledger = spark.createDataFrame([(16, "raw/16.json", "valid", None, None, None)], LEDGER)
    patches = spark.createDataFrame([(1, 16, "raw", '{"timestamp": "0x1"}', None)],
                                    "patch_id bigint, block_number bigint, target string, patch string, submitted_at timestamp")
    repaired = pipeline.repair_blocks(spark, ix.tables.block_files, ledger, patches, ix.catalog, ix.store).collect()
    assert [(r["applied"], r["outcome"]) for r in repaired] == [(True, "valid")]
    numbers = spark.createDataFrame([(16,)], "block_number bigint")
    pipeline.reprocess_blocks(spark, ix.tables.block_files, ledger, ix.catalog, ix.store, numbers=numbers).collect()
    assert ix.store.read_decoded(numbers).selectExpr("unix_timestamp(timestamp) AS t").first()["t"] == 1


def test_stale_blocks_are_decoded_once(spark, setup):
    """Blocks of other decoder versions are redone; those that fail stay stale."""
    ix, _, _ = setup
    numbers = [(16, "raw/16.json"), (19, "raw/19.json"), (21, "raw/21.json"), (22, "raw/16.json")]
    ledger = spark.createDataFrame(numbers, "block_number bigint, gcs_path string").select(
        "*", F.lit("valid").alias("status"), F.lit(None).cast("string").alias("errors"),
        F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    # the last entry decides, then the greatest id; one lies in the future, one block isn't in the ledger
    entries = [(1, 16, "2.0.0", "2026-01-01"), (2, 16, "1.0.0", "2099-01-01"), (3, 19, None, "2026-01-01"),
               (4, 22, "1.0.0", "2026-01-01"), (5, 22, "2.0.0", "2026-01-01"), (6, 99, "1.0.0", "2026-01-01")]
    history = spark.createDataFrame(entries, "history_id bigint, block_number bigint, decoder_version string, at string").select(
        "history_id", "block_number", "decoder_version", F.col("at").cast("timestamp").alias("decoded_at"))

    def run(version: str) -> dict:
        rows = pipeline.redecode_stale_blocks(spark, ix.tables.block_files, ledger, history, ix.catalog, ix.store, version)
        return {r["block_number"]: (r["previous_version"], r["outcome"], r["stage"]) for r in rows.collect()}

    failed = {19: (None, "invalid", "validation"), 21: (None, "invalid", "download")}
    assert run("2.0.0") == {16: ("1.0.0", "valid", None), **failed}
    assert run("2.0.0") == failed
    assert set(run("3.0.0")) == {16, 19, 21, 22}
    versions = {r["block_number"]: r["decoder_version"] for r in ix.store.decoder_versions(history).collect()}
    assert versions == {16: "3.0.0", 19: None, 22: "3.0.0", 99: "1.0.0"}


def test_flattened_tables_hold_what_validation_accepts(spark, setup):
    """Text after a document makes it invalid everywhere."""
    from chainloom.operators.documents import LENIENT, latest_valid_per_block, validate_blocks

    ix, _, _ = setup
    good = block_doc(50, 1772323300, [{"hash": txhash(5), "from": A, "to": V1, "logs": [nft_transfer(V1, A, B, 5)]}])
    rows = [("raw/50.json", 0, good), ("raw/51.json", 0, good.replace(hex(50), hex(51)) + " trailing"), ("raw/52.json", 0, good.replace(hex(50), hex(52)) + "{}")]
    files = ix.tables.block_files.select("path", "line_no", "body").union(spark.createDataFrame(rows, "path string, line_no int, body string"))
    files = files.withColumn("landed_at", F.current_timestamp())
    accepted = {r["path"] for r in validate_blocks(files, LENIENT).where("valid").collect()}
    flattened = {r["path"] for r in latest_valid_per_block(files).collect()}
    assert flattened < accepted and accepted - flattened == {"raw/16.json"}  # landed again under another name


def test_blocks_of_one_file_are_found_by_number(spark):
    """A file of many blocks is the path of many ledger rows; its lines aren't compared with each of them."""
    path = "raw/backfill_60.jsonl"
    rows = [(path, 0, '{"block": "0x3c"}'), (path, 1, '{"block": "0x3d"}'), (path, 1, '{"block": "0x3d"}'), (path, 2, "{"),
            ("raw/62.json", 0, '{"block": "0x1"}'), ("raw/63.json", 0, "{"), ("raw/64.json", 0, "{}")]
    files = spark.createDataFrame(rows, "path string, line_no int, body string").withColumn("landed_at", F.current_timestamp())
    targets = spark.createDataFrame([(60, path), (61, path), (69, path), (62, " "), (63, "raw/63.json"), (70, "raw/63.json")],
                                    "block_number bigint, gcs_path string")
    docs = pipeline.ledger_documents(files, targets)
    got = sorted((r["block_number"], r["path"], r["line_no"]) for r in docs.collect())
    assert got == [(60, path, 0), (61, path, 1), (62, "raw/62.json", 0), (63, "raw/63.json", 0), (70, "raw/63.json", 0)]
    joins = [line for line in docs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("get_json_object" in line for line in joins)


def test_one_document_stands_for_a_ledger_block(spark):
    """Of a block's documents in one file the latest landed is taken, however often it was copied."""
    path = "raw/backfill_60.jsonl"
    rows = [(path, 0, '{"block": "0x3c", "v": 1}', 5), (path, 1, '{"block": "0x3c", "v": 2}', 7), (path, 1, '{"block": "0x3c", "v": 2}', 6),
            (path, 2, '{"block": "0x3c", "v": 3}', 5)]
    files = spark.createDataFrame(rows, "path string, line_no int, body string, s int").withColumn("landed_at", F.timestamp_seconds("s")).drop("s")
    targets = spark.createDataFrame([(60, path)], "block_number bigint, gcs_path string")
    got = pipeline.ledger_documents(files, targets).select("block_number", "line_no", "body", F.unix_seconds("landed_at")).collect()
    assert [tuple(r) for r in got] == [(60, 1, '{"block": "0x3c", "v": 2}', 7)]
