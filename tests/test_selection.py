"""Block selection: sampling, backfill selectors and patches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chainloom import jobs
from chainloom.operators.catalog import sample_blocks
from chainloom.plans import pipeline
from chainloom.plans.context import Indexer


def test_sample_is_exact_distinct_and_seeded(spark, data_dir):
    cat = Indexer(spark, os.path.join(data_dir, "sf0.01")).tables.object_catalog
    raw = cat.where(F.col("path").startswith("raw/")).select("path").distinct().count()
    a = [r["path"] for r in sample_blocks(cat, 10, 7).collect()]
    b = [r["path"] for r in sample_blocks(cat, 10, 7).collect()]
    c = [r["path"] for r in sample_blocks(cat, 10, 8).collect()]
    assert len(a) == len(set(a)) == 10 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert all(p.startswith("raw/") for p in a)
    assert sample_blocks(cat, raw + 50, 7).count() == raw


def test_backfill_needs_exactly_one_selector(spark, data_dir):
    ix = Indexer(spark, os.path.join(data_dir, "sf0.001"))
    t = ix.tables
    args = (spark, t.block_files, t.bucket_objects, t.object_catalog, t.block_ledger, t.worklists, ix.catalog, ix.store)
    with pytest.raises(ValueError):
        pipeline.run_backfill(*args, {"status": {"status": "invalid"}, "range": {"min_block": 0, "max_block": 1}})
    with pytest.raises(ValueError):
        pipeline.run_backfill(*args, {})


def test_backfill_batches_and_summary(spark, data_dir):
    ix = Indexer(spark, os.path.join(data_dir, "sf0.001"))
    t = ix.tables
    rows, summary = pipeline.run_backfill(
        spark, t.block_files, t.bucket_objects, t.object_catalog, t.block_ledger, t.worklists, ix.catalog, ix.store,
        {"sample": {"count": 12, "seed": 3}}, batch_size=5)
    r = rows.collect()
    assert len(r) == 12 and sorted(x["position"] for x in r) == list(range(1, 13))
    assert {x["batch_index"] for x in r} == {1, 2, 3}
    s = {x["batch_index"]: x for x in summary.collect()}
    assert s[None]["total"] == 12 == s[None]["succeeded"] + s[None]["failed"] + s[None]["skipped"]
    assert s[1]["total"] == 5 and s[3]["total"] == 2


def test_patches_replace_top_level_keys(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    import json
    out = jobs.patch_blocks(spark, folder).collect()
    t = Indexer(spark, folder).tables
    patches = {}
    for p in t.block_patches.where("target = 'raw'").orderBy("patch_id").collect():
        try:
            v = json.loads(p["patch"])
        except ValueError:
            continue
        if isinstance(v, dict):
            patches.setdefault(p["block_number"], {}).update(v)
    for r in out:
        body = json.loads(r["body"])
        for k, v in patches[r["block_number"]].items():
            assert body[k] == v
        assert r["reset_status"] == "pending"


def test_positions_follow_order_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = pipeline.with_positions(df, [F.col("k").desc()]).collect()
    assert sorted((r["position"], r["k"]) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
