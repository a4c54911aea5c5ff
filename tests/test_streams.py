"""Streaming jobs end equal to the batch jobs over the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chainloom import jobs
from chainloom.operators.ledger import status_counts, update_block_status
from chainloom.plans.context import Indexer


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_decoded_logs_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cols = ["block_number", "tx_hash", "log_index", "contract", "type", "name"]
    assert _set(jobs.stream_decoded_logs(spark, folder), cols) == _set(jobs.decode_logs(spark, folder), cols)


def test_feed_and_notification_streams_equal_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["outcome"]: r["deliveries"] for r in jobs.stream_feed_filter_errors(spark, folder).collect()}
    fw = jobs.filter_watched_blocks(spark, folder)
    kept = fw.where(F.col("error").isNull()).select("delivery_id").distinct().count()
    unreadable = fw.where(F.col("error").isNotNull()).count()
    total = Indexer(spark, folder).tables.feed_deliveries.select("delivery_id").distinct().count()
    assert got == {"kept": kept, "unreadable": unreadable, "no_match": total - kept - unreadable}
    paths = jobs.stream_notification_paths(spark, folder)
    parsed = jobs.parse_notifications(spark, folder).where(
        F.col("reject_reason").isNull() & F.col("path").startswith("raw/"))
    want = parsed.groupBy("path").agg(F.min("publish_time").alias("first_published"),
                                      F.count("*").alias("messages"))
    cols = ["path", "first_published", "messages"]
    assert _set(paths, cols) == _set(want, cols)


def test_status_counts_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = Indexer(spark, folder).tables
    batch = status_counts(update_block_status(t.block_ledger, t.status_requests).where("not rejected"))
    assert _set(jobs.stream_status_counts(spark, folder), ["status", "blocks"]) == _set(batch, ["status", "blocks"])


def test_watched_blocks_stream_equals_batch_filter(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landed = jobs.stream_watched_blocks(spark, folder)
    batch = jobs.filter_watched_blocks(spark, folder)
    ok = landed.where(F.col("error").isNull())
    assert _set(ok, ["delivery_id", "block_number", "n_transactions"]) == _set(
        batch.where(F.col("error").isNull()).select(
            "delivery_id", "block_number", F.size("kept_tx_hashes").alias("n_transactions")),
        ["delivery_id", "block_number", "n_transactions"])
    assert landed.where(F.col("error").isNotNull()).count() == batch.where(F.col("error").isNotNull()).count()
    # every landed body is a raw document the validator accepts under the lenient profile
    from chainloom.operators.documents import LENIENT, validate_blocks
    docs = ok.select(F.col("delivery_id").alias("path"), F.col("block_number").cast("int").alias("line_no"),
                     "body", F.current_timestamp().alias("landed_at"))
    assert validate_blocks(docs, LENIENT).where("not valid").count() == 0


def test_hourly_volume_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.stream_hourly_trade_volume(spark, folder)
    trades = jobs.trade_events(spark, folder)
    want = trades.groupBy("nft_address", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count("*").alias("trades"), F.sum("price").alias("volume"))
    cols = ["nft_address", "hour_start", "trades", "volume"]
    assert _set(got, cols) == _set(want, cols)
