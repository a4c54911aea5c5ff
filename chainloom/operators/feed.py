"""Filtering block-feed deliveries to the watched collections.

A delivery body is a JSON array of ``{block: {number, timestamp,
transactions}, receipts}``, bare or under ``data``. A receipt matches when
any of its logs comes from a watched address (compared lower-cased); the
transactions of matching receipts are kept with all of those receipts' logs.
Blocks are handled as VARIANT values inside the row, so the kept documents
keep every field they arrived with, and the filter is a projection with no
shuffle. The watchlist comes from the registry file; each log's address is
looked up in it by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_long, hex_to_timestamp
from chainloom.operators.events import one_of

WATCH_GROUP = "lanternfoxes"
WATCH_TYPE = "NFT"
UNREADABLE = "unreadable body"


def watchlist_addresses(registry: DataFrame, group: str = WATCH_GROUP, contract_type: str = WATCH_TYPE) -> list[str]:
    """Lower-cased addresses of one registry group's contracts of one type."""
    rows = (
        registry.where((F.col("group_name") == group) & (F.col("type") == contract_type))
        .select(F.lower("address").alias("a")).distinct().collect()
    )
    return sorted(r["a"] for r in rows)


def _arr(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _str(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def delivery_blocks(deliveries: DataFrame) -> DataFrame:
    """One row per delivered block (``b`` as VARIANT), or one row with ``error`` per unreadable body.

    A body without blocks gives one row whose ``b`` is null, which keeps nothing.
    """
    doc = F.try_parse_json(F.col("body"))
    blocks = F.coalesce(_arr(doc, "$"), _arr(doc, "$.data"))
    x = deliveries.select("delivery_id", blocks.alias("blocks"))
    return x.select(
        "delivery_id", F.when(F.col("blocks").isNull(), UNREADABLE).alias("error"),
        F.posexplode_outer("blocks").alias("block_pos", "b"),
    )


def filter_block(b: Column, watch: list[str]) -> dict[str, Column]:
    """Kept transactions and matching receipts of one delivered block."""
    rcs = F.coalesce(_arr(b, "$.receipts"), F.array().cast("array<variant>"))
    txs = F.coalesce(_arr(b, "$.block.transactions"), F.array().cast("array<variant>"))
    matched = F.filter(
        rcs,
        lambda r: F.coalesce(
            F.exists(_arr(r, "$.logs"), lambda lg: one_of(F.lower(_str(lg, "$.address")), watch)),
            F.lit(False),
        ),
    )
    hashes = F.transform(matched, lambda r: F.lower(_str(r, "$.transactionHash")))
    kept = F.filter(txs, lambda t: F.coalesce(F.array_contains(hashes, F.lower(_str(t, "$.hash"))), F.lit(False)))
    n_logs = F.aggregate(
        matched, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(_arr(r, "$.logs")), F.lit(0))
    )
    return {"matched": matched, "kept": kept, "n_logs": n_logs}


def filter_watched_blocks(deliveries: DataFrame, watch: list[str], dedupe: bool = True) -> DataFrame:
    """Per delivered block with at least one kept transaction: its kept hashes and log count.

    Deliveries repeated under one id count once. An unreadable body gives
    one row with ``error`` and null other fields.
    """
    d = deliveries.dropDuplicates(["delivery_id"]) if dedupe else deliveries
    blocks = delivery_blocks(d)
    f = filter_block(F.col("b"), watch)
    x = blocks.select(
        "delivery_id", "error", hex_to_long(_str(F.col("b"), "$.block.number")).alias("block_number"),
        f["kept"].alias("kept"), f["n_logs"].alias("n_logs"),
    )
    return x.where(F.col("error").isNotNull() | (F.size("kept") > 0)).select(
        "delivery_id",
        "block_number",
        F.when(F.col("error").isNull(), F.transform("kept", lambda t: _str(t, "$.hash"))).alias("kept_tx_hashes"),
        F.when(F.col("error").isNull(), F.col("n_logs")).cast("int").alias("n_logs"),
        "error",
    )


def watched_documents(deliveries: DataFrame, watch: list[str], dedupe: bool = True) -> DataFrame:
    """Kept blocks as raw documents ``{block, timestamp, transactions, receipts}``.

    Unreadable bodies give one row with ``error``; blocks with nothing kept
    give no row.
    """
    d = deliveries.dropDuplicates(["delivery_id"]) if dedupe else deliveries
    blocks = delivery_blocks(d)
    f = filter_block(F.col("b"), watch)
    number = _str(F.col("b"), "$.block.number")
    ts = _str(F.col("b"), "$.block.timestamp")
    x = blocks.select(
        "delivery_id", "error", number.alias("number"), ts.alias("ts"),
        f["kept"].alias("kept"), f["matched"].alias("matched"),
    )
    x = x.where(F.col("error").isNotNull() | (F.size("kept") > 0))
    body = F.to_json(F.named_struct(
        F.lit("block"), F.col("number"), F.lit("timestamp"), F.col("ts"),
        F.lit("transactions"), F.col("kept"), F.lit("receipts"), F.col("matched"),
    ))
    ok = F.col("error").isNull()
    return x.select(
        "delivery_id",
        F.when(ok, hex_to_long(F.col("number"))).alias("block_number"),
        F.when(ok, hex_to_timestamp(F.col("ts"))).alias("block_timestamp"),
        F.when(ok, F.size("kept")).cast("int").alias("n_transactions"),
        F.when(ok, F.size("matched")).cast("int").alias("n_receipts"),
        F.when(ok, body).alias("body"),
        "error",
    )


def delivery_outcomes(deliveries: DataFrame, watch: list[str], dedupe: bool = True) -> DataFrame:
    """Per delivery: ``unreadable``, ``no_match`` (nothing kept) or ``kept``."""
    d = deliveries.dropDuplicates(["delivery_id"]) if dedupe else deliveries
    doc = F.try_parse_json(F.col("body"))
    blocks = F.coalesce(_arr(doc, "$"), _arr(doc, "$.data"))
    kept_any = F.exists(blocks, lambda b: F.size(filter_block(b, watch)["kept"]) > 0)
    return d.select(
        "delivery_id",
        F.when(blocks.isNull(), F.lit("unreadable")).when(kept_any, F.lit("kept")).otherwise(F.lit("no_match")).alias(
            "outcome"
        ),
    )
