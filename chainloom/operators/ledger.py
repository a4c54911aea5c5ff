"""The per-block status ledger: upserts, status updates, overviews and selections.

The ledger is keyed by ``block_number`` with ``gcs_path``, ``status``
(``pending``, ``processing``, ``valid``, ``invalid``), ``errors``,
``created_at`` and ``updated_at``. Parquet has no in-place update, so every
change is computed as a new ledger state: unchanged rows pass through, and
changed rows come from a join with the requests, keyed on block number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.paths import is_blank, raw_path

STATUSES = ("pending", "processing", "valid", "invalid")
LEDGER_COLUMNS = ["block_number", "gcs_path", "status", "errors", "created_at", "updated_at"]


def status_overview(ledger: DataFrame) -> DataFrame:
    """One row: count per status (zeros included), total and highest block number."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    return ledger.agg(*counts, F.count(F.lit(1)).alias("total"), F.max("block_number").alias("latest_block"))


def status_counts(ledger: DataFrame) -> DataFrame:
    """One row per status value with the number of blocks in it (zeros included)."""
    o = status_overview(ledger)
    stack = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return o.selectExpr(f"stack({len(STATUSES)}, {stack}) as (status, blocks)")


def record_blocks(ledger: DataFrame, records: DataFrame, run_time) -> DataFrame:
    """The ledger after upserting ``records`` (block_number, gcs_path, status).

    For several records of one block the greatest path wins. New blocks get
    ``created_at`` and ``updated_at`` at ``run_time``; known blocks take the
    new path and status, keep ``created_at`` and ``errors``, and get
    ``updated_at`` at ``run_time``.
    """
    ts = F.lit(run_time).cast("timestamp")
    rec = records.groupBy("block_number").agg(
        F.max_by(F.struct("gcs_path", "status"), "gcs_path").alias("r")
    ).select("block_number", F.col("r.gcs_path").alias("new_path"), F.col("r.status").alias("new_status"))
    j = ledger.select(*LEDGER_COLUMNS).join(rec, "block_number", "full_outer")
    has_new = F.col("new_path").isNotNull() | F.col("new_status").isNotNull()
    known = F.col("created_at").isNotNull()
    return j.select(
        "block_number",
        F.when(has_new, F.col("new_path")).otherwise(F.col("gcs_path")).alias("gcs_path"),
        F.when(has_new, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.col("errors"),
        F.when(known, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(has_new, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def pending_records_from_catalog(object_catalog: DataFrame) -> DataFrame:
    """Raw catalog objects with a block number, as ``pending`` ledger records."""
    return object_catalog.where(
        (F.col("file_type") == "raw") & F.col("block_number").isNotNull()
    ).select("block_number", F.col("path").alias("gcs_path"), F.lit("pending").alias("status"))


def update_block_status(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply status requests in ``request_id`` order to known blocks.

    Each request sets ``status`` and sets ``errors`` to its message, text
    unchanged (a null message clears errors). For one block the highest
    ``request_id`` wins; ``updated_at`` becomes its ``requested_at``.
    Requests for blocks missing from the ledger come back as rows with
    ``rejected`` true and the request's values.
    """
    win = requests.groupBy("block_number").agg(
        F.max_by(F.struct("request_id", "status", "error_message", "requested_at"), "request_id").alias("w")
    )
    led = ledger.select(*LEDGER_COLUMNS)
    j = led.join(win, "block_number", "left")
    hit = F.col("w").isNotNull()
    updated = j.select(
        "block_number",
        "gcs_path",
        F.when(hit, F.col("w.status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("w.error_message")).otherwise(F.col("errors")).alias("errors"),
        "created_at",
        F.when(hit, F.col("w.requested_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.lit(False).alias("rejected"),
        F.col("w.request_id").alias("request_id"),
    )
    unknown = requests.join(led.select("block_number"), "block_number", "left_anti").select(
        "block_number",
        F.lit(None).cast("string").alias("gcs_path"),
        "status",
        F.col("error_message").alias("errors"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.col("requested_at").alias("updated_at"),
        F.lit(True).alias("rejected"),
        "request_id",
    )
    return updated.unionByName(unknown)


def ledger_path(gcs_path, block_number):
    """The recorded path, or ``raw/N.json`` when it is blank."""
    return F.when(is_blank(gcs_path), raw_path(block_number)).otherwise(gcs_path)


def latest_blocks_by_status(ledger: DataFrame, status: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-numbered blocks with ``status``; a top-k, not a sort."""
    return (
        ledger.where(F.col("status") == status)
        .orderBy(F.col("block_number").desc())
        .limit(k)
        .select("block_number", ledger_path(F.col("gcs_path"), F.col("block_number")).alias("path"))
    )


def select_range_by_status(ledger: DataFrame, object_catalog: DataFrame, min_block: int,
                           max_block: int, status: str | None = None) -> DataFrame:
    """Blocks in ``[min_block, max_block]``, ascending.

    With a status: ledger rows with it and a non-blank path. Without: raw
    catalog objects in the range, the smallest path per block.
    """
    if status is not None:
        df = ledger.where(
            (F.col("status") == status)
            & F.col("block_number").between(min_block, max_block)
            & ~is_blank(F.col("gcs_path"))
        ).select("block_number", F.col("gcs_path").alias("path"))
    else:
        df = (
            object_catalog.where(
                (F.col("file_type") == "raw") & F.col("block_number").between(min_block, max_block)
            )
            .groupBy("block_number")
            .agg(F.min("path").alias("path"))
        )
    return df.orderBy("block_number")


def ledger_catalog_mismatches(ledger: DataFrame, latest_objects: DataFrame) -> DataFrame:
    """Ledger rows that disagree with the stored objects of the latest listing.

    Kinds: ``valid_without_decoded`` (valid, no ``decoded/N.json`` listed),
    ``stuck_processing``, ``missing_raw`` (a non-blank recorded path not
    listed) and ``unrecorded_raw`` (a listed raw object whose block number
    has no ledger row; its smallest name is reported).
    """
    from chainloom.functions.paths import block_number_from_path, decoded_path

    led = ledger.select("block_number", "gcs_path", "status")
    names = latest_objects.select(F.col("name"))
    listed_decoded = names.where(F.col("name").startswith("decoded/")).withColumn("_d", F.lit(True))
    valid = led.where(F.col("status") == "valid").withColumn("_dp", decoded_path(F.col("block_number")))
    v = valid.join(listed_decoded, valid["_dp"] == listed_decoded["name"], "left_anti").select(
        "block_number", F.lit("valid_without_decoded").alias("kind"), F.col("gcs_path").alias("path")
    )
    s = led.where(F.col("status") == "processing").select(
        "block_number", F.lit("stuck_processing").alias("kind"), F.col("gcs_path").alias("path")
    )
    nb = led.where(~is_blank(F.col("gcs_path")))
    m = nb.join(names, nb["gcs_path"] == names["name"], "left_anti").select(
        "block_number", F.lit("missing_raw").alias("kind"), F.col("gcs_path").alias("path")
    )
    raws = names.where(F.col("name").startswith("raw/")).select(
        block_number_from_path(F.col("name")).alias("block_number"), "name"
    ).where(F.col("block_number").isNotNull())
    u = (
        raws.join(led.select("block_number"), "block_number", "left_anti")
        .groupBy("block_number")
        .agg(F.min("name").alias("path"))
        .select("block_number", F.lit("unrecorded_raw").alias("kind"), "path")
    )
    return v.unionByName(s).unionByName(m).unionByName(u)


def select_backfill_blocks(ledger: DataFrame, logs: DataFrame | None, min_block: int, max_block: int,
                           contracts: list[str] | None = None,
                           decoder_version: str | None = None, versions: DataFrame | None = None) -> DataFrame:
    """Ledger blocks in ``[min_block, max_block]`` to reprocess.

    With ``contracts``, only blocks holding a log from one of them
    (addresses compared lower-cased; ``logs`` as ``flatten_logs``). With
    ``decoder_version``, only blocks last decoded by another version or
    never, by ``versions`` (see ``stale_blocks``).
    """
    df = ledger.where(F.col("block_number").between(min_block, max_block))
    if contracts:
        wanted = [c.lower() for c in contracts]
        hits = logs.where(F.col("address").isin(wanted)).select("block_number").distinct()
        df = df.join(hits, "block_number", "left_semi")
    if decoder_version is not None:
        df = df.join(stale_blocks(df, versions, decoder_version), "block_number", "left_semi")
    return df.select("block_number", "gcs_path")


def stale_blocks(ledger: DataFrame, versions: DataFrame, decoder_version: str) -> DataFrame:
    """Ledger blocks last decoded by another version than this, or by none, with their ``previous_version``.

    ``versions`` has each block's last ``decoder_version``.
    """
    last = versions.select("block_number", F.col("decoder_version").alias("previous_version"))
    known = ledger.select("block_number").join(last, "block_number", "left")
    return known.where(~F.col("previous_version").eqNullSafe(F.lit(decoder_version)))
