"""Batch processing of raw block documents, with the status ledger kept in step.

``process_blocks`` is the core job: for every document it decides skip,
download, validation, decoding or storage failure, or success, writes the
decoded blocks of the successful ones, and appends ledger and error rows.
Failures are columns, never exceptions, so one bad block never stops the
others; only a failed write fails the whole run's storage stage, and then
every block of that run is marked invalid at that stage.

Reprocessing, backfills, repairs and contract backfills all choose
documents and hand them to the same job with ``force``.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_long
from chainloom.functions.paths import RAW_PREFIX, block_number_from_path, is_blank, is_multi_document, raw_path
from chainloom.operators.assemble import assemble_blocks, assemble_transactions, dropped_transactions
from chainloom.operators.catalog import (
    decoded_block_numbers,
    diff_object_snapshots,
    sample_blocks,
    select_blocks_by_number,
    sync_object_catalog,
)
from chainloom.operators.documents import (
    DECODED_PART_SCHEMA,
    STRICT,
    decoding_error,
    distinct_documents,
    parse_documents,
    typed_block,
    validation_error,
)
from chainloom.operators.ledger import latest_blocks_by_status, select_range_by_status, stale_blocks
from chainloom.session import ensure_checkpoint_dir, new_run_folder
from chainloom.sources.store import BlockStore, new_run_id
from chainloom.sources.worklist import read_worklist

#: The installed decoder; raise it when decoded blocks would come out differently.
DECODER_VERSION = "2.0.0"
OUTCOME_COLUMNS = ["block_number", "path", "line_no", "outcome", "stage", "error", "path_mismatch"]
STAGES = ("download", "validation", "decoding", "storage")


def payload_block_number(doc) -> F.Column:
    return hex_to_long(F.try_variant_get(doc, "$.block", "string"))


def document_block_number(path, line_no, doc) -> F.Column:
    """The path's number for single-document paths (null if it has none), else the payload's."""
    pn = block_number_from_path(path)
    payload = payload_block_number(doc)
    return F.when(is_multi_document(path, line_no), payload).otherwise(pn)


def evaluate_documents(docs: DataFrame, decoded_numbers: DataFrame | None, force: bool) -> DataFrame:
    """Per distinct document: block number, skip flag, first failing stage and error.

    ``docs`` has path, line_no, body, landed_at and, in a rerun of chosen
    blocks, ``wanted``, the block the document is processed for.
    ``decoded_numbers`` lists blocks already decoded; they are skipped unless
    ``force`` or the document's own ``forced``, if it has one. Object names
    are matched by the path's number and stored blocks (``stored`` true) by
    the payload's, under which they are stored.
    ``ledger_number`` is the block whose status the document decides.
    """
    if "wanted" not in docs.columns:
        docs = docs.withColumn("wanted", F.lit(None).cast("bigint"))
    if "forced" not in docs.columns:
        docs = docs.withColumn("forced", F.lit(force))
    p = parse_documents(docs)
    doc = F.col("doc")
    x = p.select(
        "path", "line_no", "body", "landed_at", "doc",
        document_block_number(F.col("path"), F.col("line_no"), doc).alias("block_number"),
        payload_block_number(doc).alias("payload_number"), "wanted", "forced",
    ).withColumn("ledger_number", F.coalesce("wanted", "payload_number", "block_number"))
    if not force and decoded_numbers is not None:
        named = decoded_numbers.where(~F.col("stored")).select("block_number", F.lit(True).alias("_named")).distinct()
        stored = decoded_numbers.where("stored").select(
            F.col("block_number").alias("payload_number"), F.lit(True).alias("_stored")
        ).distinct()
        x = x.join(named, "block_number", "left").join(stored, "payload_number", "left")
        skip = ~F.col("forced") & F.coalesce("_named", "_stored", F.lit(False))
    else:
        skip = F.lit(False)
    # each check is a column of its own, so that the steps after it read its result instead of checking again
    empty = F.coalesce(F.length("body") == 0, F.lit(True))
    x = x.withColumn("skipped", skip).withColumn("empty", ~F.col("skipped") & empty)
    attempted = ~F.col("skipped") & ~F.col("empty")
    x = x.withColumn("invalid", F.when(attempted, validation_error(doc, STRICT)))
    x = x.withColumn("blk", F.when(attempted & F.col("invalid").isNull(), typed_block(doc, DECODED_PART_SCHEMA)))
    x = x.withColumn("undecodable", F.when(attempted & F.col("invalid").isNull(), decoding_error(F.col("blk"))))
    stage = (
        F.when(F.col("empty"), F.lit("download"))
        .when(F.col("invalid").isNotNull(), F.lit("validation"))
        .when(F.col("undecodable").isNotNull(), F.lit("decoding"))
    )
    error = F.when(F.col("empty"), F.lit("empty body")).otherwise(F.coalesce("invalid", "undecodable"))
    return x.select(
        "path", "line_no", "landed_at", "block_number", "payload_number", "ledger_number",
        "skipped", stage.alias("stage"), error.alias("error"),
        F.when(~F.col("skipped") & stage.isNull(), F.col("blk")).alias("blk"),
    )


def _decodable(evaluated: DataFrame) -> DataFrame:
    """Documents that passed every check before storage, as typed documents under their payload's block number."""
    from chainloom.functions.hexcodec import hex_to_timestamp

    ok = evaluated.where(~F.col("skipped") & F.col("stage").isNull())
    return ok.select(
        "path", "line_no", F.col("payload_number").alias("block_number"),
        hex_to_timestamp(F.col("blk.timestamp")).alias("block_timestamp"),
        "blk",
    )


def process_documents(spark: SparkSession, docs: DataFrame, catalog: DataFrame, store: BlockStore,
                      decoded_numbers: DataFrame | None, force: bool = False,
                      run_id: str | None = None, decoder_version: str = DECODER_VERSION) -> tuple[str, DataFrame]:
    """Process documents and record everything; returns (run_id, outcomes).

    ``docs`` are distinct documents (path, line_no, body, landed_at).
    Outcomes are read back from the run's written results.
    """
    run_id = run_id or new_run_id()
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t0 = time.time()
    ev = evaluate_documents(docs, decoded_numbers, force).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        now = F.lit(started).cast("timestamp")
        attempted = ev.where(~F.col("skipped"))
        store.append_ledger(attempted.select(
            F.col("ledger_number").alias("block_number"), F.col("path").alias("gcs_path"), F.lit("processing").alias("status"),
            F.lit(None).cast("string").alias("errors"), now.alias("created_at"), now.alias("updated_at"),
            F.lit(run_id).alias("run_id"), F.lit(1).alias("seq"),
        ))
        typed = _decodable(ev)
        txs = assemble_transactions(typed, catalog)
        blocks = assemble_blocks(txs, typed)
        storage_error = None
        try:
            store.write_decoded(blocks, run_id)
        except Exception as exc:  # a failed write fails the storage stage of the whole run
            storage_error = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
        ok = ~F.col("skipped") & F.col("stage").isNull()
        if storage_error is not None:
            stage = F.when(ok, F.lit("storage")).otherwise(F.col("stage"))
            error = F.when(ok, F.lit(storage_error)).otherwise(F.col("error"))
        else:
            stage, error = F.col("stage"), F.col("error")
        outcome = F.when(F.col("skipped"), F.lit("skipped")).when(stage.isNull(), F.lit("valid")).otherwise(
            F.lit("invalid")
        )
        out = ev.select(
            "block_number", "path", "line_no", outcome.alias("outcome"), stage.alias("stage"),
            error.alias("error"),
            (F.col("payload_number").isNotNull()
             & ~F.col("payload_number").eqNullSafe(F.col("block_number"))).alias("path_mismatch"),
            "ledger_number",
        )
        out_path = store.run_path(run_id, "outcomes")
        out.write.mode("errorifexists").parquet(out_path)
        outcomes = spark.read.parquet(out_path)
        finished = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
        store.append_ledger(outcomes.where(F.col("outcome") != "skipped").select(
            F.col("ledger_number").alias("block_number"), F.col("path").alias("gcs_path"), F.col("outcome").alias("status"),
            F.when(F.col("stage").isNotNull(), F.concat_ws(": ", "stage", "error")).alias("errors"),
            now.alias("created_at"), finished.alias("updated_at"),
            F.lit(run_id).alias("run_id"), F.lit(2).alias("seq"),
        ))
        decoded = outcomes.where(F.col("outcome") == "valid").select(F.col("ledger_number").alias("block_number")).distinct()
        store.append_history(decoded, decoder_version, finished, run_id)
        errors = processing_errors(outcomes, typed if storage_error is None else None, run_id, finished)
        store.append_errors(errors)
        elapsed = time.time() - t0
        summary = outcome_summary(outcomes.withColumn("batch_index", F.lit(1)), elapsed)
        summary.coalesce(1).write.mode("errorifexists").json(store.run_path(run_id, "summary"))
    finally:
        ev.unpersist()
    return run_id, outcomes


def processing_errors(outcomes: DataFrame, typed_docs: DataFrame | None, run_id: str, at) -> DataFrame:
    """Typed error rows: one per block failed at a stage, one per dropped transaction.

    ``error_type`` is the stage in upper case, or ``TRANSACTION`` for a pair
    left out of a block that stays valid because its receipt status is not
    0x0 or 0x1.
    """
    at = at if isinstance(at, F.Column) else F.lit(at).cast("timestamp")
    failed = outcomes.where(F.col("stage").isNotNull()).select(
        "block_number", F.upper("stage").alias("error_type"), F.lit(None).cast("string").alias("tx_hash"),
        F.col("error").alias("error_message"), at.alias("error_timestamp"), F.lit(run_id).alias("run_id"),
    )
    if typed_docs is None:
        return failed
    valid = outcomes.where(F.col("outcome") == "valid").select("path", "line_no")
    dropped = dropped_transactions(typed_docs).join(valid, ["path", "line_no"], "left_semi").select(
        "block_number", F.lit("TRANSACTION").alias("error_type"), "tx_hash", "error_message",
        at.alias("error_timestamp"), F.lit(run_id).alias("run_id"),
    )
    return failed.unionByName(dropped)


def outcome_summary(entries: DataFrame, duration_seconds: float) -> DataFrame:
    """Totals per batch and overall (``batch_index`` null): succeeded, failed, skipped."""
    g = entries.rollup("batch_index").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("outcome") == "valid").alias("succeeded"),
        F.count_if(F.col("outcome").isin("invalid", "failed")).alias("failed"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
    )
    return g.select(
        F.col("batch_index").cast("int").alias("batch_index"), "total", "succeeded", "failed", "skipped",
        F.lit(float(duration_seconds)).alias("duration_seconds"),
    )


def already_decoded(object_catalog: DataFrame, bucket_objects: DataFrame, store: BlockStore) -> DataFrame:
    """Block numbers decoded per the catalog or the latest listing, and those ``stored`` by earlier runs."""
    dn = decoded_block_numbers(object_catalog, bucket_objects).select("block_number", F.lit(False).alias("stored"))
    stored = store.decoded_numbers()
    return dn if stored is None else dn.unionByName(stored.withColumn("stored", F.lit(True)))


def process_blocks(spark: SparkSession, block_files: DataFrame, object_catalog: DataFrame,
                   bucket_objects: DataFrame, catalog: DataFrame, store: BlockStore,
                   force: bool = False) -> DataFrame:
    """Process every distinct document of ``block_files``; one outcome row per document.

    Documents that the store holds in a patched form are processed in that form.
    """
    docs = distinct_documents(store.current_files(block_files))
    _, outcomes = process_documents(
        spark, docs, catalog, store, already_decoded(object_catalog, bucket_objects, store), force
    )
    return outcomes.select(*OUTCOME_COLUMNS)


WHOLE_FILE = -1  # no block has this number


def entry_number(path: F.Column, line_no: F.Column, body: F.Column) -> F.Column:
    """The number that finds a document within its file: its payload's if the file holds many blocks, else ``WHOLE_FILE``."""
    payload = hex_to_long(F.get_json_object(body, "$.block"))
    return F.when(is_multi_document(path, line_no), payload).otherwise(F.lit(WHOLE_FILE))


def entry_keys(number: str) -> F.Column:
    """``_entry``: the values of ``entry_number`` that a document of the wanted block ``number`` can have."""
    return F.explode(F.array_distinct(F.array(F.lit(WHOLE_FILE).cast("bigint"), number))).alias("_entry")


def ledger_documents(block_files: DataFrame, targets: DataFrame) -> DataFrame:
    """The document stored for each ledger block, located by its recorded path.

    Of several, the latest landed is taken, then the greatest line.
    ``targets`` has ``block_number`` and ``gcs_path``; a blank path falls
    back to ``raw/N.json``. For a multi-document path the line whose payload
    block is the wanted number is taken. The number is part of the join key,
    since a file of many blocks is the path of as many targets.
    """
    t = targets.select(
        "block_number",
        F.when(is_blank(F.col("gcs_path")), raw_path(F.col("block_number"))).otherwise(F.col("gcs_path")).alias("path"),
        entry_keys("block_number"),
    )
    entry = entry_number(F.col("path"), F.col("line_no"), F.col("body"))
    # Documents are chosen by their keys, so that only the chosen ones are sent on, once. The choice
    # is written, as Spark then knows its size and leaves the documents in place if it is small.
    keys = block_files.select("path", "line_no", "landed_at", entry.alias("_entry"))
    chosen = t.join(keys, ["path", "_entry"]).groupBy("block_number").agg(
        F.max_by(F.struct("path", "line_no"), F.struct("landed_at", "line_no")).alias("d")
    ).select("block_number", "d.*")
    spark = block_files.sparkSession
    path = new_run_folder(spark, "chosen")
    chosen.write.parquet(path)
    return block_files.join(spark.read.parquet(path), ["path", "line_no"]).groupBy("path", "line_no", "block_number").agg(
        F.first("body").alias("body"), F.max("landed_at").alias("landed_at")
    )


def reprocess_blocks(spark: SparkSession, block_files: DataFrame, ledger: DataFrame, catalog: DataFrame,
                     store: BlockStore, numbers: DataFrame | None = None, limit: int = 100,
                     force: bool = True, decoder_version: str = DECODER_VERSION, run_id: str | None = None) -> DataFrame:
    """Rerun blocks from their recorded paths; one row per distinct requested number.

    ``numbers`` (a ``block_number`` column) names the blocks; without it the
    ``limit`` highest-numbered invalid blocks are taken. Numbers missing from
    the ledger give ``found`` false, outcome ``failed`` and stage
    ``not_in_ledger``. A block without a stored document fails at download.
    """
    current = store.current_ledger(ledger)
    if numbers is None:
        req = latest_blocks_by_status(current, "invalid", limit).select("block_number")
    else:
        req = numbers.select(F.col("block_number").cast("bigint")).where(F.col("block_number").isNotNull()).distinct()
    req = req.persist(StorageLevel.MEMORY_AND_DISK)
    known = current.join(req, "block_number", "left_semi").select("block_number", "gcs_path")
    chosen = ledger_documents(store.current_files(block_files), known).withColumnRenamed("block_number", "wanted")
    run_id = run_id or new_run_id()
    _, outcomes = process_documents(spark, chosen, catalog, store, None, force, run_id, decoder_version)
    per_block = outcomes.select(F.col("ledger_number").alias("block_number"), "outcome", "stage", "error")
    j = req.join(known.select("block_number").withColumn("_known", F.lit(True)), "block_number", "left").join(
        per_block, "block_number", "left"
    )
    found = F.coalesce(F.col("_known"), F.lit(False))
    no_doc = found & F.col("outcome").isNull()
    res = j.select(
        "block_number",
        found.alias("found"),
        F.when(~found, F.lit("failed")).when(no_doc, F.lit("invalid")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(~found, F.lit("not_in_ledger")).when(no_doc, F.lit("download")).otherwise(F.col("stage")).alias("stage"),
        F.when(~found, F.lit("block is not in the ledger")).when(no_doc, F.lit("no stored document")).otherwise(
            F.col("error")).alias("error"),
    )
    out_path = store.run_path(run_id, "reprocess")
    res.write.mode("errorifexists").parquet(out_path)
    missing = res.where(F.col("found") & (F.col("error") == "no stored document"))
    store.append_ledger(missing.select(
        "block_number", F.lit(None).cast("string").alias("gcs_path"), F.lit("invalid").alias("status"),
        F.lit("download: no stored document").alias("errors"), F.current_timestamp().alias("created_at"),
        F.current_timestamp().alias("updated_at"), F.lit(run_id).alias("run_id"), F.lit(3).alias("seq"),
    ).join(current.select("block_number", F.col("gcs_path").alias("gp")), "block_number").select(
        "block_number", F.col("gp").alias("gcs_path"), "status", "errors", "created_at", "updated_at", "run_id", "seq"
    ))
    req.unpersist()
    return spark.read.parquet(out_path)


def redecode_stale_blocks(spark: SparkSession, block_files: DataFrame, ledger: DataFrame, history: DataFrame,
                          catalog: DataFrame, store: BlockStore, decoder_version: str = DECODER_VERSION) -> DataFrame:
    """Reprocess every ledger block that another decoder version, or none, decoded last.

    One row per such block with its ``previous_version``, ``outcome`` and
    ``stage``. Blocks that end valid are noted as decoded by this version, so
    a second run takes only the others.
    """
    path = store.run_path(new_run_id(), "stale")
    stale_blocks(store.current_ledger(ledger), store.decoder_versions(history), decoder_version).write.mode("errorifexists").parquet(path)
    stale = spark.read.parquet(path)
    done = reprocess_blocks(spark, block_files, ledger, catalog, store, numbers=stale, decoder_version=decoder_version)
    return stale.join(done.select("block_number", "outcome", "stage"), "block_number")


def with_positions(df: DataFrame, order_cols: list) -> DataFrame:
    """Add ``position`` (from 1) in ``order_cols`` order without a single-partition window.

    The frame is range-sorted; each row's index within its partition comes
    from ``monotonically_increasing_id`` and each partition's offset from a
    count per partition (one row per partition, brought to the driver and
    inlined as a map). The sorted frame is checkpointed to the shared
    checkpoint folder so both passes see the same rows in the same
    partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    s = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["count"]) for r in s.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += n
    offset = F.create_map(*offsets)[F.col("_pid")] if offsets else F.lit(0)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return s.withColumn("position", (offset + within + 1).cast("bigint")).drop("_pid", "_mid")


SELECTORS = ("sample", "numbers", "status", "worklist", "range")


def backfill_worklist(spark: SparkSession, selector: str, params: dict, object_catalog: DataFrame,
                      ledger: DataFrame, worklists: DataFrame) -> DataFrame:
    """The ordered work list of one selector: ``position``, ``block_number`` and ``path``.

    An entry with a block number stands for that block, one without for all
    that its file holds. A range without bounds takes all blocks.
    """
    columns = ["position", "block_number", "path"]
    whole_file = F.lit(None).cast("bigint").alias("block_number")
    if selector == "sample":
        s = sample_blocks(object_catalog, params.get("count", 1000), params.get("seed", 0), params.get("prefix", "raw/"))
        lst = s.select("path", whole_file, F.xxhash64(F.lit(params.get("seed", 0)), F.col("path")).alias("_o"))
        return with_positions(lst, ["_o", "path"]).select(columns)
    if selector == "numbers":
        nums = params["numbers"]
        req = nums if isinstance(nums, DataFrame) else spark.createDataFrame([(int(n),) for n in nums], "block_number bigint")
        found = select_blocks_by_number(req, object_catalog, params.get("file_type", "raw")).where("found")
        return with_positions(found.select("block_number", "path"), ["block_number"]).select(columns)
    if selector == "status":
        top = latest_blocks_by_status(ledger, params["status"], params.get("limit", 100))
        return with_positions(top, [F.col("block_number").desc()]).select(columns)
    if selector == "worklist":
        wl = read_worklist(worklists, params.get("list_name"))
        as_path = F.when(F.col("kind") == "number", raw_path(F.col("block_number"))).otherwise(F.col("value"))
        if params.get("list_name") is None:
            lst = wl.select("list_name", "line_no", "block_number", as_path.alias("path"))
            return with_positions(lst, ["list_name", "line_no"]).select(columns)
        nums = wl.where(F.col("kind") == "number")
        lst = wl.select("line_no", "block_number", as_path.alias("path"))
        if nums.limit(1).count() > 0:
            found = select_blocks_by_number(nums.select("block_number"), object_catalog).where("found")
            lst = nums.join(found, "block_number").select("line_no", "block_number", "path")
        return with_positions(lst, ["line_no"]).select(columns)
    if selector == "range":
        bounds = params.get("min_block", 0), params.get("max_block", (1 << 63) - 1)
        r = select_range_by_status(ledger, object_catalog, *bounds, params.get("status"))
        return with_positions(r, ["block_number"]).select(columns)
    raise ValueError(f"unknown selector {selector!r}")


def run_backfill(spark: SparkSession, block_files: DataFrame, bucket_objects: DataFrame,
                 object_catalog: DataFrame, ledger: DataFrame, worklists: DataFrame, catalog: DataFrame,
                 store: BlockStore, selectors: dict, batch_size: int = 100, force: bool = False,
                 sync_first: bool = True) -> tuple[DataFrame, DataFrame]:
    """Backfill by exactly one selector; returns (per-entry rows, summary).

    ``selectors`` maps one selector name (sample, numbers, status, worklist,
    range) to its parameters. With ``sync_first`` the catalog is upserted
    from the latest listing and written before selection. Entries are cut
    into consecutive batches of ``batch_size`` numbered from 1; an entry
    listed twice is processed once, at its first position. Of a file with
    many blocks, only the listed ones are processed.
    """
    chosen = [k for k, v in selectors.items() if v is not None]
    by_ledger = "status" in selectors or (selectors.get("range") or {}).get("status") is not None
    if len(chosen) != 1 or chosen[0] not in SELECTORS:
        raise ValueError("exactly one selector of sample, numbers, status, worklist or range is required")
    run_id = new_run_id()
    t0 = time.time()
    cat = object_catalog
    if sync_first:
        synced = sync_object_catalog(object_catalog, bucket_objects).drop("listed_count")
        cat = spark.read.parquet(store.write_catalog(synced, run_id))
    current = store.current_ledger(ledger)
    wl = backfill_worklist(spark, chosen[0], selectors[chosen[0]], cat, current, worklists)
    wl = wl.groupBy("path", "block_number").agg(F.min("position").alias("position")).withColumn(
        "batch_index", (F.floor((F.col("position") - 1) / F.lit(batch_size)) + 1).cast("int")
    )
    wl_path = store.run_path(run_id, "worklist")
    wl.write.mode("errorifexists").parquet(wl_path)
    wl = spark.read.parquet(wl_path)
    files = store.current_files(block_files).join(wl.select("path"), "path", "left_semi")
    # an entry without a number asks for every document of its file
    whole = wl.where(F.col("block_number").isNull()).select("path", F.lit(True).alias("_whole")).distinct()
    docs = distinct_documents(files).join(whole, "path", "left")
    docs = docs.withColumn("_entry", F.when(F.col("_whole"), F.lit(WHOLE_FILE)).otherwise(
        entry_number(F.col("path"), F.col("line_no"), F.col("body")))).drop("_whole")
    asked = wl.select("path", F.col("block_number").alias("wanted"), entry_keys("block_number"))
    # blocks chosen by their ledger rows update those rows, others the rows of their payload's number
    docs = docs.join(asked, ["path", "_entry"], "inner" if by_ledger else "left_semi").drop("_entry")
    decoded = already_decoded(cat, bucket_objects, store)
    _, outcomes = process_documents(spark, docs, catalog, store, decoded, force, run_id + "-p")
    # one row per entry; an entry for a whole file reports the worst outcome in it
    rank = F.when(F.col("outcome") == "invalid", 3).when(F.col("outcome") == "valid", 2).otherwise(1)
    number = "ledger_number" if by_ledger else "block_number"
    done = outcomes.select(
        F.col("path").alias("_path"), F.col(number).alias("_number"), "line_no",
        F.struct("block_number", "outcome", "stage", "error").alias("o"), rank.alias("rank"),
    )
    own = F.col("block_number").isNull() | F.col("_number").eqNullSafe(F.col("block_number"))
    if not by_ledger:
        own = own | ~is_multi_document(F.col("_path"), F.col("line_no"))
    per_entry = wl.join(done, (F.col("path") == F.col("_path")) & own).groupBy("position").agg(
        F.max_by("o", F.struct("rank", "line_no")).alias("o")
    )
    rows = wl.join(per_entry, "position", "left").select(
        "batch_index", "position",
        F.coalesce("block_number", "o.block_number", block_number_from_path(F.col("path"))).alias("block_number"),
        "path",
        F.coalesce(F.col("o.outcome"), F.lit("invalid")).alias("outcome"),
        F.when(F.col("o").isNull(), F.lit("download")).otherwise(F.col("o.stage")).alias("stage"),
        F.when(F.col("o").isNull(), F.lit("no stored document")).otherwise(F.col("o.error")).alias("error"),
    )
    rows_path = store.run_path(run_id, "entries")
    rows.write.mode("errorifexists").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    summary = outcome_summary(rows, time.time() - t0)
    summary.coalesce(1).write.mode("errorifexists").json(store.run_path(run_id, "results_summary"))
    rows.write.mode("errorifexists").json(store.run_path(run_id, "results_detail"))
    return rows, summary


def merged_patches(patches: DataFrame, target: str, winner_only: bool = False) -> DataFrame:
    """Per block, all its patches of one target in one: ``patch``, a map of top-level keys, and their number ``n``.

    Patches that are no JSON objects are ignored. They apply in ``patch_id``
    order, so the highest wins per key, or, with ``winner_only``, only the
    highest applies.
    """
    p = patches.where(F.col("target") == target).select(
        "patch_id", "block_number", F.try_variant_get(F.try_parse_json("patch"), "$", "map<string,variant>").alias("p")
    ).where("p IS NOT NULL")
    if winner_only:
        top = p.groupBy("block_number").agg(F.max("patch_id").alias("patch_id"))
        p = p.join(top, ["block_number", "patch_id"], "left_semi")
    # an empty patch has no keys, but its block counts as patched
    keys = p.select("block_number", "patch_id", F.explode_outer("p").alias("k", "v"))
    per_key = keys.groupBy("block_number", "k").agg(F.max_by("v", "patch_id").alias("v"))
    entry = F.when(F.col("k").isNotNull(), F.struct("k", "v"))
    merged = per_key.groupBy("block_number").agg(F.map_from_entries(F.collect_list(entry)).alias("patch"))
    return merged.join(p.groupBy("block_number").agg(F.count("*").alias("n")), "block_number")


def apply_patch(body: F.Column, patch: F.Column) -> F.Column:
    """A document's top-level keys and values with those of the patch in their place; null unless it is a JSON object."""
    stored = F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")
    return F.map_zip_with(stored, patch, lambda _, old, new: F.coalesce(new, old))


def patched_documents(block_files: DataFrame, ledger: DataFrame, patches: DataFrame,
                      winner_only: bool = False) -> DataFrame:
    """Stored raw documents with shallow JSON patches applied, and the number of patches ``n`` (see ``merged_patches``)."""
    merged = merged_patches(patches, "raw", winner_only)
    known = ledger.join(merged, "block_number", "left_semi").select("block_number", "gcs_path")
    j = ledger_documents(block_files, known).join(merged, "block_number")
    return j.select("block_number", "path", "line_no", F.to_json(apply_patch(F.col("body"), F.col("patch"))).alias("body"), "n")


def rebuild_decoded_blocks(spark: SparkSession, block_files: DataFrame, ledger: DataFrame, patches: DataFrame,
                           catalog: DataFrame, store: BlockStore) -> DataFrame:
    """Decode every ledger block anew from its raw document, with all manual repairs.

    Raw patches are applied to the landed documents, which are stored in that
    form for later runs. Decoded patches are stored beside the decoded blocks
    and laid over them whenever they are read as documents, so they outlast
    any later decoding. One row per ledger block: its ``outcome`` and
    ``stage``, the patches applied, and for valid blocks the final document's
    ``keys`` and number of transactions. A second run gives the same.
    """
    current = store.current_ledger(ledger)
    run_id = new_run_id()
    fixed = patched_documents(block_files, current, patches).where("body IS NOT NULL").withColumn("landed_at", F.current_timestamp())
    fixed = spark.read.parquet(store.write_raw(fixed, run_id))
    done = reprocess_blocks(spark, block_files, ledger, catalog, store, numbers=current.select("block_number"), run_id=run_id + "-p")

    # patches name the ledger's number, decoded blocks are stored under their payload's
    stored = store.decoded_of_run(run_id + "-p").withColumnRenamed("block_number", "stored_number")
    numbers = spark.read.parquet(store.run_path(run_id + "-p", "outcomes")).where("outcome = 'valid'").select(
        F.col("ledger_number").alias("block_number"), "path", "line_no")
    decoded = stored.join(numbers, ["path", "line_no"]).select("block_number", "stored_number", F.size("transactions").alias("size"))
    merged = merged_patches(patches, "decoded")
    store.write_decoded_patches(merged.join(decoded, "block_number").select(F.col("stored_number").alias("block_number"), F.to_json("patch").alias("patch")), run_id)

    plain = F.array(*map(F.lit, sorted(store.DOCUMENT_FIELDS)))
    listed = F.try_element_at("patch", F.lit("transactions"))
    size = F.when(listed.isNull(), F.col("size")).otherwise(F.size(F.try_variant_get(listed, "$", "array<variant>")))
    final = decoded.join(merged, "block_number", "left").select(
        "block_number", F.coalesce("n", F.lit(0)).alias("decoded_patches"),
        F.array_sort(F.array_union(plain, F.coalesce(F.map_keys("patch"), F.array().cast("array<string>")))).alias("keys"),
        F.when(size >= 0, size).cast("bigint").alias("n_transactions"),
    )
    rows = done.select("block_number", "outcome", "stage").join(fixed.select("block_number", F.col("n").alias("raw_patches")), "block_number", "left")
    return rows.join(final, "block_number", "left").fillna(0, ["raw_patches", "decoded_patches"]).select(
        "block_number", "outcome", "stage", "raw_patches", "decoded_patches", "keys", "n_transactions")


def process_changed_objects(spark: SparkSession, block_files: DataFrame, object_catalog: DataFrame, bucket_objects: DataFrame,
                            catalog: DataFrame, store: BlockStore) -> DataFrame:
    """Process what changed in the bucket between the last two listings.

    New raw objects are processed unless their blocks are decoded; changed
    ones in any case, since their decoded blocks are out of date. Deleted
    ones are reported, and what was decoded from them stays. One row per
    document, or per object that has none.
    """
    run_id = new_run_id()
    path = store.run_path(run_id, "changes")
    diff_object_snapshots(bucket_objects, RAW_PREFIX).write.mode("errorifexists").parquet(path)
    changes = spark.read.parquet(path).groupBy("name").agg(F.min("change").alias("change"))  # a listing can name an object twice
    # both kinds in one run, so that the landed documents are read, checked and recorded once
    names = changes.where(F.col("change").isin("new", "changed")).select(F.col("name").alias("path"), (F.col("change") == "changed").alias("forced"))
    docs = distinct_documents(store.current_files(block_files).join(names, "path"), "forced")
    _, outcomes = process_documents(spark, docs, catalog, store, already_decoded(object_catalog, bucket_objects, store), run_id=f"{run_id}-p")
    done = outcomes.select(F.col("path").alias("name"), "line_no", F.col("block_number").alias("_number"), "outcome", "stage")
    rows = changes.join(done, "name", "left")
    deleted = F.col("change") == "deleted"
    without = F.col("outcome").isNull()
    return rows.select(
        "name", "line_no", "change", F.when(without, block_number_from_path(F.col("name"))).otherwise(F.col("_number")).alias("block_number"),
        F.when(deleted, "deleted").when(without, "invalid").otherwise(F.col("outcome")).alias("outcome"),
        F.when(without & ~deleted, "download").otherwise(F.col("stage")).alias("stage"),
    )


def repair_blocks(spark: SparkSession, block_files: DataFrame, ledger: DataFrame, patches: DataFrame,
                  catalog: DataFrame, store: BlockStore) -> DataFrame:
    """Apply the winning patch of each block, reset it to pending and reprocess it.

    One row per patch: ``applied`` for the highest valid raw patch of a
    ledger block, else ``reason`` bad_patch, superseded or not_in_ledger.
    The patched documents are written to the store and processed with force.
    """
    current = store.current_ledger(ledger)
    run_id = new_run_id()
    raw = patches.where(F.col("target") == "raw")
    pv = F.try_parse_json("patch")
    good = F.coalesce(F.schema_of_variant(pv).startswith("OBJECT"), F.lit(False))
    cand = raw.select("patch_id", "block_number", good.alias("good"))
    top = cand.where("good").groupBy("block_number").agg(F.max("patch_id").alias("_top"))
    known = current.select("block_number").withColumn("_known", F.lit(True))
    c = cand.join(top, "block_number", "left").join(known, "block_number", "left")
    reason = (
        F.when(~F.col("good"), F.lit("bad_patch"))
        .when(F.col("patch_id") != F.col("_top"), F.lit("superseded"))
        .when(F.col("_known").isNull(), F.lit("not_in_ledger"))
    )
    verdict = c.select("patch_id", "block_number", reason.isNull().alias("applied"), reason.alias("reason"))
    docs = patched_documents(store.current_files(block_files), current, patches, winner_only=True)
    landed = docs.select("path", "line_no", "body", F.current_timestamp().alias("landed_at"),
                         F.col("block_number").alias("wanted"))
    raw_path_ = store.write_raw(landed, run_id)
    patched = spark.read.parquet(raw_path_)
    now = F.current_timestamp()
    store.append_ledger(patched.select(
        F.col("wanted").alias("block_number"), F.col("path").alias("gcs_path"), F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("errors"), now.alias("created_at"), now.alias("updated_at"),
        F.lit(run_id).alias("run_id"), F.lit(0).alias("seq"),
    ))
    _, outcomes = process_documents(
        spark, patched.drop("wanted"), catalog, store, None, True, run_id + "-p"
    )
    per_block = outcomes.join(patched.select("path", "line_no", "wanted"), ["path", "line_no"]).groupBy("wanted").agg(
        F.first("outcome").alias("outcome")
    ).withColumnRenamed("wanted", "block_number")
    res = verdict.join(per_block, "block_number", "left").select(
        "patch_id", "block_number", "applied", "reason",
        F.when(F.col("applied"), F.coalesce(F.col("outcome"), F.lit("invalid"))).alias("outcome"),
    )
    out = store.run_path(run_id, "repairs")
    res.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def backfill_contract(spark: SparkSession, block_files: DataFrame, ledger: DataFrame, logs: DataFrame,
                      catalog: DataFrame, store: BlockStore, contracts: list[str], start_block: int,
                      end_block: int | None = None) -> DataFrame:
    """Reprocess ledger blocks in range whose documents carry logs of the given contracts.

    ``logs`` are flattened logs of valid documents. One row per selected
    block with its number of matching logs and the reprocess outcome.
    """
    current = store.current_ledger(ledger)
    wanted = [a.lower() for a in contracts]
    rng = F.col("block_number") >= start_block
    if end_block is not None:
        rng = rng & (F.col("block_number") <= end_block)
    hits = logs.where(F.col("address").isin(wanted) & rng).groupBy("block_number").agg(
        F.count(F.lit(1)).alias("matching_logs")
    )
    sel = hits.join(current.where(rng).select("block_number"), "block_number", "left_semi")
    sel_path = store.run_path(new_run_id(), "contract_backfill")
    sel.write.mode("errorifexists").parquet(sel_path)
    sel = spark.read.parquet(sel_path)
    res = reprocess_blocks(spark, block_files, ledger, catalog, store, numbers=sel.select("block_number"))
    return sel.join(res.select("block_number", "outcome"), "block_number", "left").select(
        "block_number", "matching_logs", "outcome"
    )
