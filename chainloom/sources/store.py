"""The indexer's own storage: decoded blocks, ledger log, error log and run results.

Parquet files have no in-place update, so every table here is append-only
and read through a "latest wins" view:

* ``decoded/run_id=R/`` holds the blocks decoded by run ``R``. Reading keeps,
  per block number, the row of the latest run, which is how a rerun replaces
  an earlier version without touching neighbouring blocks.
* ``ledger/`` holds status changes; the current ledger is the given base
  ledger plus these rows, latest per block (``created_at`` kept from the
  first).
* ``history/`` says which decoder version decoded a block in which run; it
  continues a given base history.
* ``decoded_patches/`` holds manual repairs of decoded blocks, which apply
  to whatever version is read.
* ``errors/`` holds typed processing errors; ``raw/`` patched raw
  documents; ``catalog/`` synced object catalogs; ``runs/R/`` per-run
  outcomes and summaries.

Run ids start with a UTC time stamp, so they sort in run order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainloom.operators.ledger import LEDGER_COLUMNS

LEDGER_LOG_SCHEMA = (
    "block_number bigint, gcs_path string, status string, errors string, created_at timestamp, "
    "updated_at timestamp, run_id string, seq int"
)
HISTORY_SCHEMA = "block_number bigint, decoder_version string, decoded_at timestamp, run_id string"
ERROR_SCHEMA = (
    "block_number bigint, error_type string, tx_hash string, error_message string, "
    "error_timestamp timestamp, run_id string"
)


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class BlockStore:
    """Append-only tables of one indexer deployment under ``root``."""

    DOCUMENT_FIELDS = ("block_number", "timestamp", "transactions")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            r = self.spark.read
            if schema:
                r = r.schema(schema)
            return r.parquet(path)
        except AnalysisException:
            return None

    # decoded blocks -------------------------------------------------------
    def write_decoded(self, blocks: DataFrame, run_id: str) -> None:
        """Write one run's decoded blocks; committed when the Spark job commits."""
        (blocks.withColumn("stored_at", F.current_timestamp())
         .write.mode("errorifexists").parquet(self._path("decoded", f"run_id={run_id}")))

    def read_decoded(self, block_numbers: DataFrame | None = None) -> DataFrame | None:
        """Stored decoded blocks, the latest run's version of each block number.

        ``block_numbers`` (a ``block_number`` column) narrows the read with a
        semi join before the latest-wins step.
        """
        df = self._read(self._path("decoded"))
        if df is None:
            return None
        if block_numbers is not None:
            df = df.join(block_numbers.select("block_number").distinct(), "block_number", "left_semi")
        cols = [c for c in df.columns if c != "block_number"]
        latest = df.groupBy("block_number").agg(
            F.max_by(F.struct(*cols), F.struct("run_id", "path", "line_no")).alias("_b")
        )
        return latest.select("block_number", "_b.*")

    def decoded_of_run(self, run_id: str) -> DataFrame:
        """The blocks that one run decoded."""
        return self.spark.read.parquet(self._path("decoded", f"run_id={run_id}"))

    def write_decoded_patches(self, patches: DataFrame, run_id: str) -> None:
        """Lay a ``patch`` (a JSON object) over each ``block_number``, in place of the patches that it had."""
        patches.select("block_number", "patch", F.lit(run_id).alias("run_id")).write.mode("append").parquet(self._path("decoded_patches"))

    def decoded_documents(self, block_numbers: DataFrame | None = None) -> DataFrame | None:
        """Decoded blocks as JSON documents (``block_number``, ``body``), with the patches laid over them.

        A document is ``{block_number, timestamp, transactions}``, nulls
        included. A patch replaces top-level keys or adds some.
        """
        blocks = self.read_decoded(block_numbers)
        if blocks is None:
            return None
        body = F.to_json(F.struct(*self.DOCUMENT_FIELDS), {"ignoreNullFields": "false"})
        docs = blocks.select("block_number", body.alias("body"))
        patches = self._read(self._path("decoded_patches"), "block_number bigint, patch string, run_id string")
        if patches is None:
            return docs
        latest = patches.groupBy("block_number").agg(F.max_by("patch", "run_id").alias("patch"))
        fields = lambda c: F.variant_get(F.parse_json(c), "$", "map<string,variant>")
        patched = F.to_json(F.map_zip_with(fields("body"), fields("patch"), lambda _, old, new: F.coalesce(new, old)))
        return docs.join(latest, "block_number", "left").select("block_number", F.when(F.col("patch").isNull(), F.col("body")).otherwise(patched).alias("body"))

    def export_documents(self, path: str, block_numbers: DataFrame | None = None) -> None:
        """Write the current decoded blocks as JSON documents, one per line (see ``decoded_documents``)."""
        docs = self.decoded_documents(block_numbers)
        if docs is not None:
            docs.select("body").write.mode("errorifexists").text(path)

    def decoded_numbers(self) -> DataFrame | None:
        df = self._read(self._path("decoded"))
        if df is None:
            return None
        return df.select("block_number").where(F.col("block_number").isNotNull()).distinct()

    # ledger ---------------------------------------------------------------
    def append_ledger(self, rows: DataFrame) -> None:
        rows.selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}"
                          for c in LEDGER_LOG_SCHEMA.split(", ")]).write.mode("append").parquet(
            self._path("ledger"))

    def ledger_log(self) -> DataFrame | None:
        return self._read(self._path("ledger"), LEDGER_LOG_SCHEMA)

    def current_ledger(self, base: DataFrame) -> DataFrame:
        """The base ledger with every logged change applied, latest per block."""
        log = self.ledger_log()
        b = base.select(*LEDGER_COLUMNS, F.lit("").alias("run_id"), F.lit(0).alias("seq"))
        if log is None:
            return base.select(*LEDGER_COLUMNS)
        allrows = b.unionByName(log)
        g = allrows.groupBy("block_number").agg(
            F.max_by(F.struct("gcs_path", "status", "errors", "updated_at"),
                     # of a block's documents in one run, a valid one decides, then the greatest path
                     F.struct("run_id", "seq", "updated_at", F.col("status") == "valid", "gcs_path")).alias("_l"),
            F.min("created_at").alias("created_at"),
        )
        return g.select(
            "block_number", "_l.gcs_path", "_l.status", "_l.errors", "created_at", "_l.updated_at"
        )

    # decoder versions -----------------------------------------------------
    def append_history(self, blocks: DataFrame, decoder_version: str, decoded_at, run_id: str) -> None:
        """Note that a run decoded these blocks (``block_number``) with this version."""
        blocks.select(
            "block_number", F.lit(decoder_version).alias("decoder_version"), decoded_at.alias("decoded_at"), F.lit(run_id).alias("run_id")
        ).write.mode("append").parquet(self._path("history"))

    def decoder_versions(self, base: DataFrame) -> DataFrame:
        """The version that last decoded each block, by the base history and all runs since.

        Runs count as later than the base history, whatever the clocks said.
        """
        log = self._read(self._path("history"), HISTORY_SCHEMA)
        rows = base.select("block_number", "decoder_version", "decoded_at", F.lit("").alias("run_id"), "history_id")
        if log is not None:
            rows = rows.unionByName(log.withColumn("history_id", F.lit(0).cast("bigint")))
        last = F.max_by(F.struct("decoder_version"), F.struct("run_id", "decoded_at", "history_id")).alias("v")
        return rows.groupBy("block_number").agg(last).select("block_number", "v.decoder_version")

    # errors, raw documents, catalogs, runs ---------------------------------
    def append_errors(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._path("errors"))

    def errors(self) -> DataFrame | None:
        return self._read(self._path("errors"), ERROR_SCHEMA)

    def write_raw(self, docs: DataFrame, run_id: str) -> str:
        path = self._path("raw", f"run_id={run_id}")
        docs.write.mode("errorifexists").parquet(path)
        return path

    def patched_documents(self) -> DataFrame | None:
        """The documents that were patched, each as its latest run left it."""
        df = self._read(self._path("raw"), "path string, line_no int, body string, landed_at timestamp, run_id string")
        if df is None:
            return None
        latest = F.max_by(F.struct("body", "landed_at"), "run_id").alias("d")
        return df.groupBy("path", "line_no").agg(latest).select("path", "line_no", "d.*")

    def current_files(self, block_files: DataFrame) -> DataFrame:
        """The landed documents, with those that were patched in their patched form."""
        files = block_files.select("path", "line_no", "body", "landed_at")
        patched = self.patched_documents()
        if patched is None:
            return files
        return files.join(patched.select("path", "line_no"), ["path", "line_no"], "left_anti").unionByName(patched)

    def write_catalog(self, catalog: DataFrame, run_id: str) -> str:
        path = self._path("catalog", f"version={run_id}")
        catalog.write.mode("errorifexists").parquet(path)
        return path

    def run_path(self, run_id: str, name: str) -> str:
        return self._path("runs", run_id, name)
