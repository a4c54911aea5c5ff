"""Loading the indexer's input tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "block_files",
    "feed_deliveries",
    "bucket_objects",
    "object_catalog",
    "block_ledger",
    "status_requests",
    "notifications",
    "block_patches",
    "worklists",
    "config_files",
    "fee_rules",
    "decode_history",
    "decoded_archive",
)


class Tables:
    """Lazy access to ``<folder>/<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_spread(self, name: str, keys: tuple[str, ...]) -> DataFrame:
        """A table whose rows are expensive to process, spread over every core.

        Parsing block documents dominates the cost of most jobs. When the
        scan yields fewer splits than the cluster has cores (a few large
        files, one row group each), the rows are hash-partitioned on
        ``keys`` to the default parallelism; jobs that group by those keys
        then reuse that partitioning. A scan that already has enough splits
        is left as it is, so at scale no extra shuffle is added.
        """
        df = self.read(name)
        want = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < want:
            df = df.repartition(want, *keys)
        return df

    @cached_property
    def block_files(self) -> DataFrame:
        return self.read_spread("block_files", ("path", "line_no"))

    @cached_property
    def feed_deliveries(self) -> DataFrame:
        return self.read_spread("feed_deliveries", ("delivery_id",))

    @cached_property
    def bucket_objects(self) -> DataFrame:
        return self.read("bucket_objects")

    @cached_property
    def object_catalog(self) -> DataFrame:
        return self.read("object_catalog")

    @cached_property
    def block_ledger(self) -> DataFrame:
        return self.read("block_ledger")

    @cached_property
    def status_requests(self) -> DataFrame:
        return self.read("status_requests")

    @cached_property
    def notifications(self) -> DataFrame:
        return self.read("notifications")

    @cached_property
    def block_patches(self) -> DataFrame:
        return self.read("block_patches")

    @cached_property
    def worklists(self) -> DataFrame:
        return self.read("worklists")

    @cached_property
    def config_files(self) -> DataFrame:
        return self.read("config_files")

    @cached_property
    def fee_rules(self) -> DataFrame:
        return self.read("fee_rules")

    @cached_property
    def decode_history(self) -> DataFrame:
        return self.read("decode_history")

    @cached_property
    def decoded_archive(self) -> DataFrame:
        return self.read("decoded_archive")
