"""Listing stored objects straight from a file system path.

The indexer's listings normally arrive as a table (``bucket_objects``). This
source builds the same listing from any Spark file system path with the
``binaryFile`` reader, which yields each file's path, length and
modification time without reading its content. An MD5 of the content is
computed only when asked for, since that reads every byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_storage_objects(spark: SparkSession, root: str, prefix: str = "", with_md5: bool = False) -> DataFrame:
    """Objects under ``root/prefix`` in listing form, names relative to ``root``.

    Columns as ``bucket_objects`` without ``listed_at``: name, size, updated,
    time_created (the modification time; file systems keep no separate
    creation time), md5_hash (base64 of the MD5 digest, only with
    ``with_md5``), generation and metageneration (null: plain file systems
    have no object versions).
    """
    base = root.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    df = reader.load(f"{base}/{prefix}" if prefix else base)
    start = F.locate(base.split("://")[-1] + "/", F.col("path"))
    name = F.substring(F.col("path"), start + F.lit(len(base.split("://")[-1]) + 1), 1 << 20)
    md5 = F.base64(F.unhex(F.md5("content"))) if with_md5 else F.lit(None).cast("string")
    return df.select(
        name.alias("name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("updated"),
        F.col("modificationTime").alias("time_created"),
        md5.alias("md5_hash"),
        F.lit(None).cast("bigint").alias("generation"),
        F.lit(None).cast("bigint").alias("metageneration"),
    )
