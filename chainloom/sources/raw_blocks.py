"""Loading raw block documents for a work list of paths.

Documents are ``(path, line_no, body)`` rows. A listed path with no stored
document, or with an empty body, is a download failure; it comes back as a
row with ``error`` set so the failure travels with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.operators.documents import distinct_documents


def read_text_objects(spark, path: str, recursive: bool = True) -> DataFrame:
    """Block files from storage as ``(path, line_no, body, landed_at)``.

    Each line of a file is one document, so JSON-Lines objects holding many
    blocks and single-document files read alike; ``line_no`` counts from 0.
    """
    lines = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
                F.col("value").alias("body"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("row"))
    )
    # A split's rows are numbered in a row. Its first line follows the lines of the file's earlier splits.
    splits = lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return lines.join(offsets, ["path", "split"]).select(
        "path", (F.col("row") + F.col("offset")).cast("int").alias("line_no"), "body", "landed_at"
    )


def read_raw_blocks(block_files: DataFrame, paths: DataFrame) -> DataFrame:
    """Documents of the listed paths, with missing and empty files flagged.

    ``paths`` has a ``path`` column. Every stored document of a listed path
    gives a row; a listed path with none gives one row with null line and
    body and ``found`` false. Paths match exactly.
    """
    want = paths.select("path").where(F.col("path").isNotNull()).distinct()
    docs = distinct_documents(block_files).select("path", "line_no", "body")
    j = want.join(docs, "path", "left")
    found = F.col("line_no").isNotNull()
    empty = found & (F.length("body") == 0)
    return j.select(
        "path",
        "line_no",
        "body",
        found.alias("found"),
        empty.alias("empty"),
        F.when(~found | empty, F.lit("download")).alias("error"),
    )
