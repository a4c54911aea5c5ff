"""Work lists: text files of block numbers or object paths, one per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH = "batch"
REPROCESS = "reprocess"

_DIGITS = "^[0-9]+$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def read_worklist(worklists: DataFrame, list_name: str | None = None, mode: str = BATCH) -> DataFrame:
    """Kept lines of work lists as numbers or paths.

    Lines are trimmed and blank ones dropped. In batch mode a list whose
    every line is all digits is a list of numbers, otherwise every line is a
    path. Reprocess mode keeps only all-digit lines, as numbers. With no
    ``list_name`` every list is read, each judged on its own.
    """
    df = worklists if list_name is None else worklists.where(F.col("list_name") == list_name)
    lines = df.select("list_name", "line_no", trim_space(F.col("line")).alias("value")).where(
        F.col("value") != ""
    )
    digits = F.col("value").rlike(_DIGITS)
    if mode == REPROCESS:
        kept = lines.where(digits).withColumn("kind", F.lit("number"))
    else:
        per_list = lines.groupBy("list_name").agg(F.bool_and(digits).alias("_all_digits"))
        kept = lines.join(per_list, "list_name").withColumn(
            "kind", F.when(F.col("_all_digits"), F.lit("number")).otherwise(F.lit("path"))
        )
    return kept.select(
        "list_name",
        "line_no",
        "kind",
        "value",
        F.when(F.col("kind") == "number", F.col("value").try_cast("bigint")).alias("block_number"),
    )
