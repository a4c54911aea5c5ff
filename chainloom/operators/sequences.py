"""Order-dependent steps that don't put one key's whole history into one task.

A busy token or the whole chain can hold a large share of all rows. These
operators cut the block range into slices of fixed width, work inside each
slice, and carry what a slice needs from those before it in a table with one
row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks in a slice: about two days of the chain.
SLICE = 100_000


def slice_of(block: Column, width: int = SLICE) -> Column:
    return F.floor(block / width)


def with_previous(rows: DataFrame, keys: list[str], order: list[str], values: list[str], width: int = SLICE) -> DataFrame:
    """Add ``previous``, a struct of ``values`` of the row before in the same key; null for a key's first row.

    ``order`` starts with the block number. Keys must not be null.
    """
    sliced = rows.withColumn("_slice", slice_of(F.col(order[0]), width))
    parts = [*keys, "_slice"]
    inside = F.lag(F.struct(*values)).over(Window.partitionBy(*parts).orderBy(*order))
    last = sliced.groupBy(*parts).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))).drop("_last")
    joined = sliced.withColumn("_inside", inside).join(before, parts)
    return joined.withColumn("previous", F.coalesce("_inside", "_before")).drop("_inside", "_before", "_slice")


def with_next(rows: DataFrame, keys: list[str], order: list[str], values: list[str], width: int = SLICE) -> DataFrame:
    """Add ``next``, a struct of ``values`` of the row after in the same key; null for a key's last row."""
    turned = [f"_turned_{c}" for c in order]  # read backwards, the next row is the previous one
    backwards = rows.select("*", *((-F.col(c)).alias(t) for c, t in zip(order, turned)))
    return with_previous(backwards, keys, turned, values, width).withColumnRenamed("previous", "next").drop(*turned)


def numbers_up_to(points: DataFrame, numbers: DataFrame, width: int = SLICE) -> DataFrame:
    """For each distinct ``point``, how many ``number`` values are not above it, as ``up_to``.

    A count in a range is then the difference of two points, which needs no
    join on ranges.
    """
    marks = numbers.select(F.col("number").alias("at"), F.lit(1).alias("n")).unionByName(
        points.select(F.col("point").alias("at"), F.lit(0).alias("n"))
    ).groupBy("at").agg(F.sum("n").alias("n"), F.max(F.col("n") == 0).alias("asked")).withColumn("slice", slice_of(F.col("at"), width))
    inside = F.sum("n").over(Window.partitionBy("slice").orderBy("at"))
    # one row per slice, so this window without a key stays small
    before = marks.groupBy("slice").agg(F.sum("n").alias("n")).select(
        "slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("before")
    )
    counted = marks.withColumn("inside", inside).join(before, "slice")
    return counted.where("asked").select(F.col("at").alias("point"), (F.col("inside") + F.col("before")).alias("up_to"))
