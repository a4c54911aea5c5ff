"""Comparing the decoded blocks that two processing runs stored.

Blocks compare as JSON values. A parsed VARIANT prints its keys in sorted
order and without the source's white space or escapes, so equal values have
equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.operators.documents import parse_documents

FIELDS = "map<string,variant>"


def _transactions(fields: Column) -> Column:
    return F.try_variant_get(F.try_element_at(fields, F.lit("transactions")), "$", "array<variant>")


def _content(fields: Column) -> Column:
    """A block's value as text, without regard to the order of its transactions."""
    listed = _transactions(fields)
    rest = F.to_json(F.when(listed.isNull(), fields).otherwise(F.map_filter(fields, lambda k, _: k != "transactions")))
    return F.struct(rest.alias("rest"), F.array_sort(F.transform(listed, lambda t: F.to_json(t))).alias("transactions"))


def _versions(archive: DataFrame, run: str, side: str) -> DataFrame:
    """The last body that a run stored for each block, parsed."""
    last = F.max_by("body", F.struct("stored_at", "version_id")).alias("body")
    parsed = parse_documents(archive.where(F.col("run_name") == run).groupBy("block_number").agg(last))
    return parsed.select("block_number", F.lit(True).alias(f"in_{side}"), F.try_variant_get("doc", "$", FIELDS).alias(side))


def decoded_block_diff(archive: DataFrame, old_run: str | None = None, new_run: str | None = None) -> DataFrame:
    """Blocks that two runs stored differently, and what differs.

    Without names, the last two runs are compared. ``change`` is ``added``,
    ``removed``, ``unreadable`` if a run's body isn't a JSON object, else
    ``changed``. For changed blocks, ``transactions`` lists the hashes of
    those in one version only or unequal, and ``fields`` the keys in which
    matched transactions differ. Both are empty if the difference lies
    elsewhere in the block.
    """
    if old_run is None or new_run is None:
        names = [r["run_name"] for r in archive.select("run_name").distinct().orderBy(F.desc("run_name")).limit(2).collect()]
        new_run = new_run or (names[0] if names else "")
        old_run = old_run or (names[1] if len(names) > 1 else "")
    both = _versions(archive, old_run, "old").join(_versions(archive, new_run, "new"), "block_number", "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
        .when(F.col("old").isNull() | F.col("new").isNull(), "unreadable")
        .when(_content(F.col("old")) != _content(F.col("new")), "changed")
    )
    found = both.withColumn("change", change).where(F.col("change").isNotNull())

    def fields(side: str) -> DataFrame:
        """A row per field of each transaction in a changed block."""
        listed = F.when(F.col("change") == "changed", _transactions(F.col(side)))
        each = found.select("block_number", F.explode(listed).alias("t")).select(
            "block_number", F.try_variant_get("t", "$.tx_hash", "string").alias("tx_hash"), F.explode(F.try_variant_get("t", "$", FIELDS)).alias("field", "value")
        )
        return each.where("tx_hash IS NOT NULL").select("block_number", "tx_hash", "field", F.to_json("value").alias("value"), F.lit(side).alias("side"))

    of = lambda side: F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("value"))))
    compared = fields("old").unionByName(fields("new")).groupBy("block_number", "tx_hash", "field").agg(of("old").alias("old"), of("new").alias("new"))
    # a transaction without its hash in one version is in the other only
    matched = F.min(F.when(F.col("field") == "tx_hash", (F.size("old") > 0) & (F.size("new") > 0)))
    differing = compared.groupBy("block_number", "tx_hash").agg(
        matched.alias("matched"), F.collect_list(F.when(F.col("old") != F.col("new"), F.col("field"))).alias("fields")
    ).where(F.size("fields") > 0)
    of_block = differing.groupBy("block_number").agg(
        F.array_sort(F.collect_list("tx_hash")).alias("transactions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("matched"), F.col("fields")))))).alias("fields"),
    )
    none = F.when(F.col("change") == "changed", F.array().cast("array<string>"))
    return found.select("block_number", "change").join(of_block, "block_number", "left").select(
        "block_number", "change", F.coalesce("transactions", none).alias("transactions"), F.coalesce("fields", none).alias("fields")
    )
