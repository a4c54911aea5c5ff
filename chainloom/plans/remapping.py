"""Stored trade and royalty events that follow changes of the trade rules.

Two append-only tables: ``events`` holds what each run mapped, ``mapped``
which run and rules each block was mapped by. A block's events are those of
its latest run. ``mapped`` is written last, so a run that breaks off changes
nothing that readers see, and the next run does its blocks again.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import events
from chainloom.operators.events import EventRules
from chainloom.session import ensure_checkpoint_dir
from chainloom.sources.store import new_run_id

KEY = ["kind", "tx_hash", "log_index"]


def _version(trade_rules: list[tuple]) -> str:
    """The rule table itself as text, so that any two versions can be compared later."""
    return json.dumps(sorted(trade_rules, key=lambda rule: rule[0]))


def _changed_names(one: str, other: str) -> list[str]:
    """Names of the events that two versions treat differently."""
    old, new = ({name: rest for name, *rest in json.loads(version)} for version in (one, other))
    return sorted(name for name in old.keys() | new.keys() if old.get(name) != new.get(name))


class MappedEvents:
    """The event tables under ``root``, kept for the transactions of ``transaction_logs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        ensure_checkpoint_dir(spark)

    def _latest(self) -> DataFrame:
        """``block_number``, ``run`` and ``rules`` of each block's last mapping."""
        mapped = self.spark.read.parquet(f"{self.root}/mapped")
        return mapped.groupBy("block_number").agg(F.max("run").alias("run"), F.max_by("rules", "run").alias("rules"))

    def current(self) -> DataFrame:
        """The events of all blocks as they stand now, with the ``run`` and ``rules`` that mapped them."""
        return self.spark.read.parquet(f"{self.root}/events").join(self._latest(), ["block_number", "run"])

    def map_blocks(self, transactions: DataFrame, rules: EventRules) -> DataFrame:
        """Map all blocks of ``transactions`` and return the events written."""
        run = new_run_id()
        derived = events.derive_events(transactions, rules)
        trades = events.trade_events(derived).withColumn("kind", F.lit("trade"))
        royalties = events.royalty_events(derived).withColumn("kind", F.lit("royalty"))
        found = trades.unionByName(royalties, allowMissingColumns=True)
        found.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{self.root}/events")
        blocks = transactions.select("block_number").distinct()
        blocks.select("block_number", F.lit(run).alias("run"), F.lit(_version(rules.trade)).alias("rules")).write.mode("append").parquet(f"{self.root}/mapped")
        return self.spark.read.parquet(f"{self.root}/events").where(F.col("run") == run)

    def _stale(self, names: Column, version: str) -> Column:
        """Whether a block mapped by ``rules`` has a log that ``version`` treats differently; true for new blocks."""
        stale = F.col("rules").isNull()
        for row in self._latest().select("rules").distinct().collect():  # one row per rule table ever used
            changed = _changed_names(row["rules"], version)
            if changed:
                stale |= (F.col("rules") == row["rules"]) & F.arrays_overlap(names, F.lit(changed))
        return stale

    def remap(self, transactions: DataFrame, rules: EventRules) -> DataFrame:
        """Bring the tables to ``rules`` by redoing only the blocks whose events can differ; return what changed.

        One row per event ``added``, ``removed`` or ``changed``, the last
        with the names of the ``fields`` that differ. Blocks that landed
        since the last run are mapped too.
        """
        before = self.current()
        names = F.transform("logs", lambda log: log["name"])
        checked = transactions.select("block_number", names.alias("names")).join(self._latest(), "block_number", "left")
        blocks = checked.where(self._stale(F.col("names"), _version(rules.trade))).select("block_number").distinct().checkpoint()
        new = self.map_blocks(transactions.join(blocks, "block_number", "left_semi"), rules)
        return event_changes(before.join(blocks, "block_number", "left_semi").drop("rules"), new)


def event_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Events that differ between two versions of the same blocks."""
    values = sorted(set(new.columns) - {*KEY, "block_number", "run"})
    both = old.alias("old").join(new.alias("new"), KEY, "full")
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)), lambda c: c.isNotNull())
    change = F.when(F.col("old.run").isNull(), "added").when(F.col("new.run").isNull(), "removed").otherwise("changed")
    rows = both.select(*KEY, F.coalesce("new.block_number", "old.block_number").alias("block_number"), change.alias("change"), differing.alias("fields"))
    return rows.where("change != 'changed' OR size(fields) > 0").withColumn("fields", F.when(F.col("change") == "changed", F.col("fields")))
