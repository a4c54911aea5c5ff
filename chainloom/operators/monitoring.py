"""Whether blocks arrive, are complete and get processed in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values within so many seconds are counted together first.
COARSE = 600


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int) -> DataFrame:
    """Per key, the smallest values that at least so many percent of the values don't exceed; null values don't count.

    Equal values are counted together, then ranked inside ranges of
    ``width``, whose own sums say how many values lie below. So the values of
    one key are spread over many tasks.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    inside = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    of_key = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).select(
        *keys, "_range", (F.sum("_n").over(of_key.orderBy("_range")) - F.col("_n")).alias("_below"), F.sum("_n").over(of_key).alias("_all")
    )
    ranked = counted.withColumn("_inside", inside).join(ranges, [*keys, "_range"])
    reached = lambda p: (F.col("_below") + F.col("_inside")) * 100 >= F.col("_all") * p
    return ranked.groupBy(*keys).agg(*(F.min(F.when(reached(p), F.col(value))).alias(name) for name, p in percents.items()))


def ingestion_delays(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per UTC day of block time: how long blocks took to land and to be processed, and how many are still open.

    ``documents`` are the valid documents, repeated ones included. A block's
    time is that of its last document; it lands with its first. Delays are in
    seconds. A negative one says that the ledger's row is older than the
    landing. Blocks without a time are left out.
    """
    last = F.max_by("block_timestamp", F.struct("landed_at", "path", "line_no"))
    blocks = documents.groupBy("block_number").agg(last.alias("time"), F.min("landed_at").alias("landed")).where("time IS NOT NULL")
    known = ledger.select("block_number", "status", "updated_at")
    finished = F.col("status").isin("valid", "invalid")
    micros = lambda end, start: F.unix_micros(end) - F.unix_micros(start)
    each = blocks.join(known, "block_number", "left").select(
        F.to_date("time").alias("day"), "status", F.coalesce(finished, F.lit(False)).alias("done"),
        micros(F.col("landed"), F.col("time")).alias("landing"),
        F.when(finished, micros(F.col("updated_at"), F.col("landed"))).alias("processing"),
    )
    counts = each.groupBy("day").agg(
        F.count("*").alias("blocks"), F.count_if("done").alias("finished"),
        F.count_if(F.col("status").isNotNull() & ~F.col("done")).alias("open"), F.count_if(F.col("status").isNull()).alias("unrecorded"),
    )
    for name in ("landing", "processing"):
        percents = {f"{name}_p50": 50, f"{name}_p95": 95}
        found = exact_percentiles(each, ["day"], name, percents, COARSE * 1_000_000)
        counts = counts.join(found.select("day", *((F.col(p) / 1e6).alias(p) for p in percents)), "day", "left")
    return counts.select("day", "blocks", "landing_p50", "landing_p95", "finished", "processing_p50", "processing_p95", "open", "unrecorded")


def reconcile_feed_landings(filtered: DataFrame, documents: DataFrame) -> DataFrame:
    """Per delivered block: how many watched transactions the feed delivered, and which have not landed.

    ``filtered`` is what ``filter_watched_blocks`` keeps, ``documents`` the
    valid landed documents. ``state`` is ``complete``, ``partial`` or
    ``absent``.
    """
    delivered = filtered.where("error IS NULL AND block_number IS NOT NULL").select(
        "block_number", F.explode("kept_tx_hashes").alias("h")).select("block_number", F.lower("h").alias("tx_hash")).distinct()
    hashes = F.transform("blk.transactions", lambda t: F.lower(t["hash"]))
    landed = documents.select("block_number", F.explode(hashes).alias("tx_hash")).distinct().withColumn("landed", F.lit(True))
    missing = F.when(F.col("landed").isNull(), F.col("tx_hash"))
    blocks = delivered.join(landed, ["block_number", "tx_hash"], "left").groupBy("block_number").agg(
        F.count("*").alias("delivered"), F.array_sort(F.collect_list(missing)).alias("missing"))
    state = F.when(F.size("missing") == 0, "complete").when(F.size("missing") == F.col("delivered"), "absent").otherwise("partial")
    return blocks.select("block_number", state.alias("state"), "delivered", "missing")
