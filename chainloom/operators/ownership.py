"""Who held which NFTs when, from the transfer events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import ZERO_ADDRESS
from chainloom.operators.sequences import SLICE, numbers_up_to, with_previous

TOKEN = ["nft_address", "nft_id"]


def _running(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Turn daily changes into stretches of days with the running total: ``keys``, ``value``, ``day`` and ``until``.

    The last stretch has no ``until``. A key has a row per day at most.
    """
    daily = changes.groupBy(*keys, "day").agg(F.sum("change").alias("change")).where("change != 0")
    days = Window.partitionBy(*keys).orderBy("day")
    return daily.select(*keys, F.sum("change").over(days).alias(value), "day", F.lead("day").over(days).alias("until"))


def _start_and_end(stretches: DataFrame, columns: list[str]) -> DataFrame:
    """A change of 1 on each stretch's first day and of -1 on the day after its last."""
    ends = F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))
    return stretches.select(*columns, F.inline(ends)).where("day IS NOT NULL")


def collection_holder_concentration(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Per collection and UTC day: tokens held, holders, and the share of the ``k`` largest holders.

    Days without transfers are included, up to the last transfer of any
    collection. Nothing is kept per token or owner and day. Ownership becomes
    changes of balances, and these become changes of the number of owners
    with each balance. Few balances differ at a time, so this last table can
    be laid out day by day, and the largest holders are read off it.
    """
    day = F.to_date("timestamp")
    closing = transfers.groupBy(*TOKEN, day.alias("day")).agg(
        F.max_by("to_address", F.struct("block_number", "log_index")).alias("owner")
    )
    owned = closing.withColumn("until", F.lead("day").over(Window.partitionBy(*TOKEN).orderBy("day"))).where(F.col("owner") != ZERO_ADDRESS)
    balances = _running(_start_and_end(owned, ["nft_address", "owner"]), ["nft_address", "owner"], "balance").where("balance > 0")
    levels = _running(_start_and_end(balances, ["nft_address", "balance"]), ["nft_address", "balance"], "owners").where("owners > 0")

    last = F.broadcast(transfers.agg(F.max(day).alias("last")))  # one row
    each_day = lambda until: F.explode(F.sequence("day", until)).alias("day")
    held = levels.join(last).select("nft_address", "balance", "owners", each_day(F.coalesce(F.date_sub("until", 1), F.col("last"))))
    largest = Window.partitionBy("nft_address", "day").orderBy(F.desc("balance"))
    above = F.sum("owners").over(largest) - F.col("owners")
    taken = F.least(F.col("owners"), F.greatest(F.lit(k) - above, F.lit(0)))
    figures = held.withColumn("top", taken * F.col("balance")).groupBy("nft_address", "day").agg(
        F.sum(F.col("balance") * F.col("owners")).alias("tokens"), F.sum("owners").alias("holders"), F.sum("top").alias("top_tokens")
    )
    days = transfers.groupBy("nft_address").agg(F.min(day).alias("day")).join(last).select("nft_address", each_day(F.col("last")))
    all_days = days.join(figures, ["nft_address", "day"], "left").fillna(0, ["tokens", "holders", "top_tokens"])
    return all_days.select("*", F.when(F.col("tokens") > 0, F.col("top_tokens") / F.col("tokens")).alias("top_share"))


def ownership_gaps(transfers: DataFrame, ledger: DataFrame, width: int = SLICE) -> DataFrame:
    """Transfers whose sender isn't the token's known owner, with the blocks between that still need processing.

    A token's first transfer is no gap, since indexing may begin after its
    mint. ``unprocessed_blocks`` counts the ledger's blocks between the two
    transfers that aren't valid.
    """
    ordered = with_previous(transfers, TOKEN, ["block_number", "log_index"], ["to_address", "block_number"], width)
    gaps = ordered.where("previous IS NOT NULL AND NOT from_address <=> previous.to_address").select(
        "tx_hash", "log_index", *TOKEN, "block_number", F.col("previous.block_number").alias("after_block"),
        "from_address", F.col("previous.to_address").alias("expected_owner"), (F.col("block_number") - 1).alias("before_block"),
    )
    points = gaps.select(F.explode(F.array("after_block", "before_block")).alias("point"))
    open_blocks = ledger.where("NOT status <=> 'valid'").select(F.col("block_number").alias("number"))
    counts = numbers_up_to(points, open_blocks, width)
    start = counts.select(F.col("point").alias("after_block"), F.col("up_to").alias("_start"))
    end = counts.select(F.col("point").alias("before_block"), F.col("up_to").alias("_end"))
    between = F.greatest(F.col("_end") - F.col("_start"), F.lit(0))  # both in one block: none between
    return gaps.join(start, "after_block").join(end, "before_block").select(
        "tx_hash", "log_index", *TOKEN, "block_number", "after_block", "from_address", "expected_owner", between.alias("unprocessed_blocks")
    )
