"""What wallets held, for how long, and who else may move it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import ZERO_ADDRESS
from chainloom.operators.events import whole_quotient
from chainloom.operators.sequences import SLICE, with_next

TOKEN = ["nft_address", "nft_id"]
ORDER = ["block_number", "log_index"]
WHOLE = "decimal(38,0)"


def token_ownership_history(acquired: DataFrame, width: int = SLICE) -> DataFrame:
    """Every owner a token had: from when to when, how it got the token and what it paid.

    ``acquired`` are transfers with ``acquired_by`` and ``price``. A token
    still held has no ``released_at``; a burned one was released to the zero
    address.
    """
    moves = with_next(acquired, TOKEN, ORDER, ["timestamp", "to_address"], width)
    return moves.where(F.col("to_address") != ZERO_ADDRESS).select(
        "tx_hash", "log_index", *TOKEN, F.col("to_address").alias("owner"), "acquired_by", "price",
        F.col("timestamp").alias("acquired_at"), F.col("next.timestamp").alias("released_at"), F.col("next.to_address").alias("released_to"),
    )


def holder_rewards(
    transfers: DataFrame, amount: int = 10**21, start: dt.datetime | None = None, end: dt.datetime | None = None, width: int = SLICE
) -> DataFrame:
    """Split ``amount`` wei per collection among its holders, by tokens held times seconds held.

    Only time from ``start`` to ``end`` counts; they default to the first and
    last transfer. Shares are rounded down, and the wallet with the most
    token seconds gets what is left, so a collection's rewards add up to
    ``amount`` exactly.
    """
    period = transfers.agg(  # one row
        F.coalesce(F.lit(start).cast("timestamp"), F.min("timestamp")).alias("start"),
        F.coalesce(F.lit(end).cast("timestamp"), F.max("timestamp")).alias("end"),
    )
    moves = with_next(transfers, TOKEN, ORDER, ["timestamp"], width).join(F.broadcast(period))
    since = F.unix_seconds(F.greatest("timestamp", "start"))
    until = F.unix_seconds(F.least("next.timestamp", "end"))  # a null counts as no limit
    held = moves.where(F.col("to_address") != ZERO_ADDRESS).select(
        "nft_address", F.col("to_address").alias("wallet"), F.greatest(until - since, F.lit(0)).alias("seconds")
    )
    holders = held.groupBy("nft_address", "wallet").agg(F.sum("seconds").alias("token_seconds")).where("token_seconds > 0")

    totals = holders.groupBy("nft_address").agg(
        F.sum("token_seconds").cast(WHOLE).alias("total"), F.min_by("wallet", F.struct(-F.col("token_seconds"), "wallet")).alias("largest")
    )
    # amount = each * total + rest, so no product exceeds 38 digits
    whole_amount = F.lit(str(amount)).cast(WHOLE)
    totals = totals.withColumn("each", whole_quotient(whole_amount, F.col("total"))).withColumn("rest", F.pmod(whole_amount, F.col("total")))
    seconds = F.col("token_seconds").cast(WHOLE)
    share = (F.col("each") * seconds + whole_quotient((F.col("rest") * seconds).cast(WHOLE), F.col("total"))).cast(WHOLE)
    shares = holders.join(totals, "nft_address").withColumn("share", share)
    left = shares.groupBy("nft_address").agg((whole_amount - F.sum("share")).cast(WHOLE).alias("left"))
    reward = F.when(F.col("wallet") == F.col("largest"), F.col("share") + F.col("left")).otherwise(F.col("share"))
    return shares.join(left, "nft_address").select("nft_address", "wallet", "token_seconds", reward.cast(WHOLE).alias("reward"))


def exposed_tokens(approvals: DataFrame, transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Per collection, owner and operator: whether the operator may move all tokens, and how many it may move now.

    A transfer ends the right to a single token, but not the right to all.
    Tokens are never paired with operators: the owner's balance is joined to
    its rights, and single approvals of tokens that it holds count once.
    """
    grant = ["nft_address", "owner", "operator"]
    place = F.struct(*ORDER)
    everything = approvals.where("nft_id IS NULL").groupBy(*grant).agg(F.max_by("approved", place).alias("for_all")).where("for_all")

    single = approvals.where("nft_id IS NOT NULL").select(*TOKEN, *ORDER, F.struct("owner", "operator").alias("right"), F.lit(None).cast("string").alias("holder"))
    moved = transfers.select(*TOKEN, *ORDER, F.lit(None).cast("struct<owner:string,operator:string>").alias("right"), F.col("to_address").alias("holder"))
    tokens = single.unionByName(moved).groupBy(*TOKEN).agg(
        F.max_by("right", place).alias("right"),  # null once the token has moved on
        F.max_by("holder", F.when(F.col("holder").isNotNull(), place)).alias("holder"),
    )
    balances = tokens.where("holder IS NOT NULL").groupBy("nft_address", F.col("holder").alias("owner")).agg(F.count(F.lit(1)).alias("held"))
    one_by_one = tokens.where("right IS NOT NULL").groupBy("nft_address", "right.owner", "right.operator").agg(
        F.count(F.lit(1)).alias("singles"), F.count_if(~F.col("right.owner").eqNullSafe(F.col("holder"))).alias("not_held")
    )
    rights = everything.join(one_by_one, grant, "full").where(F.col("operator") != ZERO_ADDRESS).join(balances, ["nft_address", "owner"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    known = registry.select(F.lower("address").alias("operator"), F.lit(True).alias("known")).distinct()
    return rights.join(known, "operator", "left").select(
        *grant, F.coalesce("for_all", F.lit(False)).alias("for_all"),
        F.when(F.col("for_all"), zero("held") + zero("not_held")).otherwise(zero("singles")).alias("tokens"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )
