"""What marketplaces and wallets earned from NFT trades."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(38,0)"


def _total(amount):
    """Exact sum, 0 when there is nothing to add."""
    return F.coalesce(F.try_sum(amount), F.lit(0)).cast(AMOUNT)


def marketplace_fee_revenue(trades: DataFrame, fee_rules: DataFrame) -> DataFrame:
    """Fees per marketplace and UTC day, by the commission in force at each trade.

    A rule holds from its start until the next rule of the same marketplace
    and collection starts; of rules with one start, the greatest ``rule_id``
    holds. Each fee is rounded down to whole wei. Trades without a rule or a
    price pay none.
    """
    pair = ["contract", "collection"]
    rules = fee_rules.select(*(F.lower(c).alias(c) for c in pair), "valid_from", "rule_id", "commission_bps")
    starts = rules.groupBy(*pair, "valid_from").agg(F.max_by("commission_bps", "rule_id").alias("bps"))
    until = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("valid_from"))
    spans = starts.withColumn("until", until).alias("r")
    sold = trades.select(F.lower("contract").alias("contract"), F.lower("nft_address").alias("collection"), "timestamp", "price").alias("t")
    in_force = (
        (F.col("t.contract") == F.col("r.contract")) & (F.col("t.collection") == F.col("r.collection"))
        & (F.col("timestamp") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("timestamp") < F.col("until")))
    )
    rate = (F.col("bps") * F.lit(Decimal("0.0001"))).cast("decimal(9,4)")
    fee = F.floor(F.try_multiply(F.col("price"), rate))
    return sold.join(spans, in_force, "left").groupBy("t.contract", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("valid_from").isNull()).alias("without_rule"),
        _total("price").alias("volume"),
        _total(fee).alias("fees"),
    )


def wallet_realized_profit(trades: DataFrame, transfers: DataFrame, mints: DataFrame) -> DataFrame:
    """Profit per wallet and collection from selling tokens that it had bought or minted.

    A sale's cost is what the seller paid for the token's latest transfer to
    it before the sale: the mint's price, else the price of the trade in the
    same transaction. Gifts, and tokens held since before the first indexed
    block, have no known cost; their sales count, but not towards the profit.
    """
    token = ["nft_address", "nft_id"]
    minted = mints.select("tx_hash", "log_index", F.col("price").alias("mint_price"), F.lit(True).alias("minted"))
    bought = trades.groupBy("tx_hash", *token, F.col("buyer").alias("wallet")).agg(F.min_by("price", "log_index").alias("trade_price"))
    received = transfers.withColumnRenamed("to_address", "wallet").join(minted, ["tx_hash", "log_index"], "left").join(
        bought, ["tx_hash", *token, "wallet"], "left"
    )
    place = [*token, "wallet", "block_number", "log_index"]
    # the struct marks a transfer even when nobody knows its cost
    got = received.select(*place, F.struct(F.when(F.col("minted"), F.col("mint_price")).otherwise(F.col("trade_price")).alias("cost")).alias("got"),
                          F.lit(None).cast(AMOUNT).alias("price"))
    sold = trades.where(F.col("seller").isNotNull() & F.col("price").isNotNull()).withColumnRenamed("seller", "wallet").select(
        *place, F.lit(None).cast(f"struct<cost:{AMOUNT}>").alias("got"), "price"
    )
    before = Window.partitionBy(*token, "wallet").orderBy("block_number", "log_index").rowsBetween(Window.unboundedPreceding, -1)
    latest = got.unionByName(sold).withColumn("latest", F.last("got", ignorenulls=True).over(before))
    sales = latest.where(F.col("price").isNotNull()).withColumn("cost", F.col("latest.cost"))
    costed = F.col("cost").isNotNull()
    return sales.groupBy("wallet", "nft_address").agg(
        F.count(F.lit(1)).alias("sales"),
        _total("price").alias("proceeds"),
        F.count_if(costed).alias("costed_sales"),
        _total("cost").alias("cost"),
        _total(F.when(costed, F.col("price") - F.col("cost"))).alias("profit"),
    )
