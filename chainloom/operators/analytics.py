"""Reports over decoded logs, calls, transactions and NFT events.

All are grouped aggregates or windowed ranks over the event tables. Sums of
wei amounts are exact ``decimal(38,0)`` with ``try_sum`` (null on overflow
rather than a failed job); quantiles and distinct counts that only need to be
approximate use Spark's sketches, which merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import ZERO_ADDRESS
from chainloom.operators.sequences import with_previous


def _once_per_log(decoded_logs: DataFrame, only_decoded: bool = False) -> DataFrame:
    """Each ``(tx_hash, log_index)`` once; the highest block number's copy wins.

    With ``only_decoded`` encoded logs are left out. They get a null
    ordering key, which ``max_by`` skips, rather than a filter, which Spark
    would push below the decoding projection and so decode twice.
    """
    cols = [c for c in decoded_logs.columns if c not in ("tx_hash", "log_index")]
    order = F.col("block_number")
    if only_decoded:
        order = F.when(F.col("type") == "decoded", order)
    out = decoded_logs.groupBy("tx_hash", "log_index").agg(F.max_by(F.struct(*cols), order).alias("_l"))
    return out.where(F.col("_l").isNotNull()).select("tx_hash", "log_index", "_l.*")


def contract_event_summary(decoded_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered contract name and event name: logs and total price.

    Decoded logs, removed ones included, each once. ``price_wei`` is the exact
    sum of the ``price`` attribute over logs that have one; a value wider than
    38 digits is left out of the sum and counted in ``overflowed``.
    """
    # only the price attribute crosses the de-duplication shuffle, not the whole map
    logs = _once_per_log(decoded_logs.select(
        "tx_hash", "log_index", "block_number", "contract", "type", "name",
        F.try_element_at(F.col("attributes"), F.lit("price")).alias("price_text")), only_decoded=True)
    names = registry.where(F.col("reject_reason").isNull()).select(
        F.col("address").alias("contract"), F.col("name").alias("contract_name")
    )
    j = logs.join(names, "contract")
    raw = F.col("price_text")
    value = raw.try_cast("decimal(38,0)")
    return j.groupBy("contract_name", F.col("name").alias("event_name")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.try_sum(value).cast("decimal(38,0)").alias("price_wei"),
        F.count_if(raw.isNotNull() & value.isNull()).alias("overflowed"),
    )


def decode_coverage(decoded_logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per emitting address: logs, decoded share and encoded logs by reason."""
    logs = _once_per_log(decoded_logs.select(
        "tx_hash", "log_index", "block_number", "contract", "type", "decode_error"))
    reg = registry.select(F.col("address").alias("contract")).distinct().withColumn("_reg", F.lit(True))
    j = logs.join(reg, "contract", "left")
    registered = F.coalesce(F.col("_reg"), F.lit(False))
    enc = F.col("type") == "encoded"
    g = j.groupBy("contract").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~enc).alias("decoded"),
        F.count_if(enc & ~registered).alias("unknown_contract"),
        F.count_if(enc & registered & F.col("decode_error").isNull()).alias("no_event"),
        F.count_if(enc & F.col("decode_error").isNotNull()).alias("failed"),
    )
    return g.withColumn("share", F.col("decoded") / F.col("total"))


def unknown_selectors(decoded_calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Encoded calls per called contract and 4-byte selector, most frequent first."""
    cheap = decoded_calls.where(F.col("to_address").isNotNull() & (F.length("input") >= 10))
    # The decode outcome gates the selector instead of a filter, which Spark
    # would push below the decoding projection and so decode twice.
    sel = F.when(F.col("type") == "encoded", F.lower(F.substring("input", 1, 10)))
    reg = registry.select(F.col("address").alias("to_address")).distinct().withColumn("_reg", F.lit(True))
    g = cheap.select("to_address", sel.alias("selector"), "block_number", "tx_hash").groupBy(
        "to_address", "selector").agg(F.count_distinct("block_number", "tx_hash").alias("calls")).where(
        F.col("selector").isNotNull())
    j = g.join(reg, "to_address", "left")
    return j.select(
        "to_address", "selector", "calls", F.coalesce(F.col("_reg"), F.lit(False)).alias("registered")
    ).orderBy(F.col("calls").desc(), "to_address", "selector")


def failed_transactions_by_function(transactions: DataFrame) -> DataFrame:
    """Reverted transactions per called contract and decoded function name."""
    g = transactions.groupBy("origin_to", F.col("function.name").alias("function_name")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("tx_success")).alias("failed"),
    )
    return g.withColumn("failure_rate", F.col("failed") / F.col("total"))


def gas_by_contract(paired: DataFrame) -> DataFrame:
    """Per called contract and UTC day: transactions, gas used and exact fees.

    ``paired`` has one row per paired transaction with ``to_address``,
    ``block_timestamp``, ``gas_used`` and ``effective_gas_price_wei``.
    """
    fee = (F.col("gas_used").cast("decimal(38,0)") * F.col("effective_gas_price_wei")).cast("decimal(38,0)")
    return paired.groupBy("to_address", F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("gas_used").alias("gas_used"),
        F.try_sum(fee).cast("decimal(38,0)").alias("fee_wei"),
    )


def removed_log_report(decoded_logs: DataFrame) -> DataFrame:
    """Logs flagged removed by a reorganisation, each once, with what they decode to."""
    r = decoded_logs.where(F.col("removed")).select(
        "block_number", "tx_hash", "log_index", "contract", "type", "name"
    )
    return r.dropDuplicates(["block_number", "tx_hash", "log_index"])


def token_owners(transfers: DataFrame, as_of_block: int | None = None) -> DataFrame:
    """Owner of each token: the recipient of its latest transfer by (block, log index).

    With ``as_of_block`` only transfers at or before that block count. The
    latest transfer is found with ``max_by``, which combines map-side, so a
    token with very many transfers does not land whole on one task.
    """
    t = transfers
    if as_of_block is not None:
        t = t.where(F.col("block_number") <= as_of_block)
    g = t.groupBy("nft_address", "nft_id").agg(
        F.max_by(F.struct("to_address", "block_number"), F.struct("block_number", "log_index")).alias("_l"),
        F.count(F.lit(1)).alias("n_transfers"),
    )
    return g.select(
        "nft_address",
        "nft_id",
        F.col("_l.to_address").alias("owner"),
        (F.col("_l.to_address") == ZERO_ADDRESS).alias("burned"),
        F.col("_l.block_number").alias("last_block"),
        "n_transfers",
    )


def holder_balances(owners: DataFrame) -> DataFrame:
    """Tokens held per wallet and collection, burned tokens excluded."""
    return owners.where(~F.col("burned")).groupBy("owner", "nft_address").agg(
        F.count(F.lit(1)).alias("tokens")
    )


def top_holders(balances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holders per collection, ties by owner.

    The rank filter lets Spark limit each window group before the shuffle,
    so a collection with very many holders sends at most ``k`` rows per
    partition.
    """
    w = Window.partitionBy("nft_address").orderBy(F.col("tokens").desc(), F.col("owner").asc())
    return balances.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "nft_address", F.col("rank").cast("int").alias("rank"), "owner", "tokens"
    )


def collection_daily_volume(trades: DataFrame, royalties: DataFrame) -> DataFrame:
    """Per collection and UTC day with trades: count, volume, distinct buyers, royalties."""
    t = trades.groupBy("nft_address", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.try_sum("price").cast("decimal(38,0)").alias("volume"),
        F.count_distinct("buyer").alias("buyers"),
    )
    r = royalties.groupBy("nft_address", F.to_date("timestamp").alias("day")).agg(
        F.try_sum("price").cast("decimal(38,0)").alias("royalties")
    )
    j = t.join(r, ["nft_address", "day"], "left")
    return j.select(
        "nft_address", "day", "trades", "volume", "buyers",
        F.coalesce("royalties", F.lit(0).cast("decimal(38,0)")).alias("royalties"),
    )


def wallet_activity(transfers: DataFrame, mints: DataFrame, trades: DataFrame) -> DataFrame:
    """Per wallet: trades bought and sold, mints, transfers in and out, spend, first and last seen.

    Every role a wallet plays becomes one narrow row, and one grouped
    aggregate folds them, so there is a single shuffle keyed by wallet.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    none = F.lit(None).cast("decimal(38,0)")

    def role(df, wallet, bought=zero, sold=zero, minted=zero, tin=zero, tout=zero, spent=none):
        return df.select(
            F.lower(wallet).alias("wallet"), bought.alias("bought"), sold.alias("sold"),
            minted.alias("minted"), tin.alias("transfers_in"), tout.alias("transfers_out"),
            spent.alias("spent_wei"), F.col("timestamp"),
        )

    rows = (
        role(trades, F.col("buyer"), bought=one, spent=F.col("price"))
        .unionByName(role(trades, F.col("seller"), sold=one))
        .unionByName(role(mints, F.col("minter"), minted=one))
        .unionByName(role(transfers, F.col("to_address"), tin=one))
        .unionByName(role(transfers, F.col("from_address"), tout=one))
    )
    rows = rows.where(F.col("wallet").isNotNull() & (F.col("wallet") != ZERO_ADDRESS))
    return rows.groupBy("wallet").agg(
        F.sum("bought").alias("bought"),
        F.sum("sold").alias("sold"),
        F.sum("minted").alias("minted"),
        F.sum("transfers_in").alias("transfers_in"),
        F.sum("transfers_out").alias("transfers_out"),
        F.try_sum("spent_wei").cast("decimal(38,0)").alias("spent_wei"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


WEI_PER_COIN = 10 ** 18


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per collection, in whole coin.

    ``percentile_approx`` keeps a mergeable sketch per partition; with the
    default accuracy the rank error is at most 1/10,000 of the rows.
    """
    t = trades.where(F.col("price").isNotNull())
    coin = (F.col("price").cast("double") / F.lit(float(WEI_PER_COIN)))
    g = t.groupBy("nft_address").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx(coin, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select(
        "nft_address", "trades",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def approx_distinct_traders(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers and sellers per collection and UTC day (HyperLogLog++)."""
    parties = trades.select("nft_address", F.to_date("timestamp").alias("day"), F.col("buyer").alias("w")).unionByName(
        trades.select("nft_address", F.to_date("timestamp").alias("day"), F.col("seller").alias("w"))
    )
    return parties.groupBy("nft_address", "day").agg(F.approx_count_distinct("w", rsd).alias("traders"))


def collection_floor_prices(trades: DataFrame) -> DataFrame:
    """Lowest and highest trade price per collection and UTC day."""
    t = trades.where(F.col("price").isNotNull())
    return t.groupBy("nft_address", F.to_date("timestamp").alias("day")).agg(
        F.min("price").alias("floor"), F.max("price").alias("ceiling"), F.count(F.lit(1)).alias("trades")
    )


def token_resale_returns(trades: DataFrame) -> DataFrame:
    """Each trade with the same token's previous trade price and the change since."""
    t = trades.where("price IS NOT NULL AND nft_address IS NOT NULL AND nft_id IS NOT NULL")
    x = with_previous(t, ["nft_address", "nft_id"], ["block_number", "log_index"], ["price", "buyer"]).select(
        "tx_hash", "log_index", "nft_address", "nft_id", "price", "seller",
        F.col("previous.price").alias("prev_price"), F.col("previous.buyer").alias("prev_buyer"),
    )
    return x.select(
        "tx_hash", "log_index", "nft_address", "nft_id", "price", "prev_price",
        (F.col("price") - F.col("prev_price")).cast("decimal(38,0)").alias("change"),
        F.when(F.col("prev_price").isNotNull(), F.col("prev_buyer").eqNullSafe(F.col("seller"))).alias(
            "prev_seller_is_buyer"
        ),
    )


def royalty_revenue(royalties: DataFrame) -> DataFrame:
    """Royalty payments and exact amount per collection and receiver."""
    return royalties.groupBy("nft_address", F.lower("receiver").alias("receiver")).agg(
        F.count(F.lit(1)).alias("payments"), F.try_sum("price").cast("decimal(38,0)").alias("amount")
    )


def mint_revenue(mints: DataFrame) -> DataFrame:
    """Mints, native coin paid and distinct minters per collection and UTC day."""
    return mints.groupBy("nft_address", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("mints"),
        F.try_sum("price").cast("decimal(38,0)").alias("paid"),
        F.count_distinct("minter").alias("minters"),
    )


def marketplace_share(trades: DataFrame) -> DataFrame:
    """Each marketplace contract's trades, volume and share of trades per collection."""
    g = trades.groupBy("nft_address", "contract").agg(
        F.count(F.lit(1)).alias("trades"), F.try_sum("price").cast("decimal(38,0)").alias("volume")
    )
    tot = g.groupBy("nft_address").agg(F.sum("trades").alias("_all"))
    return g.join(tot, "nft_address").select(
        "nft_address", "contract", "trades", "volume", (F.col("trades") / F.col("_all")).alias("trade_share")
    )
