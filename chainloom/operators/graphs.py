"""Graph jobs over NFT events: wallet clusters, token lineage and wash-trade rings.

These iterate joins until a fixed point. Each round is one DataFrame plan;
the loop on the driver only counts changed rows to decide whether to go on.
Lineage is cut every round with ``checkpoint()`` into the session's
checkpoint folder so long runs survive lost executors and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import ZERO_ADDRESS
from chainloom.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct edges ``(u, v)`` with ``u < v``; self loops dropped."""
    e = edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(F.col("u") != F.col("v"))
    return e.distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and hash sum of an edge table: equal for equal tables."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_labels(edges: DataFrame) -> DataFrame:
    """``v`` and ``component``, the smallest id it is connected to, of every id with an edge.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edges no longer change, which takes O(log^2 n) rounds whatever the
    graph's diameter. Each step is a grouped ``min`` over neighbourhoods
    (combined map-side, so a hub does not overload one task) and a join.
    ``edges`` has columns ``a`` and ``b``.
    """
    e = _cut(_undirected(edges))
    before = _digest(e)
    while before[0]:
        # large star: link each neighbour larger than u to the minimum of u's neighbourhood
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        e = _cut(_undirected(large))
        # small star: link u and its smaller neighbours to the minimum of those
        smaller = e.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = smaller.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            m.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
        e = _cut(_undirected(small))
        after = _digest(e)
        if after == before:
            break
        before = after
    # every edge now joins an id to the minimum of its component
    return e.select("v", F.col("u").alias("component")).unionByName(
        e.select(F.col("u").alias("v"), F.col("u").alias("component")).distinct()
    )


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Component of every vertex ``v``: the smallest vertex id of its component."""
    return vertices.select("v").distinct().join(component_labels(edges), "v", "left").select(
        "v", F.coalesce("component", "v").alias("component")
    )


def wallet_clusters(transfers: DataFrame) -> DataFrame:
    """Wallets connected through NFT transfers, with cluster id and size.

    The cluster id is the smallest address of the connected component.
    Transfers touching the zero address (mints and burns) do not connect.
    """
    t = transfers.where(
        (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS)
        & F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    ).select(F.lower("from_address").alias("a"), F.lower("to_address").alias("b"))
    vertices = t.select(F.col("a").alias("v")).unionByName(t.select(F.col("b").alias("v"))).distinct()
    cc = connected_components(t, vertices)
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return cc.join(sizes, "component").select(
        F.col("v").alias("wallet"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def _token_key(nft, nid):
    return F.concat_ws(":", nft, nid)


def _follow(edges: DataFrame) -> DataFrame:
    """Where each ``src`` ends and after how many edges, by pointer doubling.

    ``edges`` has one row per ``src`` with its ``dst``. Each round doubles the
    distance covered, so a chain of n edges takes log2(n) rounds. Ids whose
    walk never ends have gone round a cycle by then; they come back with
    ``ends`` false and some id on their cycle.
    """
    jumps = _cut(edges.select("src", "dst", F.lit(1).cast("bigint").alias("depth")))
    limit = jumps.count()
    while True:
        ahead = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("depth").alias("more"))
        jumps = _cut(jumps.join(ahead, "dst", "left").select(
            "src", F.coalesce("next", "dst").alias("dst"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNull().alias("ends"),
        ))
        # a walk longer than all edges together repeats itself
        if jumps.where(~F.col("ends") & (F.col("depth") <= limit)).isEmpty():
            return jumps


def token_lineage(upgrades: DataFrame) -> DataFrame:
    """Follow upgrade chains from each original token to its final descendant.

    Edges run from the burned token to the minted one. A token with several
    outgoing edges follows the earliest (block time, then tx hash). Roots are
    tokens that are sources but never targets. A walk stops where no edge
    leaves; one that enters a cycle goes round it once and stops at the token
    where it came in.
    """
    e = upgrades.select(
        _token_key("from_nft", "from_id").alias("src"), "from_nft", "from_id",
        _token_key("to_nft", "to_id").alias("dst"), "to_nft", "to_id", "timestamp", "tx_hash",
    )
    nxt = _cut(e.groupBy("src").agg(F.min_by("dst", F.struct("timestamp", "tx_hash")).alias("dst")))
    walks = _follow(nxt)
    # Walks without an end all land on cycles, and every token of a cycle is landed on from within it.
    around = walks.where(~F.col("ends")).select(F.col("dst").alias("src")).distinct()
    cycle_edges = nxt.join(around, "src", "left_semi")
    cycles = component_labels(cycle_edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    lengths = cycles.groupBy("component").agg(F.count(F.lit(1)).alias("length"))
    entry = around.join(cycles.withColumnRenamed("v", "src"), "src", "left").join(lengths, "component", "left").select(
        F.col("src").alias("dst"), F.coalesce("length", F.lit(1)).alias("length")
    )
    reached = _follow(nxt.join(around, "src", "left_anti")).join(entry, "dst", "left")
    names = e.select(F.col("dst"), F.col("to_nft").alias("final_nft"), F.col("to_id").alias("final_id")).dropDuplicates(["dst"])
    roots = e.select("src", "from_nft", "from_id").distinct().join(e.select(F.col("dst").alias("src")), "src", "left_anti")
    return roots.join(reached, "src").join(names, "dst").select(
        F.col("from_nft").alias("root_nft"), F.col("from_id").alias("root_id"), "final_nft", "final_id",
        (F.col("depth") + F.coalesce("length", F.lit(0))).cast("int").alias("depth"),
    )


def wash_trade_rings(trades: DataFrame) -> DataFrame:
    """Groups of wallets that pass the same tokens around among themselves.

    For each token the trades, in (block, log index) order, trace its
    holders. When a wallet buys back a token it sold before, the trades from
    that sale to the re-buy form a cycle, and the cycle's wallets a ring.
    Rings are keyed by their sorted member set and report how many cycles,
    trades, tokens and how much volume they account for.

    Trades are numbered per token; a cycle is then a range of trade numbers,
    expanded with ``sequence`` and joined back on (token, number), a unique
    key. The work is linear in the total length of the cycles and no step
    pairs up all trades of a token.
    """
    t = trades.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull()).select(
        _token_key("nft_address", "nft_id").alias("token"),
        "block_number", "log_index", "buyer", "seller", "price", "timestamp",
    )
    t = t.withColumn(
        "idx", F.row_number().over(Window.partitionBy("token").orderBy("block_number", "log_index"))
    )
    t = _cut(t)
    moves = t.select("token", F.col("seller").alias("wallet"), "idx", F.lit(1).alias("is_sale")).unionByName(
        t.select("token", F.col("buyer").alias("wallet"), "idx", F.lit(0).alias("is_sale"))
    )
    w = Window.partitionBy("token", "wallet").orderBy("idx", "is_sale").rowsBetween(Window.unboundedPreceding, -1)
    last_sale = F.last(F.when(F.col("is_sale") == 1, F.col("idx")), ignorenulls=True).over(w)
    cycles = moves.select("token", "wallet", "idx", "is_sale", last_sale.alias("start")).where(
        (F.col("is_sale") == 0) & F.col("start").isNotNull()
    ).select("token", F.col("start"), F.col("idx").alias("end"))
    cycles = cycles.withColumn("cycle_id", F.xxhash64("token", "end"))
    spans = cycles.select("cycle_id", "token", F.explode(F.sequence("start", "end")).alias("idx"))
    members = spans.join(t, ["token", "idx"])
    per_cycle = members.groupBy("cycle_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("buyer", "seller"))))).alias("wallets"),
        F.count(F.lit(1)).alias("trades"),
        F.try_sum("price").cast("decimal(38,0)").alias("volume"),
        F.first("token").alias("token"),
        F.min("timestamp").alias("first_trade"),
        F.max("timestamp").alias("last_trade"),
    ).where(F.size("wallets") >= 2)
    return per_cycle.groupBy("wallets").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.sum("trades").alias("trades"),
        F.count_distinct("token").alias("tokens"),
        F.try_sum("volume").cast("decimal(38,0)").alias("volume"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    ).select(
        F.substring(F.sha2(F.concat_ws(",", "wallets"), 256), 1, 16).alias("ring_id"),
        "wallets", F.size("wallets").alias("n_wallets"), "cycles", "trades", "tokens", "volume",
        "first_trade", "last_trade",
    )
