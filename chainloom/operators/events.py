"""NFT domain events derived from decoded logs, one transaction at a time.

Every event of a transaction is read from that transaction's own logs: a
trade takes omitted parties from the NFT transfer in the same transaction, a
royalty belongs to a trade in it, an upgrade pairs its burns with its mints.
So the kept, decoded logs are grouped once by transaction hash (one shuffle,
groups the size of one transaction), and all five event tables are computed
inside each transaction's row with array functions. Each event table is then
an ``explode`` of one array, with no further shuffle or join.

Kept logs are decoded logs of documents that process cleanly, without
removed logs or logs of transactions that did not succeed, each
``(tx_hash, log_index)`` once. Marketplace events map to trades through a small rule table (event
name to direction and attribute names), so another marketplace can be
followed without code changes. The rules and the registry's token and upgrader
addresses are configuration and stand in the plan as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import ZERO_ADDRESS

ERC721_TRANSFER = "Transfer"
ERC721_TRANSFER_TOPICS = 4
TOKEN_TRANSFER_TOPICS = 3

# Default trade rules: event name, direction, attribute holding the buyer,
# the seller, the collection, the token id and the price. A null attribute
# means the event omits that party, which is then read from the NFT transfer.
DEFAULT_TRADE_RULES = [
    ("Sale", "buy", "buyer", "seller", "collection", "tokenId", "price"),
    ("OfferTaken", "sell", None, "seller", "collection", "tokenId", "price"),
    ("Redeemed", "buy", None, None, "collection", "tokenId", "price"),
]

# Default royalty rules: event name, attribute of the collection, token id,
# amount and receiver.
DEFAULT_ROYALTY_RULES = [("RoyaltyPaid", "collection", "tokenId", "amount", "receiver")]

UPGRADER_TYPE = "Upgrader"
TOKEN_TYPE = "Token"
UPGRADE_PRICE_ATTR = "amountPaid"

EVENT_KINDS = ("transfer", "mint", "trade", "royalty", "upgrade")


@dataclass(frozen=True)
class EventRules:
    """Rules and address lists that drive event derivation."""

    trade: list[tuple]
    royalty: list[tuple]
    tokens: list[str]
    upgraders: list[str]


def event_rules(registry: DataFrame, trade: list[tuple] = DEFAULT_TRADE_RULES,
                royalty: list[tuple] = DEFAULT_ROYALTY_RULES) -> EventRules:
    """The rules with the token and upgrader addresses of the registry file."""
    rows = registry.where(F.col("type").isin(TOKEN_TYPE, UPGRADER_TYPE)).select("type", F.lower("address").alias("a")).distinct().collect()
    addresses = {kind: sorted(r["a"] for r in rows if r["type"] == kind) for kind in (TOKEN_TYPE, UPGRADER_TYPE)}
    return EventRules(trade, royalty, addresses[TOKEN_TYPE], addresses[UPGRADER_TYPE])


def one_of(value: Column, values: list[str]) -> Column:
    """Whether a value is in a list, by a hash lookup; never null."""
    return F.coalesce(value.isin(values), F.lit(False)) if values else F.lit(False)


def rule_map(rules: list[tuple], fields: list[str]) -> Column:
    """map<event name, struct<fields>> literal of a rule table."""
    if not rules:
        inner = ",".join(f"{f}:string" for f in fields)
        return F.create_map().cast(f"map<string,struct<{inner}>>")
    entries = []
    for r in rules:
        entries.append(F.lit(r[0]))
        entries.append(F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(fields, r[1:])]))
    return F.create_map(*entries)


def _attr(log: Column, name) -> Column:
    key = name if isinstance(name, Column) else F.lit(name)
    return F.try_element_at(log["attributes"], key)


def _amount(c: Column) -> Column:
    return c.try_cast("decimal(38,0)")


def whole_quotient(value: Column, n: Column) -> Column:
    """``value`` divided by the count ``n``, rounded down, for all of decimal(38,0).

    Decimal division keeps six decimals and so overflows on very large
    values. These are divided in two parts, as in long division.
    """
    unit = F.lit(10**18).cast("decimal(38,0)")
    whole = lambda c: c.cast("decimal(38,0)")
    low = F.pmod(value, unit)
    high = whole((value - low) / unit)
    rest = F.pmod(high, n)
    carried = whole(whole(rest * unit) + low)
    return whole(whole(whole((high - rest) / n) * unit) + whole((carried - F.pmod(carried, n)) / n))


LOG_STRUCT = "struct<log_index:bigint,contract:string,name:string,n_topics:int,attributes:map<string,string>>"


def counts_as_event() -> Column:
    """Whether a decoded log may make events: not removed, and its transaction's receipt status is exactly 0x1."""
    return (
        (F.col("type") == "decoded")
        & ~F.coalesce(F.col("removed"), F.lit(False))
        & F.coalesce(F.col("tx_success"), F.lit(False))
    )


def transaction_logs(decoded_logs: DataFrame, keys: tuple[str, ...] = ("tx_hash",)) -> DataFrame:
    """Kept decoded logs grouped per transaction, each log index once, in log order.

    ``decoded_logs`` is ``decode_logs`` output over cleanly processing
    documents, carrying each log's transaction sender, callee and value. Logs
    that are encoded, removed or of a transaction that did not succeed are
    nulled rather than filtered (a filter would be pushed below the decoding
    projection and decode twice) and ``collect_list`` skips them. If a
    transaction's logs come from two blocks, the highest block's copy is
    used; with the document among the ``keys``, each document's own.
    """
    keep = counts_as_event()
    entry = F.when(keep, F.struct(
        "block_number", "log_index", "contract", "name", "n_topics", "attributes",
    ))
    g = decoded_logs.groupBy(*keys).agg(
        F.collect_list(entry).alias("_logs"),
        F.max_by(F.struct("block_number", "block_timestamp", "tx_from", "tx_to", "tx_value_wei"),
                 F.when(keep, F.col("block_number"))).alias("_tx"),
    ).where(F.col("_tx").isNotNull())
    top = F.col("_tx.block_number")
    same_block = F.filter("_logs", lambda e: e["block_number"] == top)
    ordered = F.array_sort(
        same_block,
        lambda a, b: F.when(a["log_index"] < b["log_index"], -1).when(a["log_index"] > b["log_index"], 1).otherwise(0),
    )
    nxt = F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1)))
    once = F.filter(
        F.zip_with(ordered, nxt, lambda a, b: F.when(b.isNull() | (b["log_index"] != a["log_index"]), a)),
        lambda e: e.isNotNull(),
    )
    logs = F.transform(once, lambda e: F.named_struct(
        F.lit("log_index"), e["log_index"], F.lit("contract"), e["contract"], F.lit("name"), e["name"],
        F.lit("n_topics"), e["n_topics"], F.lit("attributes"), e["attributes"],
    ))
    return g.select(
        *keys,
        F.col("_tx.block_number").alias("block_number"),
        F.col("_tx.block_timestamp").alias("timestamp"),
        F.col("_tx.tx_from").alias("sender"),
        F.col("_tx.tx_to").alias("tx_to"),
        F.col("_tx.tx_value_wei").alias("tx_value_wei"),
        logs.alias("logs"),
    )


TRADE_FIELDS = ["direction", "buyer_attr", "seller_attr", "collection_attr", "token_attr", "price_attr"]
ROYALTY_FIELDS = ["collection_attr", "token_attr", "amount_attr", "receiver_attr"]


def derive_events(txs: DataFrame, rules: EventRules) -> DataFrame:
    """Add per-transaction arrays ``transfers``, ``mints``, ``trades``, ``royalties``, ``upgrades``.

    All are computed inside the row, in stages so that no stage repeats an
    earlier one's work.
    """
    logs = F.col("logs")
    zero = F.lit(ZERO_ADDRESS)
    trade_map = rule_map(rules.trade, TRADE_FIELDS)
    roy_map = rule_map(rules.royalty, ROYALTY_FIELDS)

    transfers = F.transform(
        F.filter(logs, lambda l: (l["name"] == ERC721_TRANSFER) & (l["n_topics"] == ERC721_TRANSFER_TOPICS)),
        lambda l: F.named_struct(
            F.lit("log_index"), l["log_index"], F.lit("nft_address"), l["contract"],
            F.lit("nft_id"), _attr(l, "tokenId"),
            F.lit("from_address"), F.lower(_attr(l, "from")), F.lit("to_address"), F.lower(_attr(l, "to")),
        ),
    )
    payments = F.transform(
        F.filter(logs, lambda l: (l["name"] == ERC721_TRANSFER) & (l["n_topics"] == TOKEN_TRANSFER_TOPICS)
                 & one_of(l["contract"], rules.tokens)),
        lambda l: F.named_struct(F.lit("payee"), F.lower(_attr(l, "to")), F.lit("token"), l["contract"]),
    )
    x = txs.withColumn("transfers", transfers).withColumn("_payments", payments)

    # mints: the transaction value split evenly, the remainder to the first mint
    mint_rows = F.filter("transfers", lambda t: t["from_address"] == zero)
    x = x.withColumn("_mints", mint_rows)
    n = F.size("_mints").cast("decimal(38,0)")
    value = F.col("tx_value_wei")
    rem = F.when(n > 0, F.pmod(value, n))
    share = F.when(n > 0, whole_quotient(value, n))
    x = x.withColumn("_rem", rem).withColumn("_share", share)
    mints = F.transform("_mints", lambda t, i: F.named_struct(
        F.lit("log_index"), t["log_index"], F.lit("nft_address"), t["nft_address"], F.lit("nft_id"), t["nft_id"],
        F.lit("minter"), t["to_address"],
        F.lit("price"), F.when(i == 0, F.col("_share") + F.col("_rem")).otherwise(F.col("_share")).cast(
            "decimal(38,0)"),
    ))
    x = x.withColumn("mints", mints)

    # trades: rule lookup, then parties from the transfer, then currency
    t1 = F.transform(
        F.filter(logs, lambda l: F.coalesce(F.map_contains_key(trade_map, l["name"]), F.lit(False))),
        lambda l: F.named_struct(
            F.lit("log_index"), l["log_index"], F.lit("contract"), l["contract"],
            F.lit("direction"), trade_map[l["name"]]["direction"],
            F.lit("ev_buyer"), F.lower(_attr(l, trade_map[l["name"]]["buyer_attr"])),
            F.lit("ev_seller"), F.lower(_attr(l, trade_map[l["name"]]["seller_attr"])),
            F.lit("nft_address"), F.lower(_attr(l, trade_map[l["name"]]["collection_attr"])),
            F.lit("nft_id"), _attr(l, trade_map[l["name"]]["token_attr"]),
            F.lit("price"), _amount(_attr(l, trade_map[l["name"]]["price_attr"])),
        ),
    )
    x = x.withColumn("_t1", t1)
    t2 = F.transform("_t1", lambda t: F.struct(
        t.alias("t"),
        F.try_element_at(F.filter("transfers", lambda r: (r["nft_address"] == t["nft_address"])
                                  & (r["nft_id"] == t["nft_id"])), F.lit(1)).alias("tr"),
    ))
    x = x.withColumn("_t2", t2)
    t3 = F.transform("_t2", lambda p: F.named_struct(
        F.lit("t"), p["t"],
        F.lit("buyer"), F.coalesce(p["t"]["ev_buyer"], p["tr"]["to_address"]),
        F.lit("seller"), F.coalesce(p["t"]["ev_seller"], p["tr"]["from_address"]),
    ))
    x = x.withColumn("_t3", t3)
    trades = F.transform("_t3", lambda p: F.named_struct(
        F.lit("log_index"), p["t"]["log_index"], F.lit("contract"), p["t"]["contract"],
        F.lit("direction"), p["t"]["direction"], F.lit("buyer"), p["buyer"], F.lit("seller"), p["seller"],
        F.lit("nft_address"), p["t"]["nft_address"], F.lit("nft_id"), p["t"]["nft_id"],
        F.lit("token_address"), F.when(
            p["t"]["direction"] == "sell",
            F.coalesce(F.array_min(F.transform(F.filter("_payments", lambda q: q["payee"] == p["seller"]),
                                               lambda q: q["token"])), zero),
        ).otherwise(zero),
        F.lit("price"), p["t"]["price"],
    ))
    x = x.withColumn("trades", trades)

    # royalties: tied to the lowest-log-index trade of the same token
    r1 = F.transform(
        F.filter(logs, lambda l: F.coalesce(F.map_contains_key(roy_map, l["name"]), F.lit(False))),
        lambda l: F.named_struct(
            F.lit("log_index"), l["log_index"], F.lit("contract"), l["contract"],
            F.lit("nft_address"), F.lower(_attr(l, roy_map[l["name"]]["collection_attr"])),
            F.lit("nft_id"), _attr(l, roy_map[l["name"]]["token_attr"]),
            F.lit("price"), _amount(_attr(l, roy_map[l["name"]]["amount_attr"])),
            F.lit("receiver"), F.lower(_attr(l, roy_map[l["name"]]["receiver_attr"])),
        ),
    )
    x = x.withColumn("_r1", r1)
    royalties = F.transform("_r1", lambda r: F.struct(
        r.alias("r"),
        F.try_element_at(F.filter("trades", lambda t: (t["nft_address"] == r["nft_address"])
                                  & (t["nft_id"] == r["nft_id"])), F.lit(1)).alias("trade"),
    ))
    x = x.withColumn("royalties", royalties)

    # upgrades: in transactions with an upgrader log, the k-th burn pairs with the k-th mint
    up_logs = F.filter(logs, lambda l: one_of(l["contract"], rules.upgraders))
    x = x.withColumn("_up", up_logs)
    paid = F.try_element_at(F.filter(F.transform("_up", lambda l: _amount(_attr(l, UPGRADE_PRICE_ATTR))),
                                     lambda v: v.isNotNull()), F.lit(1))
    x = x.withColumn("_paid", F.coalesce(paid, F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)")).withColumn(
        "_upgrader", F.array_min(F.transform("_up", lambda l: l["contract"]))
    ).withColumn("_burns", F.filter("transfers", lambda t: t["to_address"] == zero))
    k = F.least(F.size("_burns"), F.size("_mints"))
    ks = F.when((F.size("_up") > 0) & (k > 0), F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>"))
    upgrades = F.transform(ks, lambda i: F.named_struct(
        F.lit("pair_index"), i,
        F.lit("burn"), F.element_at("_burns", i), F.lit("mint"), F.element_at("_mints", i),
    ))
    x = x.withColumn("upgrades", upgrades)
    return x.drop("_payments", "_mints", "_rem", "_share", "_t1", "_t2", "_t3", "_r1", "_up", "_burns")


def transfer_events(derived: DataFrame) -> DataFrame:
    """One row per ERC-721 ``Transfer`` (4 topics) with collection, token id and parties."""
    x = derived.select("tx_hash", "block_number", "timestamp", "sender", "tx_to", F.explode("transfers").alias("e"))
    return x.select(
        "tx_hash", F.col("e.log_index").alias("log_index"), "block_number", "timestamp",
        F.col("e.nft_address").alias("nft_address"), F.col("e.nft_id").alias("nft_id"),
        F.col("e.from_address").alias("from_address"), F.col("e.to_address").alias("to_address"),
    )


TRANSFER_COLUMNS = [
    "tx_hash", "log_index", "block_number", "timestamp", "nft_address", "nft_id", "from_address", "to_address",
]


def acquisitions(derived: DataFrame) -> DataFrame:
    """Each transfer with how its recipient came by the token, ``acquired_by``, and the ``price`` paid.

    ``mint`` and ``upgrade`` create a token; a ``trade`` names the recipient
    as buyer in the same transaction; any other ``transfer`` has no price.
    All of it is found inside the transaction's row.
    """
    same_token = lambda e, t: (e["nft_address"] == t["nft_address"]) & (e["nft_id"] == t["nft_id"])
    first_price = lambda found: F.try_element_at(found, F.lit(1))["price"]
    matched = F.transform("transfers", lambda t: F.struct(
        t.alias("e"),
        F.exists("upgrades", lambda u: same_token(u["mint"], t)).alias("upgraded"),
        F.filter("mints", lambda m: m["log_index"] == t["log_index"]).alias("minted"),
        F.filter("trades", lambda s: same_token(s, t) & (s["buyer"] == t["to_address"])).alias("traded"),
    ))
    x = derived.select("tx_hash", "block_number", "timestamp", "_paid", F.explode(matched).alias("m")).select("*", "m.*")
    created = F.col("e.from_address") == ZERO_ADDRESS
    bought = F.size("traded") > 0
    return x.select(
        "tx_hash", "e.log_index", "block_number", "timestamp", "e.nft_address", "e.nft_id", "e.from_address", "e.to_address",
        F.when(created & F.col("upgraded"), "upgrade").when(created, "mint").when(bought, "trade").otherwise("transfer").alias("acquired_by"),
        F.when(created & F.col("upgraded"), F.col("_paid")).when(created, first_price(F.col("minted")))
        .otherwise(first_price(F.col("traded"))).alias("price"),
    )


APPROVAL_TOPICS = 4


def approval_events(derived: DataFrame) -> DataFrame:
    """Rights to move NFTs that owners gave or took back.

    ``nft_id`` is null where the right covers all of the owner's tokens in
    the collection; ``approved`` then says whether it was given. A right to
    one token replaces that token's earlier one.
    """
    x = derived.select("block_number", F.explode("logs").alias("e"))
    for_all = F.col("e.name") == "ApprovalForAll"
    single = (F.col("e.name") == "Approval") & (F.col("e.n_topics") == APPROVAL_TOPICS)
    attribute = lambda name: _attr(F.col("e"), name)
    return x.where(for_all | single).select(
        "block_number", F.col("e.log_index").alias("log_index"), F.col("e.contract").alias("nft_address"),
        F.when(~for_all, attribute("tokenId")).alias("nft_id"), F.lower(attribute("owner")).alias("owner"),
        F.lower(F.when(for_all, attribute("operator")).otherwise(attribute("approved"))).alias("operator"),
        F.when(for_all, F.lower(attribute("approved")) == "true").otherwise(True).alias("approved"),
    )


def mint_events(derived: DataFrame) -> DataFrame:
    """Transfers from the zero address, with the paying transaction's value split across them."""
    x = derived.select("tx_hash", "block_number", "timestamp", "sender", "tx_to", F.explode("mints").alias("e"))
    return x.select(
        "tx_hash", F.col("e.log_index").alias("log_index"), "timestamp",
        F.col("tx_to").alias("contract"), "sender", F.col("e.minter").alias("minter"),
        F.col("e.nft_address").alias("nft_address"), F.col("e.nft_id").alias("nft_id"),
        F.lit(ZERO_ADDRESS).alias("token_address"), F.col("e.price").alias("price"), "block_number",
    )


def trade_events(derived: DataFrame) -> DataFrame:
    """One row per marketplace trade event log, by the rule table."""
    x = derived.select("tx_hash", "block_number", "timestamp", "sender", F.explode("trades").alias("e"))
    return x.select(
        "tx_hash", F.col("e.log_index").alias("log_index"), "timestamp", F.col("e.contract").alias("contract"),
        "sender", F.col("e.direction").alias("direction"), F.col("e.buyer").alias("buyer"),
        F.col("e.seller").alias("seller"), F.col("e.nft_address").alias("nft_address"),
        F.col("e.nft_id").alias("nft_id"), F.col("e.token_address").alias("token_address"),
        F.col("e.price").alias("price"), "block_number",
    )


def royalty_events(derived: DataFrame) -> DataFrame:
    """Royalty payments with direction, parties and currency of their trade (null without one)."""
    x = derived.select("tx_hash", "block_number", "timestamp", "sender", F.explode("royalties").alias("e"))
    return x.select(
        "tx_hash", F.col("e.r.log_index").alias("log_index"), "timestamp", F.col("e.r.contract").alias("contract"),
        "sender", F.col("e.trade.direction").alias("direction"), F.col("e.trade.buyer").alias("buyer"),
        F.col("e.trade.seller").alias("seller"), F.col("e.r.nft_address").alias("nft_address"),
        F.col("e.r.nft_id").alias("nft_id"), F.col("e.trade.token_address").alias("token_address"),
        F.col("e.r.price").alias("price"), F.col("e.r.receiver").alias("receiver"), "block_number",
    )


def upgrade_events(derived: DataFrame) -> DataFrame:
    """Burned token paired with minted token, with the upgrader and the price paid."""
    x = derived.select("tx_hash", "block_number", "timestamp", "sender", "_paid", "_upgrader",
                       F.explode("upgrades").alias("e"))
    return x.select(
        "tx_hash", F.col("e.pair_index").cast("int").alias("pair_index"), "timestamp",
        F.col("_upgrader").alias("contract"), "sender",
        F.col("e.burn.from_address").alias("from_address"), F.col("e.burn.nft_address").alias("from_nft"),
        F.col("e.burn.nft_id").alias("from_id"),
        F.col("e.mint.to_address").alias("to_address"), F.col("e.mint.nft_address").alias("to_nft"),
        F.col("e.mint.nft_id").alias("to_id"),
        F.lit(ZERO_ADDRESS).alias("ccy_address"), F.col("_paid").alias("price"), "block_number",
    )


EVENT_STRUCT = (
    "struct<kind:string,log_index:bigint,nft_address:string,nft_id:string,"
    "from_address:string,to_address:string,price:decimal(38,0)>"
)


def events_array(derived: DataFrame, keys: tuple[str, ...] = ("tx_hash",)) -> DataFrame:
    """Per transaction, or whatever the ``keys`` of ``derived`` name: every event as (kind, log_index, nft_address, nft_id, from, to, price).

    Ordered by kind (transfer, mint, trade, royalty, upgrade), then log index
    (pair index for upgrades). Built inside the row from the five arrays.
    """
    null_s = F.lit(None).cast("string")
    null_p = F.lit(None).cast("decimal(38,0)")

    def ev(kind, idx, nft, nid, frm, to, price):
        return F.named_struct(
            F.lit("kind"), F.lit(kind), F.lit("log_index"), idx.cast("bigint"),
            F.lit("nft_address"), nft, F.lit("nft_id"), nid,
            F.lit("from_address"), frm, F.lit("to_address"), to, F.lit("price"), price.cast("decimal(38,0)"),
        )

    parts = F.concat(
        F.transform("transfers", lambda e: ev("transfer", e["log_index"], e["nft_address"], e["nft_id"],
                                              e["from_address"], e["to_address"], null_p)),
        F.transform("mints", lambda e: ev("mint", e["log_index"], e["nft_address"], e["nft_id"],
                                          null_s, e["minter"], e["price"])),
        F.transform("trades", lambda e: ev("trade", e["log_index"], e["nft_address"], e["nft_id"],
                                           e["seller"], e["buyer"], e["price"])),
        F.transform("royalties", lambda e: ev("royalty", e["r"]["log_index"], e["r"]["nft_address"],
                                              e["r"]["nft_id"], e["trade"]["seller"], e["trade"]["buyer"],
                                              e["r"]["price"])),
        F.transform("upgrades", lambda e: ev("upgrade", e["pair_index"], e["mint"]["nft_address"],
                                             e["mint"]["nft_id"], e["burn"]["from_address"],
                                             e["mint"]["to_address"], F.col("_paid"))),
    )
    return derived.select(*keys, parts.alias("events"))


def attach_events(transactions: DataFrame, derived: DataFrame) -> DataFrame:
    """Each decoded transaction with its events; an empty array when it has none.

    One join on the transaction hash; the events are already gathered per
    transaction.
    """
    ev = events_array(derived)
    j = transactions.select("block_number", "tx_hash").join(ev, "tx_hash", "left")
    empty = F.array().cast(f"array<{EVENT_STRUCT}>")
    return j.select("block_number", "tx_hash", F.coalesce(F.col("events"), empty).alias("events"))
