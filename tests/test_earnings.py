"""Fees and profits from a few made-up trades, with answers worked out by hand."""

from __future__ import annotations

from chainloom.operators.earnings import marketplace_fee_revenue, wallet_realized_profit

TRADES = (
    "tx_hash string, log_index long, block_number long, timestamp timestamp, contract string, buyer string, seller string,"
    "nft_address string, nft_id string, price decimal(38,0)"
)


def trades(spark, rows):
    """Rows of tx, log, block, time, buyer, seller, token id and price."""
    text = [(t, g, b, at, "0xpool", buyer, seller, "0xfox", n, price) for t, g, b, at, buyer, seller, n, price in rows]
    strings = TRADES.replace("timestamp timestamp", "timestamp string").replace("decimal(38,0)", "string")
    df = spark.createDataFrame(text, strings)
    return df.withColumn("timestamp", df.timestamp.cast("timestamp")).withColumn("price", df.price.cast("decimal(38,0)"))


def test_fees_follow_the_rule_in_force(spark):
    sold = trades(spark, [
        ("a", 1, 1, "2026-03-01 10:00:00", "x", "y", "1", "19999"),  # before any rule
        ("b", 1, 2, "2026-03-01 12:00:00", "x", "y", "1", "19999"),  # 2.5 %: 499.975
        ("c", 1, 3, "2026-03-01 13:00:00", "x", "y", "1", None),
        ("d", 1, 4, "2026-03-02 00:00:00", "x", "y", "1", "10000"),  # the greater rule id of one start: 1 %
    ])
    rules = spark.createDataFrame(
        [(1, "0xPOOL", "0xFox", 250, "2026-03-01 12:00:00"), (2, "0xpool", "0xfox", 900, "2026-03-02 00:00:00"),
         (3, "0xpool", "0xfox", 100, "2026-03-02 00:00:00")],
        "rule_id long, contract string, collection string, commission_bps int, valid_from string",
    )
    rules = rules.withColumn("valid_from", rules.valid_from.cast("timestamp"))
    got = {str(r["day"]): (r["trades"], r["without_rule"], int(r["volume"]), int(r["fees"])) for r in marketplace_fee_revenue(sold, rules).collect()}
    assert got == {"2026-03-01": (3, 1, 39998, 499), "2026-03-02": (1, 0, 10000, 100)}


def test_profit_needs_a_known_cost(spark):
    at = "2026-03-01 00:00:00"
    sold = trades(spark, [
        ("buy", 5, 2, at, "y", "x", "1", "70"),    # x sells what it minted for 10
        ("sell", 5, 3, at, "z", "y", "1", "50"),   # y bought it for 70
        ("gift", 5, 6, at, "z", "g", "2", "5"),    # g got it as a gift
    ])
    moves = [("mint", 1, 1, "1", "0", "x"), ("buy", 1, 2, "1", "x", "y"), ("sell", 1, 3, "1", "y", "z"),
             ("give", 1, 4, "2", "x", "g"), ("gift", 9, 6, "2", "g", "z")]
    transfers = spark.createDataFrame([(t, g, b, "0xfox", n, f, to) for t, g, b, n, f, to in moves],
                                      "tx_hash string, log_index long, block_number long, nft_address string, nft_id string, from_address string, to_address string")
    mints = spark.createDataFrame([("mint", 1, "10")], "tx_hash string, log_index long, price string")
    mints = mints.withColumn("price", mints.price.cast("decimal(38,0)"))
    got = {r["wallet"]: tuple(int(v) for v in r[2:]) for r in wallet_realized_profit(sold, transfers, mints).collect()}
    assert got == {"x": (1, 70, 1, 10, 60), "y": (1, 50, 1, 70, -20), "g": (1, 5, 0, 0, 0)}
