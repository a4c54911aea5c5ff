"""Holder concentration and ownership gaps against plain loops over made-up transfers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainloom.operators import ownership
from chainloom.operators.sequences import numbers_up_to, with_previous
from tests.blocks import V1, V2, ZERO, wallet

TRANSFERS = ("tx_hash string, log_index bigint, block_number bigint, timestamp timestamp, nft_address string, nft_id string, "
             "from_address string, to_address string")
START = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def moves() -> list[tuple]:
    """A busy token with most transfers, burns, missed transfers, and days on which nothing happens."""
    pick, owner, rows = random.Random(6), {}, []
    for n in range(600):
        collection, token = (V1, "1") if n % 3 else (pick.choice([V1, V2]), str(pick.randrange(12)))
        block = n * 7 // 2 + (500 if n > 300 else 0)
        to = ZERO if pick.random() < 0.1 else wallet(pick.randrange(6))
        sender = owner.get((collection, token), ZERO) if pick.random() < 0.9 else wallet(99)
        owner[collection, token] = to
        rows.append((f"0x{n}", n % 5, block, START + dt.timedelta(hours=block / 20), collection, token, sender, to))
    last = rows[-1]
    return [*rows, ("0xend", 0, last[2] + 900, last[3] + dt.timedelta(days=3), V1, "5", ZERO, ZERO)]


@pytest.mark.parametrize("k", [1, 3, 50])
def test_concentration_equals_a_count_per_day(spark, moves, k):
    got = {(r["nft_address"], r["day"]): tuple(r)[2:] for r in ownership.collection_holder_concentration(spark.createDataFrame(moves, TRANSFERS), k).collect()}
    want, owner, at = {}, defaultdict(dict), 0
    ordered = sorted(moves, key=lambda r: (r[2], r[1]))
    day, last = ordered[0][3].date(), ordered[-1][3].date()
    while day <= last:
        while at < len(ordered) and ordered[at][3].date() <= day:
            owner[ordered[at][4]][ordered[at][5]] = ordered[at][7]
            at += 1
        for collection, tokens in owner.items():
            held = sorted(Counter(o for o in tokens.values() if o != ZERO).values(), reverse=True)
            total, top = sum(held), sum(held[:k])
            want[collection, day] = (total, len(held), top, top / total if total else None)
        day += dt.timedelta(days=1)
    assert got == want


def test_gaps_equal_a_walk_along_each_token(spark, moves):
    pick = random.Random(7)
    ledger = [(b, pick.choice(["valid", "invalid", "pending", "processing"])) for b in range(0, 3600, 3)] + [(10**9, "pending")]
    want, known = [], {}
    for tx, log, block, _, collection, token, sender, to in sorted(moves, key=lambda r: (r[2], r[1])):
        if (collection, token) in known and known[collection, token][0] != sender:
            expected, after = known[collection, token]
            between = sum(after < b < block and status != "valid" for b, status in ledger)
            want.append((tx, log, collection, token, block, after, sender, expected, between))
        known[collection, token] = (to, block)
    transfers = spark.createDataFrame(moves, TRANSFERS).repartition(4)
    for width in (50, 100_000):
        got = ownership.ownership_gaps(transfers, spark.createDataFrame(ledger, "block_number bigint, status string"), width)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert ownership.ownership_gaps(transfers.limit(0), spark.createDataFrame(ledger, "block_number bigint, status string")).count() == 0


def test_no_transfers_give_no_days(spark):
    assert ownership.collection_holder_concentration(spark.createDataFrame([], TRANSFERS)).collect() == []


def test_previous_rows_and_counts_across_slices(spark):
    rows = spark.createDataFrame([("a", b, v) for v, b in enumerate([1, 2, 11, 45, 46])] + [("b", 30, 9)], "k string, b bigint, v int")
    got = with_previous(rows, ["k"], ["b"], ["v"], width=10).orderBy("k", "b").collect()
    assert [r["previous"] and r["previous"]["v"] for r in got] == [None, 0, 1, 2, 3, None]
    points = spark.createDataFrame([(0,), (7,), (7,), (25,), (99,)], "point bigint")
    counts = numbers_up_to(points, spark.createDataFrame([(5,), (7,), (20,), (31,)], "number bigint"), width=10)
    assert {r["point"]: r["up_to"] for r in counts.collect()} == {0: 0, 7: 2, 25: 3, 99: 4}
