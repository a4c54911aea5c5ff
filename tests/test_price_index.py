"""The repeat-sales index against a dense least-squares solution over made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from chainloom.operators.price_index import collection_price_index, fitted_levels

TRADES = "block_number bigint, log_index bigint, timestamp timestamp, nft_address string, nft_id string, price decimal(38,0)"


def dense_index(sales: list[tuple], hours: int) -> dict:
    """Period and (trades, pairs, index) of one collection, by the pseudo-inverse."""
    tokens, trades, pairs = defaultdict(list), Counter(), []
    for _, _, at, _, token, price in sorted(sales):
        period = int(at.replace(tzinfo=dt.timezone.utc).timestamp()) // (3600 * hours)
        trades[period] += 1
        tokens[token].append((period, float(price)))
    for sold in tokens.values():
        pairs += [(p, q, np.log(y / x)) for (p, x), (q, y) in zip(sold, sold[1:]) if p != q]
    names = sorted({p for pair in pairs for p in pair[:2]})
    design = np.zeros((len(pairs), len(names)))
    for row, (p, q, _) in enumerate(pairs):
        design[row, names.index(q)], design[row, names.index(p)] = 1, -1
    levels = np.linalg.pinv(design) @ [change for *_, change in pairs] if pairs else []
    reached = set(names[:1])
    while more := {x for p, q, _ in pairs if {p, q} & reached for x in (p, q)} - reached:
        reached |= more
    counts = Counter(x for p, q, _ in pairs for x in (p, q))
    return {p: (trades[p], counts[p], 100 * np.exp(levels[names.index(p)] - levels[0]) if p in reached else None) for p in trades}


@pytest.mark.parametrize("hours", [1, 24])
def test_index_is_the_least_squares_fit(spark, hours):
    pick, rows = random.Random(8), []
    for n in range(500):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=37 * n)
        token = "late" if n in (470, 499) else str(pick.randrange(60 if n < 450 else 10**6))  # two late sales that nothing links to the rest
        rows.append((n, 0, at, pick.choice("ab") if token != "late" else "a", token, Decimal(pick.randrange(10**17, 10**20))))
    unpriced = [(n, 1, dt.datetime(2026, 3, 2), "a", "1", price) for n, price in ((77, None), (78, Decimal(0)))]
    for width in (40, 100_000):
        got = collection_price_index(spark.createDataFrame(rows + unpriced, TRADES).repartition(4), hours, width).collect()
        for collection in "ab":
            want = dense_index([r for r in rows if r[3] == collection], hours)
            found = {int(r["period_start"].replace(tzinfo=dt.timezone.utc).timestamp()) // (3600 * hours): r for r in got if r["nft_address"] == collection}
            assert {p: tuple(r)[2:4] for p, r in found.items()} == {p: w[:2] for p, w in want.items()}
            for period, (*_, index) in want.items():
                assert found[period]["index"] == (index and pytest.approx(index, rel=1e-9))


def test_no_pairs_give_no_index(spark):
    sale = (1, 1, dt.datetime(2026, 3, 1), "a", "1", Decimal(5))
    assert [tuple(r)[2:] for r in collection_price_index(spark.createDataFrame([sale], TRADES)).collect()] == [(1, 0, None)]
    assert collection_price_index(spark.createDataFrame([], TRADES)).collect() == []


def test_a_long_chain_of_periods_adds_up():
    n = 20_000
    change = np.random.default_rng(2).normal(size=n - 1)
    levels = fitted_levels(np.arange(n - 1), np.arange(1, n), np.ones(n - 1, dtype=int), change)
    assert np.allclose(levels[1:], np.cumsum(change), atol=1e-6)
