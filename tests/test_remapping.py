"""Remapped events equal events mapped from scratch, over made-up blocks."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest

from chainloom.operators.events import DEFAULT_TRADE_RULES
from chainloom.plans.context import Indexer
from chainloom.plans.remapping import MappedEvents
from tests.blocks import EXCHANGE, POOL, V1, V2, block_doc, nft_transfer, offer_taken, royalty, sale, txhash, wallet, write_tables

A, B, C = (wallet(n) for n in range(1, 4))
SALES = DEFAULT_TRADE_RULES[:1]


@pytest.fixture(scope="module")
def mapping(spark, data_dir):
    """The transactions of three blocks and the rules of the registry: a sale, an offer with a royalty, and both."""
    sold = [nft_transfer(V1, A, B, 1), sale(V1, B, A, 1, 500), royalty(POOL, V1, 1, C, 5)]
    offered = [nft_transfer(V2, A, C, 2), offer_taken(V2, 2, A, "offer", 70), royalty(EXCHANGE, V2, 2, B, 7)]
    rows = []
    for n, logs in enumerate([sold, offered, sold + offered]):
        rows.append((f"raw/{n}.json", 0, block_doc(n, 1772323200 + n, [{"hash": txhash(n), "from": A, "to": POOL, "logs": logs}]), n))
    out = tempfile.mkdtemp(prefix="remapping-")
    write_tables(spark, out, rows, os.path.join(data_dir, "sf0.001"))
    ix = Indexer(spark, out)
    return ix.event_transactions.checkpoint(), ix.event_rules


def stored(table: MappedEvents) -> list[tuple]:
    events = table.current().drop("run", "rules")
    return sorted(map(str, events.select(sorted(events.columns)).collect()))


def changes(rows) -> set[tuple]:
    return {(r["kind"], r["block_number"], r["log_index"], r["change"], tuple(r["fields"] or ())) for r in rows.collect()}


def test_only_affected_blocks_are_redone(spark, mapping):
    transactions, rules = mapping
    sales, everything = (replace(rules, trade=trade) for trade in (SALES, DEFAULT_TRADE_RULES))
    table, fresh, back = (MappedEvents(spark, tempfile.mkdtemp(prefix="events-")) for _ in range(3))
    table.map_blocks(transactions, sales)
    fresh.map_blocks(transactions, everything)
    back.map_blocks(transactions, everything)
    runs = lambda: {r["block_number"]: r["run"] for r in table.current().select("block_number", "run").distinct().collect()}
    first = runs()

    parties = ("buyer", "direction", "seller", "token_address")
    found = {("trade", 1, 1, "added", ()), ("royalty", 1, 2, "changed", parties), ("trade", 2, 4, "added", ()), ("royalty", 2, 5, "changed", parties)}
    assert changes(table.remap(transactions, everything)) == found
    assert stored(table) == stored(fresh)
    assert {block for block, run in runs().items() if run != first[block]} == {1, 2}
    assert changes(table.remap(transactions, everything)) == set()

    swapped = {(kind, block, log, change.replace("added", "removed"), fields) for kind, block, log, change, fields in found}
    assert changes(back.remap(transactions, sales)) == swapped


def test_blocks_that_landed_since_are_mapped(spark, mapping):
    transactions, rules = mapping
    table = MappedEvents(spark, tempfile.mkdtemp(prefix="events-"))
    table.map_blocks(transactions.where("block_number < 2"), rules)
    assert {row[1] for row in changes(table.remap(transactions, rules))} == {2}
    assert {r["block_number"] for r in table.current().collect()} == {0, 1, 2}
