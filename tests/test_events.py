"""NFT events from hand-built blocks whose expected events are known exactly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from chainloom import jobs
from tests.blocks import (
    EXCHANGE, FORGE, POOL, PRIME, V1, V2, WGAS, ZERO, block_doc, forge_upgrade, nft_transfer, offer_taken,
    royalty, sale, token_transfer, txhash, wallet, write_tables,
)

MINTER, BUYER, SELLER, R = wallet(1), wallet(2), wallet(3), wallet(4)
BUYER2, SELLER2, UPGRADER, X, Y = wallet(5), wallet(6), wallet(7), wallet(8), wallet(9)
E18 = 10**18

TXS = [
    {"hash": txhash(1), "from": MINTER, "to": V2, "value": 10,
     "logs": [nft_transfer(V2, ZERO, MINTER, 1), nft_transfer(V2, ZERO, MINTER, 2), nft_transfer(V2, ZERO, MINTER, 3)]},
    {"hash": txhash(2), "from": BUYER, "to": POOL, "value": 5 * E18,
     "logs": [nft_transfer(V1, SELLER, BUYER, 7), sale(V1, BUYER, SELLER, 7, 5 * E18),
              royalty(POOL, V1, 7, R, E18 // 10)]},
    {"hash": txhash(3), "from": SELLER2, "to": EXCHANGE,
     "logs": [token_transfer(WGAS, BUYER2, SELLER2, 2 * E18), nft_transfer(V2, SELLER2, BUYER2, 9),
              offer_taken(V2, 9, SELLER2, "ofr-1", 2 * E18)]},
    {"hash": txhash(4), "from": UPGRADER, "to": FORGE,
     "logs": [nft_transfer(V2, UPGRADER, ZERO, 11), nft_transfer(V2, UPGRADER, ZERO, 12),
              nft_transfer(PRIME, ZERO, UPGRADER, 100), forge_upgrade(3 * E18)]},
    {"hash": txhash(5), "from": X, "to": V1, "status": "0x0", "logs": [nft_transfer(V1, X, Y, 50)]},
    {"hash": txhash(6), "from": X, "to": V1, "logs": [dict(nft_transfer(V1, X, Y, 51), removed=True)]},
]


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    out = tempfile.mkdtemp(prefix="events-")
    good = block_doc(16, 1772323200, TXS)
    broken = json.loads(block_doc(17, 1772323212, [{"hash": txhash(7), "from": X, "to": V1,
                                                     "logs": [nft_transfer(V1, X, Y, 60)]}]))
    del broken["transactions"][0]["nonce"]
    rows = [
        ("raw/16.json", 0, good, 1),
        ("raw/block_16.json", 0, good, 5),          # the same block landed again
        ("raw/16.json", 0, good, 1),                # a repeated row
        ("raw/17.json", 0, json.dumps(broken), 2),  # fails strict validation
        ("raw/18.json", 0, "", 3),                  # empty body
        ("raw/19.json", 0, '{"block": "0x13", ', 3),  # truncated
    ]
    write_tables(spark, out, rows, os.path.join(data_dir, "sf0.001"))
    return out


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_transfers(spark, folder):
    got = _by(jobs.transfer_events(spark, folder).collect(), "nft_address", "nft_id")
    assert set(got) == {(V2, "1"), (V2, "2"), (V2, "3"), (V1, "7"), (V2, "9"), (V2, "11"), (V2, "12"), (PRIME, "100")}
    assert got[(V1, "7")]["from_address"] == SELLER and got[(V1, "7")]["to_address"] == BUYER


def test_mints_split_value(spark, folder):
    got = _by(jobs.mint_events(spark, folder).collect(), "nft_address", "nft_id")
    assert {k: int(v["price"]) for k, v in got.items()} == {(V2, "1"): 4, (V2, "2"): 3, (V2, "3"): 3, (PRIME, "100"): 0}
    assert got[(V2, "1")]["contract"] == V2 and got[(V2, "1")]["sender"] == MINTER and got[(V2, "1")]["minter"] == MINTER
    assert got[(V2, "1")]["token_address"] == ZERO


def test_trades_and_royalties(spark, folder):
    trades = _by(jobs.trade_events(spark, folder).collect(), "nft_address", "nft_id")
    assert set(trades) == {(V1, "7"), (V2, "9")}
    assert {r["tx_hash"] for r in trades.values()} == {txhash(2), txhash(3)}
    s, o = trades[(V1, "7")], trades[(V2, "9")]
    assert (s["direction"], s["buyer"], s["seller"], s["token_address"], int(s["price"])) == (
        "buy", BUYER, SELLER, ZERO, 5 * E18)
    assert (o["direction"], o["buyer"], o["seller"], o["token_address"], int(o["price"])) == (
        "sell", BUYER2, SELLER2, WGAS, 2 * E18)
    assert s["contract"] == POOL and s["sender"] == BUYER
    roy = jobs.royalty_events(spark, folder).collect()
    assert len(roy) == 1
    r = roy[0]
    assert (r["direction"], r["buyer"], r["seller"], int(r["price"]), r["nft_id"]) == ("buy", BUYER, SELLER, E18 // 10, "7")


def test_upgrades_pair_burns_with_mints(spark, folder):
    up = jobs.upgrade_events(spark, folder).collect()
    assert len(up) == 1
    u = up[0]
    assert (u["pair_index"], u["contract"], u["from_address"], u["from_nft"], u["from_id"], u["to_address"],
            u["to_nft"], u["to_id"], int(u["price"])) == (1, FORGE, UPGRADER, V2, "11", UPGRADER, PRIME, "100", 3 * E18)


def test_owners_and_balances(spark, folder):
    owners = _by(jobs.token_owners(spark, folder).collect(), "nft_address", "nft_id")
    assert owners[(V2, "11")]["burned"] and owners[(V2, "11")]["owner"] == ZERO
    assert owners[(V1, "7")]["owner"] == BUYER and owners[(V1, "7")]["n_transfers"] == 1
    bal = {(r["owner"], r["nft_address"]): r["tokens"] for r in jobs.holder_balances(spark, folder).collect()}
    assert bal == {(MINTER, V2): 3, (BUYER, V1): 1, (BUYER2, V2): 1, (UPGRADER, PRIME): 1}


def test_attached_events_follow_kind_order(spark, folder):
    rows = {r["tx_hash"]: r for r in jobs.attach_events(spark, folder).collect()}
    kinds = [e["kind"] for e in rows[txhash(2)]["events"]]
    assert kinds == ["transfer", "trade", "royalty"]
    assert [e["kind"] for e in rows[txhash(4)]["events"]] == ["transfer", "transfer", "transfer", "mint", "upgrade"]
    assert rows[txhash(5)]["events"] == []


def test_summary_counts_each_log_once(spark, folder):
    got = {(r["contract_name"], r["event_name"]): r for r in jobs.contract_event_summary(spark, folder).collect()}
    assert got[("BrightPool", "Sale")]["logs"] == 1
    assert int(got[("BrightPool", "Sale")]["price_wei"]) == 5 * E18
    # reverted and removed logs still count here: every decoded log once
    assert got[("LanternFoxes", "Transfer")]["logs"] == 3
