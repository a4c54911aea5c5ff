"""Ownership history, rewards and approvals against plain loops; all blocks and transfers are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest

from chainloom import jobs
from chainloom.functions.keccak import keccak_hex
from chainloom.operators import holdings
from tests.abi_encoding import encode_seq, topic_of
from tests.blocks import FORGE, POOL, PRIME, V1, V2, ZERO, block_doc, forge_upgrade, nft_transfer, sale, txhash, wallet, write_tables

TRANSFERS = "block_number bigint, log_index bigint, timestamp timestamp, nft_address string, nft_id string, to_address string"
APPROVALS = "block_number bigint, log_index bigint, nft_address string, nft_id string, owner string, operator string, approved boolean"
START = dt.datetime(2026, 3, 1)
A, B, C, D = (wallet(n) for n in range(1, 5))


def approve(owner, operator, token_id):
    topics = [keccak_hex("Approval(address,address,uint256)"), topic_of("address", owner), topic_of("address", operator), topic_of("uint256", token_id)]
    return {"address": V1, "topics": topics, "data": "0x"}


def approve_all(owner, operator, approved):
    topics = [keccak_hex("ApprovalForAll(address,address,bool)"), topic_of("address", owner), topic_of("address", operator)]
    return {"address": V1, "topics": topics, "data": "0x" + encode_seq([("bool", approved, None)]).hex()}


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    steps = [
        [nft_transfer(V1, ZERO, A, 1), nft_transfer(V1, ZERO, A, 2), approve_all(A, POOL, True)],  # mints, 30 wei each
        [nft_transfer(V1, A, B, 1), sale(V1, B, A, 1, 500), approve(A, C, 2), approve(B, C, 1)],
        [nft_transfer(V1, B, C, 1), sale(V1, D, B, 1, 900), approve_all(B, D, True), approve_all(B, D, False)],  # C isn't the buyer
        [nft_transfer(V2, A, ZERO, 7), nft_transfer(PRIME, ZERO, A, 70), forge_upgrade(11)],
        [nft_transfer(V1, C, C, 1)],
    ]
    rows = []
    for n, logs in enumerate(steps):
        tx = {"hash": txhash(n), "from": A, "to": FORGE if n == 3 else V1, "value": 60 if n == 0 else 0, "logs": logs}
        rows.append((f"raw/{100 + n}.json", 0, block_doc(100 + n, 1772323200 + 60 * n, [tx]), n))
    out = tempfile.mkdtemp(prefix="holdings-")
    write_tables(spark, out, rows, os.path.join(data_dir, "sf0.001"))
    return out


def test_history_tells_how_tokens_were_acquired(spark, folder):
    rows = jobs.token_ownership_history(spark, folder).collect()
    minute = lambda t: t and int((t - dt.datetime(2026, 3, 1)).total_seconds()) // 60
    price = lambda p: None if p is None else int(p)
    got = {(r["nft_id"], minute(r["acquired_at"])): (r["owner"], r["acquired_by"], price(r["price"]), minute(r["released_at"]), r["released_to"]) for r in rows}
    first = min(minute(r["acquired_at"]) for r in rows)
    at = lambda n: first + n
    assert got == {
        ("1", at(0)): (A, "mint", 30, at(1), B),
        ("2", at(0)): (A, "mint", 30, None, None),
        ("1", at(1)): (B, "trade", 500, at(2), C),
        ("1", at(2)): (C, "transfer", None, at(4), C),
        ("70", at(3)): (A, "upgrade", 11, None, None),
        ("1", at(4)): (C, "transfer", None, None, None),
    }


def test_approvals_are_read_from_blocks(spark, folder):
    got = {(r["owner"], r["operator"]): (r["for_all"], r["tokens"], r["known"]) for r in jobs.exposed_tokens(spark, folder).collect()}
    # the right to token 1 ended when it moved, and D's was taken back
    assert got == {(A, POOL): (True, 1, True), (A, C): (False, 1, False)}


@pytest.fixture(scope="module")
def moves() -> list[tuple]:
    """A busy token, burns, and a block whose time lies before that of the block below it."""
    pick, rows = random.Random(3), []
    for n in range(400):
        collection, token = (V1, "1") if n % 3 else (pick.choice([V1, V2]), str(pick.randrange(9)))
        at = START + dt.timedelta(seconds=n * 50 - (500 if n % 40 == 0 else 0))
        rows.append((n * 3 // 2, n % 7, at, collection, token, ZERO if pick.random() < 0.1 else wallet(pick.randrange(1, 6))))
    return rows


@pytest.mark.parametrize("amount, hours", [(10**21, None), (7, (1, 3)), (10**37, None)])
def test_rewards_equal_a_walk_along_each_token(spark, moves, amount, hours):
    start, end = (START + dt.timedelta(hours=h) for h in hours) if hours else (min(r[2] for r in moves), max(r[2] for r in moves))
    tokens, held = defaultdict(list), defaultdict(lambda: defaultdict(int))
    for r in sorted(moves):
        tokens[r[3], r[4]].append((r[2], r[5]))
    for (collection, _), owners in tokens.items():
        for (since, owner), (until, _) in zip(owners, [*owners[1:], (end, None)]):
            seconds = int((min(until, end) - max(since, start)).total_seconds())
            if owner != ZERO and seconds > 0:
                held[collection][owner] += seconds
    want = {}
    for collection, wallets in held.items():
        total = sum(wallets.values())
        shares = {w: amount * s // total for w, s in wallets.items()}
        shares[min(wallets, key=lambda w: (-wallets[w], w))] += amount - sum(shares.values())
        want |= {(collection, w): (wallets[w], shares[w]) for w in wallets}
    transfers = spark.createDataFrame(moves, TRANSFERS).repartition(4)
    given = (start, end) if hours else (None, None)
    for width in (50, 100_000):
        got = holdings.holder_rewards(transfers, amount, *given, width).collect()
        assert {(r["nft_address"], r["wallet"]): (r["token_seconds"], int(r["reward"])) for r in got} == want
    assert holdings.holder_rewards(transfers.limit(0)).count() == 0


def test_exposure_equals_a_list_of_tokens_per_operator(spark, moves):
    pick = random.Random(4)
    approvals = []
    for n in range(300):
        token = str(pick.randrange(9)) if n % 2 else None
        operator = ZERO if n % 11 == 0 else wallet(pick.randrange(20, 24))
        approvals.append((pick.randrange(600), 10 + n, pick.choice([V1, V2]), token, wallet(pick.randrange(1, 8)), operator, token is not None or pick.random() < 0.6))
    owner, single, for_all = {}, {}, {}
    for block, log, collection, token, *rest in sorted([(r[0], r[1], r[3], r[4], r[5]) for r in moves] + approvals, key=lambda r: r[:2]):
        if len(rest) == 1:
            owner[collection, token] = rest[0]
            single.pop((collection, token), None)
        elif token is None:
            for_all[collection, rest[0], rest[1]] = rest[2]
        else:
            single[collection, token] = rest[:2]
    movable = {right: {t for (c, t), o in owner.items() if (c, o) == right[:2]} for right, given in for_all.items() if given}
    for (collection, token), (by, operator) in single.items():
        movable.setdefault((collection, by, operator), set()).add(token)
    want = {right: (bool(for_all.get(right)), len(tokens), right[2] == wallet(21)) for right, tokens in movable.items() if right[2] != ZERO}
    registry = spark.createDataFrame([(wallet(21).upper().replace("X", "x"),)], "address string")
    got = holdings.exposed_tokens(spark.createDataFrame(approvals, APPROVALS), spark.createDataFrame(moves, TRANSFERS), registry).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
