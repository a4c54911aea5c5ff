"""Decoding logs and calls: round trips through an independent encoder, and odd rows."""

from __future__ import annotations

import json

from chainloom.functions.keccak import keccak_hex
from chainloom.operators.decode import decode_calls, decode_logs
from chainloom.operators.signatures import build_signature_catalog, resolve_proxy_abis
from chainloom.sources.registry import load_contract_registry
from tests.abi_encoding import encode_seq, topic_of

# Made-up contract, wallets and values for the test.
C = "0x00000000000000000000000000000000000000aa"
A = "0x1111111111111111111111111111111111111111"
B = "0x2222222222222222222222222222222222222222"
TRANSFER = {"type": "event", "name": "Transfer", "anonymous": False, "inputs": [
    {"name": "from", "type": "address", "indexed": True}, {"name": "to", "type": "address", "indexed": True},
    {"name": "tokenId", "type": "uint256", "indexed": True}]}
LISTED = {"type": "event", "name": "Listed", "anonymous": False, "inputs": [
    {"name": "seller", "type": "address", "indexed": True}, {"name": "offerId", "type": "string", "indexed": False},
    {"name": "", "type": "uint256", "indexed": False}, {"name": "ok", "type": "bool", "indexed": False}]}
OFFER = {"type": "function", "name": "acceptOffer", "inputs": [
    {"name": "offer", "type": "tuple", "components": [
        {"name": "offerId", "type": "string"},
        {"name": "lines", "type": "tuple[]", "components": [
            {"name": "collection", "type": "address"}, {"name": "tokenId", "type": "uint256"},
            {"name": "price", "type": "uint256"}]}]},
    {"name": "signature", "type": "bytes"}]}
BUY = {"type": "function", "name": "buy", "inputs": [
    {"name": "collection", "type": "address"}, {"name": "tokenId", "type": "uint256"}]}


def catalog(spark):
    contracts = {"g": {C: {"name": "Market", "protocol": "x", "type": "NFT Marketplace"}}}
    rows = [("config/contracts.json", json.dumps(contracts)),
            (f"config/abis/g/{C}.json", json.dumps({"address": C, "abi": [TRANSFER, LISTED, OFFER, BUY]}))]
    cfg = spark.createDataFrame(rows, "path string, body string")
    return build_signature_catalog(resolve_proxy_abis(load_contract_registry(cfg), cfg))


LOG_SCHEMA = (
    "block_number bigint, tx_hash string, log_index bigint, address string, topic0 string, n_topics int, "
    "topics array<string>, data string, removed boolean"
)


def _log(i, address, topics, data):
    return (1, "0xt", i, address, topics[0] if topics else None, len(topics), topics, data, False)


def test_logs_round_trip_and_odd_rows(spark):
    t0 = keccak_hex("Transfer(address,address,uint256)")
    l0 = keccak_hex("Listed(address,string,uint256,bool)")
    big = 2**200 + 7
    listed_data = "0x" + encode_seq([("string", "ofr-é-1", None), ("uint256", 10**21, None), ("bool", True, None)]).hex()
    rows = [
        _log(0, C, [t0, topic_of("address", A), topic_of("address", B), topic_of("uint256", big)], "0x"),
        _log(1, C, [l0, topic_of("address", A)], listed_data),
        _log(2, C, [l0, topic_of("address", A)], listed_data[:100]),            # data cut short
        _log(3, C, [t0, topic_of("address", A), topic_of("address", B)], "0x" + "00" * 32),  # 3-topic Transfer
        _log(4, B, [t0, topic_of("address", A), topic_of("address", B), topic_of("uint256", 1)], "0x"),
        _log(5, C, [], "0x"),                                                    # no topics
    ]
    out = {r["log_index"]: r for r in decode_logs(spark.createDataFrame(rows, LOG_SCHEMA), catalog(spark)).collect()}
    t = out[0]
    assert t["type"] == "decoded" and t["name"] == "Transfer" and t["topics"] is None
    assert t["attributes"] == {"from": A, "to": B, "tokenId": str(big)}
    assert out[1]["attributes"] == {"seller": A, "offerId": "ofr-é-1", "arg2": str(10**21), "ok": "true"}
    assert out[2]["type"] == "encoded" and out[2]["decode_error"] is not None and out[2]["data"] == listed_data[:100]
    assert out[3]["type"] == "encoded" and out[3]["decode_error"] is None
    assert out[4]["type"] == "encoded" and out[4]["contract"] == B
    assert out[5]["type"] == "encoded" and out[5]["signature"] is None


TX_SCHEMA = "block_number bigint, position int, tx_hash string, to_address string, input string"


def test_calls_round_trip_nested_and_odd_rows(spark):
    sel = keccak_hex("acceptOffer((string,(address,uint256,uint256)[]),bytes)")[:10]
    offer = {"offerId": "ofr-9", "lines": [{"collection": A, "tokenId": 5, "price": 10**20},
                                           {"collection": B, "tokenId": 2**70, "price": 1}]}
    comps = OFFER["inputs"][0]["components"]
    body = encode_seq([("tuple", offer, comps), ("bytes", "0xdeadbeef", None)]).hex()
    buy_sel = keccak_hex("buy(address,uint256)")[:10]
    buy_body = encode_seq([("address", A, None), ("uint256", 42, None)]).hex()
    rows = [
        (1, 0, "0xa", C, sel + body),
        (1, 1, "0xb", C, buy_sel + buy_body),
        (1, 2, "0xc", C, "0x"),
        (1, 3, "0xd", C, "0x12345678" + buy_body),          # unknown selector
        (1, 4, "0xe", None, buy_sel + buy_body),             # contract creation
        (1, 5, "0xf", C, buy_sel + buy_body[:64]),           # arguments cut short
        (1, 6, "0xg", C, (sel + body)[:200]),                # nested arguments cut short
    ]
    out = {r["position"]: r for r in decode_calls(spark.createDataFrame(rows, TX_SCHEMA), catalog(spark)).collect()}
    a = out[0]
    assert a["type"] == "decoded" and a["name"] == "acceptOffer" and a["selector"] == sel and a["data"] is None
    assert json.loads(a["args"]["offer"]) == {"offerId": "ofr-9", "lines": [
        {"collection": A, "tokenId": "5", "price": str(10**20)},
        {"collection": B, "tokenId": str(2**70), "price": "1"}]}
    assert a["args"]["signature"] == "0xdeadbeef"
    assert out[1]["args"] == {"collection": A, "tokenId": "42"}
    for p in (2, 3, 4, 5, 6):
        assert out[p]["type"] == "encoded" and out[p]["data"] == rows[p][4] and out[p]["args"] is None


def test_documents_are_typed_once(spark):
    """Typing and pairing a document is most of the work; no filter may repeat it."""
    from chainloom.operators.assemble import paired_rows
    from chainloom.operators.documents import latest_valid_per_block
    from tests.blocks import V1, block_doc, txhash, wallet

    docs = [("raw/7.json", 0, block_doc(7, 1772323200, [{"hash": txhash(n), "from": wallet(1), "to": V1} for n in (1, 2)])),
            ("raw/8.json", 0, block_doc(8, 1772323212, []))]
    files = spark.createDataFrame(docs, "path string, line_no int, body string").selectExpr("*", "timestamp'2026-03-01' AS landed_at")
    rows = paired_rows(latest_valid_per_block(files.repartition(2)))
    assert {r["tx_hash"] for r in rows.collect()} == {txhash(1), txhash(2)}
    filters = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
    assert filters and not any("try_variant_get" in line for line in filters)


def test_checks_are_made_once(spark):
    """Every later use reads a check's result instead of checking the document again."""
    from chainloom.plans.pipeline import evaluate_documents

    docs = spark.createDataFrame([("raw/7.json", 0, "{}")], "path string, line_no int, body string")
    checked = evaluate_documents(docs.selectExpr("*", "timestamp'2026-03-01' AS landed_at").repartition(2), None, True)
    assert [(r["stage"], r["error"]) for r in checked.collect()] == [("validation", "missing_key:block")]
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("missing_key:timestamp") == 1


def test_flattening_types_documents_once(spark):
    """No filter on a document's arrays may come before it is typed, as that would type it again."""
    from chainloom.operators.documents import latest_valid_per_block
    from chainloom.operators.flatten import flatten_logs, flatten_receipts, flatten_transactions
    from tests.blocks import V1, block_doc, nft_transfer, txhash, wallet

    logs = [nft_transfer(V1, A, B, n) for n in (1, 2, 3)]
    docs = [("raw/7.json", 0, block_doc(7, 1772323200, [{"hash": txhash(1), "from": wallet(1), "to": V1, "logs": logs}])),
            ("raw/8.json", 0, block_doc(8, 1772323212, []))]
    files = spark.createDataFrame(docs, "path string, line_no int, body string").selectExpr("*", "timestamp'2026-03-01' AS landed_at")
    chosen = latest_valid_per_block(files.repartition(2))
    for flatten, rows in ((flatten_transactions, 1), (flatten_receipts, 1), (flatten_logs, 3)):
        table = flatten(chosen)
        assert table.count() == rows
        filters = [line for line in table._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
        assert filters and not any("try_variant_get" in line for line in filters)
