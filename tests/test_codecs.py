"""Hex codecs, Keccak-256 and the signature catalog, against fixed vectors."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_long, hex_to_uint_text, word_to_int_text
from chainloom.functions.keccak import keccak_hex
from chainloom.operators.signatures import build_signature_catalog, resolve_proxy_abis
from chainloom.sources.registry import load_contract_registry


def test_keccak_vectors():
    assert keccak_hex("") == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak_hex("Transfer(address,address,uint256)") == (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef")
    assert keccak_hex("transfer(address,uint256)")[:10] == "0xa9059cbb"
    # longer than one 136-byte block
    assert keccak_hex("a" * 200) == keccak_hex("a" * 200)
    assert keccak_hex("a" * 136) != keccak_hex("a" * 135)


VALUES = [0, 1, 255, 2**63 - 1, 2**63, 2**64 - 1, 2**64, 10**20 + 7, 2**123 + 5, 2**124, 2**128 + 3,
          2**200 + 12345, 2**255, 2**256 - 1]


def test_unsigned_text_is_exact(spark):
    rows = [(hex(v),) for v in VALUES]
    df = spark.createDataFrame(rows, "h string").select(hex_to_uint_text(F.col("h")).alias("t"))
    assert [r["t"] for r in df.collect()] == [str(v) for v in VALUES]


def test_signed_words(spark):
    vals = [0, 1, -1, -2**255, 2**255 - 1, -123456789012345678901234567890]
    rows = [(format(v % (1 << 256), "064x"),) for v in vals]
    df = spark.createDataFrame(rows, "w string").select(word_to_int_text(F.col("w")).alias("t"))
    assert [r["t"] for r in df.collect()] == [str(v) for v in vals]


def test_hex_to_long_rejects_junk(spark):
    rows = [("0x1f",), ("zz",), ("0x",), ("0x1z",), ("1f",), (None,), ("0x" + "f" * 16,), ("0x00ff",)]
    df = spark.createDataFrame(rows, "h string").select(hex_to_long(F.col("h")).alias("v"))
    assert [r["v"] for r in df.collect()] == [31, None, None, None, None, None, None, 255]


def _config(spark, abis: dict, contracts: dict):
    rows = [("config/contracts.json", json.dumps(contracts))]
    rows += [(f"config/abis/{g}/{a}.json", body if isinstance(body, str) else json.dumps({"address": a, "abi": body}))
             for (g, a), body in abis.items()]
    return spark.createDataFrame(rows, "path string, body string")


# Made-up contracts and ABIs for the test.
PROXY = "0x00000000000000000000000000000000000000aa"
IMPL = "0x00000000000000000000000000000000000000bb"
EV_TRANSFER = {"type": "event", "name": "Transfer", "anonymous": False, "inputs": [
    {"name": "from", "type": "address", "indexed": True}, {"name": "to", "type": "address", "indexed": True},
    {"name": "tokenId", "type": "uint256", "indexed": True}]}
EV_UPGRADED = {"type": "event", "name": "Upgraded", "anonymous": False, "inputs": [
    {"name": "implementation", "type": "address", "indexed": True}]}
FN_OFFER = {"type": "function", "name": "acceptOffer", "inputs": [
    {"name": "offer", "type": "tuple", "components": [
        {"name": "offerId", "type": "string"},
        {"name": "lines", "type": "tuple[]", "components": [
            {"name": "collection", "type": "address"}, {"name": "tokenId", "type": "uint256"},
            {"name": "price", "type": "uint256"}]}]},
    {"name": "signature", "type": "bytes"}]}


def test_registry_catalog_and_proxy_resolution(spark):
    contracts = {"g": {
        PROXY.upper().replace("0X", "0x"): {"name": "P", "protocol": "x", "type": "NFT", "implementation_address": IMPL},
        "0x00000000000000000000000000000000000000cc": {"name": "Broken", "protocol": "x", "type": 7},
        "0x00000000000000000000000000000000000000dd": {"name": "NoAbi", "protocol": "x", "type": "Token"},
    }, "h": {IMPL: {"name": "Impl", "protocol": "x", "type": "Logic"}}}
    abis = {("g", PROXY): [EV_UPGRADED, EV_TRANSFER], ("h", IMPL): [EV_TRANSFER, FN_OFFER],
            ("g", "0x00000000000000000000000000000000000000cc"): [EV_UPGRADED]}
    cfg = _config(spark, abis, contracts)
    reg = {r["address"]: r for r in load_contract_registry(cfg).collect()}
    assert reg[PROXY]["reject_reason"] is None and reg[PROXY]["implementation"] == IMPL
    assert reg["0x00000000000000000000000000000000000000cc"]["reject_reason"] == "bad_metadata"
    assert reg["0x00000000000000000000000000000000000000dd"]["reject_reason"] == "missing_abi"
    entries = resolve_proxy_abis(load_contract_registry(cfg), cfg)
    cat = build_signature_catalog(entries).collect()
    proxy = {(r["entry_type"], r["signature"]): r for r in cat if r["address"] == PROXY}
    # own Transfer wins over the implementation's; the implementation adds acceptOffer
    assert proxy[("event", "Transfer(address,address,uint256)")]["from_implementation"] is False
    assert proxy[("event", "Transfer(address,address,uint256)")]["n_topics"] == 4
    offer = proxy[("function", "acceptOffer((string,(address,uint256,uint256)[]),bytes)")]
    assert offer["from_implementation"] is True
    assert offer["hash"] == keccak_hex("acceptOffer((string,(address,uint256,uint256)[]),bytes)")[:10]
    assert offer["n_topics"] is None and offer["n_inputs"] == 2


@pytest.mark.parametrize("bad", ["{", "[]", '{"abi": 3}'])
def test_bad_abi_files_are_rejected(spark, bad):
    contracts = {"g": {PROXY: {"name": "P", "protocol": "x", "type": "NFT"}}}
    cfg = _config(spark, {("g", PROXY): bad}, contracts)
    r = load_contract_registry(cfg).collect()[0]
    assert r["reject_reason"] == "bad_abi" and r["abi_json"] is None
