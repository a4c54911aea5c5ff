"""Building raw block documents for tests.

Every hash, wallet and value made here is made up for the tests; contract
addresses are those of the test tables' registry.
"""

from __future__ import annotations

import json

from chainloom.functions.keccak import keccak_hex
from tests.abi_encoding import encode_seq, topic_of

ZERO = "0x0000000000000000000000000000000000000000"
V1 = "0x808668ad3595aea79a6f7bf3d7325efc467b320a"
V2 = "0xf0c100d3792c61bdbba48a8161f2bff54513cffa"
PRIME = "0xe8a46a506c33dce2da228c01e56257fccba227ec"
FORGE = "0xc3c402d3a7387a0ab4e37a3cc19adb9a435fa584"
POOL = "0xa9c9291970fe4b139408e763be1bcab873f91d50"
EXCHANGE = "0x99b888d39167f4ef5635085468cec866bdb6b064"
WGAS = "0xe1c7d22c6a865ff495488c5214a711b8ea5c1d58"

T_TRANSFER = keccak_hex("Transfer(address,address,uint256)")
T_SALE = keccak_hex("Sale(address,address,address,uint256,uint256)")
T_ROYALTY = keccak_hex("RoyaltyPaid(address,uint256,address,uint256)")
T_OFFER = keccak_hex("OfferTaken(address,uint256,address,string,uint256)")
T_FORGE = keccak_hex("ForgeUpgrade(uint256)")


def wallet(n: int) -> str:
    return "0x" + format(n, "040x")


def txhash(n: int) -> str:
    return "0x" + format(n, "064x")


def nft_transfer(contract, frm, to, token_id):
    return {"address": contract, "topics": [T_TRANSFER, topic_of("address", frm), topic_of("address", to),
                                            topic_of("uint256", token_id)], "data": "0x"}


def token_transfer(contract, frm, to, value):
    return {"address": contract, "topics": [T_TRANSFER, topic_of("address", frm), topic_of("address", to)],
            "data": "0x" + encode_seq([("uint256", value, None)]).hex()}


def sale(collection, buyer, seller, token_id, price):
    return {"address": POOL, "topics": [T_SALE, topic_of("address", collection), topic_of("address", buyer),
                                        topic_of("address", seller)],
            "data": "0x" + encode_seq([("uint256", token_id, None), ("uint256", price, None)]).hex()}


def royalty(contract, collection, token_id, receiver, amount):
    return {"address": contract, "topics": [T_ROYALTY, topic_of("address", collection), topic_of("uint256", token_id)],
            "data": "0x" + encode_seq([("address", receiver, None), ("uint256", amount, None)]).hex()}


def offer_taken(collection, token_id, seller, offer_id, price):
    return {"address": EXCHANGE, "topics": [T_OFFER, topic_of("address", collection), topic_of("uint256", token_id),
                                            topic_of("address", seller)],
            "data": "0x" + encode_seq([("string", offer_id, None), ("uint256", price, None)]).hex()}


def forge_upgrade(amount):
    return {"address": FORGE, "topics": [T_FORGE], "data": "0x" + encode_seq([("uint256", amount, None)]).hex()}


def block_doc(number: int, timestamp: int, txs: list[dict]) -> str:
    """A strictly valid raw document; each tx dict has hash, from, to, value, status, logs."""
    bh = txhash(10**6 + number)
    transactions, receipts = [], []
    log_index = 0
    for i, t in enumerate(txs):
        transactions.append({
            "accessList": [], "blockHash": bh, "blockNumber": hex(number), "chainId": "0xa86a",
            "from": t["from"], "gas": "0x5208", "gasPrice": "0x1", "hash": t["hash"], "input": t.get("input", "0x"),
            "maxFeePerGas": "0x2", "maxPriorityFeePerGas": "0x1", "nonce": hex(i), "r": "0x1", "s": "0x2",
            "to": t["to"], "transactionIndex": hex(i), "type": "0x2", "v": "0x0", "value": hex(t.get("value", 0)),
        })
        logs = []
        for lg in t.get("logs", []):
            logs.append({
                "address": lg["address"], "blockHash": bh, "blockNumber": hex(number), "data": lg["data"],
                "logIndex": hex(log_index), "removed": lg.get("removed", False), "topics": lg["topics"],
                "transactionHash": t["hash"], "transactionIndex": hex(i),
            })
            log_index += 1
        receipts.append({
            "blockHash": bh, "blockNumber": hex(number), "contractAddress": None, "cumulativeGasUsed": "0x5208",
            "effectiveGasPrice": "0x3", "from": t["from"], "gasUsed": hex(t.get("gas_used", 21000)), "logs": logs,
            "logsBloom": "0x00", "status": t.get("status", "0x1"), "to": t["to"], "transactionHash": t["hash"],
            "transactionIndex": hex(i), "type": "0x2",
        })
    return json.dumps({"block": hex(number), "timestamp": hex(timestamp), "transactions": transactions,
                       "receipts": receipts})


def write_tables(spark, folder: str, block_rows: list[tuple], config_folder: str) -> None:
    """Write ``block_files`` rows (path, line_no, body, landed_at) and copy the config table."""
    import datetime as dt

    rows = [(p, n, b, dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)) for p, n, b, h in block_rows]
    spark.createDataFrame(rows, "path string, line_no int, body string, landed_at timestamp").coalesce(1).write.parquet(
        f"{folder}/block_files.parquet")
    spark.read.parquet(f"{config_folder}/config_files.parquet").coalesce(1).write.parquet(
        f"{folder}/config_files.parquet")
