"""Typed transaction, receipt and log tables from block documents.

Input is the output of ``documents.block_documents`` (valid documents, one
per payload block). Hex numbers become BIGINT, wei amounts
``decimal(38,0)``, hex seconds UTC timestamps; invalid hex gives null.
Every table keeps ``path`` and ``line_no`` of its document so later jobs can
tell which document a row came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_decimal, hex_to_long
from chainloom.operators.pairing import last_positions, tx_position_map

TRANSACTION_COLUMNS = [
    "block_number", "position", "tx_hash", "transaction_index", "from_address", "to_address",
    "value_wei", "gas", "gas_price_wei", "nonce", "tx_type", "input", "block_timestamp",
]
RECEIPT_COLUMNS = [
    "block_number", "position", "tx_hash", "status_code", "success", "gas_used",
    "cumulative_gas_used", "effective_gas_price_wei", "contract_address", "n_logs",
]
LOG_COLUMNS = [
    "block_number", "tx_hash", "log_index", "address", "topic0", "n_topics", "topics",
    "data", "removed",
]


def _each(docs: DataFrame, items: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of every document with each of its ``items`` as ``name`` and their ``position``.

    With posexplode() Spark would look for empty arrays before the documents
    are typed, and so type each several times.
    """
    return docs.select(*columns, F.posexplode_outer(items).alias("position", name)).where("position IS NOT NULL")


def flatten_transactions(block_docs: DataFrame) -> DataFrame:
    """One row per (block_number, transaction position)."""
    x = _each(block_docs, "blk.transactions", "t", "path", "line_no", "block_number", "block_timestamp", "process_ok")
    t = F.col("t")
    return x.select(
        "block_number",
        F.col("position").cast("int").alias("position"),
        F.lower(t["hash"]).alias("tx_hash"),
        hex_to_long(t["transactionIndex"]).alias("transaction_index"),
        F.lower(t["from"]).alias("from_address"),
        F.lower(t["to"]).alias("to_address"),
        hex_to_decimal(t["value"]).alias("value_wei"),
        hex_to_long(t["gas"]).alias("gas"),
        hex_to_decimal(t["gasPrice"]).alias("gas_price_wei"),
        hex_to_long(t["nonce"]).alias("nonce"),
        hex_to_long(t["type"]).alias("tx_type"),
        t["input"].alias("input"),
        "block_timestamp",
        "path", "line_no", "process_ok",
    )


def receipt_success(status) -> F.Column:
    """True for status exactly ``0x1``, false for exactly ``0x0``, else null."""
    return F.when(status == "0x1", F.lit(True)).when(status == "0x0", F.lit(False))


def flatten_receipts(block_docs: DataFrame) -> DataFrame:
    """One row per (block_number, receipt position)."""
    x = _each(block_docs, "blk.receipts", "r", "path", "line_no", "block_number", "block_timestamp", "process_ok")
    r = F.col("r")
    return x.select(
        "block_number",
        F.col("position").cast("int").alias("position"),
        F.lower(r["transactionHash"]).alias("tx_hash"),
        hex_to_long(r["status"]).alias("status_code"),
        receipt_success(r["status"]).alias("success"),
        hex_to_long(r["gasUsed"]).alias("gas_used"),
        hex_to_long(r["cumulativeGasUsed"]).alias("cumulative_gas_used"),
        hex_to_decimal(r["effectiveGasPrice"]).alias("effective_gas_price_wei"),
        F.lower(r["contractAddress"]).alias("contract_address"),
        F.size(r["logs"]).cast("int").alias("n_logs"),
        "block_timestamp",
        "path", "line_no", "process_ok",
    )


def flatten_logs(block_docs: DataFrame) -> DataFrame:
    """One row per log, keyed by (block_number, tx_hash, log_index).

    Each log also carries its transaction's sender, callee and value
    (``tx_from``, ``tx_to``, ``tx_value_wei``), found by pairing inside the
    document, so event jobs need no join back to transactions.
    """
    docs = block_docs.select(
        "path", "line_no", "block_number", "block_timestamp", "process_ok",
        F.col("blk.transactions").alias("txs"),
        F.col("blk.receipts").alias("receipts"),
        tx_position_map(F.col("blk")).alias("tx_pos"),
        F.map_from_entries(last_positions(F.col("blk.receipts"), "transactionHash")).alias("rc_pos"),
    )
    x = _each(docs, "receipts", "r", *docs.drop("receipts").columns).where(
        # a receipt repeated under one hash: only the last one's logs count (with == Spark would look for null maps first)
        F.try_element_at(F.col("rc_pos"), F.lower(F.col("r.transactionHash"))).eqNullSafe(F.col("position"))
    ).select(
        "path", "line_no", "block_number", "block_timestamp", "process_ok", F.col("position").alias("receipt_position"),
        F.lower(F.col("r.transactionHash")).alias("tx_hash"),
        receipt_success(F.col("r.status")).alias("tx_success"),
        F.try_element_at(
            F.col("txs"), F.try_element_at(F.col("tx_pos"), F.lower(F.col("r.transactionHash"))) + 1
        ).alias("tx"),
        F.explode("r.logs").alias("lg"),
    )
    lg = F.col("lg")
    return x.select(
        "block_number",
        "tx_hash",
        hex_to_long(lg["logIndex"]).alias("log_index"),
        F.lower(lg["address"]).alias("address"),
        F.try_element_at(lg["topics"], F.lit(1)).alias("topic0"),
        F.size(lg["topics"]).cast("int").alias("n_topics"),
        lg["topics"].alias("topics"),
        lg["data"].alias("data"),
        lg["removed"].alias("removed"),
        "block_timestamp", "tx_success", "receipt_position",
        F.col("tx").isNotNull().alias("tx_paired"),
        F.lower(F.col("tx.from")).alias("tx_from"),
        F.lower(F.col("tx.to")).alias("tx_to"),
        hex_to_decimal(F.col("tx.value")).alias("tx_value_wei"),
        "path", "line_no", "process_ok",
    )
