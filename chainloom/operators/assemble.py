"""Decoded transactions and blocks, assembled document by document.

A block document holds its transactions and receipts side by side, so
pairing happens inside the row. The call and every log of a pair are decoded
by broadcast joins to the signature catalog, and the logs are folded back
into a map per transaction. The fold groups by keys that include the block
number, which the documents are already hash-partitioned by from the
one-document-per-block step, so Spark can group without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_decimal, hex_to_long
from chainloom.operators.decode import decode_calls, decode_logs
from chainloom.operators.flatten import receipt_success
from chainloom.operators.pairing import pairs

LOG_VALUE_FIELDS = [
    "type", "index", "removed", "contract", "signature", "name", "attributes", "topics", "data", "decode_error",
]
FUNCTION_FIELDS = ["type", "selector", "name", "args", "data"]


def paired_rows(docs: DataFrame) -> DataFrame:
    """One row per transaction paired with its receipt, with both raw structs.

    ``docs`` are typed documents. Carries path, line_no, block_number,
    block_timestamp, tx_hash, tx_position, receipt_position, ``tx`` and
    ``rc``, plus ``status_ok`` (receipt status exactly 0x0 or 0x1).
    """
    # explode() would make Spark look for empty arrays before the documents are typed, and so type and pair them again
    x = docs.select(
        "path", "line_no", "block_number", "block_timestamp",
        F.col("blk.transactions").alias("txs"), F.col("blk.receipts").alias("rcs"),
        pairs(F.col("blk")).alias("ps"),
    ).select(
        "path", "line_no", "block_number", "block_timestamp", "txs", "rcs", F.explode_outer("ps").alias("p"),
    ).where("p IS NOT NULL")
    return x.select(
        "path", "line_no", "block_number", "block_timestamp",
        F.col("p.h").alias("tx_hash"),
        F.col("p.tx_pos").cast("int").alias("tx_position"),
        F.col("p.rc_pos").cast("int").alias("receipt_position"),
        F.element_at("txs", F.col("p.tx_pos") + 1).alias("tx"),
        F.element_at("rcs", F.col("p.rc_pos") + 1).alias("rc"),
    ).withColumn("status_ok", F.col("rc.status").isin("0x0", "0x1"))


def paired_gas(docs: DataFrame) -> DataFrame:
    """Per paired transaction: callee, block time, gas used and effective gas price."""
    p = paired_rows(docs)
    return p.select(
        "block_number", "tx_hash",
        F.lower(F.col("tx.to")).alias("to_address"),
        "block_timestamp",
        hex_to_long(F.col("rc.gasUsed")).alias("gas_used"),
        hex_to_decimal(F.col("rc.effectiveGasPrice")).alias("effective_gas_price_wei"),
    )


def _log_key(tx_hash: Column, log_index: Column, raw_index: Column) -> Column:
    return F.concat(tx_hash, F.lit("_"), F.coalesce(log_index.cast("string"), raw_index))


def _last_entry_per_key(entries: Column) -> Column:
    """Map entries with each key once, keeping the last; sorted by key."""
    s = F.array_sort(
        entries, lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)
    )
    nxt = F.slice(s, 2, F.greatest(F.size(s), F.lit(1)))
    kept = F.zip_with(s, nxt, lambda a, b: F.when(b.isNull() | (b["key"] != a["key"]), a))
    return F.filter(kept, lambda e: e.isNotNull())


def assemble_transactions(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One decoded record per paired transaction with a 0x0 or 0x1 status.

    ``function`` is the decoded or encoded call; ``logs`` maps
    ``tx_hash_logIndex`` to the decoded or encoded log (empty when the
    receipt has none). Logs are decoded and folded back per transaction
    first; the fold groups by keys that include the block number the
    documents are already partitioned by, so it adds no shuffle. Calls are
    decoded after it, so the Arrow step for nested call arguments (which
    hides the partitioning from the planner) comes after the fold.
    """
    p = paired_rows(docs).where("status_ok")
    x = p.select(
        "path", "line_no", "block_number", "tx_hash",
        F.struct("tx.transactionIndex", "tx.from", "tx.to", "tx.input").alias("tx"),
        receipt_success(F.col("rc.status")).alias("tx_success"),
        F.posexplode_outer("rc.logs").alias("n", "lg"),
    )
    lg = F.col("lg")
    # the first log's row carries the call, which can be long, for all of them
    first = F.coalesce("n", F.lit(0)) == 0
    logs_in = x.select(
        "path", "line_no", "block_number", "tx_hash", F.when(first, F.col("tx")).alias("tx"), "tx_success",
        lg.isNotNull().alias("has_log"),
        lg["logIndex"].alias("raw_index"),
        hex_to_long(lg["logIndex"]).alias("log_index"),
        F.lower(lg["address"]).alias("address"),
        F.try_element_at(lg["topics"], F.lit(1)).alias("topic0"),
        F.size(lg["topics"]).cast("int").alias("n_topics"),
        lg["topics"].alias("topics"),
        lg["data"].alias("data"),
        lg["removed"].alias("removed"),
    )
    dl = decode_logs(logs_in, catalog)
    entry = F.when(
        F.col("has_log"),
        F.struct(
            _log_key(F.col("tx_hash"), F.col("log_index"), F.col("raw_index")).alias("key"),
            F.struct(
                "type", F.col("log_index").try_cast("int").alias("index"), "removed", "contract", "signature", "name",
                "attributes", "topics", "data", "decode_error",
            ).alias("value"),
        ),
    )
    g = dl.groupBy("block_number", "path", "line_no", "tx_hash").agg(
        F.first("tx", ignorenulls=True).alias("tx"),
        F.first("tx_success").alias("tx_success"),
        F.collect_list(entry).alias("_entries"),
    )
    calls_in = g.select(
        "path", "line_no", "block_number", "tx_hash", "tx_success", "_entries",
        F.lit(0).alias("position"),
        hex_to_long(F.col("tx.transactionIndex")).try_cast("int").alias("index"),
        F.lower(F.col("tx.from")).alias("origin_from"),
        F.lower(F.col("tx.to")).alias("to_address"),
        F.col("tx.input").alias("input"),
    )
    calls = decode_calls(calls_in, catalog)
    fn = F.struct(*[F.col(c) for c in FUNCTION_FIELDS])
    return calls.select(
        "path", "line_no", "block_number", "tx_hash", "index", "origin_from",
        F.col("to_address").alias("origin_to"), "tx_success", fn.alias("function"),
        F.map_from_entries(_last_entry_per_key(F.col("_entries"))).alias("logs"),
    )


def dropped_transactions(docs: DataFrame) -> DataFrame:
    """Pairs left out of a decoded block because the receipt status is not 0x0 or 0x1."""
    p = paired_rows(docs).where(~F.coalesce(F.col("status_ok"), F.lit(False)))
    return p.select(
        "path", "line_no", "block_number", "tx_hash",
        F.concat(F.lit("receipt status "), F.coalesce(F.col("rc.status"), F.lit("null")),
                 F.lit(" is neither 0x0 nor 0x1")).alias("error_message"),
    )


def assemble_blocks(transactions: DataFrame, docs: DataFrame) -> DataFrame:
    """Decoded transactions nested under their block, ordered by transaction index.

    Documents that decode to no transaction keep an empty array.
    """
    tx = F.struct(
        "tx_hash", "index", "origin_from", "origin_to", "function", "tx_success", "logs",
    )
    g = transactions.groupBy("path", "line_no").agg(F.collect_list(tx).alias("_txs"))
    base = docs.select("path", "line_no", "block_number", F.col("block_timestamp").alias("timestamp"))
    j = base.join(g, ["path", "line_no"], "left")
    ordered = F.array_sort(
        F.coalesce(F.col("_txs"), F.array()),
        lambda a, b: F.when(a["index"] < b["index"], -1).when(a["index"] > b["index"], 1).otherwise(
            F.when(a["tx_hash"] < b["tx_hash"], -1).when(a["tx_hash"] > b["tx_hash"], 1).otherwise(0)
        ),
    )
    return j.select("path", "line_no", "block_number", "timestamp", ordered.alias("transactions"))
