"""Pairing transactions with receipts inside each block document.

Transactions and receipts of one block sit in the same row, so pairing is
done in the row with array functions: no shuffle, no join. For a hash that
repeats on one side the last occurrence in array order is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_positions(arr: Column, hash_field: str) -> Column:
    """array<struct<h, pos>>: each lower-cased hash once, at its last position.

    Sorting by (hash, position) and keeping an entry when the next one has a
    different hash is O(n log n) per document.
    """
    entries = F.filter(
        F.transform(arr, lambda x, i: F.struct(F.lower(x[hash_field]).alias("h"), i.alias("pos"))),
        lambda e: e["h"].isNotNull(),
    )
    s = F.array_sort(entries)
    nxt = F.slice(s, 2, F.greatest(F.size(s), F.lit(1)))
    kept = F.zip_with(s, nxt, lambda a, b: F.when(b.isNull() | (b["h"] != a["h"]), a))
    return F.filter(kept, lambda x: x.isNotNull() & x["h"].isNotNull())


def pairs(blk: Column) -> Column:
    """array<struct<h, tx_pos, rc_pos>> of hashes present on both sides."""
    tx_last = last_positions(blk["transactions"], "hash")
    rc_last = last_positions(blk["receipts"], "transactionHash")
    rc_map = F.map_from_entries(rc_last)
    return F.filter(
        F.transform(tx_last, lambda x: F.struct(
            x["h"].alias("h"), x["pos"].alias("tx_pos"),
            F.try_element_at(rc_map, x["h"]).alias("rc_pos"),
        )),
        lambda p: p["rc_pos"].isNotNull(),
    )


def tx_position_map(blk: Column) -> Column:
    """map<hash, last transaction position> of a document."""
    return F.map_from_entries(last_positions(blk["transactions"], "hash"))


def join_tx_receipts(docs: DataFrame) -> DataFrame:
    """One row per (path, line_no, tx_hash) present on both sides.

    ``docs`` are typed documents (``documents.valid_typed_documents``). A
    document with an empty transaction or receipt array yields no row.
    """
    x = docs.select(
        "path", "line_no", "block_number", F.explode(pairs(F.col("blk"))).alias("p")
    )
    return x.select(
        "path", "line_no", "block_number",
        F.col("p.h").alias("tx_hash"),
        F.col("p.tx_pos").cast("int").alias("tx_position"),
        F.col("p.rc_pos").cast("int").alias("receipt_position"),
    )


def reconcile_tx_receipts(docs: DataFrame) -> DataFrame:
    """Hashes present in only one of a document's transactions and receipts."""
    tx = F.filter(F.transform("blk.transactions", lambda t: F.lower(t["hash"])), lambda h: h.isNotNull())
    rc = F.filter(F.transform("blk.receipts", lambda r: F.lower(r["transactionHash"])), lambda h: h.isNotNull())
    tx_only = F.transform(F.array_except(tx, rc), lambda h: F.struct(h.alias("h"), F.lit("tx_only").alias("side")))
    rc_only = F.transform(F.array_except(rc, tx), lambda h: F.struct(h.alias("h"), F.lit("receipt_only").alias("side")))
    x = docs.select("path", "line_no", "block_number", F.explode(F.concat(tx_only, rc_only)).alias("d"))
    return x.select("path", "line_no", "block_number", F.col("d.h").alias("tx_hash"), F.col("d.side").alias("side"))
