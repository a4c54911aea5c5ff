"""Exact duplicates by progressive refinement.

Texts are compared without their blanks. A first pass groups documents by
length and a hash of the first characters, which needs only narrow rows.
Only documents of groups with several members go on: the full text is
hashed for them, and the hashes form the groups of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import BLANK, row_key, salted_join, whole_text
from chainloom.session import ensure_checkpoint_dir

#: Characters covered by the prefix hash.
PREFIX = 128


def unspaced(text: Column) -> Column:
    """The text without blanks."""
    return F.regexp_replace(text, BLANK + "+", "")


def text_hash(text: Column) -> Column:
    """SHA-256 of the text without blanks, in lower-case hexadecimal."""
    return F.sha2(unspaced(text), 256)


def _candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``chars`` and ``text_sha256`` of the rows that share length and prefix with another."""
    bare = docs.select("doc_id", whole_text().alias("text")).withColumn("bare", unspaced(F.col("text")))
    keyed = bare.select(
        "doc_id",
        "text",
        F.char_length("bare").alias("length"),
        F.xxhash64(F.substring("bare", 1, PREFIX)).alias("prefix"),
    )
    shared = keyed.groupBy("length", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = salted_join(keyed, shared, ["length", "prefix"], "left_semi")
    return candidates.select("doc_id", F.char_length("text").alias("chars"), text_hash(F.col("text")).alias("text_sha256"))


def _groups(hashed: DataFrame) -> DataFrame:
    return (
        hashed.groupBy("text_sha256")
        .agg(F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """``text_sha256``, ``keep_id`` and ``group_size`` of each text that several rows share.

    The row with the longest original text stays, and of these the one with
    the smallest ``doc_id``. A null text counts as empty.
    """
    return _groups(_candidates(docs))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    A text that no other row has keeps itself. Rows repeated under one
    ``doc_id`` count as copies of each other and carry the same marks. An
    empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` are not read.
    """
    hashed = docs.select("doc_id", text_hash(whole_text()).alias("text_sha256"))
    return salted_join(hashed, copy_groups(docs), ["text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts one row stays, with all its columns.

    Only texts that share length and prefix with another are hashed in full.
    Ids may be null, which counts as the largest, or stand for several texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("row"))
    hashed = _candidates(docs.select(name.alias("doc_id"), "text")).checkpoint()
    copies = salted_join(hashed, _groups(hashed), ["text_sha256"], "inner")
    dropped = copies.where("doc_id.row != keep_id.row").select(F.col("doc_id.row").alias("_row"))
    return docs.withColumn("_row", row_key()).join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)
