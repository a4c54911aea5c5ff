"""Object names: block numbers and file types read from paths, and planned paths.

Objects are named by one of several conventions (``raw/block_N.json``,
``raw/N.json``, ``raw/quicknode_N-N.json`` with 12-digit padding,
``raw/stream_N_v2.json``, ``decoded/N.json``). These expressions recover
the block number and the file type from a name, and format the canonical
names of a block. All are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
DECODED_PREFIX = "decoded/"

# Block-number patterns, tried in this order; the first that matches wins.
BLOCK_NUMBER_PATTERNS = (
    r"block_(\d+)\.json",
    r"quicknode.*_(\d+)-\d+\.json",
    r"(\d+)\.json$",
    r"_(\d+)[^0-9]",
)


def file_type(name: Column) -> Column:
    """``raw``, ``decoded`` or ``unknown`` by the name's prefix."""
    return (
        F.when(name.startswith(RAW_PREFIX), F.lit("raw"))
        .when(name.startswith(DECODED_PREFIX), F.lit("decoded"))
        .otherwise(F.lit("unknown"))
    )


def _searchable(name: Column) -> Column:
    """The part of a name searched for a number.

    The ``raw/`` or ``decoded/`` prefix is dropped; for other names
    everything up to the last slash is dropped.
    """
    return (
        F.when(name.startswith(RAW_PREFIX), F.substring(name, len(RAW_PREFIX) + 1, 1 << 30))
        .when(name.startswith(DECODED_PREFIX), F.substring(name, len(DECODED_PREFIX) + 1, 1 << 30))
        .otherwise(F.regexp_extract(name, r"([^/]*)$", 1))
    )


def block_number_from_path(name: Column) -> Column:
    """Block number in an object name, or null when no pattern matches."""
    s = _searchable(name)
    found = [
        F.when(s.rlike(p), F.regexp_extract(s, p, 1)) for p in BLOCK_NUMBER_PATTERNS
    ]
    return F.coalesce(*found).try_cast("bigint")


def is_multi_document(path: Column, line_no: Column) -> Column:
    """True for JSON-Lines objects, which hold many blocks, one per line."""
    return path.endswith(".jsonl") | (F.coalesce(line_no, F.lit(0)) > 0)


def raw_path(block_number: Column) -> Column:
    return F.concat(F.lit(RAW_PREFIX), block_number.cast("string"), F.lit(".json"))


def decoded_path(block_number: Column) -> Column:
    return F.concat(F.lit(DECODED_PREFIX), block_number.cast("string"), F.lit(".json"))


def feed_path(block_number: Column) -> Column:
    """``raw/quicknode_NNNNNNNNNNNN-NNNNNNNNNNNN.json``; wider numbers are not cut."""
    padded = F.format_string("%012d", block_number)
    return F.concat(F.lit(RAW_PREFIX + "quicknode_"), padded, F.lit("-"), padded, F.lit(".json"))


def is_blank(c: Column) -> Column:
    return F.coalesce(F.trim(c) == "", F.lit(True))
