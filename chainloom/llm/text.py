"""Column expressions that several text operators share.

Blanks are the six ASCII white-space characters: space and U+0009 to U+000D.
Words are the runs between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
#: Copies of each row on the small side of a salted join.
SALTS = 16


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text``, for ids that are null or repeated: only rows that share both share it."""
    return F.xxhash64("doc_id", whole_text())


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array if there are none."""
    return F.array_remove(F.split(text, BLANK + "+"), "")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def salted_join(rows: DataFrame, small: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys of which one may cover a large share of ``rows``.

    Rows of one key are dealt to ``SALTS`` tasks by the hash of all their
    columns; each row of ``small``, which has a key once, is repeated for
    every salt.
    """
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in rows.columns if c != "text"]), F.lit(SALTS)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return spread.join(copies, [*keys, "_salt"], how).drop("_salt")
