"""Column expressions for EVM hex values.

Chain values arrive as ``0x`` hex strings. Everything here is a built-in
Spark expression, so conversions stay inside the JVM and inside whole-stage
code generation where Spark allows it.

Integers are up to 256 bits wide, more than ``DecimalType(38, 0)`` holds.
Exact values are therefore produced as decimal text; amounts are also offered
as ``decimal(38,0)`` with null on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

_HEX_RE = "^0[xX][0-9a-fA-F]+$"
TWO_POW_64 = "18446744073709551616"


def is_hex(c: Column) -> Column:
    """True for a ``0x`` string followed by at least one hex digit."""
    return c.rlike(_HEX_RE)


def strip_hex(c: Column) -> Column:
    """Lower-case hex digits without the ``0x`` prefix."""
    return F.lower(F.regexp_replace(c, "^0[xX]", ""))


def _trim_zeros(h: Column) -> Column:
    return F.ltrim(h, F.lit("0"))


def hex_to_long(c: Column) -> Column:
    """``0x`` hex to BIGINT; null for invalid hex or values of 2^63 and more."""
    t = _trim_zeros(strip_hex(c))
    return (
        F.when(~is_hex(c), F.lit(None).cast("bigint"))
        .when(t == "", F.lit(0).cast("bigint"))
        .when(F.length(t) <= 16, F.conv(t, 16, 10).try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def _limbs_text(h64: Column, add_one: bool = False) -> Column:
    """Exact decimal text of a 64-digit hex word.

    The word is read as eight 32-bit chunks and folded into nine base-10^9
    limbs (little-endian). ``add_one`` adds 1 to the value, used for the
    two's complement of negative integers.
    """
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.conv(F.substring(h64, 1, 64).substr(i * 8 + 1, F.lit(8)), 16, 10).cast("bigint"),
    )
    if add_one:
        chunks = F.transform(
            chunks, lambda x, i: F.when(i == 7, x + F.lit(1)).otherwise(x)
        )
    zero_limbs = F.array_repeat(F.lit(0).cast("bigint"), 9)

    def step(limbs, c):
        def inner(st, i):
            v = F.element_at(limbs, i + 1) * F.lit(4294967296) + st["k"]
            return F.struct(
                F.concat(st["o"], F.array(v % F.lit(1000000000))).alias("o"),
                (F.floor(v / F.lit(1000000000))).cast("bigint").alias("k"),
            )

        init = F.struct(
            F.array().cast("array<bigint>").alias("o"), c.cast("bigint").alias("k")
        )
        return F.aggregate(F.sequence(F.lit(0), F.lit(8)), init, inner, lambda st: st["o"])

    limbs = F.aggregate(chunks, zero_limbs, step)
    text = F.concat_ws(
        "", F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0"))
    )
    return F.regexp_replace(text, "^0+(?=.)", "")


def word_to_uint_text(word: Column) -> Column:
    """Unsigned integer text of hex digits (no prefix, up to 64 digits).

    Values up to 64 bits use ``conv``; up to 124 bits exact decimal
    arithmetic; wider values the limb fold.
    """
    t = _trim_zeros(F.lower(word))
    n = F.length(t)
    mid_value = (
        F.conv(t.substr(F.lit(1), n - 16), 16, 10).cast("decimal(38,0)")
        * F.lit(TWO_POW_64).cast("decimal(38,0)")
        + F.conv(t.substr(n - 15, F.lit(16)), 16, 10).cast("decimal(38,0)")
    ).cast("decimal(38,0)")
    return (
        F.when(word.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit("0"))
        .when(n <= 16, F.conv(t, 16, 10))
        .when(n <= 31, mid_value.cast("string"))
        .when(n <= 64, _limbs_text(F.lpad(t, 64, "0")))
        .otherwise(F.lit(None).cast("string"))
    )


def word_to_int_text(word: Column) -> Column:
    """Signed (two's complement, 256-bit) integer text of a 64-digit word."""
    w = F.lower(word)
    negative = F.substring(w, 1, 1).isin("8", "9", "a", "b", "c", "d", "e", "f")
    inverted = F.translate(w, "0123456789abcdef", "fedcba9876543210")
    return F.when(negative, F.concat(F.lit("-"), _limbs_text(inverted, add_one=True))).otherwise(
        word_to_uint_text(w)
    )


def hex_to_uint_text(c: Column) -> Column:
    """``0x`` hex of any width up to 256 bits to exact decimal text."""
    return F.when(is_hex(c), word_to_uint_text(strip_hex(c)))


def hex_to_decimal(c: Column) -> Column:
    """``0x`` hex to ``decimal(38,0)``; null when invalid or wider than 38 digits."""
    return hex_to_uint_text(c).try_cast("decimal(38,0)")


def hex_to_timestamp(c: Column) -> Column:
    """``0x`` hex seconds since the epoch to a UTC timestamp."""
    return F.timestamp_seconds(hex_to_long(c))


def word_to_address(word: Column) -> Column:
    """Address held in the low 20 bytes of a 32-byte word."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, 25, 40)))


def topic_to_address(topic: Column) -> Column:
    """Address held in a ``0x``-prefixed 32-byte topic."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, 27, 40)))
