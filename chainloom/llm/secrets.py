"""Finding credentials in documents.

A secret scan has three steps. An Aho-Corasick automaton finds the keywords
of all rules in one pass over the text. Each rule's regular expression is
then tried only where one of its keywords begins. Matches whose format
embeds a checksum count only if the checksum is right, so random strings in
the same shape are not reported. Bare hexadecimal digests have no keyword;
one linear pattern finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import whole_text

SPANS = "array<struct<kind:string,start:int,end:int>>"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MASK = "[secret]"


def _checksummed(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the thirty before them, in base 62."""
    body, check = match[1][:-6], match[1][-6:]
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


class Rule(NamedTuple):
    """A kind of secret: where it can begin, its form, and the test a match must pass."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 12,
    ),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Rule("hex", (), re.compile(r"[0-9a-f]{16,}"), lambda m: True),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checksummed),
    Rule("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checksummed),
)


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for n, rule in enumerate(RULES):
        for word in rule.keywords:
            found.add_word(word, (n, len(word)))
    found.make_automaton()
    return found


def _lower_ascii(text: str) -> str:
    """The text with A-Z lowered and every other character, and so every position, unchanged."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every secret, ascending.

    Matches of one rule never overlap: the leftmost wins, and a match that
    fails the rule's test still uses up its characters.
    """
    starts: dict[int, list[int]] = {}
    for last, (n, length) in _keywords().iter(_lower_ascii(text)):
        starts.setdefault(n, []).append(last - length + 1)
    spans = []
    for n, rule in enumerate(RULES):
        if not rule.keywords:
            spans += [(m.start(), n, m.end()) for m in rule.pattern.finditer(text) if rule.accepts(m)]
            continue
        free = 0
        for start in sorted(starts.get(n, ())):
            if start >= free and (m := rule.pattern.match(text, start)):
                free = m.end()
                if rule.accepts(m):
                    spans.append((start, n, free))
    return sorted(spans)


def mask(text: str) -> str:
    """The text with every secret replaced; overlapping secrets become one mark."""
    out, done = [], 0
    for start, _, end in scan(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def _span_batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": RULES[n].kind, "start": s, "end": e} for s, n, e in scan(t)] for t in batch], dtype=object)


def _masked_batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([None if t is None else mask(t) for t in batch], dtype=object)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as (kind, start, end), by start and then in the order of ``RULES``.

    Positions count code points; ``end`` is exclusive. An empty text has none.
    """
    return F.pandas_udf(_span_batches, SPANS)(text)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and its ``secrets``.

    Null and empty texts give an empty array, repeated rows are scanned each
    for itself, an empty table gives an empty result, and columns other than
    ``doc_id`` and ``text`` are neither read nor returned.
    """
    return docs.select("doc_id", secret_spans(whole_text()).alias("secrets"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``[secret]``.

    Texts without secrets, empty and null ones included, stay as they are;
    ``n_chars``, where present, follows the new text.
    """
    masked = docs.withColumn("text", F.pandas_udf(_masked_batches, "string")("text"))
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
