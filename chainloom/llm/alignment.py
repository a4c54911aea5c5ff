"""Aligning the tokens of two tokenizers on the same text.

Two tokenizers cut one text at different places. Tokens that overlap belong
together; a group ends where both have a cut. To find the groups, every
token points to the token of the other side that overlaps it and reaches
farthest to the right. Replacing each pointer by its target's pointer doubles
the way it covers, so after a few rounds every token points to the last one
of its group. All documents of a block take part in the same few array
operations.

A pair of ids is linked where their tokens overlap. How telling a pair is
shows in the number of documents that hold it, over the whole corpus. Each
block of documents is written as one row with its own list of pairs; only
these lists, not the documents' links, are summed over the corpus and sent
back to their blocks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.byte_pairs import byte_tokenizer
from chainloom.llm.pieces import MARK, MODEL, REMEMBERED, _model, encode_batch
from chainloom.llm.text import whole_text
from chainloom.session import new_run_folder

#: Characters of text after which a block is closed.
BLOCK_CHARS = 2_000_000
#: A pair of ids as one number: the first id times this, plus the second.
SECOND_IDS = 1 << 20

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: Also where each document's pairs stand in its block's list and how often it links them; the list is in the block's first row.
BLOCKS = COUNTS + ", block long, at array<int>, times array<int>, pair array<long>, docs array<int>"


class Vocabulary(NamedTuple):
    """What each id stands for, as bytes, and the lengths of these."""

    tokens: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(t) for t in tokens], np.int64))


@cache
def _byte_vocabulary(folder: str | None) -> Vocabulary:
    return Vocabulary.of(byte_tokenizer(folder).token_bytes)


@cache
def _piece_vocabulary(path: str) -> Vocabulary:
    model = _model(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    single = [re.fullmatch("<0x([0-9A-F]{2})>", p) if model.is_byte(i) else None for i, p in enumerate(pieces)]
    return Vocabulary.of([bytes.fromhex(b[1]) if b else p.replace(MARK, " ").encode() for p, b in zip(pieces, single, strict=True)])


class Aligned(NamedTuple):
    """Tokens of many texts, laid end to end, with their groups and links."""

    group_a: np.ndarray  # of each A token, numbered from 0 from left to right
    group_b: np.ndarray
    link_a: np.ndarray  # positions of linked tokens
    link_b: np.ndarray


def align(size_a: np.ndarray, size_b: np.ndarray) -> Aligned:
    """Groups and links of tokens with these byte lengths; both sides cover the same bytes."""
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    own = np.arange(len(end_a))
    holder_a, holder_b = np.repeat(own, size_a), np.repeat(np.arange(len(end_b)), size_b)  # of each byte
    # the token of the other side that holds a token's last byte reaches farthest right of all that overlap it
    last_b, last_a = holder_b[end_a - 1], holder_a[end_b - 1]
    further = end_b[last_b] > end_a
    successor = np.concatenate([np.where(further, len(own) + last_b, own), last_a])
    while True:
        doubled = successor[successor]
        if np.array_equal(doubled, successor):
            break
        successor = doubled
    number = np.cumsum(successor[: len(own)] == own) - 1  # a group's last A token is its own successor
    groups = number[successor]
    first_b = holder_b[end_a - size_a]
    links = last_b - first_b + 1
    link_a = np.repeat(own, links)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(links) - links - first_b, links)
    return Aligned(groups[: len(own)], groups[len(own) :], link_a, link_b)


@cache
def _printed(ids: int) -> np.ndarray:
    """Each id in decimal, followed by each of the four separators."""
    return np.array([f"{i}{s}" for s in (",", "|", ";", "") for i in range(ids)], object)


def digests(a: np.ndarray, b: np.ndarray, found: Aligned, texts_a: np.ndarray, texts_b: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, printed as ``a1,a2|b1;a3|b2,b3``. ``texts_a`` and ``texts_b`` hold token counts."""
    place = np.concatenate([2 * found.group_a, 2 * found.group_b + 1])
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([a, b])[order]
    separator = np.zeros(len(ids), np.int64)
    separator[:-1] = np.where(place[1:] == place[:-1], 0, 1 + place[:-1] % 2)
    ends = np.cumsum(texts_a + texts_b)
    separator[ends[texts_a > 0] - 1] = 3
    vocabulary = int(max(a.max(initial=0), b.max(initial=0))) + 1
    size = 1 << vocabulary.bit_length()
    words = _printed(size)[separator * size + ids].tolist()
    starts = ends - texts_a - texts_b
    return [hashlib.sha256("".join(words[s:e]).encode()).hexdigest() if e > s else "" for s, e in zip(starts, ends, strict=True)]


def _texts(a: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens end to end, and the number of each text."""
    return np.concatenate([*a, np.empty(0, np.int64)]).astype(np.int64), np.array([len(x) for x in a], np.int64)


def block_rows(names: list, a: list[np.ndarray], b: list[np.ndarray], sizes: tuple[np.ndarray, np.ndarray], block: int) -> pd.DataFrame:
    """The documents of one block with their ids in both vocabularies, as rows of BLOCKS."""
    a, texts_a = _texts(a)
    b, texts_b = _texts(b)
    found = align(sizes[0][a], sizes[1][b])
    held = np.arange(len(names))
    text = np.repeat(held, texts_a)
    last = np.flatnonzero(np.diff(found.group_a, append=-1))  # the last A token of each group
    pair, at = np.unique(a[found.link_a] * SECOND_IDS + b[found.link_b], return_inverse=True)
    once, times = np.unique(text[found.link_a] * len(pair) + at, return_counts=True)
    holder, at = np.divmod(once, max(len(pair), 1))
    cuts = np.searchsorted(holder, held[1:])
    out = pd.DataFrame({
        "doc_id": pd.array(names, "Int64"),
        "n_a": texts_a,
        "n_b": texts_b,
        "n_groups": np.bincount(text[last], minlength=len(names)),
        "n_links": np.bincount(text[found.link_a], minlength=len(names)),
        "groups_sha256": digests(a, b, found, texts_a, texts_b),
        "block": block,
        "at": np.split(at.astype(np.int32), cuts),
        "times": np.split(times.astype(np.int32), cuts),
    })
    rest = [None] * (len(names) - 1)
    return out.assign(pair=pd.Series([pair, *rest], dtype=object), docs=pd.Series([np.bincount(at, minlength=len(pair)).astype(np.int32), *rest], dtype=object))


def _score(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Completes the documents of a block by the corpus-wide counts of its pairs."""
    pairs = pairs.sort_values("pair")
    at = np.concatenate(list(docs["at"])).astype(np.int64)
    times = np.concatenate(list(docs["times"])).astype(np.int64)
    ends = np.cumsum([len(x) for x in docs["at"]])

    def summed(values: pd.Series) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(times * values.to_numpy(np.int64)[at])])
        return np.diff(total[ends], prepend=0)

    return docs[[c.split()[0] for c in COUNTS.split(", ")]].assign(n_best=summed(pairs["best"]), count_sum=summed(pairs["count"]))


def align_documents(docs: DataFrame, folder: str | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: how a byte-level and a SentencePiece vocabulary cut it, and how usual its links are.

    The first encodes the text with a blank before it, as the second does by
    itself. ``n_a`` and ``n_b`` count tokens, ``n_groups`` the parts between
    common cuts, ``n_links`` the overlapping pairs of tokens. A pair of ids
    counts once for each document that links it: ``count_sum`` adds these
    counts over the document's links, ``n_best`` counts the links that no
    other partner of the first id outdoes. ``groups_sha256`` digests the
    groups' ids.

    Texts that are null or empty, or that SentencePiece doesn't give back
    byte for byte, have no tokens: their counts are 0 and their digest is
    empty. Repeated rows are documents of their own, an empty table gives an
    empty result, and columns other than ``doc_id`` and ``text`` are not
    read. ``folder`` holds the vocabularies on the executors, by default
    TOKENIZER_DIR.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, first = byte_tokenizer(folder), _byte_vocabulary(folder)
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)
        model, second = _model(path), _piece_vocabulary(path)
        none, table, block = np.empty(0, np.int64), {}, TaskContext.get().partitionId() << 33

        def rows(names: list, texts: list[str]) -> pd.DataFrame:
            nonlocal block
            if len(table) > REMEMBERED:
                table.clear()
            block += 1
            a, b = [], []
            for text, ids in zip(texts, encode_batch(model, texts, table), strict=True):
                text = " " + text
                same = ids and b"".join(map(second.tokens.__getitem__, ids)) == text.encode()
                a.append(tokenizer.encode(text) if same else none)
                b.append(np.array(ids, np.int64) if same else none)
            return block_rows(names, a, b, (first.sizes, second.sizes), block)

        names, texts, chars = [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(None if pd.isna(name) else int(name))
                texts.append(text)
                chars += len(text)
                if chars >= block_chars:
                    yield rows(names, texts)
                    names, texts, chars = [], [], 0
        if names:
            yield rows(names, texts)

    spark = docs.sparkSession
    out = new_run_folder(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(encoded, BLOCKS).write.option("compression", "zstd").parquet(out)
    blocks = spark.read.schema(BLOCKS).parquet(out)
    listed = blocks.where("pair IS NOT NULL").select("block", F.inline(F.arrays_zip("pair", "docs")))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count"))
    partners = Window.partitionBy(F.floor(F.col("pair") / SECOND_IDS))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("int"))
    of_blocks = listed.select(F.col("block").alias("of_block"), "pair").join(counts, "pair")
    each = blocks.drop("pair", "docs").groupBy("block").cogroup(of_blocks.groupBy("of_block"))
    return each.applyInPandas(_score, COUNTS + ", n_best long, count_sum long")
