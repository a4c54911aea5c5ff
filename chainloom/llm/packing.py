"""Packing documents into training sequences by lexical retrieval.

Documents that stand in one window should be about the same things. BM25
says how much a term weighs in a document, by counts over the whole corpus.
The corpus is sorted by each document's heaviest terms and cut into shards,
so documents on one topic meet wherever they are stored. A frequent topic is
divided by its documents' next terms.

Each shard gets an inverted index. A seed document asks it for its nearest
unused neighbours; they follow it and fill the window. The last one is cut at
the window's end and goes on in the next window, where it is the new seed. So
every token is used once and only a partition's last sequence has padding. A
task holds one shard at a time. A document lies in one shard only: it does
not meet those that share its lighter terms but were sorted elsewhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.byte_pairs import ByteTokenizer, byte_tokenizer
from chainloom.llm.text import whole_text
from chainloom.session import ensure_checkpoint_dir

WINDOW = 1024
#: Token ids after which a shard is closed.
SHARD_TOKENS = 1_000_000
#: Shards that a task makes one after the other.
SHARDS_PER_TASK = 4
#: Token ids are below this, so two bytes hold one.
TERMS = 1 << 16
#: Terms by which a document is sorted.
TOPIC_TERMS = 3
#: A term is frequent in a shard if more than one in so many documents hold it.
FREQUENT = 16
#: BM25's usual constants: how soon repeats of a term stop to count, and how much length matters.
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def token_ids(tokenizer: ByteTokenizer, text: str) -> np.ndarray:
    """The text's ids and the separator 0, as unsigned 32-bit integers."""
    return np.append(tokenizer.encode(text, special=True), np.uint32(0)).astype("<u4")


def count_each(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a document in ascending order, and how often each occurs."""
    ids = np.sort(ids, kind="stable")  # for two-byte integers a radix sort
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    return ids[first], np.diff(first, append=len(ids))


class Corpus(NamedTuple):
    """Counts over all documents."""

    held: np.ndarray  # for each token id, the documents that hold it; all hold the separator 0
    rare: np.ndarray  # what BM25 makes of that
    tokens: int

    def weights(self, term: np.ndarray, count: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``count`` times in documents of ``length`` tokens."""
        count = count.astype(np.float32)
        norm = K1 * (1 - B + B * length * (float(self.held[0]) / self.tokens))
        return self.rare[term] * count * (K1 + 1) / (count + norm)

    def topic(self, ids: np.ndarray, least: float) -> int:
        """The document's heaviest terms as one number, the heaviest first; only terms that ``least`` documents hold count."""
        terms, counts = count_each(ids)
        weight = self.weights(terms, counts, len(ids)) * (self.held[terms] >= least)
        weight[0] = 0  # the separator, which also stands for missing terms
        key = 0
        for _ in range(TOPIC_TERMS):
            top = weight.argmax()
            key = key * TERMS + int(terms[top])
            weight[top] = 0
        return key


def count_terms(encoded: DataFrame) -> Corpus:
    """The counts over documents whose ``ids`` are two bytes each."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(TERMS + 1, np.int64)  # the last place counts tokens
        for batch in batches:
            for ids in batch.ids:
                held[count_each(np.frombuffer(ids, "<u2"))[0]] += 1
                held[TERMS] += len(ids) // 2
        term = np.flatnonzero(held)
        yield pd.DataFrame({"term": term, "n": held[term]})

    total = encoded.select("ids").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(TERMS + 1, np.int64)
    held[total.term.to_numpy(np.int64)] = total.n
    held, tokens = held[:TERMS], int(held[TERMS])
    return Corpus(held, np.log1p((held[0] - held + 0.5) / (held + 0.5)).astype(np.float32), tokens)


class Index:
    """An inverted index of one shard: for each token id, the documents that hold it and their BM25 weights.

    A term that many documents hold has a row with a weight for every document, as rows are added up faster than lists.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        self.terms, counts = zip(*map(count_each, docs), strict=True)
        term = np.concatenate(self.terms)
        count = np.concatenate(counts).astype(np.float32)
        doc = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        length = np.array([len(d) for d in docs], np.float32)
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        self.first = np.searchsorted(term[order], np.arange(TERMS + 1))
        self.weight = corpus.weights(term, count, length[doc])[order]
        held = np.diff(self.first)
        frequent = np.flatnonzero(held * FREQUENT > len(docs))
        self.row = np.full(TERMS, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(docs)), np.float32)
        row = np.repeat(self.row, held)
        self.rows[row[row >= 0], self.doc[row >= 0]] = self.weight[row >= 0]
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """The unused documents, most similar to the seed first; ties by position."""
        row = self.row[self.terms[seed]]
        terms = self.terms[seed][row < 0].astype(np.int64)
        first, held = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
        score = np.bincount(self.doc[at], self.weight[at], len(self.unused)) + self.rows[row[row >= 0]].sum(axis=0)
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-score[left], kind="stable")]


def reading_order(docs: list[np.ndarray], corpus: Corpus, room: int, window: int) -> Iterator[int]:
    """The documents of a shard, each once, seeds followed by the neighbours that fill their windows.

    ``room`` is what the current window still takes.
    """
    index = Index(docs, corpus)
    seed = 0
    while True:
        index.unused[seed] = False
        yield seed
        room = (room - len(docs[seed])) % window or window
        for seed in index.neighbours(seed):
            if len(docs[seed]) >= room:
                break  # it reaches into the next window and is the seed there
            index.unused[seed] = False
            yield seed
            room -= len(docs[seed])
        else:
            return


def pack(docs: DataFrame, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS, folder: str | None = None) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids
    the piece holds, ``sequence_id`` and ``offset`` where they lie;
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    Null and empty texts consist of the separator alone. Repeated rows are
    packed each for itself, an empty table gives an empty result, and
    columns other than ``doc_id`` and ``text`` are not read. ``folder`` holds
    the tokenizer's file on the executors, by default TOKENIZER_DIR.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = byte_tokenizer(folder)
        for batch in batches:
            yield batch.map(lambda text: token_ids(tokenizer, text).astype("<u2").tobytes())

    def topics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda ids: corpus.topic(np.frombuffer(ids, "<u2"), least)).astype("int64")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, offset = TaskContext.get().partitionId() << 33, 0

        def shard(names: list, docs: list[np.ndarray]) -> pd.DataFrame:
            nonlocal sequence, offset
            rows = []
            for n in reading_order(docs, corpus, window - offset, window):
                ids, start = docs[n], 0
                while start < len(ids):
                    part = ids[start : start + window - offset]
                    rows.append((names[n], start, len(part), zlib.crc32(part.astype("<u4")), len(ids), sequence, offset))
                    start += len(part)
                    offset += len(part)
                    if offset == window:
                        sequence, offset = sequence + 1, 0
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

        names, ids, held = [], [], 0
        for batch in batches:
            for name, held_ids in zip(batch.doc_id, batch.ids, strict=True):
                names.append(None if pd.isna(name) else int(name))
                ids.append(np.frombuffer(held_ids, "<u2"))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield shard(names, ids)
                    names, ids, held = [], [], 0
        if ids:
            yield shard(names, ids)

    ensure_checkpoint_dir(docs.sparkSession)
    # the row's number keeps copies of a text apart, so they can be dealt to several tasks
    encoded = docs.select("doc_id", F.pandas_udf(encode, "binary")(whole_text()).alias("ids"), F.monotonically_increasing_id().alias("row")).checkpoint()
    corpus = count_terms(encoded)
    # a term that few documents hold gathers no shard
    least = max(2, corpus.held[0] * shard_tokens / max(corpus.tokens, 1) / 8)
    tasks = -(-corpus.tokens // (SHARDS_PER_TASK * shard_tokens)) or 1
    sorted_by_topic = encoded.withColumn("topic", F.pandas_udf(topics, "long")("ids")).repartitionByRange(tasks, "topic", "row").sortWithinPartitions("topic", "row")
    return sorted_by_topic.select("doc_id", "ids").mapInPandas(packed, PIECES)
