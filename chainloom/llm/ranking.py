"""Ranked lexical search by a tree of documents.

Only the terms of the searched items matter, so each document is cut down to
them and their counts, the most frequent term first. Sorted like this,
documents that share their frequent terms stand together, as paths with a
common start do in a tree of prefixes. Every branch knows the greatest count of
each term below it and the smallest length norm. Both together bound the score of all
its documents. A search goes down the most promising branch first and leaves
out those that cannot beat the documents it has.

Each task builds trees of a few thousand documents, one after the other, and
carries an item's best documents from one to the next.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.text import whole_text
from chainloom.session import new_run_folder

#: Items searched in one reading of the corpus; their terms bound a tree's size.
ITEMS_AT_ONCE = 1000
#: Documents in one tree, and in a branch that is not divided further.
TREE, LEAF = 8192, 32
#: Stands for a document without an id, which thereby comes last among equal scores.
NO_ID = (1 << 63) - 1

#: Turns a text's bytes into terms between blanks: letters and digits, A to Z in lower case, and all that is not ASCII.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The text's terms in order, in UTF-8."""
    return text.encode().translate(_TERMS).split(b" ")


class Statistics(NamedTuple):
    """Counts over the whole corpus."""

    documents: int  # those with a term
    tokens: int

    def weight(self, held: int) -> int:
        """Of a term that ``held`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held + 1)))

    def norm(self, length: np.ndarray) -> np.ndarray:
        """How much a document's length lowers its scores."""
        return 75 + 25 * length * self.documents // max(self.tokens, 1)


def part(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's count gives for each unit of its weight; grows with the count and falls with the norm."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class Item(NamedTuple):
    """Terms of an item by number, and their weights times their repeats."""

    terms: np.ndarray
    weights: np.ndarray


class Tree:
    """Documents sorted by their terms, and the branches that hold them.

    A branch is a stretch of documents; ``children`` has those it is divided
    into, none for a leaf. ``most`` is the greatest count of each term,
    ``norm`` the least length norm in it.
    """

    def __init__(self, vectors: list[bytes], counts: list[np.ndarray], norms: np.ndarray, ids: np.ndarray, size: int):
        order = sorted(range(len(vectors)), key=vectors.__getitem__)
        self.paths = [vectors[i] for i in order]
        self.norms, self.ids = norms[order], ids[order]
        self.first = np.concatenate([[0], np.cumsum([len(counts[i]) for i in order])])
        self.terms = np.frombuffer(b"".join(self.paths), ">u4").astype(np.int64)
        self.counts = np.concatenate([counts[i] for i in order]).astype(np.int64)
        self.holder = np.repeat(np.arange(len(order)), np.diff(self.first))
        self.size = size
        self.spans, self.children = self._divide()
        self.norm = np.array([self.norms[start:end].min() for start, end in self.spans])
        self.most = np.zeros((len(self.spans), size), np.int32)
        for branch in reversed(range(len(self.spans))):  # children have higher numbers
            if self.children[branch]:
                self.most[branch] = self.most[self.children[branch]].max(0)
            else:
                held = slice(*self.first[list(self.spans[branch])])
                np.maximum.at(self.most[branch], self.terms[held], self.counts[held])

    def _divide(self) -> tuple[list[tuple[int, int]], list[list[int]]]:
        """All branches from the root on: where each begins and ends, and its children."""
        spans, children, depths = [(0, len(self.paths))], [[]], [0]
        for branch, (start, end) in enumerate(spans):  # grows on the way
            first, last = self.paths[start], self.paths[end - 1]
            if end - start <= LEAF or first == last:
                continue
            width = 4 * depths[branch] + 4
            while first[:width] == last[:width]:
                width += 4  # all share one more term
            begin = at = start
            while at < end:
                stop = bisect_right(self.paths, self.paths[at][:width], at, end, key=lambda path: path[:width])
                if at > begin and stop - begin > LEAF:  # small neighbouring branches are taken together
                    spans.append((begin, at))
                    begin = at
                at = stop
            spans.append((begin, end))
            children[branch] = list(range(len(children), len(spans)))
            children += [[] for _ in children[branch]]
            depths += [width // 4 - 1] * len(children[branch])
        return spans, children

    def search(self, item: Item, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this tree's documents as (-score, id), in order."""
        weights = np.zeros(self.size, np.int64)
        weights[item.terms] = item.weights
        stack = [(self._bounds(np.array([0]), item)[0], 0)]
        while stack:
            bound, branch = stack.pop()
            if bound <= 0 or len(best) == k and bound < -best[-1][0]:
                continue
            if self.children[branch]:
                children = np.array(self.children[branch])
                bounds = self._bounds(children, item)
                order = np.argsort(bounds, kind="stable")
                stack += zip(bounds[order].tolist(), children[order].tolist(), strict=True)
                continue
            start, end = self.spans[branch]
            held = slice(self.first[start], self.first[end])
            holder = self.holder[held]
            score = np.zeros(end - start, np.int64)
            weight = weights[self.terms[held]]
            at = np.flatnonzero(weight)
            np.add.at(score, holder[at] - start, weight[at] * part(self.counts[held][at], self.norms[holder[at]]))
            good = np.flatnonzero(score >= (-best[-1][0] if len(best) == k else 1))
            best = sorted(best + list(zip((-score[good]).tolist(), self.ids[start + good].tolist(), strict=True)))[:k]
        return best

    def _bounds(self, branches: np.ndarray, item: Item) -> np.ndarray:
        """The greatest score that a document of each branch can have."""
        return part(self.most[branches][:, item.terms].astype(np.int64), self.norm[branches, None]) @ item.weights


def rank(docs: DataFrame, items: DataFrame, k: int = 20, items_at_once: int = ITEMS_AT_ONCE, tree: int = TREE) -> DataFrame:
    """The ``k`` documents that answer each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term that few documents hold weighs more; a long document's counts
    weigh less. Scores are integers, so every run and every partitioning gives
    the same order; equal scores go by ``doc_id``. Documents that share no
    term with an item are not ranked for it.

    Null and empty texts have no terms. Each row counts as a document and as
    an item of its own, repeated ones too; a document without an id comes
    last among equal scores. Empty tables give an empty result. Only
    ``doc_id``, ``item_id`` and ``text`` are read.
    """
    blocks = -(-items.count() // items_at_once) or 1
    dealt = items.select("item_id", whole_text().alias("text"), F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    results = [_ranked(docs, dealt.where(F.col("block") == b).collect(), k, tree) for b in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _ranked(docs: DataFrame, items: list, k: int, tree: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(t for t in terms(i["text"]) if t) for i in items]
    wanted = sorted(set().union(*asked))
    number = {t: n for n, t in enumerate(wanted)}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                held = Counter(map(number.get, found))
                held.pop(None, None)
                rows.append((len(found) - found.count(b""), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["length", "terms", "counts"]).assign(doc_id=batch["doc_id"].to_numpy())

    out = new_run_folder(spark, "ranking")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))
    texts.mapInPandas(cut, "length long, terms array<int>, counts array<int>, doc_id long").where("length > 0").write.parquet(out)
    vectors = spark.read.schema("length long, terms array<int>, counts array<int>, doc_id long").parquet(out)
    total = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    corpus = Statistics(total["documents"], total["tokens"])
    held = np.zeros(len(wanted), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    place = np.empty(len(wanted), np.int64)  # of each term, the most frequent first
    place[np.argsort(-held, kind="stable")] = np.arange(len(wanted))
    weighed = [Item(place[[number[t] for t in a]], np.array([n * corpus.weight(int(held[number[t]])) for t, n in a.items()])) if a else None for a in asked]

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        paths, counts, lengths, ids = [], [], [], []

        def search() -> None:
            grown = Tree(paths, counts, corpus.norm(np.array(lengths, np.int64)), np.array(ids, np.int64), len(wanted))
            for n, item in enumerate(weighed):
                if item:
                    best[n] = grown.search(item, k, best[n])
            for x in (paths, counts, lengths, ids):
                x.clear()

        for batch in batches:
            for doc, length, own, count in zip(batch["doc_id"], batch["length"], batch["terms"], batch["counts"], strict=True):
                path = place[own]
                order = np.argsort(path)
                paths.append(path[order].astype(">u4").tobytes())
                counts.append(np.asarray(count)[order])
                lengths.append(length)
                ids.append(doc)
                if len(ids) == tree:
                    search()
        if ids:
            search()
        yield pd.DataFrame([(n, items[n]["item_id"], d, -s) for n, found in enumerate(best) for s, d in found], columns=["item", "item_id", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = vectors.where(F.size("terms") > 0).select("doc_id", "length", "terms", "counts").mapInPandas(searched, "item int, item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
