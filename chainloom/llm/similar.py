"""Near duplicates: a set-similarity join on parity sketches.

Documents are sets of hashed word shingles. Sets as similar as asked for
differ in few shingles, at most ``difference(n)`` for a set of n. A parity
sketch turns this into an equality join:

* Sets of one size band split the hash range into the same parts. Each part
  keeps the XOR of its shingles. A shingle that only one set has changes one
  part, so the parts that differ are never more than the shingles that do.
* By the pigeonhole principle, two linked sets agree in their largest equal
  part, which lies among the ``difference(n) + 1`` largest parts of each.
  Only these are joined.
* 512 parity bits per set give a lower bound of the difference, the Hamming
  distance, and drop most of the pairs that meet by chance.
* The shingle sets of the remaining pairs are compared exactly.

Sets that share a part are not paired with each other at once. All are
compared with one of them first; only those that the links found so far
leave in different components are compared further. A large group of near
copies so costs about one comparison per document.

Sets are told apart by 64-bit hashes; in a billion different texts, the
chance that any two are confused is 3 %.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.text import row_key, salted_join, whole_text
from chainloom.operators.graphs import component_labels
from chainloom.session import ensure_checkpoint_dir, released_shuffles

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_WORDS = 8
#: Sets that are compared with each other in one task.
BLOCK = 4000
#: Sets whose keys a task remembers to have sent before it starts afresh.
REMEMBERED = 500_000
#: Text whose words are hashed at once, if no single text is longer.
HASHED_BYTES = 1 << 18

U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


# A value for every byte, the same for A-Z as for a-z; blanks have none.
BYTES = mix(np.arange(1, 257, dtype=U))
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
BYTES[list(b" \t\n\v\f\r")] = 0
#: A byte's value is multiplied by this once for each place it stands further right in its word.
PLACE = U(0x9E3779B97F4A7C13)


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, in order."""
    value = BYTES[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    starts = np.flatnonzero((value[1:] != 0) & (value[:-1] == 0)) + 1
    if not len(starts):
        return [np.zeros(0, U)] * len(texts)
    lengths = np.diff(starts, append=len(value))
    place = np.arange(len(value) - starts[0]) - np.repeat(starts - starts[0], lengths)
    factors = np.cumprod(np.full(lengths.max(), PLACE))
    hashes = mix(np.add.reduceat(value[starts[0] :] * factors[place], starts - starts[0]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_sets(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """For each text, the distinct shingles of ``size`` words as sorted hashes; A-Z are lowered.

    A text of fewer words is one shingle, a text without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=U)) | U(1)

    def shingles(h: np.ndarray) -> np.ndarray:
        if not len(h):
            return h
        width = min(size, len(h))
        total = np.full(len(h) - width + 1, width, U)
        for i in range(width):
            total += h[i : len(h) - width + 1 + i] * factors[i]
        return np.unique(mix(total))

    held, count = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "surrogatepass"))
        count += len(held[-1])
        if count >= HASHED_BYTES:
            yield from map(shingles, word_hashes(held))
            held, count = [], 0
    if held:
        yield from map(shingles, word_hashes(held))


def difference(n: int, percent: int) -> int:
    """The most shingles by which a set of n and a linked set can differ."""
    return n * (100 - percent) // percent


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Join keys: two linked sets that are not equal have one in common."""
    n = len(shingles)
    most = difference(n, percent)
    if not most:
        return np.zeros(0, np.int64)  # only an equal set is linked
    keys = []
    # bands are named by the larger set of a pair
    for band in {n.bit_length(), (n * 100 // percent).bit_length()}:
        parts = difference((1 << band) - 1, percent) * 3 // 2 + 16
        part = (shingles >> U(32)) * U(parts) >> U(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        held = np.diff(np.append(first, n))
        parity = np.bitwise_xor.reduceat(shingles, first)
        largest = np.lexsort((parity, -held))[: most + 1]
        name = part[first][largest] | U(band << 40)
        keys.append(mix(parity[largest] + mix(name)))
        if len(first) <= most:  # then all parts may differ but the empty ones
            keys.append(mix(np.array([band], U)))
    return np.concatenate(keys).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    bits = 64 * SKETCH_WORDS
    return np.packbits((np.bincount((shingles & U(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _sketches(text: Column, size: int, percent: int) -> Column:
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for s in shingle_sets(batch, size):
                node = int(mix(np.bitwise_xor.reduce(s, keepdims=True) + U(len(s))).view(np.int64)[0]) if len(s) else 0
                # copies of a text in one task send their keys once
                rows.append((len(s), node, parity_bits(s), None if node in seen or not len(s) else part_keys(s, percent)))
                seen.add(node)
            if len(seen) > REMEMBERED:
                seen.clear()
            yield pd.DataFrame(rows, columns=["n", "node", "bits", "keys"])

    return F.pandas_udf(sketched, "n int, node long, bits array<long>, keys array<long>")(text)


def _sets(text: Column, size: int) -> Column:
    """Shingle sets, with all 64 bits of each hash."""

    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s.view(np.int64) for s in shingle_sets(batch, size)], dtype=object)

    return F.pandas_udf(made, "array<long>")(text)


def _apart(members: DataFrame, percent: int) -> DataFrame:
    """``x`` and ``y``: sets of one center in different components that their parity bits allow to be linked.

    The sets outside a center's largest component are compared with all its
    members, block by block. Two such blocks are a cell; cells are dealt to
    as many bins as fill them with about ``BLOCK`` rows each, so a task never
    holds a whole large group and small ones are compared many at a time.
    """
    sizes = members.groupBy("center", "component").count().groupBy("center").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil(F.sum("count") / BLOCK).alias("blocks"),
        F.sum("count").alias("members"),
        F.count(F.lit(1)).alias("components"),
    ).where("components > 1").checkpoint()
    bins = (sizes.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0) // BLOCK + 1
    rows = members.join(sizes, "center").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["node", "n", "bits", "component", F.xxhash64("center", "i", "j").alias("cell"), "asks"]
    asking = rows.where("component != largest").withColumns({"i": F.col("own"), "j": each, "asks": F.lit(True)})
    asked = rows.withColumns({"i": each, "j": F.col("own"), "asks": F.lit(False)})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "asks"])
        bits = np.stack(rows.bits.to_numpy()).view(U)  # of a negative number, bitwise_count takes the absolute value
        n = rows.n.to_numpy(np.int64)
        node, component = rows.node.to_numpy(), rows.component.to_numpy()
        _, first, size = np.unique(rows.cell.to_numpy(), return_index=True, return_counts=True)
        asks = np.add.reduceat(rows.asks.to_numpy(np.int64), first)
        found = []
        for start, end, asking in zip(first, first + size, asks, strict=True):
            y = slice(start, end - asking)
            for x in range(end - asking, end):
                distance = np.bitwise_count(bits[y] ^ bits[x]).sum(axis=1, dtype=np.int64)
                near = (distance * (100 + percent) <= (n[y] + n[x]) * (100 - percent)) & (component[y] != component[x])
                near &= np.minimum(n[y], n[x]) * 100 >= np.maximum(n[y], n[x]) * percent
                found += [(min(node[x], other), max(node[x], other)) for other in node[y][near]]
        return pd.DataFrame(found, columns=["x", "y"], dtype="int64")

    cells = asking.select(columns).unionByName(asked.select(columns))
    return cells.groupBy(F.pmod("cell", F.lit(bins)).alias("bin")).applyInPandas(compare, "x long, y long")


class _Join:
    """The steps of one join, on documents that stay the same."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.texts = docs.select("doc_id", whole_text().alias("text"))
        self.size, self.percent = size, percent
        ensure_checkpoint_dir(docs.sparkSession)
        self.sketched = self.texts.select("doc_id", _sketches(F.col("text"), size, percent).alias("s")).select("doc_id", "s.*").checkpoint()
        self.nodes = (
            self.sketched.where("n > 0").groupBy("node")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
            .checkpoint()
        )

    def shared(self) -> DataFrame:
        """``key`` and ``node`` of the sets that share a key with another."""
        rows = self.sketched.select("node", F.explode("keys").alias("key"))
        by_key = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        later = rows.select("key", F.first("node").over(by_key).alias("least"), "node").where("least != node").distinct().checkpoint()
        return later.select("key", "node").unionByName(later.select("key", F.col("least").alias("node")).distinct())

    def stars(self, shared: DataFrame) -> DataFrame:
        """``key``, ``center`` and ``node``: the members of each key with the one to compare them with.

        The center is the set that meets most others over all its keys: in a
        group of near copies, the text from which the others were made.
        """
        met = shared.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
        weight = shared.join(met, "key").groupBy("node").agg(F.sum("members").alias("weight"))
        center = shared.join(weight, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("center"))
        return shared.join(center, "key").where("center != node")

    def links(self, pairs: DataFrame) -> DataFrame:
        """``a`` and ``b``: the document ids of those pairs of sets that are similar enough."""
        known = lambda side: self.nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "n", "bits")))
        near = pairs.distinct().join(known("x"), "x").join(known("y"), "y")
        distance = sum((F.bit_count(F.get("x_bits", F.lit(i)).bitwiseXOR(F.get("y_bits", F.lit(i)))) for i in range(SKETCH_WORDS)), F.lit(0))
        # sets of n and m with an intersection of i are linked if 100 i >= percent (n + m - i)
        both = F.col("x_n") + F.col("y_n")
        most = both * (100 - self.percent) / (100 + self.percent)
        near = near.where(
            (F.least("x_n", "y_n") * 100 >= F.greatest("x_n", "y_n") * self.percent) & (distance <= most)
        ).select(F.col("x_doc_id").alias("a"), F.col("y_doc_id").alias("b"), both.alias("both")).checkpoint()
        asked = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = self.texts.join(asked, "doc_id", "left_semi").select("doc_id", _sets(F.col("text"), self.size).alias("s")).dropDuplicates(["doc_id"])
        compared = near.join(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("t")), "b").join(sets.withColumnRenamed("doc_id", "a"), "a")
        common = F.size(F.array_intersect("s", "t"))
        return compared.where(common * 100 >= (F.col("both") - common) * self.percent).select("a", "b").checkpoint()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their shingle sets share at least
    ``percent`` of their union. ``component_id`` is the smallest ``doc_id``
    that links lead to, the document's own included. Documents without
    words, null texts included, are linked with nothing. Repeated rows are
    copies of each other; an empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    with released_shuffles(docs.sparkSession):
        join = _Join(docs, shingle_words, percent)
        stars = join.stars(join.shared()).checkpoint()
        links = join.links(stars.select(F.col("center").alias("x"), F.col("node").alias("y")))

        # Sets that met the same center but are not yet connected. The largest
        # component needs no comparison within itself.
        found = component_labels(links).withColumnRenamed("v", "doc_id")
        label = join.nodes.join(found, "doc_id", "left").select("node", "n", "bits", F.coalesce("component", "doc_id").alias("component"))
        members = stars.select("center", "node").distinct().join(label, "node").checkpoint()
        pairs = _apart(members, percent)
        more = join.links(pairs)

        if not more.isEmpty():
            found = component_labels(links.unionByName(more)).withColumnRenamed("v", "doc_id")
    component = join.nodes.select("node", "doc_id").join(found, "doc_id", "left").select("node", F.coalesce("component", "doc_id").alias("component_id"))
    rows = join.sketched.select("doc_id", "n", "node")
    return salted_join(rows, component, ["node"], "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, with all its columns.

    Ids may be null, which counts as the largest, or stand for several texts.
    Rows that share both id and text stay or go together.
    """
    keyed = docs.withColumn("_row", row_key())
    component = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words, percent)
    component = component.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    smallest = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = keyed.select("_row", "doc_id").distinct().join(component, "_row").groupBy("component_id").agg(smallest.alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)
