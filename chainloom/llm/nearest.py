"""Exact search for the vectors with the highest inner products.

The distances between a few pivots and all vectors are computed once. By the
triangle inequality, a query and a vector are at least as far apart as their
distances to any one pivot differ. The greatest of these differences gives an
upper bound on their inner product. Vectors are tried from the highest bound
down; once the next bound is below the scores found, no other vector can
change the result, however the pivots were chosen.

Each vector belongs to the cell of its nearest pivot, and large cells are cut
into blocks. A query first searches one block of its own cell. What it finds
there rules out whole cells for the second step, which searches the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.session import new_run_folder

#: Pivots, and the vectors that they are chosen from.
PIVOTS, PIVOT_SAMPLE = 16, 2000
#: Vectors in a block and queries that search it at once, on average.
BLOCK, QUERIES = 32_768, 8192
#: Vectors that a query tries first; each further step takes twice as many.
FIRST_TRY = 64
FOUND = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: int = 256) -> Column:
    """The vector's components times ``scale``, rounded down; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def choose_pivots(vectors: np.ndarray, pivots: int) -> np.ndarray:
    """Vectors that are far apart: each is the one farthest from those before it."""
    chosen = [0]
    gap = np.full(len(vectors), np.inf)
    while len(chosen) < min(pivots, len(vectors)):
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(gap.argmax()))
    return vectors[chosen]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact 64-bit products; floating point is faster and exact as long as no sum can pass 2 ** 53."""
    most = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query)
    return vectors @ query if most >= 1 << 53 else (vectors.astype(float) @ query.astype(float)).astype(np.int64)


def highest(square: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """The highest inner product of two vectors whose squared lengths add up to ``square`` and that are ``gap`` apart.

    It lies above what rounding may take away.
    """
    return (square * (1 + 1e-9) - gap * gap) / 2 + 1


class Block:
    """Vectors in memory with their squared lengths and pivot distances."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["vec_id"].to_numpy(np.int64)
        self.vectors = np.stack(rows["vector"])
        self.squares = rows["square"].to_numpy(float)
        self.far = np.stack(rows["far"]).T.copy()

    def best(self, own: int, vector: np.ndarray, square: float, far: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors with scores from ``least`` on; the query's ``own`` id is left out."""
        gap = np.zeros(len(self.ids))
        for mine, theirs in zip(far, self.far, strict=True):
            np.maximum(gap, np.abs(theirs - mine), out=gap)
        bound = highest(self.squares + square, gap)
        order = np.flatnonzero((bound >= least) & (self.ids != own))
        order = order[np.argsort(-bound[order])]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, FIRST_TRY
        while at < len(order) and bound[order[at]] >= least:
            tried = order[at : at + step]
            ids = np.concatenate([ids, self.ids[tried]])
            scores = np.concatenate([scores, inner_products(self.vectors[tried], vector)])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if len(ids) == k:
                least = max(least, scores[-1])
            at, step = at + step, 2 * step
        return ids, scores


class Cells:
    """Per cell, the range of distances to each pivot, the greatest squared length, and the blocks it is cut into."""

    def __init__(self, rows: list, pivots: int, block: int):
        self.low = np.array([[r[f"low{p}"] for p in range(pivots)] for r in rows])
        self.high = np.array([[r[f"high{p}"] for p in range(pivots)] for r in rows])
        self.square = np.array([r["square"] for r in rows], float)
        self.parts = [-(-r["count"] // block) for r in rows]
        self.first = np.concatenate([[0], np.cumsum(self.parts)]).tolist()
        self.number = {r["cell"]: n for n, r in enumerate(rows)}

    def block_of(self, cell: Column, vec_id: Column) -> Column:
        """One of the cell's blocks, by the id."""
        first = F.create_map(*(F.lit(x) for c, n in self.number.items() for x in (c, self.first[n])))
        parts = F.create_map(*(F.lit(x) for c, n in self.number.items() for x in (c, self.parts[n])))
        return (first[cell] + F.pmod(F.xxhash64(vec_id), parts[cell])).cast("int")

    def to_visit(self, square: int, far: np.ndarray, least: float) -> list[int]:
        """The blocks in which a vector may reach ``least``."""
        gap = np.maximum(np.maximum(far - self.high, self.low - far), 0).max(1)
        cells = np.flatnonzero(highest(self.square + square, gap) >= least)
        return [b for c in cells for b in range(self.first[c], self.first[c + 1])]


def _searched(blocks: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """What queries find in the blocks that they visit."""

    def found(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(vectors) and len(queries):
            block = Block(vectors)
            for q in queries.itertuples():
                ids, scores = block.best(q.query_id, q.vector, q.square, q.far, q.least, k)
                out.append(pd.DataFrame({"query_id": q.query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out)

    return blocks.groupBy("block", "deal").cogroup(visits.groupBy("visited", "deal")).applyInPandas(found, FOUND)


def nearest(vectors: DataFrame, asks: Column, k: int = 5, pivots: int = PIVOTS, block: int = BLOCK, queries_at_once: int = QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each row for which ``asks`` is true.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go
    by ``vec_id``, and a query doesn't find its own id. Where there are fewer
    other vectors than ``k``, all are returned.

    Rows without an id or a vector take no part; repeated rows count once. An
    id with several vectors is found by each of them and asks with the
    smallest. Missing components of shorter vectors count as 0. An empty
    table gives an empty result; other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    size, asked = rows.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOT_SAMPLE).collect()
    pivot = choose_pivots(np.array([r["vector"] for r in sample], float).reshape(len(sample), size), pivots)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vector = np.stack(batch["vector"]).astype(float) if len(batch) else np.empty((0, size))
            far = np.stack([np.sqrt(((vector - p) ** 2).sum(1)) for p in pivot], 1)
            yield batch.assign(square=(vector**2).sum(1), far=list(far), cell=far.argmin(1))

    out = new_run_folder(spark, "nearest")
    schema = "vec_id long, vector array<long>, asks boolean, square double, far array<double>, cell int"
    rows.mapInPandas(measured, schema).write.parquet(out)
    known = spark.read.schema(schema).parquet(out)

    # a result holds k vectors, so of equal ones only those with the k + 1 smallest ids matter, one being the query's own
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    tried = known.withColumn("copy", copies).where(F.col("copy") <= k + 1).dropDuplicates(["vector", "vec_id"])
    far = [F.col("far")[p] for p in range(len(pivot))]
    bounds = [f(x).alias(f"{name}{p}") for p, x in enumerate(far) for f, name in ((F.min, "low"), (F.max, "high"))]
    cells = Cells(tried.groupBy("cell").agg(F.count("*").alias("count"), F.max("square").alias("square"), *bounds).collect(), len(pivot), block)
    deals = -(-asked // queries_at_once)
    blocks = tried.select("vec_id", "vector", "square", "far", cells.block_of(F.col("cell"), F.col("vec_id")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"))

    queries = known.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("vector", "square", "far", "cell")).alias("q")).select("query_id", "q.*")
    queries = queries.withColumns({"visited": cells.block_of(F.col("cell"), F.col("query_id")), "deal": F.pmod(F.xxhash64("query_id"), F.lit(deals)).cast("int")})
    near = new_run_folder(spark, "nearest")
    _searched(blocks, queries.withColumn("least", F.lit(float("-inf"))), k).write.parquet(near)
    near = spark.read.schema(FOUND).parquet(near)
    least = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [[b for b in cells.to_visit(q.square, q.far, q.least) if b != q.visited] for q in batch.itertuples()]
            yield batch.assign(visited=places).explode("visited").dropna(subset="visited")

    known_least = queries.join(least, "query_id", "left").fillna(float("-inf"), "least").drop("cell")
    rest = _searched(blocks, known_least.mapInPandas(visits, known_least.schema), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
