"""Price trend of NFT collections from repeat sales.

Averages move with the mix of tokens sold. Here only two sales of one token
are compared: each such pair says how far prices moved between two periods,
and the index is the least-squares fit to all pairs of a collection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.sequences import SLICE, with_previous

TOKEN = ["nft_address", "nft_id"]


def fitted_levels(first: np.ndarray, second: np.ndarray, pairs: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Levels of periods 0 to n - 1 that fit summed log changes between them; period 0 has level 0.

    ``first`` and ``second`` are the periods that each row links, ``pairs``
    how many sales it sums up. Periods that no chain of rows links to period
    0 get NaN. Conjugate gradients need memory for the rows only.
    """
    n = int(max(first.max(), second.max())) + 1
    linked = np.zeros(n, dtype=bool)
    linked[0] = True
    while True:
        touched = linked[first] | linked[second]
        before = linked.sum()
        linked[first[touched]] = linked[second[touched]] = True
        if linked.sum() == before:
            break
    first, second, pairs, change = first[touched], second[touched], pairs[touched].astype(float), change[touched]

    def spread(flow: np.ndarray) -> np.ndarray:
        return np.bincount(second, flow, n) - np.bincount(first, flow, n)

    weight = np.bincount(first, pairs, n) + np.bincount(second, pairs, n)
    weight[weight == 0] = 1
    level = np.zeros(n)
    residual = spread(change)
    goal = 1e-13 * np.linalg.norm(residual)
    scaled = residual / weight
    step, size = scaled, residual @ scaled
    for _ in range(10 * n):
        if np.linalg.norm(residual) <= goal:
            break
        image = spread(pairs * (step[second] - step[first]))
        length = size / (step @ image)
        level, residual = level + length * step, residual - length * image
        scaled = residual / weight
        size, last = residual @ scaled, size
        step = scaled + size / last * step
    return np.where(linked, level - level[0], np.nan)


def _collection_levels(links: pd.DataFrame) -> pd.DataFrame:
    ends = np.concatenate([links["first"], links["second"]])
    periods, numbers = np.unique(ends, return_inverse=True)
    first, second = np.split(numbers, 2)
    levels = fitted_levels(first, second, links["pairs"].to_numpy(), links["change"].to_numpy())
    counts = np.bincount(numbers, np.tile(links["pairs"], 2)).astype("int64")
    return pd.DataFrame({"nft_address": links["nft_address"].iloc[0], "period": periods, "pairs": counts, "level": levels})


def collection_price_index(trades: DataFrame, hours: int = 24, width: int = SLICE) -> DataFrame:
    """Per collection and period of ``hours``: trades, repeat-sale pairs and the price index, 100 at the first pair's start.

    Trades without a price above 0 don't count. The index is null for periods
    that no chain of pairs links to the first. Sales are summed per pair of
    periods before a collection is fitted, so what one task gets grows with
    the number of periods, not with the sales.
    """
    length = hours * 3600
    sold = trades.where("price > 0").withColumn("period", F.floor(F.unix_seconds("timestamp") / length))
    ordered = with_previous(sold, TOKEN, ["block_number", "log_index"], ["period", "price"], width)
    change = F.log(F.col("price").cast("double")) - F.log(F.col("previous.price").cast("double"))
    links = ordered.where("previous.period != period").groupBy(
        "nft_address", F.col("previous.period").alias("first"), F.col("period").alias("second")
    ).agg(F.count(F.lit(1)).alias("pairs"), F.sum(change).alias("change"))
    levels = links.groupBy("nft_address").applyInPandas(_collection_levels, "nft_address string, period long, pairs long, level double")
    return sold.groupBy("nft_address", "period").agg(F.count(F.lit(1)).alias("trades")).join(levels, ["nft_address", "period"], "left").select(
        "nft_address", F.timestamp_seconds(F.col("period") * length).alias("period_start"), "trades",
        F.coalesce("pairs", F.lit(0)).alias("pairs"), (100 * F.exp(F.nanvl("level", F.lit(None).cast("double")))).alias("index"),
    )
