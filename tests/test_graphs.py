"""Graph jobs on chains, cycles and components whose answers are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainloom.operators.graphs import connected_components, token_lineage

SCHEMA = "from_nft string, from_id string, to_nft string, to_id string, timestamp timestamp, tx_hash string"


def upgrades(spark, edges):
    rows = spark.createDataFrame([("a", str(s), "a", str(d), f"{n:06d}") for n, (s, d) in enumerate(edges)],
                                 "from_nft string, from_id string, to_nft string, to_id string, tx_hash string")
    return rows.withColumn("timestamp", F.lit("2026-03-01").cast("timestamp")).select(*[c.split()[0] for c in SCHEMA.split(", ")])


def test_lineage_follows_long_chains_and_stops_in_cycles(spark):
    chain = [(i, i + 1) for i in range(300)]
    cycle = [(1000, 1001), (1001, 1002), (1002, 1003), (1003, 1001)]  # enters at 1001
    loop = [(2000, 2001), (2001, 2001)]
    second = [(0, 5000)]  # later than the chain's first edge, so not followed
    got = {r["root_id"]: (r["final_id"], r["depth"]) for r in token_lineage(upgrades(spark, chain + cycle + loop + second)).collect()}
    assert got == {"0": ("300", 300), "1000": ("1001", 4), "2000": ("2001", 2)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 400)] + [(1, 2)], "a long, b long")
    vertices = spark.createDataFrame([(i,) for i in [*range(100, 401), 1, 2, 7]], "v long")
    got = {r["v"]: r["component"] for r in connected_components(edges, vertices).collect()}
    assert got == {**{i: 100 for i in range(100, 401)}, 1: 1, 2: 1, 7: 7}
