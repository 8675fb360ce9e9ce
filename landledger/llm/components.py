"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.tables import pinned, unpinned


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of `links` (a, b: long).

    Each round moves the neighbours of every node to the smallest of them,
    first the larger neighbours, then the smaller ones, until nothing changes:
    every component is then a star around its smallest node. Large components
    are joins on their nodes, never one group."""
    def smallest(pairs: DataFrame) -> DataFrame:
        low = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        return pairs.join(low, "u")

    edges = pinned(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        near = smallest(larger.where("u > v").distinct())
        old, edges = edges, pinned(near.select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(near.select("u", F.col("low").alias("v"))).where("u > v").distinct())
        unpinned(old)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())


