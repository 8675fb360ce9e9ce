"""Approximate nearest neighbours by inner product with one-bit codes.

Every vector is rotated by a random orthogonal matrix and kept as the signs of
its coordinates, with two scalars: its length and the cosine between the
vector and its code. They estimate any inner product without bias, and the
error is bounded with high probability. Only candidates whose upper bound
reaches the k-th best score measured so far are ranked by the original vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.llm.tables import pinned, table

BLOCK = 8192  # vectors that are compared at once


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every seed and size."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encoded(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and cosines between vectors and their codes."""
    moved = vectors @ turned
    length = np.linalg.norm(vectors, axis=1)
    cosine = np.abs(moved).sum(1) / (length * np.sqrt(moved.shape[1]))
    return np.packbits(moved > 0, axis=1), length, cosine


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
            turned: np.ndarray, sure: float = 2.0) -> pd.DataFrame:
    """The best `k` of one block for each query: query_id, vec_id, score.

    The candidates with the best estimates are measured first. Of the others only those are measured
    that can still beat the k-th of them, where `sure` is the number of standard errors
    that an estimate may be off."""
    size = vectors.shape[1]
    bits, length, cosine = encoded(vectors, turned)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (length / (cosine * np.sqrt(size))).astype(np.float32)
    error = length * np.sqrt(np.maximum(1 - cosine ** 2, 0)) / cosine / np.sqrt(max(size - 1, 1))
    found = []
    for own, query in zip(query_ids, queries):
        guess = signs @ (query @ turned).astype(np.float32) * scale
        first = np.argpartition(-guess, 3 * k)[:3 * k] if 3 * k < len(ids) else np.arange(len(ids))
        tested = vectors[first] @ query
        tested[ids[first] == own] = -np.inf
        floor = np.partition(tested, -k)[-k] if k < len(first) else -np.inf
        high = guess + np.linalg.norm(query) * error * sure + 1e-5 * np.abs(guess)
        left = np.union1d(np.flatnonzero(high >= floor), first)
        left = left[ids[left] != own]
        exact = np.einsum("ij,j->i", vectors[left], query)
        best = np.lexsort((ids[left], -exact))[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[left][best], "score": exact[best]}))
    return pd.concat(found)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's `k` nearest.

    Both tables have vec_id and embedding. A query's own vec_id is never a
    candidate; ties go to the smaller vec_id, and repeated rows of one id count once.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do pairs of different sizes. With fewer than k candidates all
    are returned; other columns are ignored.

    Queries and candidates are dealt into blocks of about BLOCK rows, and each
    pair of blocks is one group: no task holds more than two blocks, and each
    passes on only k rows for a query."""
    def usable(rows: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        good = (F.forall("numbers", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                & F.exists("numbers", lambda x: x != 0))
        return (rows.select("vec_id", numbers.alias("numbers")).where("vec_id is not null").where(good)
                .dropDuplicates(["vec_id"]))

    ready, asked = pinned(usable(vectors)), pinned(usable(queries))
    blocks, query_blocks = (-(-rows.count() // BLOCK) or 1 for rows in (ready, asked))

    def dealt(rows: DataFrame, parts: int, name: str, others: int, other: str, asks: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select(
            "vec_id", "numbers", F.lit(asks).alias("asks"), F.size("numbers").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    both = dealt(ready, blocks, "block", query_blocks, "ask", False).unionByName(
        dealt(asked, query_blocks, "ask", blocks, "block", True))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        numbers, ids = np.stack(rows["numbers"].to_numpy()), rows["vec_id"].to_numpy()
        return nearest(ids[asks], numbers[asks], ids[~asks], numbers[~asks], k, rotation(numbers.shape[1]))

    close = both.groupBy("block", "ask", "size").applyInPandas(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
