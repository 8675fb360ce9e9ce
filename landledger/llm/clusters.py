"""Clustering vectors around centroids, exactly, with few distances.

Every vector keeps its distance to each centroid from the last time that it was measured, and
the round of that measurement. The driver keeps where the centroids stood in every round. As a
centroid can have come closer by no more than the straight way between its old and new place, the
stored distance less that way is a lower bound. It is tighter than one that loses the
length of every single move. Only where bounds leave a choice are distances measured again.

Components are whole numbers: sums and distances are exact, so neither the way that rows
are dealt nor a repeated task changes the result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.tables import pinned, table, unpinned

ROWS = 4096  # vectors handled at once
LARGEST = 1 << 27  # components beyond it could overflow a squared distance
STATE = "vec_id long, point array<long>, cluster int, distance long, measured array<double>, round array<int>"


def whole_numbers(vectors: DataFrame, size: int = 64, scale: float = 64.0) -> DataFrame:
    """vec_id and point: floor(scale * x) for every component x of `embedding`.

    Vectors take no part if they are null, have another size, hold a null or non-finite component,
    or one whose whole number is beyond LARGEST."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.select("vec_id", scaled.alias("scaled")).where(F.size("scaled") == size).where(usable)
            .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("point")))


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Squared distances to one centroid, or row by row to one for each."""
    return np.square(points - centroid).sum(1)


def nearest(points: np.ndarray, history: np.ndarray, cluster: np.ndarray, measured: np.ndarray,
            last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, ties to the smaller number, and the squared distance.

    `history` holds the centroids of every round up to now. `measured` and `last`, the distances and
    the rounds that they are from (-1: never), are brought up to date in place."""
    now, everyone = len(history) - 1, np.arange(len(points))
    moved = np.sqrt(np.square(history[-1] - history).sum(2, dtype=float))  # since each round, for each centroid
    exact = squared(points, history[-1][cluster])
    measured[everyone, cluster], last[everyone, cluster] = np.sqrt(exact), now
    best, distance = cluster.copy(), exact.copy()
    low = measured - moved[last, np.arange(history.shape[1])]
    low[last < 0] = 0
    # The margin is far above any rounding of the square roots.
    open_ = low <= np.sqrt(exact)[:, None] * (1 + 1e-9) + 1e-6
    open_[everyone, cluster] = False
    for k in np.flatnonzero(open_.any(0)):
        rows = np.flatnonzero(open_[:, k])
        again = squared(points[rows], history[-1][k])
        measured[rows, k], last[rows, k] = np.sqrt(again), now
        closer = (again < distance[rows]) | (again == distance[rows]) & (k < best[rows])
        best[rows[closer]], distance[rows[closer]] = k, again[closer]
    return best, distance


def assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """`state` with every vector at its nearest centroid of the last round of `history`."""
    count, names = history.shape[1], state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                def matrix(name: str, width: int) -> np.ndarray:
                    return part[name].flatten().to_numpy(zero_copy_only=False).reshape(-1, width).copy()

                measured, last = matrix("measured", count), matrix("round", count)
                points = matrix("point", history.shape[2])
                best, distance = nearest(points, history, part["cluster"].to_numpy(), measured, last)
                edges = pa.array(np.arange(0, measured.size + 1, count, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["point"], pa.array(best), pa.array(distance),
                     pa.ListArray.from_arrays(edges, pa.array(measured.ravel())),
                     pa.ListArray.from_arrays(edges, pa.array(last.ravel()))], names=names)

    return state.mapInArrow(assign, STATE)


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; centroids without vectors stay."""
    width = centroids.shape[1]
    sums = state.groupBy("cluster").agg(
        F.count("*").alias("n"), *(F.sum(F.get("point", F.lit(i))).alias(f"sum_{i}") for i in range(width)))
    after = centroids.copy()
    for cluster, n, *total in sums.collect():
        after[cluster] = [x // n for x in total]
    return after


def clustered(points: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid of each vector.

    `points` has vec_id and point (see `whole_numbers`), all of one size. Centroids start as the `k`
    vectors whose `seed:vec_id` has the smallest SHA-256. In each of `rounds` rounds all vectors
    go to the nearest centroid (ties to the smaller number), which then moves to the floor of
    their mean; at the end vectors are assigned once more. Inertia is the sum of
    distances, over a cluster and over all.

    Repeated rows count each; a null vec_id comes last in the draw. With fewer than `k` vectors each
    starts a centroid. Other columns are ignored; an empty table gives no rows. The driver holds
    k * (rounds + 1) centroids and nothing else that it collects."""
    spark, points = points.sparkSession, points.select("vec_id", "point")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(k).collect()
    if not first:
        return points.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"))))
    history = np.array([[row.point for row in first]], np.int64)
    count = len(first)
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                          F.array_repeat(F.lit(0.0), count).alias("measured"),
                          F.array_repeat(F.lit(-1), count).alias("round"))
    old = None
    for turn in range(rounds + 1):
        after = assigned(state, history)
        state = pinned(after if turn < rounds else after.select("vec_id", "cluster", "distance"))
        if old is not None:
            unpinned(old)
        old = state
        if turn < rounds:
            history = np.concatenate([history, moved_centroids(state, history[-1])[None]])
    inertia = {row.cluster: int(row.total) for row in state.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    about = spark.createDataFrame(
        [(k, total, sum(inertia.values()), history[-1][k].tolist()) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with a digest of its centroid."""
    found = clustered(whole_numbers(table(spark, folder, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
