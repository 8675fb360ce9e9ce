"""Clustering against a version that measures every distance in every round."""

import hashlib
import math

import numpy as np

from landledger.llm import clusters


def plain(rows: list[tuple], k: int, rounds: int) -> dict:
    rows = sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = np.array([[math.floor(64 * x) for x in v] for _, v in rows])
    centroids = points[:k].copy()
    for turn in range(rounds + 1):
        away = np.square(points[:, None] - centroids).sum(2)
        at = away.argmin(1)
        if turn < rounds:
            for c in {*at.tolist()}:
                centroids[c] = [int(x) // int((at == c).sum()) for x in points[at == c].sum(0)]
    away = away.min(1)
    return {i: (int(c), int(d), int(away[at == c].sum()), int(away.sum()), centroids[c].tolist())
            for (i, _), c, d in zip(rows, at, away)}


def test_bounds_change_nothing(spark):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(9, 8)) * 2
    rows = [(i, (middles[i % 9] + draw.normal(size=8) * (0.2 + i % 3)).tolist()) for i in range(600)]
    rows += [(i, rows[i - 600][1]) for i in range(600, 640)]  # ties
    odd = [(900, None), (901, [1.0] * 7), (902, [math.nan] * 8), (903, [None] * 8), (904, [math.inf] * 8), (905, [1e30] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster")
    ready = clusters.whole_numbers(table, size=8)
    for k, rounds in ((9, 6), (4, 1)):
        found = clusters.clustered(ready, k, rounds).collect()
        assert {r.vec_id: tuple(r[1:]) for r in found} == plain(rows, k, rounds)
    few = clusters.clustered(ready.where("vec_id < 3"), 9).collect()
    assert {r.inertia for r in few} == {0} and len({r.cluster for r in few}) == 3
    assert not clusters.clustered(ready.limit(0)).count()


def test_most_distances_are_never_measured_again():
    draw = np.random.default_rng(6)
    points = draw.integers(-9, 9, (2000, 8)) + np.repeat(np.eye(8, dtype=int) * 400, 250, axis=0)
    history = np.stack([points[::250], points[::250] + 2, points[::250] + 1])
    measured, last = np.zeros((2000, 8)), np.full((2000, 8), -1)
    at = np.zeros(2000, int)
    for now in range(3):
        at, away = clusters.nearest(points, history[:now + 1], at, measured, last)
        every = np.square(points[:, None] - history[now]).sum(2)
        assert (at == every.argmin(1)).all() and (away == every.min(1)).all()
    assert (last == 0).mean() > 0.8
