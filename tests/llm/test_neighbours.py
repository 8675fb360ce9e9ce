"""Neighbour search against all inner products."""

import numpy as np

from landledger.llm.neighbours import search


def test_search_matches_all_inner_products(spark):
    points = np.random.default_rng(0).normal(size=(400, 24))
    points[7] = points[3]  # a tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = search(table, table.where("vec_id % 20 = 0"), k=5).collect()
    right = 0
    for query in range(0, 400, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:5].tolist()
        right += len({*best} & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 100 and right >= 99
    assert not search(table.limit(0), table.limit(0)).count()
