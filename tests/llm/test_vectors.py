"""Vector search against a full scan. All vectors are random."""

import math

import numpy as np
from pyspark.sql import functions as F

from fxforge.llm.vector_search import nearest_neighbours


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((1500, 24))
    x[200:260] = x[200]  # copies
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [math.nan] * 24), (5004, [math.inf] * 24),
           (5005, [None] * 24), (5006, [1.0]), (None, x[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        want = np.lexsort((np.arange(len(x)), distance))[:10].tolist()
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert mine == sorted(mine, key=lambda r: (r.score, r.vec_id))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(want))
        if q == 200:
            assert [r.vec_id for r in mine] == list(range(201, 211))
    assert hits >= 0.9 * 150
    few = nearest_neighbours(table.where("vec_id < 4 or vec_id >= 5000"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert nearest_neighbours(table.where("vec_id >= 5000 and vec_id < 5006"), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
