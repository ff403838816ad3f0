import math

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import topk


def expected(rows, asked, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, own in usable:
        if q % asked == 0:
            found = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != q and len(v) == len(own))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(found[:k], 1)]
    return sorted(out)


def test_best_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    monkeypatch.setattr(topk, "QUERIES", 10)
    rng = np.random.default_rng(1)
    # Made-up vectors: clusters, exact copies, ties, zeros, two lengths and unusable ones.
    centres = rng.normal(size=(5, 12))
    rows = [(i, (centres[i % 5] + 0.2 * rng.normal(size=12)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[5][1]) for i in range(30)] + [(500 + i, [0.0] * 12) for i in range(8)]
    rows += [(600 + i, rng.integers(-1, 2, 3).astype(float).tolist()) for i in range(60)]
    rows += [(700, None), (705, []), (710, [1.0, None, 2.0]), (715, [float("nan")] * 12), (720, [float("inf")] * 12)]
    rows += [(None, rows[0][1]), (800, [2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("score", F.lit(0)).repartition(3)
    found = sorted(map(tuple, topk.search(vectors, F.col("id") % 5 == 0).collect()))
    assert found == expected(rows, 5, 5)


def test_walk_ends_before_the_lists_do():
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 1000, (5000, 3))
    lists = topk.Lists(np.arange(5000), vectors)
    best = lists.search(-1, np.array([5, 1, 1]), 5, np.zeros((0, 2), np.int64))
    assert best[:, 0].tolist() == sorted((vectors @ [5, 1, 1]).tolist())[::-1][:5]
    assert (lists.seen == 0).sum() < 4000


def test_repeated_ids_and_empty_tables(spark):
    rows = [(0, [1.0]), (0, [2.0]), (1, [1.0]), (1, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    found = sorted(map(tuple, topk.search(vectors, F.col("id") == 0).collect()))
    assert found == [(0, 1, 1, 65536), (0, 2, 1, 65536)]
    assert topk.search(vectors.limit(0), F.col("id") == 0).collect() == []
