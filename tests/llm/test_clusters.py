import hashlib
import math
import random

import numpy as np

from rillet.llm import clusters, jobs


def plain(rows, k, rounds, dims, scale, seed):
    """Lloyd's algorithm in whole numbers, every distance measured."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    code = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[0], row[1])
    centroids = [v for _, v in sorted(kept, key=code)[:k]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda n: (gap(v, centroids[n]), n))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(x) // len(group) for x in zip(*group)]
    return sorted((i, nearest(v), gap(v, centroids[nearest(v)])) for i, v in kept), centroids


def made_up_vectors(dims, count=600):
    """Made-up vectors around a few centres, with copies, ties, and some that can't take part."""
    rng = random.Random(dims)
    centres = [[rng.uniform(-0.4, 0.4) for _ in range(dims)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in rng.choice(centres)]) for i in range(count)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)] + [(2000 + i, [0.0] * dims) for i in range(9)]
    return rows + [(3000, None), (3001, []), (3002, [0.1]), (3003, [None] * dims), (3004, [math.nan] * dims),
                   (3005, [math.inf] * dims), (None, [0.1] * dims), (5, rows[5][1])]


def test_clusters_equal_plain_rounds(spark):
    for dims, k in ((1, 5), (3, 8), (16, 7)):
        rows = made_up_vectors(dims)
        vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, vector array<double>, cluster string")
        found, centroids = clusters.cluster(vectors.repartition(3), k, 6, dims, 64, seed=1)
        assert (sorted(map(tuple, found.collect())), centroids) == plain(rows, k, 6, dims, 64, 1)


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.25, 0.5])], "id long, vector array<float>")
    found, centroids = clusters.cluster(vectors, 8, 3, 2, 4)
    assert sorted(centroids) == [[1, 2], [2, 2]] and {r.distance for r in found.collect()} == {0}
    found, centroids = clusters.cluster(vectors.limit(0), 8, 3, 2, 4)
    assert found.collect() == [] and centroids == []


def test_bounds_spare_most_distances(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (8, 64))
    vectors = np.concatenate([c + rng.integers(-60, 60, (200, 64)) for c in centres]).astype(np.int32)
    cluster, measured, at = np.zeros(1600, np.int32), np.zeros((1600, 8)), np.full((1600, 8), -1, np.int32)
    measure, counted = clusters.squared, []
    monkeypatch.setattr(clusters, "squared", lambda v, c: counted.append(len(v)) or measure(v, c))
    history = centres[None]
    for _ in range(5):
        clusters.assign(vectors, cluster, measured, at, history)
        history = np.concatenate([history, history[-1:] + rng.integers(-2, 3, (1, 8, 64))])
    assert (cluster == np.repeat(np.arange(8), 200)).all()
    assert sum(counted) == 1600 * 8  # the first round measures all, the others nothing


def test_job_reports_inertia_and_centroids(spark, tmp_path):
    rows = made_up_vectors(64, 200)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows if i is not None], "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    want, centroids = plain(stored, 8, 10, 64, 1024, 3)
    found = jobs.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    for r in found:
        assert r.inertia == sum(d for _, _, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
