import itertools

import numpy as np
import pyarrow as pa
import pytest
from brute import made_up_texts, shingle_set
from pyspark.sql import functions as F

from rillet.llm import near
from rillet.llm.components import components


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def result(df):
    return {r.id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("node", F.lit("clash")).repartition(3)
    assert result(near.groups(docs)) == expected(rows)


def test_large_clusters_are_compared_tile_by_tile(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE_NODES", 3)
    base = [f"w{i}" for i in range(60)]
    # Made-up copies that drift: each is close to the next, the ends are far apart.
    rows = [(100 - i, " ".join([f"x{j}" for j in range(i)] + base[i:])) for i in range(0, 40, 2)]
    docs = spark.createDataFrame(rows, "id long, text string")
    assert result(near.groups(docs)) == expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(5, text), (5, text), (4, text), (None, text), (4, "other words"), (9, None)],
                                 "id long, text string")
    found = sorted(map(tuple, near.groups(docs).collect()))
    assert found == [(4, 1, 4), (4, 3, 4), (5, 3, 4), (5, 3, 4), (9, 0, 9)]
    assert near.groups(docs.limit(0)).collect() == []


def test_tree_search_never_misses_a_similar_set():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(np.append(rng.choice(base, rng.integers(50, 400), replace=False),
                                rng.integers(0, 1 << 63, rng.integers(0, 40)).astype(np.uint64))) for _ in range(300)]
    offsets = np.append(0, np.cumsum([len(s) for s in sets]))
    tree = near.CountTree(near.group_counts(np.concatenate(sets), offsets), np.diff(offsets), 80)
    assert len(tree.levels) > 2
    for i in range(0, 300, 7):
        found = set(tree.near(i).tolist())
        for j, other in enumerate(sets):
            shared = len(np.intersect1d(sets[i], other))
            if 100 * shared >= 80 * (len(sets[i]) + len(other) - shared):
                assert j in found


def test_tree_finds_very_long_sets_beside_a_short_one():
    long = np.random.default_rng(2).integers(0, 1 << 63, 1_200_000).astype(np.uint64)
    sizes = np.array([len(long), len(long), 10])
    points = near.group_counts(np.concatenate([long, long, long[:10]]), np.append(0, np.cumsum(sizes)))
    assert 1 in near.CountTree(points, sizes, 80).near(0)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-5, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, -5: -5, 200: -5}


def made_up_long_texts():
    """Unrelated long texts that share one rare phrase with the next, and two that are alike."""
    rng = np.random.default_rng(4)
    words = [[f"w{x}" for x in rng.integers(0, 10**9, 900)] for _ in range(40)]
    for one, other in itertools.pairwise(words):
        for at in range(0, 900, 60):
            other[at + 30:at + 35] = one[at:at + 5]
    words.append(words[7][:880] + words[3][:60])
    return [(i, " ".join(w)) for i, w in enumerate(words)]


def test_long_texts_that_share_single_phrases_are_no_candidates(spark):
    rows = made_up_long_texts()
    hashes, offsets = near.shingle_sets(pa.array([text for _, text in rows]), near.SIZE)
    # Equal counts: in a very large corpus the counters no longer tell which shingles are rare.
    keys, owner = near._listed(hashes.copy(), offsets, np.ones(near.COUNTERS, np.int64), 80)
    listed = [set(keys[owner == i].tolist()) for i in range(len(rows))]
    assert sum(bool(a & b) for a, b in itertools.combinations(listed, 2)) < 5
    assert result(near.groups(spark.createDataFrame(rows, "id long, text string"))) == expected(rows)


def test_similar_sets_of_any_size_list_a_common_item():
    rng = np.random.default_rng(5)
    none = np.zeros(near.COUNTERS, np.int64)
    for size in [*range(200, 330, 3), 511, 512, 640, 1023, 1025, 4100]:
        # The least similar pairs that still count: the smaller set is part of the other, or both differ alike.
        for one, other in ((size, size * 5 // 4), (size * 9 // 8, size * 9 // 8)):
            common = -(-80 * (one + other) // 180)
            every = rng.integers(0, 1 << 63, one + other - common).astype(np.uint64)
            sets = [every[:one], every[one - common:]]
            keys, owner = near._listed(np.concatenate(sets), np.array([0, one, one + other]), none, 80)
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size, (one, other)
