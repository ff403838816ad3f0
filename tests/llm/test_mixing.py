import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import mixing


def plain_apportion(votes, seats):
    quota = {p: 0 for p in votes}
    for _ in range(seats):
        best = min((p for p in votes if votes[p] > 0), key=lambda p: (-votes[p] / (2 * quota[p] + 1), p))
        quota[best] += 1
    return quota


@pytest.mark.parametrize("seats", [0, 1, 3, 10, 1000])
def test_quotas_equal_seat_by_seat_apportionment(spark, seats):
    rng = random.Random(seats)
    groups = {g: {p: rng.choice([0, 1, 7, 50, rng.randint(1, 5000)]) for p in range(rng.randint(1, 12))} for g in "abcdef"}
    for votes in groups.values():
        votes[99] = 3
    rows = [(g, p, v, seats) for g, votes in groups.items() for p, v in votes.items()]
    found = mixing.apportion(spark.createDataFrame(rows, "g string, p long, v long, s long"), ["g"], "p", "v", "s")
    assert {(r.g, r.p): r.quota for r in found.collect()} == {
        (g, p): q for g, votes in groups.items() for p, q in plain_apportion(votes, seats).items()}


def plain_targets(sizes, weights, share, most):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(5)
    for count in (1, 2, 7, 30):
        sizes = {f"s{i:02}": rng.choice([0, 5, rng.randint(1, 10_000), 100_000]) for i in range(count)}
        table = spark.createDataFrame(list(sizes.items()), "source_key string, source_size long")
        found = {r.source_key: r.target for r in mixing.source_targets(table, [3, 1, 2], 1.5, 2.0).collect()}
        assert found == pytest.approx(plain_targets(sizes, [3, 1, 2], 1.5, 2.0))


def made_up_docs(spark):
    """Made-up documents: one source with a third of all rows, small ones, a null source, empty and null texts."""
    rng = random.Random(1)
    source = lambda: rng.choice(["hot"] * 4 + ["é", "b", "Z", None] + [f"s{i}" for i in range(4)])
    rows = [(i, source(), " ".join(["w"] * rng.randint(1, 300))) for i in range(3000)]
    rows += [(5000, "b", None), (5001, "b", ""), (5002, "tiny", "one"), (5003, "void", " \t"), (7, "b", "same row"),
             (7, "b", "same row"), (None, "b", "no id")]
    return spark.createDataFrame(rows, "id long, source string, text string")


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = made_up_docs(spark)
    found = mixing.mix(docs.repartition(5), [3, 1, 2], 1.5).collect()
    again = mixing.mix(docs.repartition(2).withColumn("size", F.lit(0)), [3, 1, 2], 1.5).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(sizes[r.source] == r.source_size for r in found)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in target:
        assert abs(taken[source] - target[source]) <= max(130, 0.01 * target[source]), source
    other = mixing.mix(docs, [3, 1, 2], 1.5, seed=9).collect()
    assert sorted(map(str, found)) != sorted(map(str, other))


def test_mixed_rows_keep_all_columns(spark):
    docs = made_up_docs(spark).withColumn("size", F.lit("clash")).withColumn("taken", F.lit(1))
    found = mixing.mixed_rows(docs, "id", "source", "text", [3, 1, 2], 1.5)
    assert found.columns == docs.columns
    words = found.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == pytest.approx(1.5 * docs.agg(F.sum(mixing.word_count(F.col("text")))).first()[0], rel=0.02)
    assert found.groupBy("id", "source", "text").count().where("count > 4").count() == 0


def test_sources_of_long_documents_meet_their_targets(spark):
    """Made-up sources: one long document alone, one among short ones, and short ones only."""
    text = lambda i, n: " \n" + " ".join(f"{i}w{k}\t" for k in range(n))
    rows = [(0, "alone", text(0, 9000)), (1, "led", text(1, 9000))]
    rows += [(i, "led" if i % 2 else "short", text(i, 40)) for i in range(2, 600)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    target = {r.source: r.target for r in mixing.mix(docs, [1, 3, 4], 0.6).collect()}
    assert target["alone"] < 4500
    taken, texts = dict.fromkeys(target, 0), dict((i, t.split()) for i, _, t in rows)
    for r in mixing.mixed_rows(docs, "id", "source", "text", [1, 3, 4], 0.6).collect():
        words = r.text.split()
        assert words and words == texts[r.id][:len(words)]
        taken[r.source] += len(words)
    for source in target:
        assert abs(taken[source] - target[source]) <= 130, source


def test_empty_tables(spark):
    assert mixing.mix(made_up_docs(spark).limit(0), [1], 1.0).collect() == []
    blank = spark.createDataFrame([(1, None, None)], "id long, source string, text string")
    assert [r.taken for r in mixing.mix(blank, [1], 1.0).collect()] == [0]
