import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import quality, toxicity
from rillet.llm.labelled import fold


def made_up_corpus(spark, kind):
    """Made-up labelled texts: toxic ones hold an invented insult, poor ones shout or repeat a word."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(1200):
        text, bad = rng.choices(vocabulary, k=rng.randint(5, 200)), i % 4 == 0
        if bad and kind == "toxic":
            for _ in range(2):
                text[rng.randrange(len(text))] = "zworr" + rng.choice(["k", "xa", "nul"])
        if bad and kind == "quality":
            text = [w.upper() + "!!" for w in text] if i % 8 else [w for w in text[:5] for _ in range(12)]
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad) if kind == "toxic" else int(not bad)))
    rows += [(5000, None), (5001, ""), (5002, "x"), (None, "no id"), (5003, "word " * 50_000), (5003, "again")]
    labels += [(None, 1), (9999, 0), (3, None), (4, 7)]
    return (spark.createDataFrame(rows, "id long, text string").withColumn("label", F.lit("clash")).repartition(3),
            spark.createDataFrame(labels, f"id long, {kind} int"))


@pytest.mark.parametrize("module, kind", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_accuracy(spark, module, kind):
    docs, labels = made_up_corpus(spark, kind)
    model = module.fit(docs, labels, learn=fold(F.col("_id"), 5) != 0)
    scores = module.score(docs, model)
    assert scores.count() == docs.count()
    assert scores.where("score is null or not score between 0 and 1").count() == 0
    held = scores.join(labels.where(f"{kind} in (0, 1)"), "id").where(fold(F.col("id"), 5) == 0)
    right = held.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(kind)).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("module, kind", [(toxicity, "toxic"), (quality, "quality")])
def test_without_usable_labels(spark, module, kind):
    docs, labels = made_up_corpus(spark, kind)
    model = module.fit(docs, labels.limit(0))
    assert {r.score for r in module.score(docs, model).collect()} == {0.5}
    assert module.score(docs.limit(0), model).collect() == []
    one = module.fit(docs, labels.where(f"{kind} = 1"))
    assert {r.score > 0.9 for r in module.score(docs, one).collect()} == {True}
