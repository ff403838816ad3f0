import hashlib

import pytest
from brute import made_up_texts, words
from pyspark.sql import functions as F

from rillet.llm import repeats


def expected(rows):
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        found = words(text)
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k:k + 13]), i)
    out = {}
    for i, text in rows:
        found = words(text)
        gone = {j for k in range(len(found) - 12) if first[tuple(found[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(w for j, w in enumerate(found) if j not in gone)
        out[i] = len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_kept_words_equal_brute_force(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("start", F.lit(1)).repartition(4)
    found = repeats.without_repeats(docs).collect()
    assert {r.id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == expected(rows)
    assert any(r.n_removed for r in found)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, "new " + text), (2, "y " + text)],
                                 "id long, text string")
    found = sorted((r.id or 0, r.n_words, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(0, 20, 0), (2, 20, 0), (2, 20, 0), (2, 21, 0), (3, 21, 20)]
    assert repeats.without_repeats(docs.limit(0)).collect() == []
