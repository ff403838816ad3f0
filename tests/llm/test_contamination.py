from brute import made_up_texts, shingle_set, words
from pyspark.sql import functions as F

from rillet.llm import contamination


def made_up_items(rows):
    """Passages cut out of made-up documents, some edited or in capitals, and odd ones."""
    items = [(None, "a b c d e f"), (1, None), (2, ""), (3, "one"), (3, "one two")]
    for k, (_, text) in enumerate(r for r in rows if len(words(r[1])) > 30):
        part = words(text)[5:5 + 6 + k % 40]
        if k % 3 == 0:
            part[len(part) // 2] = "changed"
        items.append((10 + k, " ".join(part).upper() if k % 5 == 0 else " ".join(part)))
    return items


def test_matches_equal_brute_force(spark, monkeypatch):
    rows = made_up_texts(4)
    items = made_up_items(rows)
    expected = []
    for i, text in rows:
        for item, wanted in items:
            asked = shingle_set(wanted)
            own = shingle_set(text, min(5, len(words(wanted))) or 5)
            if asked and 100 * len(own & asked) >= 80 * len(asked):
                expected.append((i, item, len(own & asked), len(asked)))
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("shared", F.lit(0))
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("id", F.lit(0))
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, contamination.search(docs, table).collect()), key=key) == sorted(expected, key=key)
    # Items that don't fit at once are searched for part by part.
    monkeypatch.setattr(contamination, "ITEM_BYTES", 2000)
    assert sorted(map(tuple, contamination.search(docs, table).collect()), key=key) == sorted(expected, key=key)
    clean = {r.id for r in contamination.without_items(docs, table).collect()}
    assert clean == {i for i, _ in rows} - {r[0] for r in expected}


def test_short_items_are_found_inside_longer_documents(spark):
    docs = spark.createDataFrame([(1, "x y One two three z q"), (2, "one two"), (3, "two one three four five six"),
                                  (4, ""), (5, "five four three two one two")], "id long, text string")
    items = spark.createDataFrame([(1, "six"), (2, "one TWO"), (3, "one two three"), (4, "y one two three"),
                                   (5, "one two")], "item_id long, text string")
    found = sorted(map(tuple, contamination.search(docs, items).collect()))
    assert found == [(1, 2, 1, 1), (1, 3, 1, 1), (1, 4, 1, 1), (1, 5, 1, 1), (2, 2, 1, 1), (2, 5, 1, 1), (3, 1, 1, 1),
                     (5, 2, 1, 1), (5, 5, 1, 1)]
    assert [r.id for r in contamination.without_items(docs, items).collect()] == [4]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert contamination.search(docs, items.limit(0)).collect() == []
    assert contamination.search(docs.limit(0), items).collect() == []
    assert contamination.without_items(docs, items.limit(0)).count() == 1


def test_sketches_hold_one_hash_more_than_may_be_missing():
    for size in range(1, 500):
        missing = size - -(-80 * size // 100)
        assert contamination.sketch_length(size, 80) >= missing + 1
