from pyspark.sql import functions as F

from rillet.llm.preferences import format_pairs


def rendered(role, text):
    return f"<|{role}|>\n{text}<|end|>\n"


def test_common_turns_become_the_prompt(spark):
    # Made-up conversations.
    rows = [(1, True, 0, "user", "hi"), (1, False, 0, "user", "hi"),
            (1, True, 1, "assistant", "good"), (1, False, 1, "assistant", "bad"),
            (1, True, 2, "user", "thanks"), (1, False, 2, "user", "thanks"),
            (2, True, 0, "user", "same"), (2, False, 0, "user", "same"),
            (3, True, 0, "assistant", "alone"),
            (4, True, 5, None, None), (4, False, 5, "user", ""), (4, True, None, "assistant", "late"),
            (5, True, 1, "user", "b"), (5, True, 1, "user", "a"), (5, False, 1, "user", "a"), (5, False, 1, "user", "b"),
            (None, True, 0, "user", "x"), (6, None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    found = format_pairs(turns.withColumn("part", F.lit(1)).repartition(3)).collect()
    got = sorted((r.pair_id, r.part, r.turn if r.turn is not None else 99, r.rendered,
                  r.rendered[r.learn_from:r.learn_to]) for r in found)
    assert got == sorted([
        (1, "prompt", 0, rendered("user", "hi"), ""),
        (1, "chosen", 1, rendered("assistant", "good"), "good<|end|>\n"),
        (1, "chosen", 2, rendered("user", "thanks"), ""),
        (1, "rejected", 1, rendered("assistant", "bad"), "bad<|end|>\n"),
        (1, "rejected", 2, rendered("user", "thanks"), ""),
        (2, "prompt", 0, rendered("user", "same"), ""),
        (3, "chosen", 0, rendered("assistant", "alone"), "alone<|end|>\n"),
        (4, "prompt", 5, rendered("user", ""), ""),
        (4, "chosen", 99, rendered("assistant", "late"), "late<|end|>\n"),
        (5, "prompt", 1, rendered("user", "a"), ""), (5, "prompt", 1, rendered("user", "b"), "")])
    assert format_pairs(turns.limit(0)).collect() == []
