"""Format pairs of a chosen and a rejected conversation for preference training.

Both conversations of a pair mostly begin with the same turns.  Their longest common
prefix of turns is rendered once, as the prompt; the turns after it are rendered for each
side as its completion, with the part of each turn that is to be learned from.  The
result has a row for each rendered turn, so one huge conversation is still spread over
many tasks; joined in the order of ``turn``, the rows of a part are its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is rendered as a head that names its role, its text, and an end mark.
HEAD, END = "<|%s|>\n", "<|end|>\n"


def _turns(side: Column) -> Column:
    """The turns of one side at one place; more than one only if the table repeats a turn."""
    return F.sort_array(F.collect_list(F.when(side, F.struct("role", "text"))))


def format_pairs(turns: DataFrame) -> DataFrame:
    """Render rows (pair_id, chosen, turn, role, text), where ``chosen`` tells the two sides apart.

    Returns pair_id, part (prompt, chosen or rejected), turn, role, rendered, and learn_from and
    learn_to, the characters of ``rendered`` to learn from: text and end mark of the assistant's
    turns in a completion, and nothing elsewhere.

    Two turns are the same if role and text are.  Null roles count as "user", null texts as
    empty; turns without a number come last.  Turns with equal numbers are ordered by role and
    text and compared together.  Equal conversations make a prompt without completions, and a
    missing side one completion without a prompt.  Rows without a pair_id or side are left out.
    """
    last = F.lit((1 << 63) - 1)
    turns = turns.where("pair_id is not null and chosen is not null").select(
        "pair_id", "chosen", F.coalesce(F.col("turn").cast("long"), last).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    places = (turns.groupBy("pair_id", "turn")
              .agg(_turns(F.col("chosen")).alias("one"), _turns(~F.col("chosen")).alias("other")))
    split = (places.groupBy("pair_id").agg(F.min(F.when(F.col("one") != F.col("other"), F.col("turn"))).alias("split")))
    rows = places.join(split, "pair_id")
    common = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    parts = F.when(common, F.array(F.struct(F.lit("prompt").alias("part"), F.col("one").alias("turns")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("part"), F.col("one").alias("turns")),
                F.struct(F.lit("rejected").alias("part"), F.col("other").alias("turns"))))
    rows = (rows.select("pair_id", "turn", F.explode(parts).alias("_part"))
            .select("pair_id", "turn", "_part.part", F.explode("_part.turns").alias("_turn"))
            .select("pair_id", "turn", "part", "_turn.role", "_turn.text"))
    head = F.format_string(HEAD, "role")
    rendered = F.concat(head, "text", F.lit(END))
    learned = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return rows.select("pair_id", "part", F.when(F.col("turn") < last, F.col("turn")).alias("turn"), "role",
                       rendered.alias("rendered"), F.when(learned, F.length(head)).otherwise(0).alias("learn_from"),
                       F.when(learned, F.length(rendered)).otherwise(0).alias("learn_to"))
