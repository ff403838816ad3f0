"""Mix document sources to target weights in whole blocks of words.

Sources get shares of the mix by weight, up to a number of repeats each.  The mix is
handed out in blocks of equal word count: Sainte-Laguë apportionment gives the next block
to the source with the highest quotient target / (2 * blocks + 1), and then in the same
way to the shards of each source.  Inside a shard, documents follow each other in a seeded
order, blocks are laid over them, and the shard's quota takes blocks from a seeded start
on, wrapping round.  Everything is a DataFrame expression, and a shard is small however
large its source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import saved

#: Words in a block.
BLOCK_WORDS = 64
#: Documents in a shard, about.
SHARD_DOCS = 512
_WORD = r"[^\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The first ``count`` words of a text with the white space between them."""
    words = F.split(F.ltrim(text, F.lit(_SPACES)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.rtrim(F.array_join(F.slice(words, 1, count.cast("int")), ""), F.lit(_SPACES))


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Sainte-Laguë: add ``quota``, the seats of each party of a group.

    ``seats`` is the number of seats of the party's group.  A seat goes to the highest
    quotient votes / (2 * quota + 1); ties go to the smaller ``party``.  All quotients above
    a bound that surely holds fewer than all seats are counted by a formula, so at most about
    two seats a party are ranked one by one.
    """
    whole = Window.partitionBy(*group)
    v, n = F.col("_v"), F.col("_n")
    wins = lambda bound: F.greatest(F.lit(0), F.floor((v / bound + 1) / 2)).cast("long")
    rows = (parties.withColumn("_v", F.col(votes).cast("double"))
            .withColumn("_all", F.sum("_v").over(whole))
            .withColumn("_n", F.sum(F.when(v > 0, 1).otherwise(0)).over(whole))
            .withColumn("_low", F.when((v > 0) & (2 * F.col(seats) > n),
                                       wins(F.col("_all") / (2 * F.col(seats) - n) * (1 + 1e-9))).otherwise(0))
            .withColumn("_high", F.when(v > 0, wins(F.col("_all") / (2 * F.col(seats) + n) * (1 - 1e-9)))
                        .otherwise(0))
            .withColumn("_left", F.col(seats) - F.sum("_low").over(whole)))
    next_seats = F.when(F.col("_high") > F.col("_low"), F.sequence("_low", F.col("_high") - 1))
    ranked = rows.withColumn("_seat", F.explode_outer(next_seats)).withColumn("_rank", F.row_number().over(
        whole.orderBy(F.desc_nulls_last(v / (2 * F.col("_seat") + 1)), party)))
    won = F.sum(F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_left")), 1).otherwise(0))
    kept = [c for c in parties.columns if c not in (*group, party)]
    return (ranked.groupBy(*group, party)
            .agg(*[F.first(c).alias(c) for c in kept], (F.first("_low") + won).alias("quota")))


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target``, in words, to rows (source_key, source_size).

    Sources take the weights in the order of their keys, repeating.  Together they share
    ``share`` times all words by weight; none gets more than ``most`` times its own words,
    and what is over goes to the others by weight.
    """
    # One row a source: these windows are as small as the list of sources.
    every = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(most))
    order = every.orderBy(F.col("_cap") / F.col("_weight"), "source_key")
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("_total") - before) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    turn = (F.row_number().over(every.orderBy("source_key")) - 1) % len(weights)
    return (sources.withColumn("_cap", cap)
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
            .withColumn("_total", F.sum("source_size").over(every) * F.lit(float(share)))
            .withColumn("_level", level)
            # The first source below its cap sets the words a weight of 1 gets.
            .withColumn("_level", F.first(F.when(F.col("_cap") / F.col("_weight") >= F.col("_level"), F.col("_level")),
                                          ignorenulls=True)
                        .over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
            .select(*sources.columns, "target"))


def mix(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` has columns id, source and text.  Returns id, source, size (words), source_size,
    target (words of its source in the mix) and taken (words that the mix takes of the
    document, repeats counted; at most ``most`` times its size).  Sources are ordered by code
    point with null last.  The same rows and seed give the same mix.  Documents without words
    get 0; repeated rows count as documents of their own.
    """
    key = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
    sized = saved(docs.select("id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(sources, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = apportion(targets.withColumn("_seats", blocks).withColumn("_one", F.lit(0)), ["_one"],
                       "source_key", "target", "_seats").drop("_one", "_seats")

    spread = F.xxhash64("id", F.lit(seed))
    placed = (sized.join(quotas.withColumnRenamed("quota", "_seats"), "source_key")
              .withColumn("_shard", F.pmod(spread, F.ceil(F.col("_docs") / SHARD_DOCS)))
              # Without this the join's partitioning by source would serve the windows too.
              .repartition("source_key", "_shard"))
    shard = Window.partitionBy("source_key", "_shard")
    in_order = shard.orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
    placed = placed.withColumns({
        "_start": F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
        "_words": F.sum("size").over(shard)})
    shards = (sized.join(quotas.select("source_key", "_docs", F.col("quota").alias("_seats")), "source_key")
              .groupBy("source_key", F.pmod(spread, F.ceil(F.col("_docs") / SHARD_DOCS)).alias("_shard"))
              .agg(F.sum("size").alias("_votes"), F.first("_seats").alias("_seats")))
    shards = apportion(shards, ["source_key"], "_shard", "_votes", "_seats").select("source_key", "_shard", "quota")

    count = F.greatest(F.lit(1), F.ceil(F.col("_words") / BLOCK_WORDS))
    rounds, rest = F.floor(F.col("quota") / count), F.col("quota") % count
    first = F.pmod(F.xxhash64("source_key", "_shard", F.lit(seed + 2)), count)
    end = F.col("_start") + F.col("size")
    common = lambda low, high: F.greatest(F.lit(0), F.least(end, high * BLOCK_WORDS)
                                          - F.greatest(F.col("_start"), low * BLOCK_WORDS))
    part = common(first, F.least(first + rest, count)) + common(F.lit(0), first + rest - count)
    taken = F.least(rounds * F.col("size") + part, F.floor(F.col("size") * F.lit(float(most))))
    return placed.join(shards, ["source_key", "_shard"]).select(
        "id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_rows(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: list[float], share: float,
               most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix as rows of ``docs``, all columns kept: each as often as :func:`mix` takes its words.

    Where the mix takes part of a document, a row holds as many words from its beginning, so
    every source has its target however long its documents are.  At most a few documents of a
    shard are parted.  Rows equal in id, source and size share what the mix takes of them
    evenly; documents without words stay out.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    taken = (mix(plain, weights, share, most, seed).groupBy("id", "source", "size")
             .agg(F.round(F.avg("taken")).cast("long").alias("taken")).where("taken > 0")
             .select(*[F.col(c).alias(f"__mix_{c}") for c in ("id", "source", "size", "taken")]))
    same = (docs[id_col].eqNullSafe(F.col("__mix_id")) & docs[source_col].eqNullSafe(F.col("__mix_source"))
            & (word_count(docs[text_col]) == F.col("__mix_size")))
    size, words = F.col("__mix_size"), F.col("__mix_taken")
    rows = docs.join(taken, same).withColumn(
        "__mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(words / size))))
    text = F.when(F.col("__mix_copy") * size > words, first_words(docs[text_col], words % size)).otherwise(docs[text_col])
    return rows.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
