"""Keyed rolling aggregates in stream order (ascending id), per key.

Running sums and extremes are associative and use the bucketed scan, so a
key holding a large share of rows is still spread over many tasks.  The
order-dependent folds return one value per key; their result is a text that
holds every member of the key, so they are computed with ``aggregate`` over
the key's sorted members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import Agg, carry, with_bucket


def rolling_agg(df: DataFrame, key: str, order: str, col: str, cuts: list[float]) -> DataFrame:
    """Running ``run_sum``, ``run_min`` and ``run_max`` of ``col`` per key."""
    df = with_bucket(df, "__bucket", order, cuts)
    df = carry(df, [key], "__bucket", [order], {
        "run_sum": Agg("sum", F.col(col)), "run_min": Agg("min", F.col(col)),
        "run_max": Agg("max", F.col(col))}, inclusive=True)
    return df.drop("__bucket")


def rolling_extreme(df: DataFrame, key: str, order: str, measure, cuts: list[float]) -> DataFrame:
    """Per key, the row with the greatest ``measure`` so far; the earliest wins ties.

    Adds ``__best``: a struct ``(m, neg_order, row...)``; its max is the arg-max.
    """
    df = with_bucket(df, "__bucket", order, cuts)
    best = F.struct(measure.alias("m"), (-F.col(order)).alias("neg_order"),
                    *[F.col(c) for c in df.columns if c not in ("__bucket",)])
    df = carry(df, [key], "__bucket", [order], {"__best": Agg("max", best)}, inclusive=True)
    return df.drop("__bucket")


def halving_reduce(df: DataFrame, key: str, order: str, id_col: str, text_cols: list[str]) -> DataFrame:
    """Final value of an order-dependent fold per key.

    The accumulator starts as the first member; each next member ``s`` sets
    ``id = (acc.id + s.id) div 2`` (rounded towards zero) and appends each text column (NULL written
    as ``'null'``).  Adds ``n``, the number of members.
    """
    members = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(id_col).alias("id"),
                                                   *[F.col(c) for c in text_cols])))
    g = df.groupBy(key).agg(members.alias("m"))
    tail = F.slice(F.col("m"), 2, F.greatest(F.size("m") - 1, F.lit(1)))
    acc_id = F.when(F.size("m") > 1, F.aggregate(
        tail, F.col("m")[0]["id"].cast("long"), lambda acc, x: F.call_function("div", acc + x["id"], F.lit(2)))
    ).otherwise(F.col("m")[0]["id"].cast("long"))
    def joined(c):
        return F.array_join(F.transform("m", lambda x: F.coalesce(x[c], F.lit("null"))), "")

    return g.select(key, acc_id.alias("acc_id"), *[joined(c).alias(f"acc_{c}") for c in text_cols],
                    F.size("m").cast("long").alias("n"))


def seeded_fold(df: DataFrame, key: str, order: str, col: str, seed: str = "1", sep: str = "=") -> DataFrame:
    """``seed + sep + v1 + sep + v2 ...`` per key in order, with the member count."""
    members = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).cast("string").alias("v"))))
    g = df.groupBy(key).agg(members.alias("m"))
    folded = F.concat(F.lit(seed), F.array_join(F.transform("m", lambda x: F.concat(F.lit(sep), x["v"])), ""))
    return g.select(key, folded.alias("folded"), F.size("m").cast("long").alias("n"))
