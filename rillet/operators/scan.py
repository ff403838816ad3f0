"""Ordered scans per key that stay parallel when one key is huge.

Many jobs need, for every row, an aggregate over the rows of the same key that
came before it in arrival order: the latest kept time of a device, the running
total of a status, the watermark of a feed.  A plain
``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to one
task, so a device that sends a third of all packets would serialise a third
of the job.

:func:`carry` splits every key's history into buckets of its ordering column
(normally arrival time).  The cuts between buckets are quantiles of that column,
so a burst or a single record with a distant time leaves all buckets about
equally full.  Within a bucket a window computes the local part; a
per-bucket summary, which is small, is prefix-scanned over the buckets of each
key and joined back.  The data is shuffled once, by ``(key, bucket)``; only
the summary moves again.  All aggregates used here (max, min, sum, count,
last or first non-null value, struct max) are associative, which is what
makes the split exact.

A feed that fits one bucket has no cuts and needs no summary: the window alone
gives the result.

With no key columns the same helper computes a global scan (for example a
watermark over a whole feed) without moving the feed into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per (key, bucket).  A bucket is sorted inside one task, so this
# bounds the work of one task whatever the skew of the key.
DEFAULT_ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class Agg:
    """One scan aggregate: ``kind`` applied to ``expr`` over earlier rows.

    kind is one of ``max``, ``min``, ``sum``, ``count``, ``last`` (latest
    non-null value), ``first`` (earliest non-null value).  Over no rows
    ``count`` is 0 and the others are NULL.  ``max`` and ``min``
    also work on structs, which gives arg-max style scans.
    """

    kind: str
    expr: Column


def with_bucket(df: DataFrame, name: str, col: str, cuts: list[float]) -> DataFrame:
    """Add ``name``: how many of the ascending ``cuts`` are at or below ``col``, -1 where it is null.

    Without cuts all rows are in one bucket, and no column is added.
    """
    if not cuts:
        return df
    splits = [-float("inf"), *cuts, float("inf")]
    placed = Bucketizer(splits=splits, inputCol=col, outputCol=name, handleInvalid="keep").transform(df)
    return placed.withColumn(name, F.when(F.col(col).isNull(), -1).otherwise(F.col(name)).cast("long"))


def rows_per_bucket(spark) -> int:
    """Target rows per bucket: session setting ``rillet.scan.rowsPerBucket`` or the default."""
    value = spark.conf.get("rillet.scan.rowsPerBucket", None)
    return int(value) if value else DEFAULT_ROWS_PER_BUCKET


def _local(kind: str, expr: Column, w) -> Column:
    if kind == "max":
        return F.max(expr).over(w)
    if kind == "min":
        return F.min(expr).over(w)
    if kind == "sum":
        return F.sum(expr).over(w)
    if kind == "count":
        return F.count(expr).over(w)
    if kind == "last":
        return F.last(expr, ignorenulls=True).over(w)
    if kind == "first":
        return F.first(expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown scan aggregate {kind!r}")


def _summary(kind: str, expr: Column, order_struct: Column, reverse: bool) -> Column:
    if kind in ("max", "min", "sum", "count"):
        return getattr(F, kind)(expr)
    keyed = F.when(expr.isNotNull(), order_struct)
    # "last" is the value nearest to the scanning row: the latest one of a
    # bucket for forward scans, the earliest one for reverse scans.
    if kind == "last":
        return (F.min_by if reverse else F.max_by)(expr, keyed)
    if kind == "first":
        return (F.max_by if reverse else F.min_by)(expr, keyed)
    raise ValueError(f"unknown scan aggregate {kind!r}")


def _over_buckets(kind: str, col: Column, w) -> Column:
    if kind in ("max", "min", "sum"):
        return getattr(F, kind)(col).over(w)
    if kind == "count":
        return F.sum(col).over(w)
    if kind == "last":
        return F.last(col, ignorenulls=True).over(w)
    if kind == "first":
        return F.first(col, ignorenulls=True).over(w)
    raise ValueError(kind)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carried, local)
    if kind == "min":
        return F.least(carried, local)
    if kind == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carried.isNull() & local.isNull(), None).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "last":
        return F.coalesce(local, carried)
    if kind == "first":
        return F.coalesce(carried, local)
    raise ValueError(kind)


_KEPT: ContextVar[list[DataFrame] | None] = ContextVar("kept", default=None)


@contextmanager
def job() -> Iterator[None]:
    """A block that writes the results of its scans; what they kept in between is released at its end."""
    before = _KEPT.set([])
    try:
        yield
    finally:
        for df in _KEPT.get():
            df.unpersist()
        _KEPT.reset(before)


def _shared(df: DataFrame) -> DataFrame:
    """Persist an intermediate that two branches of a plan read (memory, then disk)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = _KEPT.get()
    if kept is not None:
        kept.append(df)
    return df


def carry(df: DataFrame, keys: list[str], bucket: str, order: list[str],
          aggs: dict[str, Agg], inclusive: bool = False, reverse: bool = False) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over the rows of the
    same ``keys`` that precede the row in ``(bucket, *order)``.

    ``inclusive`` includes the row itself.  ``reverse`` scans the following rows
    instead (for "next arrival" style lookups).  ``order`` must be a total order
    within a key and consistent with ``bucket``.  Without a column ``bucket``
    all rows count as one bucket.
    """
    if not aggs:
        return df
    split = bucket in df.columns
    tmp = {name: f"__scan_{i}" for i, name in enumerate(aggs)}
    order_cols = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    upper = 0 if inclusive else -1
    w_local = (Window.partitionBy(*keys, *[bucket] * split).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, upper))
    local_cols = {tmp[n] + "_l": _local(a.kind, a.expr, w_local) for n, a in aggs.items()}

    if not split:
        return df.withColumns({n: _combine(a.kind, F.lit(None), _local(a.kind, a.expr, w_local))
                               for n, a in aggs.items()})

    order_struct = F.struct(*[F.col(c) for c in order])
    # One exchange on (key, bucket), kept for both readers: the window and the
    # summary.  Without it each reader would recompute the whole input, and a
    # chain of scans would multiply that work at every step.
    df = _shared(df.repartition(*keys, bucket))
    summary = df.groupBy(*keys, bucket).agg(
        *[_summary(a.kind, a.expr, order_struct, reverse).alias(tmp[n] + "_b") for n, a in aggs.items()])
    b_order = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    w_b = (Window.partitionBy(*keys).orderBy(b_order)
           .rowsBetween(Window.unboundedPreceding, -1)) if keys else \
        Window.orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, bucket, *[
        _over_buckets(a.kind, F.col(tmp[n] + "_b"), w_b).alias(tmp[n] + "_c") for n, a in aggs.items()])

    out = df.withColumns(local_cols).join(carried, on=[*keys, bucket], how="left")
    out = out.withColumns({n: _combine(a.kind, F.col(tmp[n] + "_c"), F.col(tmp[n] + "_l"))
                           for n, a in aggs.items()})
    return out.drop(*[tmp[n] + s for n in aggs for s in ("_l", "_c")])
