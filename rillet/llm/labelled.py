"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1 of a document, from the CRC-32 of its id as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, learn: Column | None = None,
           each_class: bool = False) -> DataFrame:
    """At most ``most`` labelled documents as (id, text, label).

    ``docs`` has columns id and text, ``labels`` has id and ``label`` with 0 or 1.
    ``learn`` limits the ids to learn from.  With ``each_class`` the bound holds for
    each label by itself.  Documents are taken in the order of a hash of their id,
    so the same tables give the same sample.  Rows without an id or a label are left
    out; an id labelled more than once counts with its highest label.
    """
    known = labels.select(F.col("id").alias("_id"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1))
    if learn is not None:
        known = known.where(learn)
    known = known.groupBy("_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("_id"), F.col("_id")]
    if each_class:
        chosen = known.where("label = 0").orderBy(*order).limit(most).unionByName(
            known.where("label = 1").orderBy(*order).limit(most))
    else:
        chosen = known.orderBy(*order).limit(most)
    # At most twice ``most`` pairs of an id and a label are broadcast.
    return (docs.select("id", "text").join(F.broadcast(chosen), F.col("id") == F.col("_id"))
            .select("id", "text", "label"))


def collected(rows: DataFrame) -> pa.Table:
    """The rows of a bounded sample, on the driver, in a fixed order."""
    table = rows.toArrow()
    return table.sort_by([(name, "ascending") for name in table.column_names])
