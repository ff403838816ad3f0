"""Record routing and projection: labels, splits and positional field selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_label(df: DataFrame, rules: dict[str, Column], select: list[str]) -> DataFrame:
    """Label rows by ``rules`` (name -> predicate) and keep the selected labels.

    A row matching several selected labels appears once per label.
    """
    labels = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]),
                      lambda x: x.isNotNull())
    wanted = F.array(*[F.lit(s) for s in select])
    return (df.withColumn("__labels", labels)
            .where(F.arrays_overlap(F.col("__labels"), wanted))
            .withColumn("label", F.explode(F.array_intersect(F.col("__labels"), wanted)))
            .drop("__labels"))


def project_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Columns picked and reordered by their 0-based positions."""
    return df.select(*[df.columns[i] for i in positions])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Streams of one type merged, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
