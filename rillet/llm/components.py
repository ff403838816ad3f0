"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import saved, shuffles_dropped


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to: rows (node, root).

    Large-star and small-star steps in turn link every node to the smallest one it knows
    (Kiveris et al., 2014); the number of rounds grows with the logarithm of a component's
    size.  Each round is kept in the shared folder, and only one flag a round reaches the driver.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges)
    while not _all_stars(edges):
        edges = saved(_small_star(_large_star(edges)))
    # Every edge now leads from a node to the root of its component.
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _all_stars(edges: DataFrame) -> bool:
    """True when every node has one smaller neighbour at most, and none besides larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    with shuffles_dropped(edges.sparkSession):
        return not nodes.agg(F.max(F.col("below") + F.col("above") > 1)).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()
