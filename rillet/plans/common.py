"""Helpers shared by the jobs: table paths and per-feed scan parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import rows_per_bucket as session_rows_per_bucket
from ..sources.broker import read_landed


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed broker topic stored as ``<base_dir>/<name>.parquet``.

    Decoding JSON bodies is the costly step of most jobs.  A topic that scans in fewer
    tasks than there are cores is spread over all of them first; a larger one is
    decoded where it is read.
    """
    records = read_landed(spark, f"{base_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    return records if records.rdd.getNumPartitions() >= cores else records.repartition(cores)


@dataclass(frozen=True)
class FeedStats:
    """Cuts between the buckets of ordered scans, and the feed's horizon (last arrival)."""

    cuts: list[float]
    horizon: int | None


def feed_stats(df: DataFrame, col: str = "arrival_ms",
               rows_per_bucket: int | None = None) -> FeedStats:
    """Small aggregates over the ordering column of a feed.

    The horizon is the end of observation used by silence timers.  The cuts are
    quantiles of the column, so a bucket holds about ``rows_per_bucket`` rows at
    most even for the hottest key; only rows with one and the same value of the
    column can't be parted.
    """
    n, last = df.agg(F.count(col), F.max(col)).first()
    buckets = math.ceil(n / (rows_per_bucket or session_rows_per_bucket(df.sparkSession)))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, shares, 0.1 / buckets) if shares else []
    return FeedStats(sorted(set(cuts)), last)
