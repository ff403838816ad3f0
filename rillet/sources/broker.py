"""Message-broker records: landed topic files and live Kafka topics.

A record carries the broker's columns ``topic, partition, offset, timestamp,
key, value``.  ``(topic, partition, offset)`` identifies a record; a landing
may hold a record twice, and such copies are identical.  Arrival order is
``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
                 "key STRING, value STRING")
RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["arrival_us", "partition", "offset"]


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Broker records landed as Parquet, with arrival columns added."""
    return with_arrival(spark.read.schema(RECORD_SCHEMA).parquet(path))


def with_arrival(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``arrival_ms`` (epoch ms, rounded down) and ``arrival_us`` (exact, for ordering)."""
    return df.withColumns({"arrival_ms": F.unix_millis(ts), "arrival_us": F.unix_micros(ts)})


def distinct_records(df: DataFrame, id_cols=RECORD_ID) -> DataFrame:
    """One row per record id; repeated landings of one offset are copies."""
    return df.dropDuplicates(list(id_cols))


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = 10_000,
                      starting_timestamp_ms: int | None = None) -> DataFrame:
    """Live topic as a stream with the same columns as a landing.

    ``starting_timestamp_ms`` starts every partition at its first offset stamped
    at or after that time (a partition with none starts at its end).
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic))
    if starting_timestamp_ms is not None:
        reader = (reader.option("startingTimestamp", str(starting_timestamp_ms))
                  .option("startingOffsetsByTimestampStrategy", "latest"))
    else:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    df = reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return with_arrival(df)


def replay_from_time(records: DataFrame, from_ms: int) -> DataFrame:
    """Records of an archived topic from a point in time.

    Each partition starts at its smallest offset stamped at or after
    ``from_ms``; later offsets are kept even when stamped earlier, and a
    partition with no such record contributes nothing.  The start offsets
    come from one aggregate per partition, a table as small as the topic's
    partition count.
    """
    starts = (records.where(F.col("arrival_ms") >= F.lit(from_ms))
              .groupBy("topic", "partition").agg(F.min("offset").alias("__start")))
    return (records.join(F.broadcast(starts), ["topic", "partition"])
            .where(F.col("offset") >= F.col("__start")).drop("__start"))
