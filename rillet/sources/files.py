"""File sources: text lines, typed CSV and landed message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Text lines of files arriving in a folder, as a stream."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed CSV with a header line; lines that do not fit the schema are dropped."""
    return (spark.read.schema(schema).option("header", "true").option("mode", "DROPMALFORMED")
            .option("escape", '"').csv(path))


def dedup_redeliveries(stream: DataFrame, id_cols: list[str], event_time: str, delay: str) -> DataFrame:
    """Messages delivered at least once, with repeats of a message id suppressed.

    Ids are remembered until the watermark on ``event_time`` passes ``delay``.
    """
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(id_cols)
