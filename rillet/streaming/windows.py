"""Event-time window counts with a per-event watermark, as a stream.

Spark's own watermark moves once per micro-batch, so a late event can slip
into a window that a per-event watermark would already have closed.  This job
keeps the exact rule: the watermark an event meets is the greatest earlier
event time of the whole feed minus a bound.  Each micro-batch

1. gives every event its watermark: the feed maximum carried from earlier
   batches, combined with the running maximum inside the batch,
2. adds its kept events to the open windows,
3. emits the windows whose end the watermark has passed, and keeps the rest.

State is the feed maximum and the open windows, kept as :mod:`.kept` says; the
watermark bounds how many windows are open.  Each batch's output goes to its own
folder, so a batch that is replayed after a failure rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.lateness import watermark_before, window_start
from ..operators.scan import job, with_bucket
from ..plans.common import feed_stats
from . import kept

OPEN_SCHEMA = "word string, window_start bigint, count bigint"


def feed_watermark(batch: DataFrame, prev_max: int | None, bound_ms: int) -> DataFrame:
    """Add the ``watermark`` that each row of a micro-batch meets, by an ordered scan over buckets of ``seq``.

    ``prev_max`` is the feed maximum carried from earlier batches.
    """
    placed = with_bucket(batch, "__bucket", "seq", feed_stats(batch, "seq").cuts)
    seen = watermark_before(placed, ["seq"], "__bucket", "event_ms", bound_ms).drop("__bucket")
    return seen.withColumn("watermark", F.greatest("watermark", F.lit(prev_max).cast("long") - F.lit(bound_ms)))


def window_counts_batch(batch: DataFrame, batch_id: int, state_root: str, out_root: str,
                        size_ms: int, bound_ms: int) -> None:
    """Process one micro-batch of events (``seq``, ``event_ms``, ``word``)."""
    spark = batch.sparkSession
    prev_max = kept.mark(spark, state_root, batch_id)
    open_windows = kept.before(spark, state_root, "open", batch_id, OPEN_SCHEMA)
    ev = feed_watermark(batch, prev_max, bound_ms)
    ws = window_start("event_ms", size_ms)
    in_time = ev.where(F.col("watermark").isNull() | (F.col("watermark") < ws + F.lit(size_ms - 1)))
    added = in_time.groupBy("word", ws.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))
    merged = (open_windows.unionByName(added).groupBy("word", "window_start")
              .agg(F.sum("count").alias("count")))
    batch_max = batch.agg(F.max("event_ms").alias("m")).first()["m"]
    new_max = max(x for x in (prev_max, batch_max) if x is not None) if (prev_max or batch_max) else None
    wm_after = None if new_max is None else new_max - bound_ms
    closed_now = (F.lit(wm_after).isNotNull()
                  & (F.col("window_start") + F.lit(size_ms - 1) <= F.lit(wm_after)))
    merged.where(closed_now).withColumn("window_end", F.col("window_start") + size_ms).select(
        "word", "window_start", "window_end", "count").write.mode("overwrite").parquet(
        kept.emitted(f"{out_root}/out", batch_id))
    kept.keep(merged.where(~closed_now | F.lit(wm_after).isNull()), state_root, "open", batch_id)
    kept.keep_mark(spark, state_root, batch_id, new_max)


def flush(spark, state_root: str, out_root: str, size_ms: int) -> None:
    """End of input: emit every window still open."""
    (kept.before(spark, state_root, "open", kept.batches(spark, state_root), OPEN_SCHEMA)
     .withColumn("window_end", F.col("window_start") + size_ms)
     .select("word", "window_start", "window_end", "count")
     .write.mode("overwrite").parquet(f"{out_root}/out/final"))


def start_window_counts(events: DataFrame, state_root: str, out_root: str, checkpoint: str,
                        size_ms: int = 10_000, bound_ms: int = 3_000,
                        available_now: bool = True) -> StreamingQuery:
    """Run the exact window count on a stream of events."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(job()(
                  lambda df, bid: window_counts_batch(df, bid, state_root, out_root, size_ms, bound_ms))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
