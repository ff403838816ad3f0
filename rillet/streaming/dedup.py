"""Expiring de-duplication as a stream.

Each micro-batch of views (``seq``, ``key``, ``ts_s``, ``event_ms``,
``arrival_ms``)

1. gives every view its watermark: the greatest earlier event time of the
   whole feed (carried from earlier batches, then a running maximum inside
   the batch) minus the bound,
2. runs the keyed expiry rule per key in ``seq`` order, starting from the
   key's live kept view carried from earlier batches,
3. writes the kept views of the batch and the new live views.

A kept view whose arrival is ``ttl`` or more behind the batch's last arrival
can suppress nothing later, so it leaves the state, which therefore holds at
most the keys seen within one ``ttl`` of arrival time.  State is kept as
:mod:`.kept` says, and output is written per batch id, so a batch replayed after
a failure rewrites the same files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.scan import job
from . import kept
from .windows import feed_watermark

LIVE_SCHEMA = "key string, r_event bigint, r_arrival bigint"
KEPT_SCHEMA = "seq bigint, key string, ts_s bigint"
STEP_INPUT = ["key", "seq", "ts_s", "event_ms", "arrival_ms", "watermark", "r_event", "r_arrival"]
STEP_SCHEMA = "kind string, seq bigint, key string, ts_s bigint, r_event bigint, r_arrival bigint"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expire_keys(batches: Iterator[pd.DataFrame], ttl_ms: int) -> Iterator[pd.DataFrame]:
    """Kept views of the keys of one task, and each key's live view afterwards.

    The rows of a key follow one another in ``seq`` order.  They hold the carried live view
    (``r_event``/``r_arrival`` on every row, possibly null) and the batch's views with their
    ``watermark``.  Only the key at hand is remembered between rows.
    """
    key, r_ev, r_arr, started = None, None, None, False
    for batch in batches:
        out = []
        columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in STEP_INPUT)
        for k, seq, ts_s, event, arrival, wm, live_event, live_arrival in zip(*columns):
            if not started or k != key:
                if r_ev is not None:
                    out.append(("live", None, key, None, int(r_ev), int(r_arr)))
                key, r_ev, r_arr, started = k, live_event, live_arrival, True
            if seq is None:
                continue
            if r_ev is not None:
                expired = (wm is not None and wm >= r_ev + ttl_ms) or arrival >= r_arr + ttl_ms
                if not expired:
                    continue
            out.append(("kept", int(seq), key, int(ts_s), None, None))
            r_ev, r_arr = event, arrival
        yield _steps(out)
    if r_ev is not None:
        yield _steps([("live", None, key, None, int(r_ev), int(r_arr))])


def _steps(rows: list[tuple]) -> pd.DataFrame:
    steps = pd.DataFrame(rows, columns=["kind", "seq", "key", "ts_s", "r_event", "r_arrival"], dtype=object)
    return steps.astype(dict.fromkeys(["seq", "ts_s", "r_event", "r_arrival"], "Int64"))


def dedup_batch(batch: DataFrame, batch_id: int, state_root: str, out_root: str,
                ttl_ms: int, bound_ms: int) -> None:
    spark = batch.sparkSession
    prev_max = kept.mark(spark, state_root, batch_id)
    live = kept.before(spark, state_root, "live", batch_id, LIVE_SCHEMA)
    views = feed_watermark(batch, prev_max, bound_ms)
    joined = views.join(live, "key", "full_outer")
    # Most keys have few views, so a task takes its keys one after another instead of a call for each.
    ordered = joined.repartition("key").sortWithinPartitions("key", F.col("seq").asc_nulls_last())
    steps = ordered.select(*STEP_INPUT).mapInPandas(lambda batches: expire_keys(batches, ttl_ms), STEP_SCHEMA)
    steps = steps.persist()
    steps.where(F.col("kind") == "kept").select("seq", "key", "ts_s").write.mode("overwrite").parquet(
        kept.emitted(f"{out_root}/out", batch_id))
    stats = batch.agg(F.max("event_ms").alias("m"), F.max("arrival_ms").alias("a")).first()
    last_arrival = stats["a"]
    new_live = steps.where(F.col("kind") == "live").select("key", "r_event", "r_arrival")
    if last_arrival is not None:
        new_live = new_live.where(F.col("r_arrival") + ttl_ms > F.lit(last_arrival))
    kept.keep(new_live, state_root, "live", batch_id)
    maxima = [x for x in (prev_max, stats["m"]) if x is not None]
    kept.keep_mark(spark, state_root, batch_id, max(maxima) if maxima else None)
    steps.unpersist()


def start_dedup(views: DataFrame, state_root: str, out_root: str, checkpoint: str, ttl_ms: int = 60_000,
                bound_ms: int = 1_001, available_now: bool = True) -> StreamingQuery:
    """Run the expiring de-duplication on a stream of views."""
    writer = (views.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(job()(
                  lambda df, bid: dedup_batch(df, bid, state_root, out_root, ttl_ms, bound_ms))))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
