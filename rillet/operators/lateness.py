"""Event-time windows, watermarks and late data, replayed exactly in batch.

A watermark here is the greatest event time seen among *earlier* records of
the whole feed minus a bound; it advances after every record.  That prefix
maximum over a feed is computed with the bucketed global scan of
:func:`rillet.operators.scan.carry`, so the feed is never gathered into one
task.  Windows are half-open and aligned to the epoch.

A record met by watermark ``wm`` in a window whose last instant is
``last = end - 1`` is

* ``on_time`` when ``wm`` is NULL or ``wm < last``,
* ``tolerated`` when ``last <= wm < last + lateness``,
* ``dropped`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scan import Agg, carry, with_bucket

ON_TIME, TOLERATED, DROPPED = "on_time", "tolerated", "dropped"
#: Consecutive windows whose closing is looked up together.
WINDOWS_A_BUCKET = 100_000


def window_start(ts, size_ms: int) -> F.Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("long") - F.pmod(c.cast("long"), F.lit(size_ms).cast("long"))


def watermark_before(df: DataFrame, order: list[str], bucket_col: str, event: str,
                     bound_ms: int) -> DataFrame:
    """Add ``watermark``: greatest ``event`` of earlier rows (all keys) minus ``bound_ms``."""
    df = carry(df, [], bucket_col, order, {"__max_before": Agg("max", F.col(event))})
    return df.withColumn("watermark", F.col("__max_before") - F.lit(bound_ms)).drop("__max_before")


def classify(df: DataFrame, event: str, size_ms: int, lateness_ms: int) -> DataFrame:
    """Add ``window_start`` and ``class`` from ``watermark``."""
    ws = window_start(event, size_ms)
    last = ws + F.lit(size_ms - 1)
    wm = F.col("watermark")
    cls = (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
           .when(wm < last + F.lit(lateness_ms), F.lit(TOLERATED))
           .otherwise(F.lit(DROPPED)))
    return df.withColumn("window_start", ws).withColumn("class", cls)


def lateness_audit(events: DataFrame, cuts: list[float], size_ms: int, bound_ms: int,
                   lateness_ms: int) -> DataFrame:
    """Events (``seq``, ``event_ms``, ...) with the watermark they met and their class."""
    df = with_bucket(events, "__bucket", "seq", cuts)
    df = watermark_before(df, ["seq"], "__bucket", "event_ms", bound_ms)
    return classify(df, "event_ms", size_ms, lateness_ms).drop("__bucket")


def window_counts(audited: DataFrame, key: str, size_ms: int) -> DataFrame:
    """Count of on-time events per key and window (the end of input closes all windows)."""
    return (audited.where(F.col("class") == ON_TIME)
            .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def late_updates(audited: DataFrame, key: str) -> DataFrame:
    """Window results plus one corrected result per tolerated late event.

    Emission 0 carries the on-time count when there is one; each tolerated
    event, in ``seq`` order, adds an emission with the count so far.
    """
    on_time = (audited.where(F.col("class") == ON_TIME)
               .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("c0")))
    late = audited.where(F.col("class") == TOLERATED).select(key, "window_start", "seq")
    rank = F.row_number().over(Window.partitionBy(key, "window_start").orderBy("seq"))
    late = (late.withColumn("r", rank)
            .join(on_time, [key, "window_start"], "left")
            .withColumn("c0", F.coalesce(F.col("c0"), F.lit(0)).cast("long")))
    updates = late.select(
        key, "window_start",
        (F.col("r") - 1 + F.when(F.col("c0") > 0, 1).otherwise(0)).cast("int").alias("emission"),
        (F.col("c0") + F.col("r")).cast("long").alias("count"),
        F.lit(True).alias("is_update"))
    firsts = on_time.select(key, "window_start", F.lit(0).alias("emission"),
                            F.col("c0").cast("long").alias("count"), F.lit(False).alias("is_update"))
    return firsts.unionByName(updates)


def heartbeat_windows(rows: DataFrame, cuts: list[float], size_ms: int = 3000, bound_ms: int = 3001,
                      beats: int = 6, boost_ms: int = 6000) -> DataFrame:
    """Windows of a stalled feed closed by heartbeats.

    ``rows`` carry ``seq``, ``msg_time`` and ``is_data`` / ``is_beat`` flags.
    The running maximum M grows with every data row; the ``beats``-th
    heartbeat after a data row adds ``boost_ms`` once.  With ``B`` the boosts
    so far, ``M = B + max(msg_time - B)`` over data rows, three associative
    scans.  Returns ``window_start, count, close_seq``.
    """
    df = with_bucket(rows, "__bucket", "seq", cuts)
    # 1. which data row each heartbeat follows, and its rank after that row
    df = carry(df, [], "__bucket", ["seq"],
               {"__data_n": Agg("sum", F.col("is_data").cast("long"))}, inclusive=True)
    beat_rank = F.row_number().over(Window.partitionBy("__data_n", "is_beat").orderBy("seq"))
    df = df.withColumn("__boost", F.when(
        F.col("is_beat") & (F.col("__data_n") > 0) & (beat_rank == beats), F.lit(boost_ms))
        .otherwise(F.lit(0)).cast("long"))
    # 2. boosts so far
    df = carry(df, [], "__bucket", ["seq"], {"__B": Agg("sum", F.col("__boost"))}, inclusive=True)
    # 3. running maximum of (msg_time - B) over data rows, before the row
    df = carry(df, [], "__bucket", ["seq"], {
        "__mx": Agg("max", F.when(F.col("is_data"), F.col("msg_time") - F.col("__B")))})
    own = F.when(F.col("is_data"), F.col("msg_time") - F.col("__B"))
    df = df.withColumns({
        "__wm_before": F.col("__B") + F.col("__mx") - F.lit(bound_ms),
        "__m_after": F.col("__B") + F.greatest(F.col("__mx"), own),
    })
    data = df.where(F.col("is_data"))
    ws = window_start("msg_time", size_ms)
    kept = data.where(F.col("__wm_before").isNull()
                      | (F.col("__wm_before") < ws + F.lit(size_ms - 1)))
    windows = kept.groupBy(ws.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))
    reached = df.select((F.col("__m_after") - F.lit(bound_ms)).alias("watermark"), "seq")
    return windows.join(closing(windows, reached, size_ms, "seq").withColumnRenamed("seq", "close_seq"),
                        "window_start", "left")


def closing(windows: DataFrame, reached: DataFrame, size_ms: int, at: str) -> DataFrame:
    """The least ``at`` at which a watermark closes each window: ``window_start`` and ``at``.

    ``reached`` holds the watermark after each record.  A window closes once its last
    instant is reached; windows that stay open get null.
    """
    # Windows are numbered, and the first record of every reached number is looked up.  Both
    # sides hold a row per window of the observed span at most.
    number = F.floor((F.col("watermark") + 1) / F.lit(size_ms)).cast("long")
    firsts = (reached.where(F.col("watermark").isNotNull()).groupBy(number.alias("v"))
              .agg(F.min(at).alias(at)).withColumn("window_start", F.lit(None).cast("long")))
    asked = windows.select((F.col("window_start") / F.lit(size_ms) + 1).cast("long").alias("v"), "window_start")
    both = asked.withColumn(at, F.lit(None).cast("long")).unionByName(firsts)
    both = (both.withColumn("__b", F.floor(F.col("v") / WINDOWS_A_BUCKET))
            .withColumn("__first", F.col("window_start").isNull().cast("int")))
    found = carry(both, [], "__b", ["v", "__first"], {"__at": Agg("min", F.col(at))}, reverse=True)
    return found.where(F.col("window_start").isNotNull()).select("window_start", F.col("__at").alias(at))
