"""Word and line jobs over text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .lateness import window_start
from .scan import Agg, carry, with_bucket


def explode_tokens(lines: DataFrame, tokens, name: str) -> DataFrame:
    """One row per token with ``seq`` and 0-based ``position``."""
    return lines.select("seq", F.posexplode(tokens).alias("position", name)).select(
        "seq", F.col("position").cast("int"), name)


def word_occurrences(lines: DataFrame) -> DataFrame:
    return explode_tokens(lines, T.words("line"), "word")


def running_word_count(occurrences: DataFrame, cuts: list[float]) -> DataFrame:
    """Occurrences so far of each word, in ``(seq, position)`` order.

    A frequent word is split into seq buckets, so its running count is not
    computed by a single task.
    """
    df = with_bucket(occurrences, "__bucket", "seq", cuts)
    df = carry(df, ["word"], "__bucket", ["seq", "position"],
               {"running_count": Agg("count", F.lit(1))}, inclusive=True)
    return df.select("seq", "position", "word", F.col("running_count").cast("long"))


def word_totals_with_lines(lines: DataFrame) -> DataFrame:
    """Word totals plus the number of lines read, which comes from a scalar subquery."""
    n_lines = lines.select(F.count(F.lit(1))).scalar()
    return (word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("lines", n_lines))


def keep_listed(occurrences: DataFrame, words: list[str], keep: bool = True) -> DataFrame:
    """Occurrences whose word is (``keep``) or is not in a small fixed list."""
    spark = occurrences.sparkSession
    listed = spark.createDataFrame([(w,) for w in words], "word string")
    how = "left_semi" if keep else "left_anti"
    return occurrences.join(F.broadcast(listed), "word", how)


def words_per_window(lines: DataFrame, size_ms: int, time: str = "arrival_ms") -> DataFrame:
    """Word counts per tumbling window of arrival time."""
    occ = lines.select(window_start(time, size_ms).alias("window_start"),
                       F.explode(T.words("line")).alias("word"))
    return occ.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def parse_timed_lines(lines: DataFrame) -> DataFrame:
    """``"<epoch_ms> <word>"`` lines as ``seq, arrival_ms, event_ms, word``.

    Split on single spaces with trailing empty tokens removed; a line parses
    when two tokens remain and the first is a signed 64-bit integer.
    """
    toks = F.split(F.regexp_replace(F.col("line"), r" +\z", ""), " ", -1)
    first = toks.getItem(0)
    event = F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("bigint"))
    return (lines.select("seq", F.unix_millis("arrival").alias("arrival_ms"),
                         event.alias("event_ms"),
                         F.when(F.size(toks) >= 2, toks.getItem(1)).alias("word"))
            .where(F.col("event_ms").isNotNull() & F.col("word").isNotNull()))


def pageview_extract(lines: DataFrame, behavior: str = "pv") -> DataFrame:
    """Behaviour-log page views keyed by ``user-item`` with the time in seconds."""
    f = F.split(F.col("line"), ",", -1)
    ts = f.getItem(4)
    return (lines.select("seq", F.unix_millis("arrival").alias("arrival_ms"),
                         F.size(f).alias("__n"), f.getItem(0).alias("__u"), f.getItem(1).alias("__i"),
                         f.getItem(3).alias("__b"), ts.alias("__ts"))
            .where((F.col("__n") >= 5) & (F.col("__b") == behavior)
                   & F.col("__ts").rlike(r"^[+-]?[0-9]+\z"))
            .select("seq", F.concat_ws("-", "__u", "__i").alias("key"),
                    F.col("__ts").try_cast("bigint").alias("ts_s"), "arrival_ms")
            .where(F.col("ts_s").isNotNull()))


def timed_views(views: DataFrame) -> DataFrame:
    """Page views with their time as ``event_ms``; a time too large for milliseconds drops the view."""
    return views.withColumn("event_ms", F.try_multiply("ts_s", F.lit(1000))).where("event_ms is not null")
