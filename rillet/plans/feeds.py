"""Jobs over the text feeds: timed words, lateness, heartbeats, words, page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_key
from ..operators import lateness as L
from ..operators import text as T
from ..operators.lateness import window_start
from .common import feed_stats, table

WINDOW_MS = 10_000      # timed-word window
BOUND_MS = 3_000        # out-of-orderness bound of the timed-word watermark
LATENESS_MS = 2_000     # allowed lateness after a window closes
CLOCK_LAG_MS = 3_000    # lag of the clock-based watermark
BEAT_WINDOW_MS = 3_000  # heartbeat job window
MINUTE_MS = 60_000
# Words kept by the word-list job.
WORD_LIST = ["ka", "lo", "mi", "ren", "tos", "va", "qui", "ber", "dan", "so"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.parse_timed_lines(table(spark, base_dir, "timed_lines"))


def _seq_cuts(spark: SparkSession, base_dir: str, name: str) -> list[float]:
    return feed_stats(table(spark, base_dir, name), "seq").cuts


def parse_timed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed word events from ``"<epoch_ms> <word>"`` lines."""
    return _events(spark, base_dir)


def _audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir)
    return L.lateness_audit(ev, _seq_cuts(spark, base_dir, "timed_lines"), WINDOW_MS, BOUND_MS, LATENESS_MS)


def lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed event with the watermark it met and its lateness class."""
    return _audit(spark, base_dir).select("seq", "event_ms", "word", "window_start", "watermark", "class")


def timed_word_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per ten-second event-time window, without late events."""
    ev = _events(spark, base_dir)
    audited = L.lateness_audit(ev, _seq_cuts(spark, base_dir, "timed_lines"), WINDOW_MS, BOUND_MS, 0)
    return L.window_counts(audited, "word", WINDOW_MS).select("word", "window_start", "window_end", "count")


def late_window_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts with one corrected count per tolerated late event."""
    return L.late_updates(_audit(spark, base_dir), "word")


def late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events too late even for the allowed lateness."""
    return (_audit(spark, base_dir).where(F.col("class") == L.DROPPED)
            .select("seq", "event_ms", "word", "window_start", "watermark"))


def lateness_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC day of event time and lateness class."""
    return (_audit(spark, base_dir).groupBy(day_key("event_ms").alias("day"), "class")
            .agg(F.count(F.lit(1)).alias("events")))


def clock_lag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events behind a watermark equal to their arrival clock minus three seconds."""
    ev = _events(spark, base_dir)
    return ev.select("seq", "event_ms", "arrival_ms",
                     (F.col("event_ms") <= F.col("arrival_ms") - CLOCK_LAG_MS).alias("behind"))


def _beats(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = table(spark, base_dir, "beat_messages")
    is_beat = F.col("value") == "heartbeat"
    is_data = ~is_beat & F.col("msg_time").isNotNull()
    return msgs.select("seq", "msg_time", "value", is_beat.alias("is_beat"), is_data.alias("is_data"))


def heartbeat_flush_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-second windows of a stalled feed, closed by heartbeats."""
    rows = _beats(spark, base_dir).where(F.col("is_beat") | F.col("is_data"))
    return L.heartbeat_windows(rows, _seq_cuts(spark, base_dir, "beat_messages"), BEAT_WINDOW_MS).select("window_start", "count", "close_seq")


def window_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    """All data messages of each three-second window as one list sorted by seq."""
    data = _beats(spark, base_dir).where(F.col("is_data"))
    items = F.sort_array(F.collect_list(F.struct("seq", "msg_time", "value")))
    return (data.groupBy(window_start("msg_time", BEAT_WINDOW_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), items.alias("items")))


def union_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed words and beat messages merged into one event stream, duplicates kept."""
    ev = _events(spark, base_dir)
    a = ev.select(F.lit("lines").alias("source"), "seq", "event_ms", "word")
    msgs = table(spark, base_dir, "beat_messages").where(F.col("msg_time").isNotNull())
    b = msgs.select(F.lit("messages").alias("source"), "seq", F.col("msg_time").alias("event_ms"),
                    F.col("value").alias("word"))
    from ..operators.routing import union_all
    return union_all(a, b)


def _lines(spark, base_dir):
    return table(spark, base_dir, "text_lines")


def tokenize_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case words of the text feed, one row per occurrence."""
    return T.word_occurrences(_lines(spark, base_dir))


def tokenize_spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-space tokens of the text feed, case kept."""
    from ..functions.text import space_tokens
    return T.explode_tokens(_lines(spark, base_dir), space_tokens("line"), "token")


def tokenize_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens split on non-word characters, case kept."""
    from ..functions.text import raw_tokens
    return T.explode_tokens(_lines(spark, base_dir), raw_tokens("line"), "token")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, the occurrences of that word so far."""
    return T.running_word_count(T.word_occurrences(_lines(spark, base_dir)), _seq_cuts(spark, base_dir, "text_lines"))


def word_count_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals with the number of lines read."""
    return T.word_totals_with_lines(_lines(spark, base_dir))


def wordlist_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences that are in the fixed word list."""
    return T.keep_listed(T.word_occurrences(_lines(spark, base_dir)), WORD_LIST).select(
        "seq", "position", "word")


def word_count_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per minute of arrival time."""
    lines = _lines(spark, base_dir).withColumn("arrival_ms", F.unix_millis("arrival"))
    return T.words_per_window(lines, MINUTE_MS).select("window_start", "word", "count")


def pageview_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views of the behaviour log keyed by user and item."""
    return T.pageview_extract(table(spark, base_dir, "behavior_lines"))


HOUR_MS = 3_600_000
EARLY_COUNT = 10            # fire after ten new events
EARLY_INTERVAL_MS = 60_000  # or a minute of arrival time after the first pending event


def early_fire_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly word windows that fire early after ten events or a minute, and at the end."""
    from ..operators.triggers import early_fire_windows
    lines = table(spark, base_dir, "timed_lines")
    horizon = feed_stats(lines.withColumn("arrival_ms", F.unix_millis("arrival"))).horizon
    return early_fire_windows(T.parse_timed_lines(lines), "word", HOUR_MS, EARLY_COUNT, EARLY_INTERVAL_MS, BOUND_MS,
                              _seq_cuts(spark, base_dir, "timed_lines"), horizon)


DEDUP_TTL_MS = 60_000       # a kept page view suppresses repeats for one minute
DEDUP_BOUND_MS = 1_001      # out-of-orderness bound of the page-view watermark


def pageview_dedup_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page view of each user-item key, repeats suppressed until it expires."""
    from ..operators.dedup import expiring_dedup
    lines = table(spark, base_dir, "behavior_lines")
    views = T.timed_views(T.pageview_extract(lines))
    times = feed_stats(lines.withColumn("arrival_ms", F.unix_millis("arrival"))).cuts
    kept = expiring_dedup(views, "key", DEDUP_TTL_MS, DEDUP_BOUND_MS, _seq_cuts(spark, base_dir, "behavior_lines"), times)
    return kept.select("seq", "key", "ts_s")


# Reference SQL (DuckDB) stating what each job returns.

_EVENTS = """
toks AS (SELECT seq, epoch_us(arrival) // 1000 AS arrival_ms,
                string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM timed_lines),
events AS (SELECT seq, arrival_ms, TRY_CAST(t[1] AS BIGINT) AS event_ms, t[2] AS word FROM toks
           WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL)
"""

_AUDIT = _EVENTS + """,
wm AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark,
              (event_ms // 10000) * 10000 AS window_start FROM events),
audit AS (SELECT *, CASE WHEN watermark IS NULL OR watermark < window_start + 9999 THEN 'on_time'
                         WHEN watermark < window_start + 9999 + 2000 THEN 'tolerated'
                         ELSE 'dropped' END AS class FROM wm)
"""

PARSE_TIMED_LINES_SQL = f"WITH {_EVENTS} SELECT seq, arrival_ms, event_ms, word FROM events"

LATENESS_AUDIT_SQL = f"WITH {_AUDIT} SELECT seq, event_ms, word, window_start, watermark, class FROM audit"

TIMED_WORD_WINDOW_COUNT_SQL = f"""WITH {_AUDIT}
SELECT word, window_start, window_start + 10000 AS window_end, count(*) AS count FROM audit
WHERE class = 'on_time' GROUP BY 1, 2"""

LATE_WINDOW_UPDATES_SQL = f"""WITH {_AUDIT},
c0 AS (SELECT word, window_start, count(*) AS c0 FROM audit WHERE class = 'on_time' GROUP BY 1, 2),
late AS (SELECT word, window_start, row_number() OVER (PARTITION BY word, window_start ORDER BY seq) AS r
         FROM audit WHERE class = 'tolerated')
SELECT word, window_start, 0 AS emission, c0 AS count, false AS is_update FROM c0
UNION ALL
SELECT l.word, l.window_start, CAST(l.r - 1 + CASE WHEN coalesce(c.c0, 0) > 0 THEN 1 ELSE 0 END AS INTEGER),
       coalesce(c.c0, 0) + l.r, true
FROM late l LEFT JOIN c0 c ON l.word = c.word AND l.window_start = c.window_start"""

LATE_SIDE_OUTPUT_SQL = f"""WITH {_AUDIT}
SELECT seq, event_ms, word, window_start, watermark FROM audit WHERE class = 'dropped'"""

LATENESS_DAILY_SUMMARY_SQL = f"""WITH {_AUDIT}
SELECT CAST(strftime(make_timestamp(event_ms * 1000), '%Y%m%d') AS INTEGER) AS day, class, count(*) AS events
FROM audit GROUP BY 1, 2"""

CLOCK_LAG_AUDIT_SQL = f"""WITH {_EVENTS}
SELECT seq, event_ms, arrival_ms, event_ms <= arrival_ms - 3000 AS behind FROM events"""

HEARTBEAT_FLUSH_WINDOWS_SQL = """WITH
r AS (SELECT seq, msg_time, value = 'heartbeat' AS is_beat,
             (value <> 'heartbeat' AND msg_time IS NOT NULL) AS is_data FROM beat_messages),
r2 AS (SELECT * FROM r WHERE is_beat OR is_data),
a AS (SELECT *, sum(CASE WHEN is_data THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS dn FROM r2),
b AS (SELECT *, CASE WHEN is_beat AND dn > 0
                      AND row_number() OVER (PARTITION BY dn, is_beat ORDER BY seq) = 6 THEN 6000 ELSE 0 END AS boost
      FROM a),
c AS (SELECT *, sum(boost) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS bsum FROM b),
d AS (SELECT *, max(CASE WHEN is_data THEN msg_time - bsum END)
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM c),
e AS (SELECT *, bsum + mx - 3001 AS wm_before,
             bsum + CASE WHEN NOT is_data THEN mx WHEN mx IS NULL THEN msg_time - bsum
                         ELSE greatest(mx, msg_time - bsum) END AS m_after FROM d),
kept AS (SELECT (msg_time // 3000) * 3000 AS window_start FROM e
         WHERE is_data AND (wm_before IS NULL OR wm_before < (msg_time // 3000) * 3000 + 2999)),
w AS (SELECT window_start, count(*) AS count FROM kept GROUP BY 1)
SELECT w.window_start, w.count,
       (SELECT min(seq) FROM e WHERE e.m_after - 3001 >= w.window_start + 2999) AS close_seq
FROM w"""

WINDOW_COLLECT_SQL = """SELECT (msg_time // 3000) * 3000 AS window_start, count(*) AS n,
       list(struct_pack(seq := seq, msg_time := msg_time, value := value) ORDER BY seq) AS items
FROM beat_messages WHERE value <> 'heartbeat' AND msg_time IS NOT NULL GROUP BY 1"""

UNION_STREAMS_SQL = f"""WITH {_EVENTS}
SELECT 'lines' AS source, seq, event_ms, word FROM events
UNION ALL
SELECT 'messages', seq, msg_time, value FROM beat_messages WHERE msg_time IS NOT NULL"""

# Lower-casing follows full Unicode rules, in which U+0130 becomes "i" plus
# U+0307; DuckDB's lower() maps it to "i" alone, so that mapping is spelled out.
_WORDS = """
words AS (
  SELECT seq, unnest(range(len(w))) AS position, unnest(w) AS word
  FROM (SELECT seq, list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'), lambda x: x <> '') AS w
        FROM text_lines))
"""

TOKENIZE_WORDS_SQL = f"WITH {_WORDS} SELECT seq, CAST(position AS INTEGER) AS position, word FROM words"

TOKENIZE_SPACES_SQL = """WITH t AS (
  SELECT seq, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []
                   ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM text_lines)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS position, unnest(toks) AS token FROM t"""

TOKENIZE_RAW_SQL = """WITH t AS (
  SELECT seq, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []
                   ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
              END AS toks FROM text_lines)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS position, unnest(toks) AS token FROM t"""

RUNNING_WORD_COUNT_SQL = f"""WITH {_WORDS}
SELECT seq, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS running_count
FROM words"""

WORD_COUNT_WITH_TOTAL_SQL = f"""WITH {_WORDS}
SELECT word, count(*) AS count, (SELECT count(*) FROM text_lines) AS lines FROM words GROUP BY word"""

WORDLIST_JOIN_SQL = f"""WITH {_WORDS}
SELECT seq, CAST(position AS INTEGER) AS position, word FROM words
WHERE word IN ('ka', 'lo', 'mi', 'ren', 'tos', 'va', 'qui', 'ber', 'dan', 'so')"""

WORD_COUNT_PER_MINUTE_SQL = """WITH w AS (
  SELECT (epoch_us(arrival) // 1000 // 60000) * 60000 AS window_start,
         unnest(list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'), lambda x: x <> '')) AS word
  FROM text_lines)
SELECT window_start, word, count(*) AS count FROM w GROUP BY 1, 2"""

PAGEVIEW_EXTRACT_SQL = """WITH f AS (SELECT seq, epoch_us(arrival) // 1000 AS arrival_ms, string_split(line, ',') AS p
                          FROM behavior_lines)
SELECT seq, p[1] || '-' || p[2] AS key, TRY_CAST(p[5] AS BIGINT) AS ts_s, arrival_ms FROM f
WHERE len(p) >= 5 AND p[4] = 'pv' AND regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL"""

PAGEVIEW_DEDUP_TTL_SQL = """WITH RECURSIVE
f AS (SELECT seq, epoch_us(arrival) // 1000 AS arrival_ms, string_split(line, ',') AS p FROM behavior_lines),
views AS (SELECT seq, p[1] || '-' || p[2] AS key, TRY_CAST(p[5] AS BIGINT) AS ts_s,
                 TRY_CAST(p[5] AS BIGINT) * 1000 AS event_ms, arrival_ms FROM f
          WHERE len(p) >= 5 AND p[4] = 'pv' AND regexp_full_match(p[5], '[+-]?[0-9]+')
            AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL),
wm AS (SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001 AS wm
       FROM views),
nxt AS (SELECT v.seq, (SELECT min(w.seq) FROM wm w WHERE w.key = v.key AND w.seq > v.seq
                         AND (w.wm >= v.event_ms + 60000 OR w.arrival_ms >= v.arrival_ms + 60000)) AS nx
        FROM wm v),
chain AS (SELECT min(seq) AS seq FROM views GROUP BY key
          UNION ALL
          SELECT n.nx FROM chain c JOIN nxt n ON n.seq = c.seq WHERE n.nx IS NOT NULL)
SELECT v.seq, v.key, v.ts_s FROM chain JOIN views v USING (seq)"""
