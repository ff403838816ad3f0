"""Jobs over staff status, metric, ping and payment topics, and the relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_control
from ..operators import csv as C
from ..operators import packets as P
from ..operators import records as R
from ..operators import rolling as RO
from ..operators import status as S
from ..operators.lateness import window_start
from ..operators.scan import Agg, carry, with_bucket
from ..sources.broker import distinct_records
from .common import feed_stats, table, topic
from .sql_parts import as_object, int_field, records, str_field

# Prefix of the search indexes metrics are written to: '<prefix>_<name>'.
INDEX_PREFIX = "peter"
REPLAY_FROM_MS = 1_773_014_400_000   # 2026-03-09 00:00 UTC
JOIN_WINDOW_MS = 5_000
SLIDE_MS = 30_000
SLIDING_SIZE_MS = 60_000
COUNT_WINDOW = 100
HALF_HOUR_MS = 1_800_000
PAYMENT_BOUND_MS = 5_000
GENRE = "Action"


# -- staff status -----------------------------------------------------------

def _status(spark, base_dir):
    records = topic(spark, base_dir, "status_records")
    return R.decode_status_messages(records), records


def decode_keyed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status messages as string maps keyed by employee; blank messages dropped."""
    records = distinct_records(topic(spark, base_dir, "status_records"))
    return (R.decode_keyed(records, "employee").where(~F.col("rejected"))
            .select("partition", "offset", "key", "fields"))


def decode_typed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status messages as typed employee status rows."""
    dec = R.decode_status_messages(topic(spark, base_dir, "status_records"), strict=True)
    return (dec.where(F.col("is_object"))
            .select("partition", "offset", "employee", "status", "event_timestamp")
            .dropDuplicates(["partition", "offset"]))


def employee_status_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime time per employee and status, one row per accepted status change."""
    dec, records = _status(spark, base_dir)
    st = feed_stats(records)
    used = (dec.where(F.col("is_object") & F.col("status").isNotNull()
                      & F.col("event_timestamp").isNotNull())
            .withColumns({"employee": F.coalesce(F.col("employee"), F.lit("")),
                          "status": F.lower(F.col("status"))}))
    t = S.status_totals(used, st.cuts, "employee", "event_timestamp", "status")
    return t.select("employee", "event_timestamp", F.col("credited_status").alias("status"),
                    F.col("total_ms").alias("duration_ms"),
                    F.concat_ws(":", "employee", "credited_status").alias("label"))


def status_totals_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee status totals as '(label,duration)' text lines."""
    t = employee_status_totals(spark, base_dir)
    return t.select("employee", "event_timestamp",
                    F.format_string("(%s,%d)", F.col("label"), F.col("duration_ms")).alias("line"))


def encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status-run rows encoded as JSON objects without null fields."""
    from .equipment import equipment_status_runs
    runs = equipment_status_runs(spark, base_dir)
    cols = ["package_date", "start_package_time", "end_package_time", "status", "equipment_number",
            "status_duration", "duration_minute", "ip", "package_no", "work_time", "standby_time",
            "warning_time", "piece_cnt", "count"]
    return runs.select("equipment_number", "end_package_time", R.encode_json(cols).alias("json"))


# -- pings ------------------------------------------------------------------

def extract_json_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ping records keyed by their deviceId field."""
    return R.ping_keys(distinct_records(topic(spark, base_dir, "ping_records")))


def ping_packet_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings paired with the same device's packets in the same five-second arrival window."""
    pings = (R.decode_pings(topic(spark, base_dir, "ping_records"))
             .dropDuplicates(["partition", "offset"])
             .select(F.col("device_id").alias("device"),
                     window_start("arrival_ms", JOIN_WINDOW_MS).alias("window_start"),
                     F.col("partition").alias("ping_partition"), F.col("offset").alias("ping_offset")))
    packets = (P.landing(topic(spark, base_dir, "packet_records"))
               .select(F.col("equipment_number").alias("device"),
                       window_start("arrival_ms", JOIN_WINDOW_MS).alias("window_start"),
                       F.col("partition").alias("packet_partition"),
                       F.col("offset").alias("packet_offset"), "status"))
    return pings.join(packets, ["device", "window_start"], "inner")


# -- metrics ----------------------------------------------------------------

def _metrics(spark, base_dir):
    records = distinct_records(topic(spark, base_dir, "metric_records"))
    return R.decode_metrics(records)


def metric_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics decoded with their maps and re-encoded as JSON for another topic."""
    return (_metrics(spark, base_dir).where(F.col("is_metric"))
            .select("partition", "offset", "name", "timestamp", "tags", "json"))


def metric_search_index_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search-index documents: one per metric, in the index named after the metric."""
    return (_metrics(spark, base_dir).where(F.col("is_metric"))
            .select("partition", "offset",
                    F.concat(F.lit(INDEX_PREFIX + "_"), F.col("name")).alias("index"),
                    F.col("json").alias("doc")))


def metric_queue_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue messages: one JSON body per metric."""
    return (_metrics(spark, base_dir).where(F.col("is_metric"))
            .select("partition", "offset", F.col("json").alias("body")))


def metric_minute_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per non-empty minute of arrival: one insert batch each."""
    return (_metrics(spark, base_dir).where(F.col("is_metric"))
            .groupBy(window_start("arrival_ms", 60_000).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def replay_from_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metric topic re-read from 2026-03-09 00:00 UTC, partition by partition."""
    from ..sources.broker import replay_from_time as replay
    records = distinct_records(topic(spark, base_dir, "metric_records"))
    return replay(records, REPLAY_FROM_MS).select(
        "partition", "offset", F.col("arrival_ms").alias("timestamp_ms"), "value")


def queue_ingest_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric messages with redeliveries of the same message id suppressed."""
    records = distinct_records(topic(spark, base_dir, "metric_records"))
    return records.select("topic", "partition", "offset", F.col("arrival_ms").alias("timestamp_ms"), "value")


# -- payments ---------------------------------------------------------------

def _used_payments(spark, base_dir):
    records = topic(spark, base_dir, "payment_records")
    pay = R.decode_payments(records).dropDuplicates(["partition", "offset"])
    return pay, records


def sliding_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount per shop in one-minute windows sliding every thirty seconds.

    Amounts are first summed per thirty-second slice, then each slice is added
    to the two windows that contain it.
    """
    pay, _ = _used_payments(spark, base_dir)
    used = pay.where(F.col("shop_id").isNotNull() & F.col("amount").isNotNull())
    slices = (used.groupBy("shop_id", window_start("arrival_ms", SLIDE_MS).alias("slice"))
              .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    per_window = slices.withColumn("window_start", F.explode(F.array(
        F.col("slice"), F.col("slice") - F.lit(SLIDE_MS))))
    return (per_window.groupBy("shop_id", "window_start")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.sum("n").alias("n"))
            .withColumn("window_end", F.col("window_start") + F.lit(SLIDING_SIZE_MS))
            .select("shop_id", "window_start", "window_end", "amount", "n"))


def count_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amount of every complete group of one hundred payments per shop."""
    pay, records = _used_payments(spark, base_dir)
    st = feed_stats(records)
    used = with_bucket(pay.where(F.col("shop_id").isNotNull() & F.col("amount").isNotNull()),
                       "__bucket", "arrival_ms", st.cuts)
    numbered = carry(used, ["shop_id"], "__bucket", ["arrival_us", "partition", "offset"],
                     {"__n": Agg("count", F.lit(1))}, inclusive=True)
    groups = (numbered.groupBy("shop_id", F.floor((F.col("__n") - 1) / COUNT_WINDOW).cast("long")
                               .alias("group_no"))
              .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.count(F.lit(1)).alias("__c")))
    return groups.where(F.col("__c") == COUNT_WINDOW).drop("__c")


def no_payment_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real payments per half hour of payment time; alerts on empty daytime half hours."""
    from ..functions.dates import UTC8_OFFSET_MS, hour_at
    from ..operators.lateness import watermark_before
    pay, records = _used_payments(spark, base_dir)
    st = feed_stats(records)
    used = with_bucket(pay.where(F.col("paid_create_time").isNotNull()), "__bucket", "arrival_ms", st.cuts)
    wm = watermark_before(used, ["arrival_us", "partition", "offset"], "__bucket",
                          "paid_create_time", PAYMENT_BOUND_MS)
    ws = window_start("paid_create_time", HALF_HOUR_MS)
    kept = wm.where(F.col("watermark").isNull()
                    | (F.col("watermark") < ws + F.lit(HALF_HOUR_MS - 1)))
    counts = (kept.groupBy(ws.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("kept_rows"),
                   F.count(F.when(~F.col("really_data"), 1)).alias("unflagged")))
    hour = hour_at(F.col("window_start") + HALF_HOUR_MS, UTC8_OFFSET_MS)
    return counts.select("window_start", (F.col("window_start") + HALF_HOUR_MS).alias("window_end"),
                         "kept_rows", "unflagged",
                         ((F.col("unflagged") == 0) & (hour >= 8) & (hour <= 23)).alias("alert"))


# -- relational tables ------------------------------------------------------

def scanned_students(students: DataFrame) -> DataFrame:
    """Students with trimmed texts and a null age read as 0."""
    return students.select(
        "student_id", trim_control("name").alias("name"), trim_control("password").alias("password"),
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"))


def _students(spark, base_dir):
    return scanned_students(table(spark, base_dir, "students"))


def student_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The student table with trimmed texts."""
    return _students(spark, base_dir)


def student_age_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's age plus five."""
    return _students(spark, base_dir).select("student_id", "name", (F.col("age") + 5).alias("age"))


def student_even_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students with an even id."""
    return _students(spark, base_dir).where(F.col("student_id") % 2 == 0)


def student_parity_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students labelled even or odd, both labels selected."""
    from ..operators.routing import route_by_label
    labelled = route_by_label(_students(spark, base_dir),
                              {"even": F.col("student_id") % 2 == 0, "odd": F.col("student_id") % 2 != 0},
                              ["even", "odd"])
    return labelled.select("student_id", "age", "label")


def student_project_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student fields at positions 3 and 0."""
    from ..operators.routing import project_positions
    return project_positions(_students(spark, base_dir), [3, 0])


def student_rolling_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age, running sum, minimum and maximum of ids in id order."""
    s = _students(spark, base_dir)
    cuts = feed_stats(s, "student_id").cuts
    return RO.rolling_agg(s, "age", "student_id", "student_id", cuts).select(
        "student_id", "age", "run_sum", "run_min", "run_max")


def student_rolling_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age, the student with the longest name so far; the earliest wins ties."""
    s = _students(spark, base_dir)
    cuts = feed_stats(s, "student_id").cuts
    name_len = F.coalesce(F.char_length("name"), F.lit(0))
    r = RO.rolling_extreme(s, "age", "student_id", name_len, cuts)
    return r.select("student_id", "age", F.col("__best.student_id").alias("best_id"),
                    F.col("__best.name").alias("best_name"))


def student_rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age, the final value of the halving fold over ids with concatenated texts."""
    return RO.halving_reduce(_students(spark, base_dir), "age", "student_id", "student_id",
                             ["name", "password"])


def student_rolling_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age, '1' followed by '=id' for every student in id order."""
    return RO.seeded_fold(_students(spark, base_dir), "age", "student_id", "student_id")


def worktime_olap_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work-time table with every row also as a list of its values as text."""
    store = table(spark, base_dir, "worktime_store").select(*S.WORKTIME_COLUMNS)
    return store.withColumn("row_values", F.array(*[F.col(c).cast("string") for c in S.WORKTIME_COLUMNS]))


def movie_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed movie rows from CSV lines."""
    return C.movies(table(spark, base_dir, "movie_lines"))


def movie_genre_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies listed in the Action genre."""
    return movie_csv_ingest(spark, base_dir).where(C.has_genre(F.col("genres"), GENRE))


# Reference SQL (DuckDB) stating what each job returns.

_STATUS = f"""
st AS (
  SELECT partition, "offset", arrival_us, arrival_ms, j IS NOT NULL AS is_object,
         {str_field('j', 'employee')} AS employee, {str_field('j', 'status')} AS status,
         {int_field('j', 'event_timestamp')} AS event_timestamp
  FROM (SELECT *, {as_object()} AS j FROM ({records('status_records')})))
"""

DECODE_TYPED_JSON_SQL = f"""WITH {_STATUS}
SELECT partition, "offset", employee, status, event_timestamp FROM st WHERE is_object"""

_TOTALS = _STATUS + """,
used AS (SELECT *, coalesce(employee, '') AS emp, lower(status) AS st_l FROM st
         WHERE is_object AND status IS NOT NULL AND event_timestamp IS NOT NULL),
ordered AS (SELECT *, max(event_timestamp) OVER (PARTITION BY emp ORDER BY arrival_us, partition, "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM used),
kept AS (SELECT *, lag(st_l) OVER w AS p_status, lag(event_timestamp) OVER w AS p_time
         FROM ordered WHERE max_before IS NULL OR event_timestamp > max_before
         WINDOW w AS (PARTITION BY emp ORDER BY arrival_us, partition, "offset")),
credited AS (SELECT *, coalesce(p_status, st_l) AS c_status, event_timestamp - coalesce(p_time, event_timestamp) AS gap
             FROM kept),
totals AS (SELECT emp AS employee, event_timestamp, c_status AS status,
                  CAST(sum(gap) OVER (PARTITION BY emp, c_status ORDER BY arrival_us, partition, "offset"
                       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS duration_ms,
                  emp || ':' || c_status AS label FROM credited)
"""

EMPLOYEE_STATUS_TOTALS_SQL = f"WITH {_TOTALS} SELECT employee, event_timestamp, status, duration_ms, label FROM totals"

STATUS_TOTALS_TEXT_EXPORT_SQL = f"""WITH {_TOTALS}
SELECT employee, event_timestamp, '(' || label || ',' || CAST(duration_ms AS VARCHAR) || ')' AS line FROM totals"""

_PING_KEYS = f"""
pk AS (
  SELECT partition, "offset", value, arrival_us, arrival_ms,
         CASE WHEN json_type(j, '$.deviceId') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(j, '$.deviceId') END AS device_id
  FROM (SELECT *, {as_object()} AS j FROM ({records('ping_records')})))
"""

EXTRACT_JSON_KEY_SQL = f"""WITH {_PING_KEYS} SELECT partition, "offset", device_id, value FROM pk"""

PING_PACKET_WINDOW_JOIN_SQL = f"""WITH {_PING_KEYS},
pk_packets AS (
  SELECT partition, "offset", arrival_ms, coalesce(json_extract_string(j, '$.equipment_number'), '') AS device,
         {int_field('j', 'status', 'INTEGER')} AS status,
         {int_field('j', 'package_time')} AS package_time, {int_field('j', 'package_date', 'INTEGER')} AS package_date
  FROM (SELECT *, {as_object()} AS j FROM ({records('packet_records')})) WHERE j IS NOT NULL)
SELECT p.device_id AS device, (p.arrival_ms // 5000) * 5000 AS window_start, p.partition AS ping_partition,
       p."offset" AS ping_offset, k.partition AS packet_partition, k."offset" AS packet_offset, k.status
FROM pk p JOIN pk_packets k ON p.device_id = k.device AND p.arrival_ms // 5000 = k.arrival_ms // 5000
WHERE p.device_id IS NOT NULL AND k.status IS NOT NULL AND k.package_time IS NOT NULL AND k.package_date IS NOT NULL"""

_METRICS = f"""
m AS (
  SELECT partition, "offset", arrival_ms, {str_field('j', 'name')} AS name, {int_field('j', 'timestamp')} AS ts,
         coalesce(json_type(j, '$.fields'), 'NULL') IN ('OBJECT', 'NULL') AND
         coalesce(json_type(j, '$.tags'), 'NULL') IN ('OBJECT', 'NULL') AS shape_ok
  FROM (SELECT *, {as_object()} AS j FROM ({records('metric_records')})) WHERE j IS NOT NULL),
metrics AS (SELECT * FROM m WHERE name IS NOT NULL AND ts IS NOT NULL AND shape_ok)
"""

METRIC_MINUTE_BATCHES_SQL = f"""WITH {_METRICS}
SELECT (arrival_ms // 60000) * 60000 AS window_start, count(*) AS n FROM metrics GROUP BY 1"""

REPLAY_FROM_TIME_SQL = f"""WITH r AS ({records('metric_records')}),
s AS (SELECT partition, min("offset") AS s FROM r WHERE arrival_ms >= 1773014400000 GROUP BY 1)
SELECT r.partition, r."offset", r.arrival_ms AS timestamp_ms, r.value FROM r JOIN s USING (partition)
WHERE r."offset" >= s.s"""

QUEUE_INGEST_DEDUP_SQL = """SELECT topic, partition, "offset", epoch_us("timestamp") // 1000 AS timestamp_ms, value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset") AS rn FROM metric_records) WHERE rn = 1"""

_PAYMENTS = f"""
pay AS (
  SELECT partition, "offset", arrival_us, arrival_ms, {int_field('j', 'shop_id')} AS shop_id,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.amount'), '-?[0-9]+(\\.[0-9]{{1,2}})?')
              THEN TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(18, 2)) END AS amount,
         {int_field('j', 'paid_create_time')} AS paid_create_time,
         json_exists(j, '$.really_data') AS really_data
  FROM (SELECT *, {as_object()} AS j FROM ({records('payment_records')})) WHERE j IS NOT NULL),
used AS (SELECT * FROM pay WHERE shop_id IS NOT NULL AND amount IS NOT NULL)
"""

SLIDING_WINDOW_SUM_SQL = f"""WITH {_PAYMENTS},
w AS (SELECT shop_id, amount, unnest([(arrival_ms // 30000) * 30000, (arrival_ms // 30000) * 30000 - 30000]) AS ws
      FROM used)
SELECT shop_id, ws AS window_start, ws + 60000 AS window_end, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount,
       count(*) AS n FROM w GROUP BY 1, 2"""

COUNT_WINDOW_SUM_SQL = f"""WITH {_PAYMENTS},
n AS (SELECT shop_id, amount, row_number() OVER (PARTITION BY shop_id ORDER BY arrival_us, partition, "offset") AS k
      FROM used),
g AS (SELECT shop_id, (k - 1) // 100 AS group_no, sum(amount) AS amount, count(*) AS c FROM n GROUP BY 1, 2)
SELECT shop_id, group_no, CAST(amount AS DECIMAL(18, 2)) AS amount FROM g WHERE c = 100"""

NO_PAYMENT_WINDOWS_SQL = f"""WITH {_PAYMENTS},
u AS (SELECT * FROM pay WHERE paid_create_time IS NOT NULL),
wm AS (SELECT *, max(paid_create_time) OVER (ORDER BY arrival_us, partition, "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark,
              (paid_create_time // 1800000) * 1800000 AS ws FROM u),
kept AS (SELECT * FROM wm WHERE watermark IS NULL OR watermark < ws + 1800000 - 1),
c AS (SELECT ws, count(*) AS kept_rows, count(*) FILTER (WHERE NOT really_data) AS unflagged FROM kept GROUP BY ws)
SELECT ws AS window_start, ws + 1800000 AS window_end, kept_rows, unflagged,
       unflagged = 0 AND ((ws + 1800000 + 28800000) // 3600000) % 24 BETWEEN 8 AND 23 AS alert FROM c"""

_STUDENTS = """
s AS (SELECT student_id,
             regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name,
             regexp_replace(password, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS password,
             CAST(coalesce(age, 0) AS INTEGER) AS age FROM students)
"""

STUDENT_TABLE_SCAN_SQL = f"WITH {_STUDENTS} SELECT student_id, name, password, age FROM s"
STUDENT_AGE_SHIFT_SQL = f"WITH {_STUDENTS} SELECT student_id, name, age + 5 AS age FROM s"
STUDENT_EVEN_FILTER_SQL = f"WITH {_STUDENTS} SELECT student_id, name, password, age FROM s WHERE student_id % 2 = 0"
STUDENT_PARITY_ROUTES_SQL = f"""WITH {_STUDENTS}
SELECT student_id, age, CASE WHEN student_id % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM s"""
STUDENT_PROJECT_FIELDS_SQL = f"WITH {_STUDENTS} SELECT age, student_id FROM s"
STUDENT_ROLLING_AGG_SQL = f"""WITH {_STUDENTS}
SELECT student_id, age, sum(student_id) OVER w AS run_sum, min(student_id) OVER w AS run_min,
       max(student_id) OVER w AS run_max FROM s
WINDOW w AS (PARTITION BY age ORDER BY student_id ROWS UNBOUNDED PRECEDING)"""
STUDENT_ROLLING_EXTREME_SQL = f"""WITH {_STUDENTS},
b AS (SELECT student_id, age, max({{'m': coalesce(length(name), 0), 'neg': -student_id, 'name': name}}) OVER (
        PARTITION BY age ORDER BY student_id ROWS UNBOUNDED PRECEDING) AS best FROM s)
SELECT student_id, age, -best.neg AS best_id, best.name AS best_name FROM b"""
STUDENT_ROLLING_FOLD_SQL = f"""WITH {_STUDENTS}
SELECT age, '1' || string_agg('=' || CAST(student_id AS VARCHAR), '' ORDER BY student_id) AS folded,
       count(*) AS n FROM s GROUP BY age"""
STUDENT_ROLLING_REDUCE_SQL = f"""WITH RECURSIVE {_STUDENTS},
o AS (SELECT *, row_number() OVER (PARTITION BY age ORDER BY student_id) AS k FROM s),
f AS (SELECT age, k, CAST(student_id AS BIGINT) AS acc_id FROM o WHERE k = 1
      UNION ALL
      SELECT o.age, o.k, (f.acc_id + o.student_id) // 2 FROM f JOIN o ON o.age = f.age AND o.k = f.k + 1)
SELECT f.age, f.acc_id,
       (SELECT string_agg(coalesce(name, 'null'), '' ORDER BY student_id) FROM s WHERE s.age = f.age) AS acc_name,
       (SELECT string_agg(coalesce(password, 'null'), '' ORDER BY student_id) FROM s WHERE s.age = f.age)
         AS acc_password,
       (SELECT count(*) FROM s WHERE s.age = f.age) AS n
FROM f WHERE f.k = (SELECT max(k) FROM o WHERE o.age = f.age)"""

_MOVIES = """
mv AS (
  SELECT file, line_no,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 1) AS f0,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 2) AS f1,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$', 3) AS f2,
         regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)') AS ok
  FROM movie_lines WHERE line_no <> 1),
movies AS (
  SELECT file, line_no, CAST(f0 AS BIGINT) AS movie_id,
         CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE f1 END AS title, f2 AS genres
  FROM mv WHERE ok AND regexp_full_match(f0, '[0-9]+') AND TRY_CAST(f0 AS BIGINT) IS NOT NULL)
"""

MOVIE_CSV_INGEST_SQL = f"WITH {_MOVIES} SELECT file, line_no, movie_id, title, genres FROM movies"
MOVIE_GENRE_FILTER_SQL = f"""WITH {_MOVIES}
SELECT file, line_no, movie_id, title, genres FROM movies WHERE list_contains(string_split(genres, '|'), 'Action')"""
