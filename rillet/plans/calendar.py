"""Date jobs over the work-time table and the packet topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import calendar as K
from ..sources.broker import distinct_records
from .common import table, topic

STORE_KEY = ["package_date", "start_package_time", "status", "equipment_number"]


def format_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report texts of each work-time row's start time."""
    store = table(spark, base_dir, "worktime_store").select(*STORE_KEY)
    return K.format_event_times(store, "start_package_time")


def calendar_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes of each work-time row's day."""
    store = table(spark, base_dir, "worktime_store").select(*STORE_KEY)
    return K.calendar_enrich(store, "package_date")


def date_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next day of each work-time row and the day distance between its end and start."""
    store = table(spark, base_dir, "worktime_store").select(*STORE_KEY, "end_package_time")
    return K.date_offsets(store, "package_date", 1, "end_package_time", "start_package_time").drop(
        "end_package_time")


def stamp_load_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packet records stamped with load time, load day and the start of the UTC+8 day."""
    records = distinct_records(topic(spark, base_dir, "packet_records")).select(
        "partition", "offset", "arrival_ms")
    return K.stamp_load_time(records, "arrival_ms").drop("arrival_ms")


# Reference SQL (DuckDB) stating what each job returns.

_KEY = "package_date, start_package_time, status, equipment_number"

FORMAT_EVENT_TIMES_SQL = f"""SELECT {_KEY},
  CASE WHEN start_package_time = 0 THEN '' ELSE strftime(make_timestamp(start_package_time * 1000), '%Y-%m-%d %H:%M:%S') END
    AS std_text,
  CASE WHEN start_package_time = 0 THEN '' ELSE strftime(make_timestamp(start_package_time * 1000), '%Y/%m/%d %H:%M') END
    AS pattern_text,
  CAST(strftime(make_timestamp(start_package_time * 1000), '%Y%m%d') AS INTEGER) AS day_key,
  CASE WHEN start_package_time = 0 THEN ''
       ELSE strftime(make_timestamp(start_package_time * 1000), '%Y年%m月%d日 %H:%M:%S') END AS cn_text
FROM worktime_store"""

CALENDAR_ENRICH_SQL = f"""WITH d AS (
  SELECT {_KEY}, CAST(TRY_STRPTIME(lpad(CAST(package_date AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS d
  FROM worktime_store)
SELECT {_KEY},
  coalesce(CAST(dayofweek(d) AS INTEGER), -1) AS weekday,
  coalesce(dayname(d), '') AS weekday_name,
  coalesce(['星期日', '星期一', '星期二', '星期三', '星期四', '星期五', '星期六'][dayofweek(d) + 1], '') AS weekday_cn,
  coalesce(CAST(quarter(d) AS INTEGER), -1) AS quarter,
  coalesce(CAST(year(d) * 100 + quarter(d) AS INTEGER), -1) AS quarter_key,
  coalesce(CAST((dayofyear(d + INTERVAL (6 - dayofweek(d)) DAY) - 1) // 7 + 1 AS INTEGER), -1) AS week_sun,
  coalesce(CAST((dayofyear(d + INTERVAL (6 - isodow(d) + 1) DAY) - 1) // 7 + 1 AS INTEGER), -1) AS week_mon,
  coalesce(CAST(day(last_day(d)) AS INTEGER), -1) AS days_in_month
FROM d"""

DATE_OFFSETS_SQL = f"""SELECT {_KEY},
  CAST(strftime(CAST(TRY_STRPTIME(CAST(package_date AS VARCHAR), '%Y%m%d') AS DATE) + 1, '%Y%m%d') AS INTEGER)
    AS next_day,
  CAST(trunc((end_package_time - start_package_time + 1000000) / 86400000) AS BIGINT) AS day_distance
FROM worktime_store"""

STAMP_LOAD_TIME_SQL = """SELECT partition, "offset",
  strftime(make_timestamp((s * 1000000)), '%Y-%m-%d %H:%M:%S') AS load_time,
  CAST(strftime(make_timestamp(s * 1000000), '%Y%m%d') AS INTEGER) AS load_day,
  s - (((s + 28800) % 86400) + 86400) % 86400 AS day_start_cn
FROM (SELECT partition, "offset", epoch_us(min("timestamp")) // 1000000 AS s
      FROM packet_records GROUP BY partition, "offset")"""
