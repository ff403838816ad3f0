"""Equipment status jobs over the packet topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import packets as P
from ..operators import status as S
from .common import feed_stats, topic
from .sql_parts import COMPACT, PACKETS, RUN_SELECT, RUNS, gated
from .sql_parts import day_key as sql_day_key

PACKET_TOPIC = "packet_records"


def _packets(spark: SparkSession, base_dir: str):
    records = topic(spark, base_dir, PACKET_TOPIC)
    stats = feed_stats(records)
    return records, P.accepted_packets(records), stats


def packet_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, de-duplicated table of accepted packets with arrival metadata."""
    return P.landing(topic(spark, base_dir, PACKET_TOPIC))


def packet_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packet records that cannot be decoded, with the raw value and the reason."""
    return P.quarantine(topic(spark, base_dir, PACKET_TOPIC))


def packet_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and quarantined packet records per UTC arrival day."""
    return P.quality_daily(topic(spark, base_dir, PACKET_TOPIC))


def same_day_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets whose reported day is the UTC day of their arrival."""
    pk = P.landing(topic(spark, base_dir, PACKET_TOPIC))
    return S.same_day_gate(pk).select("partition", "offset", "equipment_number",
                                      "package_date", "arrival_ms")


def drop_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets stamped strictly later than the device's last kept packet."""
    _, pk, st = _packets(spark, base_dir)
    return S.drop_out_of_order(pk, st.cuts).select(
        "partition", "offset", "equipment_number", "package_time", "arrival_ms")


def equipment_status_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: running length of each device's current status run."""
    _, pk, st = _packets(spark, base_dir)
    return S.status_runs(S.same_day_gate(pk), st.cuts)


def equipment_status_runs_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status runs ignoring offline packets; offline time goes to the status before."""
    _, pk, st = _packets(spark, base_dir)
    return S.status_runs(S.same_day_gate(pk.where(F.col("status") != S.OFFLINE)), st.cuts)


def status_run_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final row per status run."""
    return S.compact_runs(equipment_status_runs(spark, base_dir))


def daily_status_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time per device, day and status from the final runs."""
    return S.daily_status_time(status_run_compaction(spark, base_dir))


def equipment_worktime_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime time per device and status, one work-time record per kept packet."""
    _, pk, st = _packets(spark, base_dir)
    return S.worktime_totals(pk, st.cuts)


def worktime_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work-time table after merging in the final status runs."""
    from .common import table
    store = table(spark, base_dir, "worktime_store")
    return S.merge_worktime(store, equipment_status_runs(spark, base_dir))


# Reference SQL (DuckDB) stating what each job returns.

PACKET_LANDING_SQL = f"""WITH {PACKETS}
SELECT partition, "offset", arrival_ms, equipment_number, package_time, package_date, status, ip,
       package_no, work_time, standby_time, warning_time, piece_cnt FROM accepted"""

PACKET_QUARANTINE_SQL = f"""WITH {PACKETS}
SELECT partition, "offset", arrival_ms, value, reason FROM decoded WHERE reason <> 'accepted'"""

PACKET_QUALITY_DAILY_SQL = f"""WITH {PACKETS}
SELECT {sql_day_key('arrival_ms')} AS day, reason AS outcome, count(*) AS records FROM decoded GROUP BY 1, 2"""

SAME_DAY_GATE_SQL = f"""WITH {PACKETS}
SELECT partition, "offset", equipment_number, package_date, arrival_ms FROM ({gated('accepted')})"""

DROP_OUT_OF_ORDER_SQL = f"""WITH {PACKETS},
ordered AS (
  SELECT *, max(package_time) OVER (PARTITION BY equipment_number ORDER BY arrival_us, partition, "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM accepted)
SELECT partition, "offset", equipment_number, package_time, arrival_ms FROM ordered
WHERE max_before IS NULL OR package_time > max_before"""

EQUIPMENT_STATUS_RUNS_SQL = f"""WITH {PACKETS}, feed AS ({gated('accepted')}), {RUNS} {RUN_SELECT}"""

EQUIPMENT_STATUS_RUNS_ONLINE_SQL = (f"""WITH {PACKETS}, feed AS ({gated('(SELECT * FROM accepted WHERE status <> -2)')}),"""
                                    f""" {RUNS} {RUN_SELECT}""")

STATUS_RUN_COMPACTION_SQL = f"""WITH {PACKETS}, feed AS ({gated('accepted')}), {RUNS}, {COMPACT}
SELECT equipment_number, package_date, status, start_package_time, end_package_time, status_duration,
       duration_minute, ip, package_no, work_time, standby_time, warning_time, piece_cnt, "count"
FROM final_runs"""

DAILY_STATUS_TIME_SQL = f"""WITH {PACKETS}, feed AS ({gated('accepted')}), {RUNS}, {COMPACT}
SELECT equipment_number, package_date, status, CAST(sum(status_duration) AS BIGINT) AS total_ms,
       count(*) AS runs, sum(status_duration) / 1000 / 60 AS total_minutes
FROM final_runs GROUP BY 1, 2, 3"""

EQUIPMENT_WORKTIME_TOTALS_SQL = f"""WITH {PACKETS},
ordered AS (
  SELECT *, max(package_time) OVER (PARTITION BY equipment_number ORDER BY arrival_us, partition, "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM accepted),
kept AS (
  SELECT *, lag(status) OVER w AS p_status, lag(package_date) OVER w AS p_date, lag(package_time) OVER w AS p_time
  FROM ordered WHERE max_before IS NULL OR package_time > max_before
  WINDOW w AS (PARTITION BY equipment_number ORDER BY arrival_us, partition, "offset")),
credited AS (
  SELECT *, coalesce(p_status, status) AS c_status, coalesce(p_date, package_date) AS c_date,
         coalesce(p_time, package_time) AS c_start FROM kept)
SELECT equipment_number, c_date AS package_date, c_status AS status, c_start AS start_package_time,
       package_time AS end_package_time,
       CAST(sum(package_time - c_start) OVER (PARTITION BY equipment_number, c_status
            ORDER BY arrival_us, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS status_duration,
       CAST(sum(package_time - c_start) OVER (PARTITION BY equipment_number, c_status
            ORDER BY arrival_us, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         / 1000 / 60 AS duration_minute,
       ip, package_no, work_time, standby_time, warning_time, piece_cnt, CAST(NULL AS INTEGER) AS "count"
FROM credited"""

WORKTIME_UPSERT_SQL = f"""WITH {PACKETS}, feed AS ({gated('accepted')}), {RUNS}, {COMPACT}
SELECT s.package_date, s.start_package_time, s.end_package_time, s.status, s.equipment_number,
       s.status_duration, s.duration_minute, s.package_no, s.work_time, s.standby_time, s.warning_time,
       s.piece_cnt
FROM worktime_store s
WHERE NOT EXISTS (SELECT 1 FROM final_runs f WHERE f.package_date = s.package_date
                  AND f.start_package_time = s.start_package_time AND f.status = s.status
                  AND f.equipment_number = s.equipment_number)
UNION ALL
SELECT package_date, start_package_time, end_package_time, status, equipment_number, status_duration,
       duration_minute, package_no, work_time, standby_time, warning_time, piece_cnt FROM final_runs"""
