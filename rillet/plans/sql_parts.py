"""Shared pieces of the reference SQL that tests run on DuckDB over the same tables.

Each job module keeps the SQL for its jobs as module constants built from
these pieces; the SQL states what a job returns, independently of how the
Spark job computes it.
"""

# One row per distinct record id, with arrival in epoch ms and µs.
RECORDS = """
SELECT partition, "offset", value,
       epoch_us("timestamp") AS arrival_us, epoch_us("timestamp") // 1000 AS arrival_ms
FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS rn__ FROM {table})
WHERE rn__ = 1
"""


def records(table: str) -> str:
    return RECORDS.format(table=table)


def int_field(j: str, name: str, sql_type: str = "BIGINT") -> str:
    """A JSON field as an integer when it is a bare number or quoted digits."""
    t = f"json_extract_string({j}, '$.\"{name}\"')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"


def str_field(j: str, name: str) -> str:
    """A JSON field only when it is a string."""
    return (f"(CASE WHEN json_type({j}, '$.\"{name}\"') = 'VARCHAR' "
            f"THEN json_extract_string({j}, '$.\"{name}\"') END)")


def text_field(j: str, name: str) -> str:
    return f"json_extract_string({j}, '$.\"{name}\"')"


def as_object(value: str = "value") -> str:
    """The value as JSON when it is one JSON object, else NULL."""
    return (f"(CASE WHEN {value} IS NOT NULL AND json_valid({value}) AND json_type({value}) = 'OBJECT' "
            f"THEN {value}::JSON END)")


def day_key(ms: str) -> str:
    return f"CAST(strftime(make_timestamp(({ms}) * 1000), '%Y%m%d') AS INTEGER)"


PACKETS = f"""
packets AS (
  SELECT partition, "offset", arrival_us, arrival_ms, value,
         coalesce({text_field('j', 'equipment_number')}, '') AS equipment_number,
         {int_field('j', 'package_time')} AS package_time,
         {int_field('j', 'package_date', 'INTEGER')} AS package_date,
         {int_field('j', 'status', 'INTEGER')} AS status,
         {str_field('j', 'ip')} AS ip,
         {int_field('j', 'package_no', 'INTEGER')} AS package_no,
         {int_field('j', 'work_time')} AS work_time,
         {int_field('j', 'standby_time')} AS standby_time,
         {int_field('j', 'warning_time')} AS warning_time,
         {int_field('j', 'piece_cnt', 'INTEGER')} AS piece_cnt,
         j IS NOT NULL AS is_object
  FROM (SELECT *, {as_object()} AS j FROM ({records('packet_records')}))
),
decoded AS (
  SELECT *, CASE WHEN value IS NULL OR regexp_full_match(value, '\\s*') THEN 'blank'
                 WHEN NOT is_object THEN 'malformed'
                 WHEN package_time IS NULL OR package_date IS NULL OR status IS NULL THEN 'invalid'
                 ELSE 'accepted' END AS reason
  FROM packets
),
accepted AS (SELECT * FROM decoded WHERE reason = 'accepted')
"""

# Status runs over a CTE named `feed` (packets with arrival order columns).
RUNS = """
ordered AS (
  SELECT *, max(package_time) OVER (PARTITION BY equipment_number
             ORDER BY arrival_us, partition NULLS FIRST, "offset" NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM feed
),
kept AS (
  SELECT *, lag(status) OVER w AS p_status, lag(package_date) OVER w AS p_date
  FROM ordered WHERE max_before IS NULL OR package_time > max_before
  WINDOW w AS (PARTITION BY equipment_number ORDER BY arrival_us, partition NULLS FIRST, "offset" NULLS FIRST)
),
flagged AS (
  SELECT *, (p_status IS NULL OR status <> p_status OR package_date <> p_date) AS boundary FROM kept
),
runs AS (
  SELECT *, coalesce(max(CASE WHEN boundary THEN package_time END) OVER (
              PARTITION BY equipment_number
              ORDER BY arrival_us, partition NULLS FIRST, "offset" NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), package_time) AS run_start
  FROM flagged
),
run_rows AS (
  SELECT equipment_number, coalesce(p_date, package_date) AS package_date,
         coalesce(p_status, status) AS status, run_start AS start_package_time,
         package_time AS end_package_time, package_time - run_start AS status_duration,
         (package_time - run_start) / 1000 / 60 AS duration_minute,
         ip, package_no, work_time, standby_time, warning_time, piece_cnt, 1 AS "count"
  FROM runs
)
"""

RUN_SELECT = """
SELECT equipment_number, package_date, status, start_package_time, end_package_time, status_duration,
       duration_minute, ip, package_no, work_time, standby_time, warning_time, piece_cnt, "count"
FROM run_rows
"""

COMPACT = """
final_runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY package_date, start_package_time, status, equipment_number
      ORDER BY end_package_time DESC) AS rk__ FROM run_rows) WHERE rk__ = 1
)
"""


def gated(source: str) -> str:
    return f"SELECT * FROM {source} WHERE package_date = {day_key('arrival_ms')}"
