"""Status durations of devices and staff.

Rules shared by every job here, worked per key in arrival order:

* A record is **kept** only when its time is strictly greater than the time
  of the key's last kept record; equal times count as out of order.  Because
  a dropped record never exceeds the running maximum, "last kept time" is the
  maximum time of all earlier records, which is an associative scan.
* ``prev`` is the preceding kept record (the record itself for the first).
  The elapsed time since ``prev`` is credited to **prev's status**.
* A **run** starts at a boundary: the first kept record, or one whose status
  or day differs from prev's.  A run is not cut at midnight; the first record
  of the new day closes it and the whole gap goes to the old day.

All ordered steps use :func:`rillet.operators.scan.carry`, so a device that
sends a large share of all packets is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_key
from .scan import Agg, carry, with_bucket

RUN_COLUMNS = ["equipment_number", "package_date", "status", "start_package_time",
               "end_package_time", "status_duration", "duration_minute", "ip", "package_no",
               "work_time", "standby_time", "warning_time", "piece_cnt", "count"]
PAYLOAD = ["ip", "package_no", "work_time", "standby_time", "warning_time", "piece_cnt"]
ORDER = ["arrival_us", "partition", "offset"]

OFFLINE = -2


def _minutes(ms) -> F.Column:
    return F.col(ms) / F.lit(1000) / F.lit(60)


def same_day_gate(packets: DataFrame, offset_ms: int = 0) -> DataFrame:
    """Keep packets whose ``package_date`` is the day (UTC by default) of their arrival."""
    return packets.where(F.col("package_date") == day_key("arrival_ms", offset_ms))


def keep_in_order(df: DataFrame, key: str, time: str, cuts: list[float],
                  extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Rows whose ``time`` exceeds every earlier time of their key, in arrival order.

    Adds ``__prev`` as :func:`with_previous` does.
    """
    df = with_previous(df, key, time, cuts, extra)
    return df.where(F.col("__prev").isNull() | (F.col(time) > F.col("__prev.t")))


def with_previous(df: DataFrame, key: str, time: str, cuts: list[float],
                  extra: dict[str, F.Column] | None = None) -> DataFrame:
    """All rows with ``__prev``, the last kept row of their key before them.

    It is a struct of its time ``t`` and the ``extra`` columns passed as
    ``{name: column}``; NULL for the first row of a key.
    """
    extra = extra or {}
    df = with_bucket(df, "__bucket", "arrival_ms", cuts)
    # Arg-max of time; among equal times the earliest arrival, which is the kept one.
    row = F.struct(F.col(time).alias("t"), (-F.col("arrival_us")).alias("u"),
                   (-F.coalesce(F.col("partition"), F.lit(-1))).alias("p"),
                   (-F.coalesce(F.col("offset"), F.lit(-1))).alias("o"),
                   *[c.alias(n) for n, c in extra.items()])
    return carry(df, [key], "__bucket", ORDER, {"__prev": Agg("max", row)})


def drop_out_of_order(packets: DataFrame, cuts: list[float], key: str = "equipment_number",
                      time: str = "package_time") -> DataFrame:
    """Packets stamped strictly later than their device's last kept packet."""
    return keep_in_order(packets, key, time, cuts).drop("__prev", "__bucket")


def status_runs(packets: DataFrame, cuts: list[float], key: str = "equipment_number") -> DataFrame:
    """Running length of each device's current status run, one row per kept packet.

    ``packets`` are decoded (and, for the day-gated job, gated) packets with
    ``arrival_ms``, ``arrival_us``, ``partition``, ``offset`` and the packet
    columns.  Output columns are :data:`RUN_COLUMNS`.
    """
    return run_rows(kept_in_runs(packets, cuts, key), key)


def kept_in_runs(packets: DataFrame, cuts: list[float], key: str = "equipment_number") -> DataFrame:
    """Kept packets with ``run_start``, the start of the run that each belongs to.

    Adds ``credited_status``, ``credited_date`` and ``credited_start`` of the run that its
    time is credited to.  A packet that comes with a ``run_start`` is the last kept one of an
    earlier part of the feed, and goes on with that run.
    """
    kept = keep_in_order(packets, key, "package_time", cuts,
                         {"status": F.col("status"), "date": F.col("package_date")})
    prev, time = F.col("__prev"), F.col("package_time")
    start = F.coalesce("run_start", time) if "run_start" in packets.columns else time
    kept = kept.withColumns({
        "__boundary": F.when(prev.isNull() | (F.col("status") != prev["status"])
                             | (F.col("package_date") != prev["date"]), start),
        "credited_status": F.coalesce(prev["status"], F.col("status")),
        "credited_date": F.coalesce(prev["date"], F.col("package_date")),
    })
    kept = carry(kept, [key], "__bucket", ORDER, {"__run_start": Agg("max", F.col("__boundary"))})
    return kept.withColumns({"credited_start": F.coalesce("__run_start", time),
                             "run_start": F.coalesce("__boundary", "__run_start")}).drop("__prev", "__bucket", "__boundary", "__run_start")


def run_rows(kept: DataFrame, key: str = "equipment_number") -> DataFrame:
    """Rows of :func:`kept_in_runs` as status runs."""
    out = kept.select(
        F.col(key).alias("equipment_number"),
        F.col("credited_date").alias("package_date"),
        F.col("credited_status").alias("status"),
        F.col("credited_start").alias("start_package_time"),
        F.col("package_time").alias("end_package_time"),
        (F.col("package_time") - F.col("credited_start")).alias("status_duration"),
        *PAYLOAD)
    return out.withColumns({"duration_minute": _minutes("status_duration"),
                            "count": F.lit(1).cast("int")}).select(*RUN_COLUMNS)


def status_totals(df: DataFrame, cuts: list[float], key: str, time: str, status: str,
                  date: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Lifetime time per key and credited status, one row per kept record.

    Adds ``credited_status``, ``credited_date`` (when ``date`` is given),
    ``prev_time`` and ``total_ms``: the sum of the gaps credited to that
    status so far, the current one included, never reset.  ``earlier`` has totals
    to start from, as key, credited_status and total_ms; its rows are returned
    too, without any other value.
    """
    extra = {"status": F.col(status), "time": F.col(time)}
    if date:
        extra["date"] = F.col(date)
    kept = keep_in_order(df, key, time, cuts, extra)
    prev = F.col("__prev")
    kept = kept.withColumns({
        "credited_status": F.coalesce(prev["status"], F.col(status)),
        "prev_time": F.coalesce(prev["time"], F.col(time)),
    })
    if date:
        kept = kept.withColumn("credited_date", F.coalesce(prev["date"], F.col(date)))
    kept = kept.withColumn("__gap", F.col(time) - F.col("prev_time"))
    if earlier is not None:
        first = earlier.withColumnRenamed("total_ms", "__gap")
        if "__bucket" in kept.columns:
            first = first.withColumn("__bucket", F.lit(-1).cast("long"))
        kept = kept.unionByName(first, allowMissingColumns=True)
    kept = carry(kept, [key, "credited_status"], "__bucket", ORDER,
                 {"total_ms": Agg("sum", F.col("__gap"))}, inclusive=True)
    return kept.drop("__prev", "__bucket", "__gap")


def worktime_totals(packets: DataFrame, cuts: list[float], key: str = "equipment_number") -> DataFrame:
    """Work-time records whose duration is the device's lifetime total for the status."""
    return worktime_rows(status_totals(packets, cuts, key, "package_time", "status", "package_date"), key)


def worktime_rows(totals: DataFrame, key: str = "equipment_number") -> DataFrame:
    """Rows of :func:`status_totals` over packets as work-time records."""
    out = totals.select(
        F.col(key).alias("equipment_number"),
        F.col("credited_date").alias("package_date"),
        F.col("credited_status").alias("status"),
        F.col("prev_time").alias("start_package_time"),
        F.col("package_time").alias("end_package_time"),
        F.col("total_ms").alias("status_duration"),
        *PAYLOAD)
    return out.withColumns({"duration_minute": _minutes("status_duration"),
                            "count": F.lit(None).cast("int")}).select(*RUN_COLUMNS)


RUN_KEY = ["package_date", "start_package_time", "status", "equipment_number"]


def compact_runs(runs: DataFrame) -> DataFrame:
    """Final row of every run: the state an upserting sink keyed by run leaves.

    A grouped ``max_by`` aggregates map-side first, so a long run does not
    gather in one task.
    """
    cols = [c for c in runs.columns if c not in RUN_KEY]
    agg = runs.groupBy(*RUN_KEY).agg(
        F.max_by(F.struct(*cols), F.col("end_package_time")).alias("__last"))
    return agg.select(*RUN_KEY, "__last.*").select(*runs.columns)


def daily_status_time(final_runs: DataFrame) -> DataFrame:
    """Per device, day and status: total run time, number of runs, minutes."""
    return (final_runs.groupBy("equipment_number", "package_date", "status")
            .agg(F.sum("status_duration").alias("total_ms"), F.count(F.lit(1)).alias("runs"))
            .withColumn("total_minutes", _minutes("total_ms")))


WORKTIME_COLUMNS = ["package_date", "start_package_time", "end_package_time", "status",
                    "equipment_number", "status_duration", "duration_minute", "package_no",
                    "work_time", "standby_time", "warning_time", "piece_cnt"]


def merge_worktime(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The work-time table after replacing rows by run key.

    Stored rows whose key has a new row are replaced entirely; all others are
    kept.  New rows are de-duplicated by key first (latest end wins), so
    applying the same rows twice changes nothing.
    """
    fresh = compact_runs(new_rows).select(*WORKTIME_COLUMNS, F.lit(True).alias("__new"))
    both = store.select(*WORKTIME_COLUMNS, F.lit(False).alias("__new")).unionByName(fresh)
    replaced = F.max("__new").over(Window.partitionBy(*RUN_KEY))
    return both.withColumn("__replaced", replaced).where(F.col("__new") == F.col("__replaced")).select(*WORKTIME_COLUMNS)
