"""Equipment packets: decoding, rejection and landing.

A packet is a JSON object with integer ``package_time`` (epoch ms),
``package_date`` (``yyyyMMdd``) and ``status``, each sent bare or as quoted
digits.  Everything else about a message is optional.  Records that cannot be
decoded are not errors: they carry a reason and go to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

PACKET_COLUMNS = ["equipment_number", "package_time", "package_date", "status", "ip",
                  "package_no", "work_time", "standby_time", "warning_time", "piece_cnt"]

# Integer payload fields and their types.
_INT_FIELDS = {
    "package_no": "int",
    "work_time": "bigint",
    "standby_time": "bigint",
    "warning_time": "bigint",
    "piece_cnt": "int",
}

ACCEPTED = "accepted"


def decode_packets(records: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed packet columns and ``reason`` to broker records.

    ``reason`` is ``accepted``, ``blank`` (null, empty or white space),
    ``malformed`` (not a JSON object) or ``invalid`` (an object without an
    integer package_time, package_date or status).  ``equipment_number`` is the
    field as sent, ``''`` when absent; ``ip`` is set only when it is a string.
    """
    obj = "__obj"
    names = [name for name in PACKET_COLUMNS if name != "ip"]
    df = records.withColumn(obj, J.object_fields(F.col(value), names, typed=["ip"]))
    o = J.first_object(obj)
    typed = {
        "equipment_number": F.coalesce(o["equipment_number"], F.lit("")),
        "package_time": J.integer_text(o["package_time"], "bigint"),
        "package_date": J.integer_text(o["package_date"], "int"),
        "status": J.integer_text(o["status"], "int"),
        "ip": J.string(o["ip"]),
        **{name: J.integer_text(o[name], dtype) for name, dtype in _INT_FIELDS.items()},
        "__is_object": J.is_object(F.col(value), obj),
    }
    # Fields are extracted in one projection; __task keeps later filters above it.
    df = df.select(*records.columns, *[c.alias(n) for n, c in typed.items()],
                   F.spark_partition_id().alias("__task"))
    reason = (F.when(J.is_blank(F.col(value)), F.lit("blank"))
              .when(~F.col("__is_object"), F.lit("malformed"))
              .when(F.col("package_time").isNull() | F.col("package_date").isNull()
                    | F.col("status").isNull(), F.lit("invalid"))
              .otherwise(F.lit(ACCEPTED)))
    return df.withColumn("reason", reason).drop("__is_object")


def accepted_packets(records: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Decoded packets that passed decoding, with arrival and id columns, and those named in ``also``."""
    return (J.where_parsed(decode_packets(records), F.col("reason") == ACCEPTED)
            .select("partition", "offset", "arrival_ms", "arrival_us", *PACKET_COLUMNS, *also))


def landing(records: DataFrame) -> DataFrame:
    """Typed table of accepted packets, one row per distinct record."""
    return (accepted_packets(records)
            .dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "arrival_ms", *PACKET_COLUMNS))


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Records that are not packets, with the raw value and the reason (copies kept)."""
    return (J.where_parsed(decode_packets(records), F.col("reason") != ACCEPTED)
            .select("partition", "offset", "arrival_ms", "arrival_us", "value", "reason"))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that are not packets, with the raw value and the reason."""
    return (quarantine_rows(records).drop("arrival_us")
            .dropDuplicates(["partition", "offset"]))


def quality_daily(records: DataFrame) -> DataFrame:
    """Per UTC arrival day, accepted records and quarantined records per reason."""
    from ..functions.dates import day_key
    return (decode_packets(records).drop("__task")
            .select("partition", "offset", "arrival_ms", "reason")
            .dropDuplicates(["partition", "offset"])
            .groupBy(day_key("arrival_ms").alias("day"), F.col("reason").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))
