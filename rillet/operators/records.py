"""Decoders for the message topics other than packets, and record encoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

ARRIVAL = ["partition", "offset", "arrival_ms", "arrival_us"]


def _fields(records: DataFrame, names: list[str], typed: list[str]) -> DataFrame:
    """Parse each body once (see :func:`rillet.functions.json.object_fields`)."""
    return records.withColumn("__o", J.object_fields(F.col("value"), names, typed))


def _field(name: str) -> Column:
    return J.first_object("__o")[name]


def string_or_number(name: str) -> Column:
    """A typed field when it is a string (as is) or a number (as written); else NULL."""
    field = _field(name)
    number = J.kind(field).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    written = J.first_object(J.object_fields(J.numbers_quoted("value"), [name]))[name]
    return F.when(J.kind(field) == "STRING", J.text(field)).when(number, written)


def _is_object() -> Column:
    return J.is_object(F.col("value"), "__o")


def decode_pings(records: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Liveness pings: records whose value is an object with a usable ``deviceId``.

    Columns named in ``also`` are passed on.
    """
    df = _fields(records, [], ["deviceId"])
    df = df.select(*ARRIVAL, *also, "value", F.when(_is_object(), string_or_number("deviceId")).alias("device_id"),
                   F.spark_partition_id().alias("__task"))
    return J.where_parsed(df, F.col("device_id").isNotNull())


def ping_keys(records: DataFrame) -> DataFrame:
    """Every record keyed by the top-level ``deviceId`` of its value (NULL when none)."""
    df = _fields(records, [], ["deviceId"])
    return df.select("partition", "offset",
                     F.when(_is_object(), string_or_number("deviceId")).alias("device_id"), "value")


def decode_payments(records: DataFrame) -> DataFrame:
    """Payment messages with typed fields, all NULL where the value is not a JSON object."""
    df = _fields(records, ["shop_id", "paid_create_time", "system_timestamp",
                           "num_or_timestamp", "amount"], ["order_id", "really_data"])
    o = J.first_object("__o")
    amount = o["amount"]
    return df.select(
        *ARRIVAL,
        _is_object().alias("is_object"),
        F.when(_is_object(), J.string(o["order_id"])).alias("order_id"),
        *[F.when(_is_object(), J.integer_text(o[name])).alias(name)
          for name in ("shop_id", "paid_create_time", "system_timestamp")],
        F.when(_is_object(), o["num_or_timestamp"]).alias("num_or_timestamp"),
        F.when(_is_object() & amount.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"),
               amount.try_cast("decimal(18,2)")).alias("amount"),
        (_is_object() & o["really_data"].isNotNull()).alias("really_data"))


def decode_status_messages(records: DataFrame, strict: bool = False) -> DataFrame:
    """Staff status messages: employee as text, status when it is a string, integer time.

    With ``strict`` an employee that isn't a string is NULL, as is such a status.
    """
    texts = ["status", "employee"] if strict else ["status"]
    df = _fields(records, [n for n in ("employee", "event_timestamp") if n not in texts], texts)
    return df.select(
        *ARRIVAL, "value",
        _is_object().alias("is_object"),
        (J.string(_field("employee")) if strict else _field("employee")).alias("employee"),
        J.string(_field("status")).alias("status"),
        J.integer_text(_field("event_timestamp")).alias("event_timestamp"))


def decode_keyed(records: DataFrame, key_field: str) -> DataFrame:
    """Non-blank messages as a string map of their top-level fields, keyed by one field.

    Adds ``key`` (``''`` when the field is absent), ``fields`` and
    ``rejected`` (true when the value is not a JSON object).
    """
    df = records.where(~J.is_blank(F.col("value"))).withColumn("__o", J.object_map(F.col("value")))
    written = J.first_object(J.object_map(J.numbers_quoted("value")))
    fields = J.first_object("__o")
    # Only fractions and exponents read differently from how they are written.
    exact = F.when(F.col("value").rlike("[0-9][.eE]|-0"), F.transform_values(
        fields, lambda k, v: F.when(v.rlike(r"^-?[0-9][0-9.eE+-]*\z"), F.element_at(written, k)).otherwise(v))).otherwise(fields)
    return df.withColumns({
        "fields": F.when(_is_object(), exact),
        "key": F.coalesce(F.when(_is_object(), exact[key_field]), F.lit("")),
        "rejected": ~_is_object(),
    }).drop("__o")


METRIC_SCHEMA = "name STRING, timestamp BIGINT, fields MAP<STRING, VARIANT>, tags MAP<STRING, STRING>"


def decode_metrics(records: DataFrame) -> DataFrame:
    """Host metrics with tag and field maps.

    A metric is an object with a string ``name`` and an integer ``timestamp``
    (bare or quoted); ``fields`` and ``tags`` are objects or absent (empty).
    Adds ``is_object`` and ``is_metric``; ``json`` re-encodes the metric with exactly the keys
    name, timestamp, fields and tags.
    """
    df = _fields(records, [], ["name", "timestamp", "fields", "tags"])

    def values(name: str) -> Column:
        return F.coalesce(F.try_variant_get(_field(name), "$", "map<string,variant>"),
                          F.create_map().cast("map<string,variant>"))

    def object_or_absent(name: str) -> Column:
        return _field(name).isNull() | J.kind(_field(name)).startswith("OBJECT")

    tags = F.transform_values(values("tags"), lambda k, v: F.try_variant_get(v, "$", "string"))
    df = df.select(
        *ARRIVAL, "value",
        J.string(_field("name")).alias("name"),
        J.integer(_field("timestamp")).alias("timestamp"),
        values("fields").alias("fields"), tags.alias("tags"),
        (_is_object() & object_or_absent("fields") & object_or_absent("tags")).alias("__shape_ok"),
        _is_object().alias("is_object"),
        F.spark_partition_id().alias("__task"))
    df = J.where_parsed(df, F.lit(True))
    df = df.withColumn("is_metric", F.col("__shape_ok") & F.col("name").isNotNull()
                       & F.col("timestamp").isNotNull()).drop("__shape_ok")
    return df.withColumn("json", F.when(F.col("is_metric"), F.to_json(F.struct(
        "name", "timestamp", F.col("fields"), F.col("tags")))))


def encode_json(cols: list[str]) -> Column:
    """JSON object of the given columns; null columns are left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
