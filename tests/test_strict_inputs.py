"""Malformed and unusual inputs that the decoders must judge exactly."""

import datetime

from pyspark.sql import functions as F

from rillet.functions.dates import key_to_date
from rillet.operators import csv, lateness, packets, records, rolling


def landed(spark, values):
    """Broker records with made-up bodies."""
    rows = [(0, i, i, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, arrival_ms long, arrival_us long, value string")


PACKET = '{"package_time":1,"package_date":20260302,"status":1%s}'


def test_packets_are_single_strict_objects(spark):
    bodies = [PACKET % "", PACKET % "" + " ", PACKET % "" + " xyz", PACKET % "" + PACKET % "", PACKET % "" + "," + PACKET % "",
              PACKET % ',"work_time":NaN', PACKET % "" + "]", "[1]", "", None, "{}", PACKET[:20]]
    found = packets.decode_packets(landed(spark, bodies)).orderBy("offset").collect()
    assert [r.reason for r in found] == ["accepted"] * 2 + ["malformed"] * 6 + ["blank"] * 2 + ["invalid", "malformed"]


def test_ip_is_the_top_level_string(spark):
    bodies = [PACKET % ',"ip":"x"', PACKET % ',"ip":5,"m":{"ip":"x"}', PACKET % ',"ip":null', PACKET % ""]
    found = packets.decode_packets(landed(spark, bodies)).orderBy("offset").collect()
    assert [r.ip for r in found] == ["x", None, None, None]


def test_payment_marker_is_a_top_level_key(spark):
    bodies = ['{"order_id":"a","really_data":1}', '{"order_id":"a","m":{"really_data":1}}', '{"really_data":null}', "{}"]
    found = records.decode_payments(landed(spark, bodies)).orderBy("offset").collect()
    assert [r.really_data for r in found] == [True, False, True, False]


def test_employee_is_taken_as_sent(spark):
    bodies = ['{"employee":17,"status":"idle"}', '{"employee":"17","status":5}', '{"status":"idle"}']
    found = records.decode_status_messages(landed(spark, bodies)).orderBy("offset").collect()
    assert [(r.employee, r.status) for r in found] == [("17", "idle"), ("17", None), (None, "idle")]


def test_numbers_read_as_written(spark):
    bodies = ['{"deviceId":12.0,"employee":90.10,"b":"1.5\\"","n":{"x":2.50}}', '{"deviceId":1e3,"employee":1e2}', '{"deviceId":1.}',
              '{"deviceId":"1.50","employee":-0}']
    docs = landed(spark, bodies)
    assert [r.device_id for r in records.ping_keys(docs).orderBy("offset").collect()] == ["12.0", "1e3", None, "1.50"]
    found = records.decode_keyed(docs, "employee").orderBy("offset").collect()
    assert [r.key for r in found] == ["90.10", "1e2", "", "-0"] and [r.rejected for r in found] == [False, False, True, False]
    assert found[0].fields["deviceId"] == "12.0" and found[0].fields["b"] == '1.5"'


def test_strict_employees_are_strings(spark):
    bodies = ['{"employee":17}', '{"employee":{"a":1}}', '{"employee":"17"}', "{}"]
    found = records.decode_status_messages(landed(spark, bodies), strict=True).orderBy("offset").collect()
    assert [r.employee for r in found] == [None, None, "17", None]


def test_only_objects_are_payments(spark):
    row = records.decode_payments(landed(spark, ['{"shop_id":1,"amount":"2.00","paid_create_time":5},{"a":1}'])).first()
    assert (row.is_object, row.shop_id, row.amount, row.paid_create_time) == (False, None, None, None)


def test_halving_rounds_towards_zero(spark):
    rows = spark.createDataFrame([(1, -2, "a"), (1, -1, "b")], "k int, id long, t string")
    assert rolling.halving_reduce(rows, "k", "id", "id", ["t"]).first().acc_id == -1


def test_metrics_have_integer_times_and_maps(spark):
    body = '{"name":"cpu","timestamp":%s%s}'
    bodies = [body % ("1773014400000", ""), body % ('"1773014400000"', ',"tags":{"a":"b"}'), body % ("1773014400000.0", ""),
              body % ("1", ',"tags":null'), body % ("1", ',"fields":[1]'), body % ("1", "") + " x"]
    found = records.decode_metrics(landed(spark, bodies))
    assert [r.is_metric for r in found.orderBy("offset").collect()] == [True, True, False, False, False, False]
    plan = found.where("is_metric").select("json")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_long_and_quoted_csv_fields(spark):
    title = 'a,""b' * 40_000
    rows = [("f", 2, f'1,"{title}",Drama'), ("f", 3, '"2",x,Drama'), ("f", 4, '3,"open,Drama')]
    found = csv.movies(spark.createDataFrame(rows, "file string, line_no long, line string")).orderBy("movie_id").collect()
    assert [(r.movie_id, r.title) for r in found] == [(1, title.replace('""', '"')), (2, "x")]


def test_day_keys_and_window_starts_are_exact(spark):
    row = spark.range(1).select(key_to_date(F.lit(202103011)).alias("long"), key_to_date(F.lit(20210301)).alias("day"),
                                lateness.window_start(F.lit(9007199254739999999), 10_000).alias("start"),
                                lateness.window_start(F.lit(-1), 10_000).alias("before")).first()
    assert tuple(row) == (None, datetime.date(2021, 3, 1), 9007199254739990000, -10_000)
