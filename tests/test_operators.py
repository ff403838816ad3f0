"""Operators on small hand-built rows, against worked examples and brute-force models.

All packets, pings, events and texts below are made up for the tests.
"""

import random

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators import lateness as L
from rillet.operators import status as S
from rillet.operators.scan import Agg, carry, with_bucket
from rillet.operators.triggers import Trigger, early_fire_windows
from rillet.plans.common import feed_stats

PACKET = ("partition int, offset bigint, arrival_ms bigint, arrival_us bigint, equipment_number string, "
          "package_time bigint, package_date int, status int, ip string, package_no int, work_time bigint, "
          "standby_time bigint, warning_time bigint, piece_cnt int")


def packets(spark, rows):
    """rows: (seq, time, status, day) for one device arriving at seq seconds."""
    data = [(0, seq, seq * 1000, seq * 1_000_000, "EQ1", t, day, st, "10.0.0.1", seq, 1, 1, 1, 1)
            for seq, t, st, day in rows]
    return spark.createDataFrame(data, PACKET)


WORKED = [(1, 0, 1, 1), (2, 5000, 1, 1), (3, 4000, 2, 1), (4, 10000, 2, 1), (5, 12000, 1, 1),
          (6, 15000, 1, 1), (7, 15000, 3, 1), (8, 20000, 1, 2), (9, 26000, 1, 2)]


def test_status_runs_worked_example(spark):
    for cuts in ([], [2000, 4000, 6000]):
        runs = S.status_runs(packets(spark, WORKED), cuts).orderBy("end_package_time").collect()
        got = [(r.start_package_time, r.end_package_time, r.status_duration, r.status, r.package_date)
               for r in runs]
        assert got == [(0, 0, 0, 1, 1), (0, 5000, 5000, 1, 1), (0, 10000, 10000, 1, 1),
                       (10000, 12000, 2000, 2, 1), (12000, 15000, 3000, 1, 1), (12000, 20000, 8000, 1, 1),
                       (20000, 26000, 6000, 1, 2)]


def test_compaction_adds_up_to_the_observed_span(spark):
    final = S.compact_runs(S.status_runs(packets(spark, WORKED), [])).collect()
    assert sorted(r.end_package_time for r in final) == [10000, 12000, 20000, 26000]
    assert sum(r.status_duration for r in final) == 26000


def test_worktime_totals_never_reset(spark):
    rows = S.worktime_totals(packets(spark, WORKED), []).orderBy("end_package_time").collect()
    assert [r.status_duration for r in rows] == [0, 5000, 10000, 2000, 13000, 18000, 24000]
    assert [r.start_package_time for r in rows] == [0, 0, 5000, 10000, 12000, 15000, 20000]


def test_lateness_classes(spark):
    ev = spark.createDataFrame([(1, 10000, "a"), (2, 11000, "a"), (3, 23000, "a"), (4, 12000, "a"),
                                (5, 25000, "a"), (6, 13000, "a")], "seq bigint, event_ms bigint, word string")
    for cuts in ([], [2, 4, 6]):
        got = {r.seq: (r.watermark, r["class"]) for r in
               L.lateness_audit(ev, cuts, 10000, 3000, 2000).collect()}
        assert got == {1: (None, "on_time"), 2: (7000, "on_time"), 3: (8000, "on_time"),
                       4: (20000, "tolerated"), 5: (20000, "on_time"), 6: (22000, "dropped")}


def test_heartbeats_close_stalled_windows(spark):
    rows = [(i + 1, i * 1000, "x", True, False) for i in range(10)]
    rows += [(11 + i, None, "heartbeat", False, True) for i in range(6)]
    df = spark.createDataFrame(rows, "seq bigint, msg_time bigint, value string, is_data boolean, is_beat boolean")
    got = {r.window_start: (r["count"], r.close_seq) for r in L.heartbeat_windows(df, []).collect()}
    assert got[6000] == (3, 16) and got[9000] == (1, 16)
    assert got[0] == (3, 7) and got[3000] == (3, 10)


def firings(arrivals, end):
    trigger = Trigger(10, 60000)
    return [f for a in arrivals for f in trigger.add(a)] + list(trigger.end(end))


def test_early_firing_counts():
    assert firings([i * 10 for i in range(25)], 1000) == [("count", 90, 10), ("count", 190, 20), ("end", 1000, 25)]
    assert firings([0, 70000], 200000) == [("interval", 60000, 1), ("interval", 130000, 2)]


def test_windows_fire_when_the_watermark_passes_their_end(spark):
    # (seq, arrival, event time, word): the third event ends the first window, so the fourth is late
    rows = [(1, 1000, 1000, "a"), (2, 2000, 9000, "a"), (3, 3000, 13000, "b"), (4, 3500, 5000, "a"), (5, 4000, 14000, "b")]
    events = spark.createDataFrame(rows, "seq bigint, arrival_ms bigint, event_ms bigint, word string")
    for cuts in ([], [2, 4]):
        got = early_fire_windows(events, "word", 10_000, 10, 60_000, 3_000, cuts, 9_000)
        assert sorted(map(tuple, got.collect())) == [("a", 0, 0, "end", 3000, 2), ("b", 10_000, 0, "end", 9000, 2)]


def test_buckets_stay_balanced_with_a_distant_record_and_a_burst(spark):
    # one record stamped 1970, a burst of 5,000 within a second, and a steady feed
    start = 1_773_000_000_000
    times = [0] + [start + i % 1000 for i in range(5000)] + [start + 60_000 * i for i in range(5000)]
    feed = spark.createDataFrame([(t,) for t in times], "arrival_ms bigint")
    stats = feed_stats(feed, rows_per_bucket=700)
    assert stats.horizon == max(times)
    sizes = with_bucket(feed, "b", "arrival_ms", stats.cuts).groupBy("b").count().collect()
    assert sum(r["count"] for r in sizes) == len(times) and max(r["count"] for r in sizes) <= 1000


def test_upsert_replaces_whole_runs_and_changes_nothing_when_repeated(spark):
    runs = S.status_runs(packets(spark, WORKED), [])
    final = S.compact_runs(runs).select(*S.WORKTIME_COLUMNS)
    # two equal stored rows of another device, and an outdated row of the first run
    other = final.limit(1).withColumn("equipment_number", F.lit("EQ2"))
    old = final.where("start_package_time = 0").withColumn("end_package_time", F.lit(1).cast("long"))
    once = S.merge_worktime(other.unionAll(other).unionAll(old), runs)
    assert sorted(once.collect()) == sorted(final.unionAll(other).unionAll(other).collect())
    assert sorted(S.merge_worktime(once, runs).collect()) == sorted(once.collect())


def test_split_scan_equals_plain_scan_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}"
        rows.append((key, i, rnd.randrange(-50, 1000), rnd.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(rows, "k string, seq bigint, t bigint, s int")
    aggs = {"mx": Agg("max", F.col("t")), "sm": Agg("sum", F.col("t")), "ls": Agg("last", F.col("s")),
            "fs": Agg("first", F.col("s")), "n": Agg("count", F.lit(1))}
    pdf = pd.DataFrame(rows, columns=["k", "seq", "t", "s"]).sort_values("seq")
    want = {}
    for k, g in pdf.groupby("k"):
        seen = []
        for r in g.itertuples():
            ss = [x.s for x in seen if x.s is not None and x.s == x.s]
            want[r.seq] = (max((x.t for x in seen), default=None), sum(x.t for x in seen) if seen else None,
                           int(ss[-1]) if ss else None, int(ss[0]) if ss else None, len(seen))
            seen.append(r)
    for cuts in ([], list(range(0, 3000, 37)), [5, 2500]):
        out = carry(with_bucket(df, "b", "seq", cuts), ["k"], "b", ["seq"], aggs)
        got = {r.seq: (r.mx, r.sm, r.ls, r.fs, r.n) for r in out.collect()}
        assert got == want


def test_normalize_dates_round_trip_and_errors(spark):
    from rillet.operators.calendar import normalize_dates
    rows = [("2021-12-26 13:45:07",), ("2021-12-26",), ("Sun Dec 26 13:45:07 UTC 2021",),
            ("2021-12-26 13:45:07.5 and more",), ("2026-02-30 10:00:00",), ("n/a",), ("",),
            ("Sun Dec 26 13:45:07 CST 2021",), ("Sun Dec 26 21:45:07 GMT+08:00 2021",), ("Sun Dec 26 19:15:07 GMT+05:30 2021",)]
    out = normalize_dates(spark.createDataFrame(rows, "t string"), "t", zones={"CST": 8 * 3_600_000})
    assert {r.t: r.minute_text for r in out.collect()}["Sun Dec 26 21:45:07 GMT+08:00 2021"] == "2021-12-26 13:45"
    got = {r.t: (r.day_key, r.epoch_s, r.text) for r in out.collect()}
    for zone in ("Sun Dec 26 21:45:07 GMT+08:00 2021", "Sun Dec 26 19:15:07 GMT+05:30 2021"):
        assert got[zone] == got["2021-12-26 13:45:07"]
    assert got["2021-12-26 13:45:07"] == (20211226, 1640526307, "2021/12/26")
    assert got["2021-12-26"] == (20211226, 1640476800, "2021/12/26")
    assert got["Sun Dec 26 13:45:07 UTC 2021"] == got["2021-12-26 13:45:07"]
    assert got["2021-12-26 13:45:07.5 and more"] == got["2021-12-26 13:45:07"]
    assert got["Sun Dec 26 13:45:07 CST 2021"][1] == 1640526307 - 8 * 3600
    for bad in ("2026-02-30 10:00:00", "n/a", ""):
        assert got[bad] == (0, 0, "")


def test_calendar_worked_example(spark):
    from rillet.operators.calendar import calendar_enrich
    out = calendar_enrich(spark.createDataFrame([(20211226,), (20210230,)], "d int"), "d").collect()
    good = [r for r in out if r.d == 20211226][0]
    assert (good.weekday, good.weekday_name, good.weekday_cn, good.quarter_key, good.week_sun, good.week_mon,
            good.days_in_month) == (0, "Sunday", "星期日", 202104, 1, 52, 31)
    bad = [r for r in out if r.d == 20210230][0]
    assert (bad.weekday, bad.weekday_name, bad.week_sun) == (-1, "", -1)
