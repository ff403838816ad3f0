"""Calendar and date-formatting jobs built from built-in expressions.

Texts are assembled from the parts of a DATE and a time of day computed by
integer arithmetic, so the output does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import MS_PER_DAY, date_to_key, key_to_date, ms_to_date

# Weekday names in Chinese, Sunday first.
WEEKDAY_CN = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def time_parts(ms, offset_ms: int = 0) -> dict[str, Column]:
    """Year, month, day, hour, minute, second of an epoch-ms instant at an offset."""
    t = _c(ms) + F.lit(offset_ms)
    d = ms_to_date(t)
    in_day = F.pmod(t, F.lit(MS_PER_DAY))
    return {
        "date": d,
        "y": F.lpad(F.year(d).cast("string"), 4, "0"),
        "M": _two(F.month(d)),
        "d": _two(F.dayofmonth(d)),
        "H": _two(F.floor(in_day / 3_600_000)),
        "m": _two(F.floor(F.pmod(in_day, F.lit(3_600_000)) / 60_000)),
        "s": _two(F.floor(F.pmod(in_day, F.lit(60_000)) / 1000)),
    }


def standard_text(ms, offset_ms: int = 0) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    p = time_parts(ms, offset_ms)
    return F.concat(p["y"], F.lit("-"), p["M"], F.lit("-"), p["d"], F.lit(" "),
                    p["H"], F.lit(":"), p["m"], F.lit(":"), p["s"])


def format_event_times(df: DataFrame, col: str, offset_ms: int = 0) -> DataFrame:
    """Report texts of an epoch-ms column; epoch 0 gives ``''`` texts.

    ``std_text`` ``yyyy-MM-dd HH:mm:ss``, ``pattern_text`` ``yyyy/MM/dd HH:mm``,
    ``day_key`` ``yyyyMMdd`` and ``cn_text`` ``yyyy年MM月dd日 HH:mm:ss``.
    """
    p = time_parts(col, offset_ms)
    zero = F.col(col) == 0
    std = F.concat(p["y"], F.lit("-"), p["M"], F.lit("-"), p["d"], F.lit(" "),
                   p["H"], F.lit(":"), p["m"], F.lit(":"), p["s"])
    pat = F.concat(p["y"], F.lit("/"), p["M"], F.lit("/"), p["d"], F.lit(" "), p["H"], F.lit(":"), p["m"])
    cn = F.concat(p["y"], F.lit("年"), p["M"], F.lit("月"), p["d"], F.lit("日 "),
                  p["H"], F.lit(":"), p["m"], F.lit(":"), p["s"])
    blank = F.lit("")
    return df.withColumns({
        "std_text": F.when(zero, blank).otherwise(std),
        "pattern_text": F.when(zero, blank).otherwise(pat),
        "day_key": date_to_key(p["date"]),
        "cn_text": F.when(zero, blank).otherwise(cn),
    })


def week_of_year(d: Column, monday_first: bool) -> Column:
    """Week number where week 1 contains 1 January (US-style, not ISO).

    The week of a day is the week of its last day, so a week spanning New
    Year is week 1 of the new year.
    """
    if monday_first:
        last = F.date_add(d, 6 - F.pmod(F.dayofweek(d) + 5, F.lit(7)))
    else:
        last = F.date_add(d, 7 - F.dayofweek(d))
    return (F.floor((F.dayofyear(last) - 1) / 7) + 1).cast("int")


def calendar_enrich(df: DataFrame, day_key_col: str) -> DataFrame:
    """Weekday, names, quarter, week numbers and days in month of a ``yyyyMMdd`` key.

    An impossible date gives -1 for numbers and ``''`` for names.
    """
    d = key_to_date(F.col(day_key_col))
    ok = d.isNotNull()
    wd = (F.dayofweek(d) - 1).cast("int")
    q = F.quarter(d)

    def num(x):
        return F.when(ok, x.cast("int")).otherwise(F.lit(-1))

    def name(x):
        return F.when(ok, x).otherwise(F.lit(""))

    return df.withColumns({
        "weekday": num(wd),
        "weekday_name": name(F.date_format(d, "EEEE")),
        "weekday_cn": name(F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_CN]), wd + 1)),
        "quarter": num(q),
        "quarter_key": num(F.year(d) * 100 + q),
        "week_sun": num(week_of_year(d, False)),
        "week_mon": num(week_of_year(d, True)),
        "days_in_month": num(F.dayofmonth(F.last_day(d))),
    })


def date_offsets(df: DataFrame, day_key_col: str, days: int, end: str, start: str) -> DataFrame:
    """``next_day``: the key shifted by ``days``; ``day_distance``: the truncated
    quotient ``(end - start + 1000000) / 86400000`` (not a calendar difference)."""
    d = key_to_date(F.col(day_key_col))
    return df.withColumns({
        "next_day": date_to_key(F.date_add(d, days)),
        # integral division truncating toward zero
        "day_distance": F.expr(f"(`{end}` - `{start}` + 1000000) div 86400000").cast("long"),
    })


def stamp_load_time(df: DataFrame, ms: str, offset_ms: int = 8 * 3_600_000) -> DataFrame:
    """Load time text and day (UTC) and the start of the day at ``offset_ms``, in epoch seconds."""
    s = F.floor(F.col(ms) / 1000).cast("long")
    return df.withColumns({
        "load_time": standard_text(s * 1000),
        "load_day": date_to_key(ms_to_date(s * 1000)),
        "day_start_cn": s - F.pmod(s + F.lit(offset_ms // 1000), F.lit(86_400)),
    })


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def normalize_dates(df: DataFrame, col: str, out_pattern: str = "yyyy/MM/dd",
                    zones: dict[str, int] | None = None) -> DataFrame:
    """Clean a mixed-format date text column.

    A ``-`` after the first character selects the ISO form
    ``yyyy-MM-dd[ HH:mm:ss]`` (trailing text ignored, read as UTC); anything
    else is read as ``EEE MMM dd HH:mm:ss zzz yyyy`` with the zone looked up in
    ``zones`` (abbreviation to offset in ms; UTC, GMT and forms such as
    GMT+08:00 are known).  Adds ``day_key`` and ``epoch_s`` (0 when unreadable),
    ``text``, the day in ``out_pattern``, and ``minute_text`` as
    ``yyyy-MM-dd HH:mm`` (both ``''`` when unreadable), all in UTC.  Impossible dates such as
    30 February are unreadable.
    """
    zones = {"UTC": 0, "GMT": 0, **(zones or {})}
    c = F.trim(F.col(col))
    iso = c.substr(2, 1 << 30).contains("-")
    iso_rx = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?"
    java_rx = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([A-Za-z]+)(?:\+(\d{2}):(\d{2}))? (\d{4})"
    month_no = F.element_at(F.create_map(*[x for i, m in enumerate(MONTHS)
                                           for x in (F.lit(m), F.lit(f"{i + 1:02d}"))]),
                            F.regexp_extract(c, java_rx, 1))

    def pick(iso_group, java_part):
        return F.when(iso, F.regexp_extract(c, iso_rx, iso_group)).otherwise(java_part)

    y = pick(1, F.regexp_extract(c, java_rx, 9))
    mo = pick(2, month_no)
    dd = pick(3, F.regexp_extract(c, java_rx, 2))
    hh = pick(4, F.regexp_extract(c, java_rx, 3))
    mi = pick(5, F.regexp_extract(c, java_rx, 4))
    ss = pick(6, F.regexp_extract(c, java_rx, 5))
    day = F.try_to_date(F.concat_ws("-", y, mo, dd), "yyyy-MM-dd")
    hms = F.when(hh == "", F.lit(0)).otherwise(
        F.when((hh.try_cast("int") < 24) & (mi.try_cast("int") < 60) & (ss.try_cast("int") < 60),
               hh.try_cast("long") * 3_600_000 + mi.try_cast("long") * 60_000 + ss.try_cast("long") * 1000))
    zone_ms = F.when(iso, F.lit(0)).otherwise(F.element_at(
        F.create_map(*[x for k, v in zones.items() for x in (F.lit(k), F.lit(v))]),
        F.regexp_extract(c, java_rx, 6)))
    away, more = (F.coalesce(F.regexp_extract(c, java_rx, group).try_cast("long"), F.lit(0)) for group in (7, 8))
    zone_ms = zone_ms + away * 3_600_000 + more * 60_000
    epoch_ms = F.unix_date(day).cast("long") * MS_PER_DAY + hms - zone_ms
    # A column of its own, as each output would otherwise repeat the parsing.
    df, epoch_ms = df.withColumn("__epoch_ms", epoch_ms), F.col("__epoch_ms")
    ok = epoch_ms.isNotNull()
    return df.withColumns({
        "day_key": F.when(ok, date_to_key(ms_to_date(epoch_ms))).otherwise(F.lit(0)),
        "epoch_s": F.when(ok, F.floor(epoch_ms / 1000).cast("long")).otherwise(F.lit(0).cast("long")),
        "text": F.when(ok, F.date_format(ms_to_date(epoch_ms), out_pattern)).otherwise(F.lit("")),
        "minute_text": F.when(ok, standard_text(epoch_ms).substr(1, 16)).otherwise(F.lit("")),
    }).drop("__epoch_ms")
