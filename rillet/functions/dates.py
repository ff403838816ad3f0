"""Date and time column functions.

Epoch milliseconds are the wire format of every feed.  Days are computed by
integer arithmetic on the epoch value plus a fixed zone offset, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
UTC8_OFFSET_MS = 8 * 3_600_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ms_to_date(ms, offset_ms: int = 0) -> Column:
    """DATE of an epoch-millisecond instant at a fixed offset from UTC."""
    return F.date_from_unix_date(F.floor((_c(ms) + F.lit(offset_ms)) / F.lit(MS_PER_DAY)).cast("int"))


def date_to_key(d) -> Column:
    """Day key ``yyyyMMdd`` as an integer."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_key(ms, offset_ms: int = 0) -> Column:
    """``yyyyMMdd`` integer of an epoch-millisecond instant (UTC by default)."""
    return date_to_key(ms_to_date(ms, offset_ms))


def key_to_date(key) -> Column:
    """DATE of a ``yyyyMMdd`` integer; NULL for impossible dates such as 20210230."""
    return F.when(_c(key).between(0, 99_999_999), F.try_to_date(F.lpad(_c(key).cast("string"), 8, "0"), "yyyyMMdd"))


def hour_at(ms, offset_ms: int = 0) -> Column:
    """Hour of day 0-23 of an epoch-millisecond instant at a fixed offset."""
    return F.pmod(F.floor((_c(ms) + F.lit(offset_ms)) / F.lit(3_600_000)), F.lit(24)).cast("int")


def ts_to_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP, rounded down."""
    return F.unix_millis(_c(ts))
