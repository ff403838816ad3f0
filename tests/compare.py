"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # A double has 15 digits for certain, and sums of doubles differ in the last ones.
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def duck(data_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def diff(a: list, b: list, limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"


def same(a: list, b: list) -> bool:
    return Counter(a) == Counter(b)
