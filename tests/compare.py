"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("lead_rows", "message_rows", "booking_rows", "spend_rows", "landing_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both sides hold the same rows, floats equal within a small tolerance."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    unmatched = []
    for row in only_spark:
        for i, other in enumerate(only_duck):
            if _close(row, other):
                del only_duck[i]
                break
        else:
            unmatched.append(row)
    if not unmatched and not only_duck:
        return ""
    return (
        f"{len(unmatched)} rows only in Spark, e.g. {unmatched[:limit]}; "
        f"{len(only_duck)} only in DuckDB, e.g. {only_duck[:limit]}"
    )
