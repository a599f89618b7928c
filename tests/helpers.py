"""Shared helpers: comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = ["log_lines", "ip_ranges", "hot_events", "cold_events", "profiles"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = rows(spark_df.collect())
    expected = rows(con.execute(sql).fetchall())
    if got != expected:
        only_got = set(got) - set(expected)
        only_exp = set(expected) - set(got)
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"only in result {list(only_got)[:3]}; only expected {list(only_exp)[:3]}")
    return len(got)
