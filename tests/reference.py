"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("snapshots", "weld_joints", "search_events", "feedback_events")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.date):
        return v
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sql: str, sf_dir: str, columns=None) -> int:
    """The Spark rows equal the SQL rows as multisets; returns the row count."""
    columns = list(columns or spark_df.columns)
    con = duck(sf_dir)
    expected = sorted(rows_of_sql(con, sql, columns), key=_key)
    got = sorted(rows_of_spark(spark_df, columns), key=_key)
    if expected != got:
        extra = [r for r in got if r not in expected][:5]
        missing = [r for r in expected if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
    return len(got)
