"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = [
    "visits",
    "city_catalog",
    "weather_daily",
    "city_events",
    "holidays",
    "forecast_requests",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def round_floats(rows, places=6):
    return [
        tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in rows
    ]


def assert_same(df, data_dir: str, sql: str, tol: float = 1e-6, ordered: bool = False):
    """Spark ``df`` and DuckDB ``sql`` give the same columns and rows."""
    con = duck(data_dir)
    rel = con.execute(sql)
    sql_cols = [d[0] for d in rel.description]
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == sql_cols, (df.columns, sql_cols)
    got = rows_of_spark(df)
    assert_same_rows(got, expected, tol, ordered)


def assert_same_rows(got: list, expected: list, tol: float = 1e-6, ordered: bool = False):
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=lambda r: _key(round_floats([r])[0]))
        expected = sorted(expected, key=lambda r: _key(round_floats([r])[0]))
    for g, e in zip(got, expected):
        assert _close(g, e, tol), (g, e)
