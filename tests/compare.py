"""Helpers that compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("transfer_history", "accounts", "wire_messages")


class Result:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duckdb_result(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: Result, key: list[str] | None = None, tol: float = 1e-6):
    columns = list(spark_df.columns)
    assert expected.columns == columns, (expected.columns, columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(got) == len(want), (len(got), len(want))
    if key:
        idx = [columns.index(k) for k in key]
        g = {tuple(r[i] for i in idx): r for r in got}
        e = {tuple(r[i] for i in idx): r for r in want}
        assert len(g) == len(got), "duplicate keys in result"
        assert g.keys() == e.keys(), (sorted(g.keys() - e.keys(), key=_sort_key)[:3], sorted(e.keys() - g.keys(), key=_sort_key)[:3])
        pairs = [(g[k], e[k]) for k in g]
    else:
        pairs = list(zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))
    bad = [(a, b) for a, b in pairs if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
