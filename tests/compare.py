"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from clickflow.sources.tables import TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r[i] for i in range(len(r))) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=repr)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=repr)
    assert len(s) == len(d), (len(s), len(d))
    mismatches = [(a, b) for a, b in zip(s, d) if a != b]
    assert not mismatches, mismatches[:5]
