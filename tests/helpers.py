"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd tables."""
    return os.path.join(DATA_DIR, scale)


SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "fieldops", "plans", "sql")


def reference_sql(name: str, folder: str = SQL_DIR) -> str:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted(repr(tuple(norm(x) for x in r)) for r in records)


def assert_same(df, sql: str, root: str, columns: list[str] | None = None) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with equal columns."""
    con = duck(root)
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    if columns is not None:
        df = df.select(*columns)
        idx = [sql_cols.index(c) for c in columns]
        sql_rows = [tuple(r[i] for i in idx) for r in sql_rows]
        sql_cols = columns
    assert df.columns == sql_cols
    got = rows_of(df.collect())
    want = rows_of(sql_rows)
    assert len(got) == len(want)
    assert got == want
