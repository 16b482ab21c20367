"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("report_lines", "report_files", "accounts", "exchange_rates")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        # Sums in another order differ in the last bits; near zero that is all they hold.
        return (1, f"{v:.9g}" if abs(v) > 1e-9 else "0")
    if isinstance(v, decimal.Decimal):
        return (1, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int,)):
        return (1, str(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    return (1, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return normalise(duck(tables_dir).execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str) -> int:
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n got  {a}\n want {b}"
    return len(got)
