"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("weekly_feed", "quality_feed", "hospital", "weekly", "quality", "geo")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the count."""
    got = sorted(rows_of(df), key=_sort_key)
    con = duck(tables_dir)
    want = sorted([tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}: {g} vs {w}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
    return len(got)


def assert_columns(df: DataFrame, expected: str) -> None:
    """Assert names and types, given as 'name type, name type'."""
    want = [tuple(part.strip().split(" ", 1)) for part in expected.split(",")]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    aliases = {"bigint": "bigint", "int": "int", "string": "string", "double": "double", "date": "date", "boolean": "boolean"}
    assert got == [(n, aliases.get(t, t)) for n, t in want], f"{got} != {want}"
