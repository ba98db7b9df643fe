"""Helpers shared by the tests: DuckDB over the landed tables and row comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from funnelworks.sources.schemas import LANDED


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the landed tables below ``base_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same_rows(df, sql: str, base_dir: str) -> None:
    """The DataFrame's rows equal the SQL's rows, in any order, by column position."""
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(duck(base_dir).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
