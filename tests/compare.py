"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from orderlens.sources import TABLE_NAMES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "sales_person_quota"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    """Return (spark_rows, duck_rows), normalized and sorted, for an equality assertion."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    return got, want
