"""Compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from revflow.sources.raw import RAW_TABLES, table_path


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """In-memory DuckDB with one view per raw table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff_rows(spark_rows, other_rows, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the other."""
    a, b = normalized(spark_rows, digits), normalized(other_rows, digits)
    return a - b, b - a
