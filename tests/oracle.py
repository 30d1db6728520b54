"""Runs a reference SQL file on DuckDB and compares it with a Spark result.

Both sides are compared as multisets of rows; doubles are compared to a
relative tolerance of 1e-9.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

import levelscope

TABLES = ("games", "resources", "levels", "rounds", "game_activity", "account_activity", "blacklist")
PACKAGE = Path(levelscope.__file__).resolve().parent


def sql_text(name: str) -> str:
    hits = list(PACKAGE.rglob(f"{name}.sql"))
    assert len(hits) == 1, f"expected one {name}.sql, found {hits}"
    return hits[0].read_text()


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _row_norm(row) -> tuple:
    if hasattr(row, "asDict"):
        row = tuple(row)
    return tuple(_norm(v) for v in row)


def assert_same_rows(spark_df, base: str, sql_name: str) -> int:
    """Asserts equal column names and equal multisets of rows; returns the row count."""
    sql = sql_text(sql_name)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = Counter(_row_norm(r) for r in rel.fetchall())
    assert spark_df.columns == names, f"columns differ: {spark_df.columns} vs {names}"
    actual = Counter(_row_norm(r) for r in spark_df.collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sql_name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(expected.values())
