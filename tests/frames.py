"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from churnwise.schemas import SCHEMAS
from churnwise.sources.tables import table_path

def duck_rows(data_dir: str, sql: str, tables=None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables or SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("D", v)
    return ("o", v)


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v))
    if isinstance(v, float):
        return (2, Decimal(f"{v:.9g}") if math.isfinite(v) else Decimal(0))
    return (3, str(v))


def _sort_key(row):
    return tuple(_key_part(v) for v in row)


def _same(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_rows_match(spark_df, expected_cols, expected_rows, rel=1e-9):
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), f"row count {len(got)} != {len(expected_rows)}"
    rows_a = sorted(got, key=_sort_key)
    rows_b = sorted(expected_rows, key=_sort_key)
    for ra, rb in zip(rows_a, rows_b):
        assert all(_same(x, y, rel) for x, y in zip(ra, rb)), f"\n spark: {ra}\n duck:  {rb}"


def assert_matches_sql(spark_df, data_dir, sql, rel=1e-9):
    cols, rows = duck_rows(data_dir, sql)
    assert_rows_match(spark_df, cols, rows, rel)
