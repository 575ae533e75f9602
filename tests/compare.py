"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ("data_sources", "country_codes", "country_status", "emission_categories", "gwp_factors",
          "subdivision_codes", "location_codes", "actor_submissions", "emission_facts",
          "total_facts", "target_facts", "indicator_values")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3))
                 if not isinstance(v, tuple) else (False, "tuple", str(v)) for v in row)


def same_bag(a_rows, b_rows) -> bool:
    """Bags equal up to floating-point summation order (relative 1e-9)."""
    if bag(a_rows) == bag(b_rows):
        return True
    a = sorted((tuple(_norm(v, 17) for v in r) for r in a_rows), key=_sort_key)
    b = sorted((tuple(_norm(v, 17) for v in r) for r in b_rows), key=_sort_key)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, root: str, sql: str) -> str:
    """Empty when both sides hold the same bag of rows (columns matched by name)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    if s_cols != d_cols:
        if sorted(s_cols) != sorted(d_cols):
            return f"columns differ: {s_cols} vs {d_cols}"
        idx = [d_cols.index(c) for c in s_cols]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    if same_bag(s_rows, d_rows):
        return ""
    a, b = bag(s_rows), bag(d_rows)
    only_s, only_d = a - b, b - a
    return (f"{sum(only_s.values())} rows only in Spark, {sum(only_d.values())} only in SQL; "
            f"e.g. {list(only_s)[:2]} / {list(only_d)[:2]}")
