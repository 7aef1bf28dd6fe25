"""Row-set comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("page_layouts", "pdf_files", "line_labels", "feature_rows", "analysis_requests")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def same_rows(spark_rows, spark_cols, sql_rows, sql_cols, digits: int = 6):
    """(ok, message): equal multisets of rows after rounding doubles."""
    if list(spark_cols) != list(sql_cols):
        return False, f"columns differ: {spark_cols} vs {sql_cols}"
    a = Counter(_norm(tuple(r), digits) for r in spark_rows)
    b = Counter(_norm(tuple(r), digits) for r in sql_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a, only_b = a - b, b - a
    return False, (f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in SQL; "
                   f"e.g. {list(only_a)[:2]} vs {list(only_b)[:2]}")
