"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows
from pagewise.plans import queries as q
from pagewise.plans.oracles import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    df = getattr(q, name)(spark, small_dir)
    cols, rows = duckdb_rows(small_dir, SQL[name])
    ok, msg = same_rows(df.collect(), df.columns, rows, cols)
    assert ok, f"{name}: {msg}"
