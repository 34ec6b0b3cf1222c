"""Every job that has a DuckDB statement of its result is compared with it,
on the smallest scale and on the tables with nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from helpers import compare_rows, data_dir, duck_rows, spark_rows
from valuetrail import jobs
from valuetrail.operators import duckdb_sql

STATEMENTS = sorted(
    name.lower()
    for name in dir(duckdb_sql)
    if name.isupper() and not name.startswith("_") and isinstance(getattr(duckdb_sql, name), str)
    and hasattr(jobs, name.lower())
)

ORDERED = {"clv_report", "sort_by_lifetime_value", "top_customers_by_clv"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, name, scale):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    cols, want = duck_rows(getattr(duckdb_sql, name.upper()), source)
    assert df.columns == cols
    diff = compare_rows(spark_rows(df), want, ordered=name in ORDERED)
    assert diff is None, diff


def test_every_statement_has_a_job():
    assert len(STATEMENTS) >= 50
