"""Late exchange rates: the corrected table, its untouched months and the reported change."""

import pytest
from pyspark.sql import functions as F

from helpers import compare_rows, data_dir, spark_rows
from valuetrail.operators.orders import clean_orders
from valuetrail.plans.late_rates import correct_late_rates, fact_table, store_fact_table
from valuetrail.sources.releases import ReleasedTables
from valuetrail.sources.tables import read_orders, read_rates


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_corrected_table_equals_a_full_rebuild(spark, out_dir, scale):
    orders, rates = read_orders(spark, data_dir(scale)), read_rates(spark, data_dir(scale))
    known = F.coalesce(F.col("date") < "2025-03-15", F.lit(False))
    tables = ReleasedTables(spark, out_dir)
    store_fact_table(tables, clean_orders(orders, rates.where(known)))
    before, old = fact_table(tables), tables.members()
    changes = correct_late_rates(tables, rates, rates.where(~known)).collect()
    want = spark_rows(clean_orders(orders, rates))
    assert compare_rows(spark_rows(fact_table(tables)), want) is None
    total = lambda df: df.agg(F.sum("usd_amount")).first()[0] or 0
    moved = sum((row.new_usd - (row.old_usd or 0)) for row in changes)
    assert total(fact_table(tables)) - total(before) == pytest.approx(moved, abs=0.01)
    assert all(row.currency_norm != "USD" for row in changes)
    # Months before the late quotes keep their files.
    new = tables.members()
    early = [key for key in old if key.startswith("fct_orders/") and 0 < int(key.split("/")[1]) < 202503]
    assert early and all(old[key] == new[key] for key in early)
    again = correct_late_rates(tables, rates, rates.where(~known)).collect()
    assert compare_rows(spark_rows(fact_table(tables)), want) is None
    assert {r[:3] for r in again} == {r[:3] for r in changes}


def test_a_stopped_run_changes_nothing(spark, out_dir):
    tables = ReleasedTables(spark, out_dir)
    rows = spark.createDataFrame([(1, 0), (2, 1)], "x int, part int")
    tables.publish({"t": rows}, step="first")
    broken = rows.withColumn("x", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        tables.publish({"t": broken}, step="second")
    assert sorted(spark_rows(tables.read("t"))) == [(1, 0), (2, 1)] and tables.done() == ["first"]
    tables.publish({"t": rows.where("x < 0")}, parts={"t": [1]})
    assert spark_rows(tables.read("t")) == [(1, 0)]
    assert sorted(spark_rows(tables.read("t", release=1))) == [(1, 0), (2, 1)]
