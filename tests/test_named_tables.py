"""The refresh between named tables: contents, sources of either kind, failures and repeats."""

import pytest

from helpers import compare_rows, data_dir, spark_rows
from valuetrail import jobs
from valuetrail.plans.catalog import refresh_catalog
from valuetrail.sources.tables import SourceNotFoundError, SourceSchemaError

SOURCES = ("raw_customers", "raw_orders", "exchange_rates")


@pytest.fixture()
def database(spark, out_dir):
    name = "shop_" + out_dir.rsplit("-", 1)[1].lower()
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _name_sources(spark, database, source_dir, **changed):
    for name in SOURCES:
        rows = changed.get(name) or spark.read.parquet(f"{source_dir}/{name}.parquet")
        if rows != "missing":
            rows.write.mode("overwrite").saveAsTable(f"{database}.{name}")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_views_as_sources_give_the_value_report(spark, out_dir, scale):
    got = spark_rows(jobs.catalog_refresh(spark, data_dir(scale), out_dir))
    want = spark_rows(jobs.clv_report(spark, data_dir(scale)))
    assert compare_rows(got, want) is None
    values = [row[3] for row in got]
    assert values == sorted(values, reverse=True)
    assert spark.table("dim_customers").count() == len(want)
    count = spark.sql("SELECT count(*) FROM fct_orders f WHERE usd_amount IS NOT NULL").first()[0]
    assert count == jobs.clean_orders(spark, data_dir(scale)).where("usd_amount IS NOT NULL").count()


def test_tables_as_sources_and_a_repeated_run(spark, out_dir, database):
    _name_sources(spark, database, data_dir("odd"))
    want = spark_rows(jobs.clv_report(spark, data_dir("odd")))
    for run in "12":
        got = spark_rows(refresh_catalog(spark, f"{out_dir}/{run}", database))
        assert compare_rows(got, want) is None


@pytest.mark.parametrize("fault", ["missing source", "missing column", "unreadable date"])
def test_a_failed_run_leaves_both_tables(spark, out_dir, database, fault):
    _name_sources(spark, database, data_dir("odd"))
    refresh_catalog(spark, f"{out_dir}/1", database)
    before = [spark_rows(spark.table(f"{database}.{name}")) for name in ("dim_customers", "fct_orders")]
    orders = spark.table(f"{database}.raw_orders")
    if fault == "missing source":
        spark.sql(f"DROP TABLE {database}.exchange_rates")
        error = SourceNotFoundError
    elif fault == "missing column":
        orders.drop("currency").write.saveAsTable(f"{database}.fewer")
        spark.sql(f"DROP TABLE {database}.raw_orders")
        spark.sql(f"ALTER TABLE {database}.fewer RENAME TO {database}.raw_orders")
        error = SourceSchemaError
    else:
        spark.sql(f"INSERT INTO {database}.raw_customers VALUES (1, 'made up', NULL, NULL, 'soon')")
        error = ValueError
    with pytest.raises(error):
        refresh_catalog(spark, f"{out_dir}/2", database)
    after = [spark_rows(spark.table(f"{database}.{name}")) for name in ("dim_customers", "fct_orders")]
    assert [compare_rows(a, b) for a, b in zip(after, before)] == [None, None]


def test_managed_tables_are_not_replaced(spark, out_dir, database):
    _name_sources(spark, database, data_dir("odd"))
    spark.range(3).write.saveAsTable(f"{database}.dim_customers")
    with pytest.raises(ValueError, match="managed"):
        refresh_catalog(spark, out_dir, database)
    assert spark.table(f"{database}.dim_customers").count() == 3
