"""Sources, sinks and the full refresh: declared schemas, missing sources and
columns, overwrite semantics, lossless CSV and validation before writing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import customers_df, orders_df, rates_df
from helpers import data_dir
from valuetrail import jobs
from valuetrail.operators import customers as cust
from valuetrail.operators import orders as ords
from valuetrail.plans import refresh
from valuetrail.sources import (
    OutputIsInputError,
    SourceNotFoundError,
    SourceSchemaError,
    read_source,
    read_table,
    write_table,
)
from valuetrail.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS, RAW_CUSTOMERS


def write_sources(spark, folder, customers=None, orders=None, rates=None):
    (customers or customers_df(spark)).write.mode("overwrite").parquet(f"{folder}/raw_customers.parquet")
    (orders or orders_df(spark)).write.mode("overwrite").parquet(f"{folder}/raw_orders.parquet")
    (rates or rates_df(spark)).write.mode("overwrite").parquet(f"{folder}/exchange_rates.parquet")


def test_missing_source_names_it(spark, out_dir):
    with pytest.raises(SourceNotFoundError, match="raw_orders"):
        read_source(spark, "raw_orders", f"{out_dir}/nowhere.parquet")


def test_missing_column_names_it(spark, out_dir):
    customers_df(spark).drop("phone").write.parquet(f"{out_dir}/c.parquet")
    with pytest.raises(SourceSchemaError, match="phone"):
        read_source(spark, "raw_customers", f"{out_dir}/c.parquet")


def test_float_phone_is_rejected(spark, out_dir):
    df = spark.createDataFrame([(1, "A", "a", 5551234.0, "2023-01-01")],
                               "customer_id bigint, full_name string, email string, phone double, signup_date string")
    df.write.parquet(f"{out_dir}/c.parquet")
    with pytest.raises(SourceSchemaError, match="phone"):
        read_source(spark, "raw_customers", f"{out_dir}/c.parquet")


def test_extra_columns_follow_and_ints_widen(spark, out_dir):
    df = spark.createDataFrame([(1, "A", "a", "0555", " 2023-01-01", "x")],
                               "customer_id int, full_name string, email string, phone string, signup_date string, note string")
    df.write.parquet(f"{out_dir}/c.parquet")
    got = read_source(spark, "raw_customers", f"{out_dir}/c.parquet")
    assert got.columns == RAW_CUSTOMERS.fieldNames() + ["note"]
    assert got.schema["customer_id"].dataType.simpleString() == "bigint"
    assert got.first()["phone"] == "0555" and got.first()["signup_date"] == " 2023-01-01"


def test_file_table_and_csv_reads_agree(spark, out_dir):
    src = customers_df(spark)
    src.write.parquet(f"{out_dir}/raw_customers.parquet")
    write_table(src, f"{out_dir}/raw_customers.csv", fmt="csv")
    src.createOrReplaceTempView("raw_customers_view")
    from_parquet = read_source(spark, "raw_customers", f"{out_dir}/raw_customers.parquet")
    from_csv = read_source(spark, "raw_customers", f"{out_dir}/raw_customers.csv", fmt="csv")
    from_table = read_source(spark, "raw_customers", "raw_customers_view", fmt="table")
    want = sorted(map(tuple, from_parquet.collect()), key=str)
    assert sorted(map(tuple, from_csv.collect()), key=str) == want
    assert sorted(map(tuple, from_table.collect()), key=str) == want


def test_sink_overwrites_and_refuses_its_input(spark, out_dir):
    dim = cust.clean_customers(customers_df(spark))
    location = f"{out_dir}/dim_customers"
    refresh.sink_table(dim, location)
    back = refresh.sink_table(dim, location)
    assert back.count() == dim.count()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, dim.collect()), key=str)
    with pytest.raises(OutputIsInputError):
        write_table(read_table(spark, location).where(F.lit(True)), location)


def test_csv_export_is_lossless(spark, out_dir):
    # Made-up customers whose text needs quoting, spaces, tabs and non-ASCII.
    tricky = customers_df(spark, [
        (1, ' Zoë, "Z" \t', "", "0123", "2023-01-01"),
        (2, None, "line\nbreak@example.com", None, "2023-01-02 03:04:05"),
        (3, "", "  ", "٠١٢", None),
    ])
    dim = cust.clean_customers(tricky)
    fct = ords.clean_orders(orders_df(spark), rates_df(spark))
    counts = {r["table_name"]: r["row_count"] for r in refresh.export_clean_csv(dim, fct, out_dir).collect()}
    assert counts == {"clean_customers": 3, "clean_orders": 14}
    from valuetrail.sources.tables import CSV_OPTIONS
    back_dim = spark.read.options(**CSV_OPTIONS).schema(DIM_CUSTOMERS).csv(f"{out_dir}/clean_customers")
    back_fct = spark.read.options(**CSV_OPTIONS).schema(FCT_ORDERS).csv(f"{out_dir}/clean_orders")
    assert sorted(map(tuple, back_dim.collect()), key=str) == sorted(map(tuple, dim.collect()), key=str)
    assert sorted(map(tuple, back_fct.collect()), key=str) == sorted(map(tuple, fct.collect()), key=str)
    refresh.export_clean_csv(dim, fct, out_dir)
    assert spark.read.options(**CSV_OPTIONS).schema(DIM_CUSTOMERS).csv(f"{out_dir}/clean_customers").count() == 3


def test_csv_export_splits_large_tables(spark, out_dir):
    fct = spark.range(1_100_000).coalesce(1)
    write_table(fct, f"{out_dir}/large", fmt="csv")
    assert len([name for name in os.listdir(f"{out_dir}/large") if name.endswith(".csv")]) == 3


def test_refresh_counts_and_rerun(spark, out_dir):
    src = os.path.join(out_dir, "src")
    write_sources(spark, src)
    first = {r["table_name"]: r["row_count"] for r in refresh.etl_refresh(spark, src, out_dir).collect()}
    again = {r["table_name"]: r["row_count"] for r in refresh.etl_refresh(spark, src, out_dir).collect()}
    assert first == again == {"dim_customers": 5, "fct_orders": 14}
    counts = {(r[0], r[1]): r[2] for r in refresh.etl_row_counts(spark, src, out_dir).collect()}
    assert counts == {
        ("extract", "customers"): 8, ("extract", "orders"): 17, ("extract", "exchange_rates"): 7,
        ("transform", "customers"): 5, ("transform", "orders"): 14,
        ("load", "dim_customers"): 5, ("load", "fct_orders"): 14,
    }


def test_bad_signup_fails_before_any_write(spark, out_dir):
    src = os.path.join(out_dir, "src")
    write_sources(spark, src)
    refresh.etl_refresh(spark, src, out_dir).collect()
    before = read_table(spark, f"{out_dir}/fct_orders").count()
    bad = customers_df(spark, [(1, "A", None, None, "2023-02-30")])
    bad.write.mode("overwrite").parquet(f"{src}/raw_customers.parquet")
    with pytest.raises(refresh.UnreadableSignupDateError):
        refresh.run_refresh(spark, src, out_dir)
    assert read_table(spark, f"{out_dir}/dim_customers").count() == 5
    assert read_table(spark, f"{out_dir}/fct_orders").count() == before


def test_validate_sources(spark, out_dir):
    write_sources(spark, out_dir, orders=orders_df(spark).drop("status"))
    rows = {(r[0], r[1]): r for r in jobs.validate_sources(spark, out_dir).collect()}
    assert len(rows) == 14
    assert rows[("raw_orders", "status")]["present"] is False
    assert rows[("raw_orders", "status")]["null_count"] is None
    assert rows[("raw_orders", "order_id")]["null_count"] == 1
    assert rows[("raw_customers", "signup_date")]["data_type"] == "string"
    with pytest.raises(SourceNotFoundError):
        jobs.validate_sources(spark, f"{out_dir}/missing")


def test_publish_reads_last_refresh(spark, out_dir):
    src = os.path.join(out_dir, "src")
    write_sources(spark, src)
    published = jobs.publish_clv_report(spark, src, out_dir)
    assert published.count() == 5
    assert published.agg(F.sum("total_orders_placed")).first()[0] == 11


def test_scans_keep_every_row(spark):
    source = data_dir("odd")
    for name, table in (("scan_customers", "raw_customers"), ("scan_orders", "raw_orders"),
                        ("scan_exchange_rates", "exchange_rates")):
        got = getattr(jobs, name)(spark, source)
        assert got.count() == spark.read.parquet(f"{source}/{table}.parquet").count()
