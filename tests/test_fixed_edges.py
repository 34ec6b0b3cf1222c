"""Edge cases of sums, dates, extra columns, output guards and long identity chains."""

import os

import pytest
from pyspark.sql import functions as F

from valuetrail import jobs
from valuetrail.functions import exact_sum, parse_instant
from valuetrail.operators.components import component_roots
from valuetrail.operators.customers import clean_customers, dedup_latest_customer
from valuetrail.sources.sinks import OutputIsInputError, write_table

CUSTOMER = "customer_id long, full_name string, email string, phone string, signup_date string, _src string"


def test_tiny_amounts_add_up(spark):
    assert spark.createDataFrame([(4e-7,), (4e-7,)], "x double").select(exact_sum("x")).first()[0] == pytest.approx(8e-7)


def test_a_line_break_after_a_date_is_unreadable(spark):
    rows = spark.createDataFrame([("2023-01-05\n",), ("2023-01-05",)], "d string")
    assert [r[0] is None for r in rows.select(parse_instant("d")).collect()] == [True, False]


def test_extra_columns_may_start_with_an_underscore(spark):
    rows = spark.createDataFrame([(1, "A", None, None, "2023-01-05", "shop")], CUSTOMER)
    assert clean_customers(rows).first()["_src"] == "shop"


def test_extra_columns_named_like_helpers_stay(spark):
    rows = spark.createDataFrame(
        [(1, "A", None, None, "2023-01-05", 7, "old"), (1, "B", None, None, "2023-02-05", 8, "new")],
        CUSTOMER.replace("_src string", "_rn int, _signup_ts string"),
    )
    for latest in (clean_customers(rows).first(), dedup_latest_customer(rows).first()):
        assert (latest["full_name"], latest["_rn"], latest["_signup_ts"]) == ("B", 8, "new")


def test_running_counts_of_an_empty_source(spark, out_dir):
    os.makedirs(f"{out_dir}/raw_orders.parquet")
    counts = jobs.stream_dq_order_counts(spark, out_dir, f"{out_dir}/run").collect()
    assert sorted(map(tuple, counts)) == [(5, 0), (6, 0), (10, 0)]


def test_output_with_a_space_in_its_path_is_refused_as_input(spark, out_dir):
    location = f"{out_dir}/my table"
    spark.range(3).write.parquet(location)
    with pytest.raises(OutputIsInputError):
        write_table(spark.read.parquet(location).where(F.col("id") > 0), location)
    assert spark.read.parquet(location).count() == 3


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select((1001 - F.col("id")).alias("src"), (1000 - F.col("id")).alias("dst"))
    assert {tuple(r) for r in component_roots(links).collect()} == {(i, 1) for i in range(2, 1002)}
