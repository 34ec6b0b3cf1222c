"""Physical plan shape: filters and column pruning reach the scan, the rates
are broadcast after a size check, deduplication shuffles once with a partial
top-1, orders are aggregated before meeting customers, and no Python UDF or
cartesian product appears anywhere on the hot path."""

from __future__ import annotations

import re

import pytest

from helpers import data_dir, plan_text
from valuetrail import jobs

HOT_PATH = ["clean_orders", "clean_customers", "clv_report", "dq_summary", "dq_violations",
            "customer_orders", "cohort_month_revenue", "dq_order_flags"]


@pytest.mark.parametrize("name", HOT_PATH)
def test_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clean_orders_pushes_filter_and_broadcasts_rates(spark):
    plan = plan_text(jobs.clean_orders(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(total_amount,0\.0\)", plan)
    assert "BroadcastHashJoin" in plan
    orders_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert not orders_exchanges


def test_dedup_shuffles_once_with_partial_top1(spark):
    plan = plan_text(jobs.clean_customers(spark, data_dir("sf0.001")), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_aggregates_orders_before_join(spark):
    plan = plan_text(jobs.clv_report(spark, data_dir("sf0.001")), "simple")
    assert "partial_count(order_id" in plan and "partial_sum(" in plan
    join = re.search(r"Join \[customer_id", plan)
    assert join is not None and join.start() < plan.find("partial_count(order_id")


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.dq_missing_email(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"customer_id", "full_name", "email"}


def test_orphan_check_keeps_orders_in_place(spark):
    plan = plan_text(jobs.dq_orphan_orders(spark, data_dir("sf0.001")), "simple")
    scans = [line for line in plan.splitlines() if "FileScan parquet [order_id" in line]
    assert scans
    assert "Exchange hashpartitioning(customer_id" not in plan.split("BroadcastExchange")[0]


def test_merge_copies_untouched_customers_without_shuffle(spark, out_dir):
    from pyspark.sql import functions as F

    from valuetrail.functions import DEFAULT_EMAIL
    from valuetrail.operators.customers import latest_first
    from valuetrail.plans import incremental as inc

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_customers.parquet")
    inc.merge_customers(spark, raw, out_dir, 0)
    incoming = inc._standardized_versions(raw.limit(10), DEFAULT_EMAIL)
    order = latest_first(F.col("full_name").asc_nulls_last(), F.col("email").asc(), F.col("phone").asc_nulls_last())
    plan = plan_text(inc.merged_customers(spark, incoming, out_dir, 1, order), "simple")
    untouched = plan.split("+- Project")[0]
    assert "LeftAnti, BuildRight" in untouched
    assert "Exchange hashpartitioning" not in untouched
