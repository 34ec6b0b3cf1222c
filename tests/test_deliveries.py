"""Delivery audit against the audit of everything so far, and orders priced while quotes still arrive."""

from itertools import accumulate

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from helpers import compare_rows, data_dir, spark_rows
from valuetrail import jobs
from valuetrail.operators.orders import clean_orders
from valuetrail.operators.quality import dq_summary
from valuetrail.plans.deliveries import audit_deliveries, audit_delivery, delivery_totals
from valuetrail.sources.releases import ReleasedTables
from valuetrail.sources.schemas import EXCHANGE_RATES, RAW_CUSTOMERS, RAW_ORDERS
from valuetrail.sources.tables import read_orders, read_rates
from valuetrail.streaming.jobs import stream_source
from valuetrail.streaming.late_quotes import price_arrivals


def _counts(spark, customers, orders, rates):
    return {r.check_id: r.row_count for r in dq_summary(customers, orders, rates).collect() if r.check_id >= 5}


def test_totals_equal_one_audit_of_all_deliveries(spark, out_dir):
    rates = spark.createDataFrame([("EUR", 1.1, "2023-05-01")], EXCHANGE_RATES)
    customers = spark.createDataFrame([(1, "A", None, None, None)], RAW_CUSTOMERS)
    deliveries = [
        [(1, 1, "2023-05-01", 5.0, "GBP", "x"), (2, 9, " ", 0.0, "BTC", "x"), (1, 1, "2023-05-01", 5.0, "GBP", "x")],
        [(1, 1, "2023-05-01", 5.0, "GBP", "y"), (3, None, None, -1.0, None, "x"), (4, 1, "2023-05-02", 1.0, "EUR", "x")],
        [],
        [(5, 1, "2023-05-01", None, "", "x"), (6, 1, "2023-05-01", float("nan"), "CHF", "x"), (None, 1, None, 2.0, "BTC", "x")],
    ]
    tables, want = ReleasedTables(spark, out_dir), []
    for number, (new, everything) in enumerate(zip(deliveries, accumulate(deliveries))):
        alone, together = (spark.createDataFrame(rows, RAW_ORDERS) for rows in (new, everything))
        for _ in range(2):  # audited twice, counted once
            audit_delivery(tables, number, alone, customers, rates)
        row_counts, totals = (_counts(spark, customers, df, rates) for df in (alone, together))
        want += [(number, check, row_counts[check], totals[check]) for check in totals]
    assert sorted(spark_rows(delivery_totals(tables))) == sorted(want)


def test_waiting_deliveries_share_one_pass(spark, out_dir):
    # Made-up deliveries; the third one is empty and the last brings a known finding again.
    rates = spark.createDataFrame([("EUR", 1.1, "2023-05-01")], EXCHANGE_RATES)
    customers = spark.createDataFrame([(1, "A", None, None, None)], RAW_CUSTOMERS)
    orders = {0: [(1, 1, None, 5.0, "GBP", "x")], 1: [(2, 7, " ", 0.0, "BTC", "x")], 2: [], 3: [(1, 1, None, 5.0, "GBP", "y")]}
    one, all_at_once = ReleasedTables(spark, f"{out_dir}/one"), ReleasedTables(spark, f"{out_dir}/all")
    for number, rows in orders.items():
        audit_delivery(one, number, spark.createDataFrame(rows, RAW_ORDERS), customers, rates)
    rows = [(*row, number) for number, rows in orders.items() for row in rows]
    together = spark.createDataFrame(rows, StructType([*RAW_ORDERS.fields, StructField("part", IntegerType())]))
    audit_deliveries(all_at_once, list(orders), together, customers, rates)
    assert sorted(spark_rows(delivery_totals(all_at_once))) == sorted(spark_rows(delivery_totals(one)))


def test_first_delivery_equals_the_summary(spark, out_dir):
    found = spark_rows(jobs.delivery_audit(spark, data_dir("sf0.001"), out_dir))
    summary = {r.check_id: r.row_count for r in jobs.dq_summary(spark, data_dir("sf0.001")).collect()}
    assert {row[1]: row[2] for row in found if row[0] == 0} == {i: n for i, n in summary.items() if i >= 5}
    assert len(found) == 13 * 6


@pytest.mark.parametrize("order_files, quote_files", [(1, 5), (4, 2)])
def test_interleaving_of_two_streams_does_not_matter(spark, out_dir, order_files, quote_files):
    source = data_dir("sf0.001")
    orders, rates = read_orders(spark, source), read_rates(spark, source)
    orders.repartition(order_files).write.parquet(f"{out_dir}/orders")
    rates.repartition(quote_files).write.parquet(f"{out_dir}/quotes")
    tables = ReleasedTables(spark, f"{out_dir}/store")

    def run():
        return price_arrivals(
            stream_source(spark, f"{out_dir}/orders", RAW_ORDERS, max_files_per_trigger=1),
            stream_source(spark, f"{out_dir}/quotes", EXCHANGE_RATES, max_files_per_trigger=1),
            tables, f"{out_dir}/progress",
        )

    want = spark_rows(clean_orders(orders, rates))
    assert compare_rows(spark_rows(run()), want) is None
    # More quotes and a restart: only what is new is read.
    rates.limit(50).write.mode("append").parquet(f"{out_dir}/quotes")
    assert compare_rows(spark_rows(run()), want) is None
