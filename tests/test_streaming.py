"""Streaming jobs equal their batch counterparts over the whole input, in any
batch split, and survive a stop: a restart on the same checkpoint picks up
only the files that arrived since."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from frames import customers_df, orders_df, rates_df
from helpers import compare_rows, data_dir, spark_rows
from valuetrail.operators import customers as cust
from valuetrail.operators import orders as ords
from valuetrail.operators import reports as rep
from valuetrail.streaming import jobs as streams
from valuetrail.streaming.jobs import StreamPaths


def land(df, folder: str, pieces: int) -> None:
    """Write ``df`` as ``pieces`` separate files into a landing folder."""
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch{i:03d}")


def test_stream_clean_orders_equals_batch(spark, out_dir):
    orders = spark.read.parquet(f"{data_dir('odd')}/raw_orders.parquet")
    rates = spark.read.parquet(f"{data_dir('odd')}/exchange_rates.parquet")
    landing = os.path.join(out_dir, "landing")
    land(orders, landing, 4)
    paths = StreamPaths.under(out_dir, "fct_orders")
    source = streams.order_stream(spark, f"{landing}/*", max_files=1)
    got = streams.stream_clean_orders(source, rates, paths)
    want = ords.clean_orders(orders, rates).select(
        *[F.nanvl(c, F.lit(None)).alias(c) if c in ("total_amount", "usd_amount") else F.col(c)
          for c in got.columns]
    )
    got = got.select(*[F.nanvl(c, F.lit(None)).alias(c) if c in ("total_amount", "usd_amount") else F.col(c)
                       for c in got.columns])
    assert compare_rows(spark_rows(got), spark_rows(want)) is None


def test_restart_neither_loses_nor_repeats(spark, out_dir):
    orders, rates = orders_df(spark), rates_df(spark)
    first, second = orders.randomSplit([0.5, 0.5], seed=11)
    landing = os.path.join(out_dir, "landing")
    first.coalesce(1).write.parquet(f"{landing}/a")
    paths = StreamPaths.under(out_dir, "fct_orders")
    streams.stream_clean_orders(streams.order_stream(spark, f"{landing}/*"), rates, paths)
    # Stopped after the first arrival; the second arrives, then the job restarts.
    second.coalesce(1).write.parquet(f"{landing}/b")
    got = streams.stream_clean_orders(streams.order_stream(spark, f"{landing}/*"), rates, paths)
    want = ords.clean_orders(orders, rates)
    assert compare_rows(spark_rows(got), spark_rows(want)) is None
    again = streams.stream_clean_orders(streams.order_stream(spark, f"{landing}/*"), rates, paths)
    assert again.count() == want.count()


def test_running_aggregates_equal_batch(spark, out_dir):
    source_dir = data_dir("odd")
    orders = spark.read.parquet(f"{source_dir}/raw_orders.parquet")
    rates = spark.read.parquet(f"{source_dir}/exchange_rates.parquet")
    landing = os.path.join(out_dir, "landing")
    land(orders, landing, 3)
    fct = ords.clean_orders(orders, rates)

    daily = streams.stream_daily_revenue(
        streams.order_stream(spark, f"{landing}/*", max_files=1), rates, StreamPaths.under(out_dir, "daily")
    )
    assert compare_rows(spark_rows(daily), spark_rows(rep.daily_usd_revenue(fct))) is None

    value = streams.stream_customer_value(
        streams.order_stream(spark, f"{landing}/*", max_files=1), rates, StreamPaths.under(out_dir, "value")
    )
    want = fct.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum(F.col("usd_amount").cast("decimal(38,6)")).cast("double"), F.lit(0.0)).alias("usd_value"),
    )
    assert compare_rows(spark_rows(value), spark_rows(want)) is None

    counts = streams.stream_dq_order_counts(
        streams.order_stream(spark, f"{landing}/*", max_files=1), StreamPaths.under(out_dir, "dq")
    )
    got = {r["check_id"]: r["row_count"] for r in counts.collect()}
    from valuetrail.operators import quality as dq
    assert got == {
        5: dq.dq_invalid_amount(orders).count(),
        6: dq.dq_missing_currency(orders).count(),
        10: dq.dq_missing_order_date(orders).count(),
    }


def test_stream_latest_customers_equals_rebuild(spark, out_dir):
    customers = spark.read.parquet(f"{data_dir('odd')}/raw_customers.parquet")
    landing = os.path.join(out_dir, "landing")
    land(customers, landing, 3)
    paths = StreamPaths.under(out_dir, "dim")
    got = streams.stream_latest_customers(streams.customer_stream(spark, f"{landing}/*", max_files=1), paths)
    assert compare_rows(spark_rows(got), spark_rows(cust.clean_customers(customers))) is None
    # A restart with nothing new returns the same table.
    again = streams.stream_latest_customers(streams.customer_stream(spark, f"{landing}/*"), paths)
    assert again.count() == got.count()


def test_late_version_never_replaces_newer(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    newer = customers_df(spark, [(1, "New", "n@example.com", "1", "2024-01-01")])
    older = customers_df(spark, [(1, "Old", "o@example.com", "2", "2020-01-01"), (1, "Undated", None, None, None)])
    newer.coalesce(1).write.parquet(f"{landing}/a")
    older.coalesce(1).write.parquet(f"{landing}/b")
    got = streams.stream_latest_customers(
        streams.customer_stream(spark, f"{landing}/*", max_files=1), StreamPaths.under(out_dir, "dim")
    ).collect()
    assert [(r["full_name"], r["signup_date"]) for r in got] == [("New", "2024-01-01")]
