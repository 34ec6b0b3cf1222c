"""Learned scores (held-out checks) and incremental merges (equal to a full
rebuild, idempotent on rerun)."""

from __future__ import annotations

import os

from frames import customers_df
from helpers import compare_rows, data_dir, spark_rows
from valuetrail import jobs
from valuetrail.operators import customers as cust
from valuetrail.plans import incremental as inc


def test_segments_cover_every_customer(spark):
    src = data_dir("sf0.001")
    seg = jobs.customer_value_segments(spark, src)
    report = jobs.clv_report(spark, src)
    assert seg.count() == report.count()
    rows = seg.collect()
    assert {r["segment"] for r in rows if r["total_orders_placed"] == 0} <= {0}
    by_seg: dict[int, list[float]] = {}
    for r in rows:
        if r["segment"] > 0:
            by_seg.setdefault(r["segment"], []).append(r["lifetime_value_usd"])
    means = [sum(v) / len(v) for _, v in sorted(by_seg.items())]
    assert means == sorted(means, reverse=True)


def test_customer_merge_equals_rebuild_and_is_idempotent(spark, out_dir):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_customers.parquet")
    batches = raw.randomSplit([0.4, 0.3, 0.3], seed=1)
    root = os.path.join(out_dir, "dim")
    merged = spark_rows(inc.merge_customer_batches(spark, batches, root))
    assert compare_rows(merged, spark_rows(cust.clean_customers(raw))) is None
    inc.merge_customers(spark, batches[2], root, 2)
    again = inc.dimension_view(inc.read_version(spark, root, 2))
    assert compare_rows(spark_rows(again), merged) is None


def test_undated_version_never_replaces_dated(spark, out_dir):
    root = os.path.join(out_dir, "dim")
    first = customers_df(spark, [(1, "Dated", "d@example.com", "1", "2023-01-01")])
    later = customers_df(spark, [(1, "Undated", "u@example.com", "2", None)])
    got = inc.merge_customer_batches(spark, [first, later], root).collect()
    assert [r["full_name"] for r in got] == ["Dated"]
