"""Sketches within their promised error of exact answers, identity clusters
against a brute-force union-find, deciles and top-k against ranked order."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from helpers import data_dir
from valuetrail import jobs
from valuetrail.functions import leading_day, month_text, standardize_email, standardize_phone
from valuetrail.operators import approx, identity
from valuetrail.sources.schemas import RAW_CUSTOMERS


def test_distinct_customers_within_five_percent(spark):
    src = data_dir("odd")
    got = {r[0]: r for r in jobs.approx_distinct_customers_by_month(spark, src).collect()}
    orders = spark.read.parquet(f"{src}/raw_orders.parquet").withColumn(
        "m", month_text(leading_day("order_date"))
    )
    exact = orders.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("d"))
    for r in exact.collect():
        row = got[r["m"]]
        assert row["order_rows"] == r["n"]
        assert abs(row["est_customers"] - r["d"]) <= 0.05 * r["d"]


def _rank_ok(values: list[float], q: float, est: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == est]
    return any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_clv_quantiles_within_rank_error(spark):
    src = data_dir("sf0.001")
    values = [r[0] for r in jobs.clv_report(spark, src).select("lifetime_value_usd").collect()]
    for r in jobs.approx_clv_quantiles(spark, src).collect():
        assert _rank_ok(values, r["quantile"], r["value"])


def test_amount_quantiles_within_rank_error(spark):
    src = data_dir("odd")
    orders = spark.read.parquet(f"{src}/raw_orders.parquet")
    from valuetrail.functions import normalize_currency
    from valuetrail.operators.orders import filter_valid_orders
    valid = filter_valid_orders(orders).withColumn("c", normalize_currency("currency"))
    groups: dict[str, list[float]] = {}
    for r in valid.select("c", "total_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_amount_quantiles_by_currency(spark, src).collect():
        vals = groups[r["currency_norm"]]
        assert r["orders"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.99, r["p99"])


def test_heavy_customers_exact_bounds(spark):
    src = data_dir("odd")
    orders = spark.read.parquet(f"{src}/raw_orders.parquet")
    n = orders.count()
    counts = {r[0]: r[1] for r in orders.groupBy("customer_id").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in jobs.approx_heavy_customers(spark, src).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def _union_find_clusters(rows):
    """Brute force: link ids sharing a phone or (case-folded) email, then union-find."""
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners: dict[tuple, list[int]] = {}
    for cid, phone, email in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        if phone is not None:
            owners.setdefault(("p", phone), []).append(cid)
        if email.lower() != "unknown@domain.com":
            owners.setdefault(("e", email.lower()), []).append(cid)
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {cid: (min(ms), len(ms)) for ms in members.values() for cid in ms}


def test_identity_clusters_match_union_find(spark):
    # Made-up customers: a chain linked alternately by phone and email, a
    # popular phone shared by many ids, the default email (never a link).
    rng = random.Random(5)
    rows = []
    for i in range(1, 41):
        rows.append((i, f"N{i}", f"chain{i // 2}@example.com", f"+1 555 {(i + 1) // 2:04d}", "2023-01-01"))
    for i in range(100, 160):
        rows.append((i, "Pop", None, "555 0000" if rng.random() < 0.5 else None, "2023-01-01"))
    rows.append((None, "Nobody", "chain1@example.com", None, None))
    rows.append((7, "Again", "CHAIN3@EXAMPLE.COM", None, "2023-02-01"))
    customers = spark.createDataFrame(rows, RAW_CUSTOMERS)
    got = {r[0]: (r[1], r[2]) for r in identity.customer_identity_clusters(customers).collect()}
    std = customers.select(
        "customer_id", standardize_phone("phone").alias("p"), standardize_email("email").alias("e")
    ).collect()
    assert got == _union_find_clusters([tuple(r) for r in std])


def test_identity_clusters_on_tables(spark):
    src = data_dir("sf0.001")
    customers = spark.read.parquet(f"{src}/raw_customers.parquet")
    got = {r[0]: (r[1], r[2]) for r in jobs.customer_identity_clusters(spark, src).collect()}
    std = customers.select(
        "customer_id", standardize_phone("phone").alias("p"), standardize_email("email").alias("e")
    ).collect()
    assert got == _union_find_clusters([tuple(r) for r in std])


def test_deciles_and_top_k(spark):
    src = data_dir("sf0.001")
    report = jobs.clv_report(spark, src).collect()
    n = len(report)
    ordered = sorted(report, key=lambda r: (-r["lifetime_value_usd"], r["customer_id"] is None, r["customer_id"] or 0))
    deciles = {r[0]: r[2] for r in jobs.clv_deciles(spark, src).collect()}
    size, rem = divmod(n, 10)
    expected, pos = {}, 0
    for bucket in range(1, 11):
        width = size + (1 if bucket <= rem else 0)
        for r in ordered[pos:pos + width]:
            expected[r["customer_id"]] = bucket
        pos += width
    assert deciles == expected
    top = jobs.top_customers_by_clv(spark, src).collect()
    assert [r["value_rank"] for r in top] == list(range(1, min(100, n) + 1))
    cut = top[-1]["lifetime_value_usd"]
    assert all(r["lifetime_value_usd"] <= cut for r in ordered[len(top):])


def test_approx_heavy_customers_uses_scalar_total(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    assert approx.approx_heavy_customers(orders, share=1.1).count() == 0
