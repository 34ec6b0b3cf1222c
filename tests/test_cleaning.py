"""Golden edge cases for the dimension, the fact table and the report, plus
the unit cases of the conversion and phone rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from frames import (
    EXPECTED_DIM,
    EXPECTED_REPORT,
    EXPECTED_USD,
    customers_df,
    orders_df,
    rates_df,
)
from valuetrail.operators import customers as cust
from valuetrail.operators import orders as ords
from valuetrail.operators import reports as rep
from valuetrail.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS


def test_clean_customers_golden(spark):
    rows = cust.clean_customers(customers_df(spark)).collect()
    got = {r["customer_id"]: (r["full_name"], r["email"], r["phone"], r["signup_date"]) for r in rows}
    assert got == EXPECTED_DIM
    assert len(rows) == 5


def test_clean_orders_golden(spark):
    rows = ords.clean_orders(orders_df(spark), rates_df(spark)).collect()
    got = {r["order_id"]: r["usd_amount"] for r in rows}
    assert got == EXPECTED_USD
    assert len(rows) == 14


def test_clean_orders_keeps_input_columns(spark):
    fct = ords.clean_orders(orders_df(spark), rates_df(spark))
    assert fct.columns == RAW_ORDERS.fieldNames() + ["usd_amount"]
    raw = {r["order_id"]: tuple(r) for r in orders_df(spark).collect()}
    for r in fct.collect():
        assert tuple(r)[:6] == raw[r["order_id"]]


@pytest.mark.parametrize(
    "amount, currency, day, expected",
    [(200.0, "EUR", "2023-05-01", 220.0), (100.0, None, "2023-05-01", 100.0), (100.0, "EUR", "2023-05-99", 100.0)],
)
def test_conversion_unit_cases(spark, amount, currency, day, expected):
    rates = rates_df(spark, [("EUR", 1.1, "2023-05-01"), ("GBP", 1.25, "2023-05-01")])
    orders = orders_df(spark, [(1, 1, day, amount, currency, "DONE")])
    assert ords.convert_to_usd(orders, rates).first()["usd_amount"] == expected


def test_clv_report_golden(spark):
    report = rep.clv_report(cust.clean_customers(customers_df(spark)), ords.clean_orders(orders_df(spark), rates_df(spark)))
    got = [tuple(r) for r in report.collect()]
    assert [g[0] for g in got] == [e[0] for e in EXPECTED_REPORT]
    for g, e in zip(got, EXPECTED_REPORT):
        assert g[:3] == e[:3] and g[4] == e[4]
        assert math.isclose(g[3], e[3], rel_tol=1e-12)


def test_rate_lookup_never_multiplies_orders(spark):
    orders = orders_df(spark)
    looked = ords.fx_rate_lookup(orders, rates_df(spark))
    assert looked.count() == orders.count()
    by_id = {r["order_id"]: (r["rate_found"], r["rate_to_usd"]) for r in looked.collect()}
    assert by_id[1] == (True, 1.1)  # duplicate quotes: the smallest rate
    assert by_id[8] == (True, None)  # matched, but NULL
    assert by_id[7] == (False, None)  # NULL date never matches
    assert by_id[9] == (False, None)  # the quote side is not normalised ('jpy')


def test_odd_amounts_and_text(spark):
    nan, inf = float("nan"), float("inf")
    orders = orders_df(spark, [
        (1, 1, "2023-05-01", nan, "USD", "DONE"),
        (2, 1, "2023-05-01", inf, "USD", "DONE"),
        (3, 1, "2023-05-01", 10.0, " eur ", "DONE"),
    ])
    rates = rates_df(spark, [("EUR", 1.5, "2023-05-01")])
    got = {r["order_id"]: r["usd_amount"] for r in ords.clean_orders(orders, rates).collect()}
    assert set(got) == {2, 3}
    assert got[2] == inf and got[3] == 15.0
    reasons = {r["order_id"]: r["reason"] for r in ords.quarantine_rejected_orders(orders).collect()}
    assert reasons == {1: "not_a_number"}


def test_same_day_later_time_wins(spark):
    customers = customers_df(spark, [
        (7, "Early", "e@example.com", "1", "2023-01-01 08:00:00"),
        (7, "Late", "l@example.com", "2", "2023-01-01 18:30:00"),
        (7, "Midnight", "m@example.com", "3", "2023-01-01"),
    ])
    assert cust.dedup_latest_customer(customers).first()["full_name"] == "Late"
    dim = cust.clean_customers(customers).first()
    assert (dim["full_name"], dim["signup_date"]) == ("Late", "2023-01-01")


def test_malformed_signup_fails(spark):
    customers = customers_df(spark, [(1, "A", None, None, "2023-01-01"), (1, "B", None, None, "2023-02-30")])
    with pytest.raises(Exception, match="unreadable signup_date"):
        cust.clean_customers(customers).collect()


def test_extra_column_passes_through(spark):
    rows = [(1, "A", "a@example.com", "1", "2023-01-01", "vip")]
    schema = StructType(RAW_CUSTOMERS.fields + [StructField("tier", StringType())])
    customers = spark.createDataFrame(rows, schema)
    dim = cust.clean_customers(customers)
    assert dim.columns[-1] == "tier" and dim.first()["tier"] == "vip"


def test_empty_inputs(spark):
    dim = cust.clean_customers(customers_df(spark, []))
    fct = ords.clean_orders(orders_df(spark, []), rates_df(spark, []))
    assert rep.clv_report(dim, fct).count() == 0


def test_cleaning_twice_changes_nothing(spark):
    dim = cust.clean_customers(customers_df(spark))
    again = cust.clean_customers(dim)
    assert sorted(map(tuple, dim.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_partitioning_does_not_change_results(spark):
    orders, rates = orders_df(spark), rates_df(spark)
    dim = cust.clean_customers(customers_df(spark))
    one = rep.clv_report(dim, ords.clean_orders(orders.coalesce(1), rates)).collect()
    many = rep.clv_report(dim, ords.clean_orders(orders.repartition(7), rates)).collect()
    assert one == many


def test_report_reconciles(spark):
    dim = cust.clean_customers(customers_df(spark))
    fct = ords.clean_orders(orders_df(spark), rates_df(spark))
    row = rep.report_reconciliation(dim, fct, rep.clv_report(dim, fct)).first()
    assert math.isclose(row["fct_usd"], row["report_usd"] + row["orphan_usd"], rel_tol=1e-12)
    assert row["null_usd_rows"] == 1 and row["fct_rows"] == 14


def test_customer_orders_keeps_lonely_customers(spark):
    dim = cust.clean_customers(customers_df(spark))
    fct = ords.clean_orders(orders_df(spark), rates_df(spark))
    pairs = rep.customer_orders(dim, fct)
    lonely = pairs.where(F.col("order_id").isNull() & F.col("order_date").isNull()).select("customer_id")
    assert [r[0] for r in lonely.collect()] == [4]
    assert pairs.where(F.col("customer_id") == 99).count() == 0


def test_extreme_amounts_do_not_fail_sums(spark):
    inf = float("inf")
    orders = orders_df(spark, [
        (1, 1, "2023-05-01", inf, "USD", "DONE"),
        (2, 1, "2023-05-01", 1e35, "USD", "DONE"),
        (3, 2, "2023-05-01", 1e35, "USD", "DONE"),
        (4, 2, "2023-05-01", 0.1, "USD", "DONE"),
        (5, 3, "2023-05-01", 0.1, "USD", "DONE"),
        (6, 3, "2023-05-01", 0.2, "USD", "DONE"),
    ])
    fct = ords.clean_orders(orders, rates_df(spark, []))
    dim = cust.clean_customers(customers_df(spark, [
        (1, "A", None, None, "2023-01-01"), (2, "B", None, None, "2023-01-01"), (3, "C", None, None, "2023-01-01"),
    ]))
    got = {r["customer_id"]: r["lifetime_value_usd"] for r in rep.clv_report(dim, fct).collect()}
    assert got[1] == inf and got[2] == 1e35 + 0.1 and got[3] == 0.3


def test_no_rate_exposure_uses_latest_earlier_quote(spark):
    rates = rates_df(spark, [
        ("EUR", 1.10, "2023-05-01"),
        ("EUR", 1.20, "2023-05-03"),
        ("EUR", None, "2023-05-04"),
        ("GBP", 1.25, "2023/05/01"),
    ])
    orders = orders_df(spark, [
        (1, 1, "2023-05-02", 100.0, "EUR", "DONE"),  # no quote that day: 1.10 from the day before
        (2, 1, "2023-05-05", 10.0, " eur ", "DONE"),  # NULL quote skipped: 1.20
        (3, 1, "2023-04-30", 50.0, "EUR", "DONE"),  # nothing earlier
        (4, 1, "2023-05-01", 70.0, "EUR", "DONE"),  # same-day quote: converted, not exposed
        (5, 1, "2023-05-02", 40.0, "GBP", "DONE"),  # the only GBP quote has an unreadable day
        (6, 1, None, 30.0, "EUR", "DONE"),  # no order day
    ])
    got = {r["currency_norm"]: tuple(r)[1:] for r in ords.no_rate_exposure(orders, rates).collect()}
    assert got["EUR"] == (4, 190.0, 110.0 + 12.0, 2)
    assert got["GBP"] == (1, 40.0, 0.0, 1)


def test_monthly_retention_counts_distinct_customers(spark):
    dim = cust.clean_customers(customers_df(spark, [
        (1, "A", None, None, "2023-01-10"), (2, "B", None, None, "2023-01-20"), (3, "C", None, None, None),
    ]))
    fct = ords.clean_orders(orders_df(spark, [
        (1, 1, "2023-01-15", 10.0, "USD", "DONE"),
        (2, 1, "2023-01-16", 10.0, "USD", "DONE"),
        (3, 2, "2023-03-01", 10.0, "USD", "DONE"),
        (4, 3, "2023-03-01", 10.0, "USD", "DONE"),
        (5, 1, "not a day", 10.0, "USD", "DONE"),
    ]), rates_df(spark, []))
    got = {(r[0], r[1]): tuple(r)[2:] for r in rep.customer_monthly_retention(dim, fct).collect()}
    assert got == {("2023-01", 0): (2, 1, 0.5), ("2023-01", 2): (2, 1, 0.5)}


def test_customer_versions_hot_id_matches_brute_force(spark):
    # Made-up rows: id 7 holds most versions, with distinct, repeated and
    # missing instants, so its pairs span several range partitions.
    rows = [(7, f"n{i}", None, None, f"2021-01-{1 + i % 28:02d} {i % 24:02d}:00:00") for i in range(400)]
    rows += [(7, "blank", None, None, None), (7, "empty", None, None, "")]
    rows += [(i, "x", None, None, "2020-05-05") for i in range(1, 6)] + [(None, "nil", None, None, "2020-01-01")]
    df = spark.createDataFrame(rows, RAW_CUSTOMERS).repartition(5)
    got = {
        (r["customer_id"], r["full_name"], r["signup_date"]): (r["versions"], r["recency_rank"])
        for r in cust.customer_versions(df).collect()
    }
    assert len(got) == len(rows)
    for cid, name, _, _, text in rows:
        group = [t for c, _, _, _, t in rows if c == cid]
        instants = {t for t in group if t}
        later = 0 if not text else sum(1 for t in instants if t > text)
        expected_rank = 1 + (len(instants) if not text else later)
        assert got[(cid, name, text)] == (len(group), expected_rank)


def test_shared_rank_scores_give_ties_one_score(spark):
    values = [(1, 10), (2, 10), (3, 20), (4, 30), (5, 30), (6, 30), (7, 40), (8, 50), (9, 60), (10, 70)]
    measures = spark.createDataFrame(values, "customer_id bigint, frequency bigint").repartition(3)
    got = {r["customer_id"]: r["f_score"] for r in rep.shared_rank_scores(measures, "frequency", True, "f_score").collect()}
    for cid, v in values:
        rank = 1 + sum(1 for _, w in values if w < v)
        assert got[cid] == 1 + (5 * (rank - 1)) // len(values)
    assert got[4] == got[5] == got[6]
