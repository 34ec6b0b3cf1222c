"""Customer history and the details that held when an order was placed, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import compare_rows, data_dir, plan_text, spark_rows
from valuetrail import jobs
from valuetrail.operators import history as versions_of
from valuetrail.operators.history import customer_history, point_in_time_orders
from valuetrail.sources.schemas import FCT_ORDERS, RAW_CUSTOMERS


def _instant(text):
    text = (text or "").strip(" ")
    return dt.datetime.fromisoformat(text) if text else None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_periods_of_each_customer(spark, scale, out_dir):
    found = jobs.dim_customers_history(spark, data_dir(scale), out_dir)
    raw = spark.read.parquet(f"{data_dir(scale)}/raw_customers.parquet").collect()
    instants = defaultdict(set)
    for row in raw:
        instants[row.customer_id].add(_instant(row.signup_date))
    want = []
    for customer, begins in instants.items():
        begins = sorted(begins, key=lambda t: (t is not None, t))
        want += [(customer, a, b, b is None) for a, b in zip(begins, [*begins[1:], None])]
    got = found.select("customer_id", "valid_from", "valid_to", "is_current")
    assert compare_rows(spark_rows(got), want) is None
    current = found.where("is_current").select(
        "customer_id", "full_name", "email", "phone", F.date_format("valid_from", "yyyy-MM-dd")
    )
    assert compare_rows(spark_rows(current), spark_rows(jobs.clean_customers(spark, data_dir(scale)))) is None


def test_one_customer_with_most_versions(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(1, "A", None, None, str(start + dt.timedelta(hours=i % 3000))) for i in range(9000)]
    rows += [(None, "B", None, None, None), (None, "A", None, None, ""), (2, None, None, None, "2020-01-01")]
    found = customer_history(spark.createDataFrame(rows, RAW_CUSTOMERS))
    hot = found.where("customer_id = 1").orderBy("valid_from").collect()
    assert len(hot) == 3000 and all(a.valid_to == b.valid_from for a, b in zip(hot, hot[1:]))
    assert [(r.full_name, r.valid_to) for r in found.where("customer_id IS NULL").collect()] == [("A", None)]
    assert customer_history(spark.createDataFrame([], RAW_CUSTOMERS)).count() == 0


def test_unreadable_signup_text_fails_before_writing(spark, out_dir):
    spark.createDataFrame([(1, "A", None, None, "soon")], RAW_CUSTOMERS).write.parquet(f"{out_dir}/raw_customers.parquet")
    with pytest.raises(Exception, match="unreadable signup_date"):
        jobs.dim_customers_history(spark, out_dir, f"{out_dir}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{out_dir}/out/dim_customers_history")


def _day(text):
    try:
        return dt.date.fromisoformat((text or "").strip(" ")[:10])
    except ValueError:
        return None


@pytest.mark.parametrize("busy", [False, True])
def test_details_in_force_on_the_order_day(spark, monkeypatch, busy):
    if busy:
        monkeypatch.setattr(versions_of, "BUSY_ORDERS", 8)  # customer 1 has 10 orders, the others 7
    customers = [
        (1, "undated", None, None, None), (1, "morning", None, None, "2023-05-02 08:00:00"),
        (1, "evening", None, None, "2023-05-02 20:00:00"), (1, "later", None, None, "2023-06-01"),
        (2, "first", None, None, "2023-05-10 23:59:59"), (None, "nobody", None, None, "2020-01-01"),
    ]
    days = ["2023-05-01", "2023-05-02", " 2023-05-10 12:00", "2023-07-01", "2023-02-30", None, ""]
    orders = [(i, c, day, 5.0, "USD", "x", 5.0) for i, (c, day) in enumerate((c, d) for c in (1, 2, 3, None) for d in days)]
    orders += orders[:3]
    history = customer_history(spark.createDataFrame(customers, RAW_CUSTOMERS))
    fct = spark.createDataFrame(orders, FCT_ORDERS)
    want = []
    for order in orders:
        customer, day = order[1], _day(order[2])
        versions = [(v[1], _instant(v[4])) for v in customers if v[0] == customer]
        begun = [v for v in versions if v[1] and day and v[1].date() <= day]
        pick = max(begun, key=lambda v: v[1], default=next((v for v in versions if not v[1]), None))
        if customer is None or not versions:
            case = "no_customer"
        elif day is None:
            case = "undated_order"
        else:
            case = "in_force" if pick else "before_signup"
        name, since = pick if case == "in_force" else (None, None)
        want.append((*order, name, "unknown@domain.com" if name else None, None, since, case))
    found = point_in_time_orders(fct, history)
    assert compare_rows(spark_rows(found), want) is None
    assert Counter(r.version_case for r in found.collect()).keys() == {"no_customer", "undated_order", "in_force", "before_signup"}


def test_orders_and_versions_are_shuffled_once(spark, out_dir):
    jobs.dim_customers_history(spark, data_dir("sf0.001"), out_dir)
    stored = spark.read.parquet(f"{out_dir}/dim_customers_history")
    fct = jobs.clean_orders(spark, data_dir("sf0.001"))
    plan = plan_text(point_in_time_orders(fct.hint("merge"), stored), "simple")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "currency" not in line]
    assert len(shuffles) == 3 and "Window" not in plan  # orders, versions, and the first day of each customer


def test_a_busy_customer_is_spread_over_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions_of, "BUSY_ORDERS", 100)
    start = dt.date(2020, 1, 1)
    days = [str(start + dt.timedelta(days=i)) for i in range(700)]
    history = customer_history(spark.createDataFrame([(1, day, None, None, day) for day in days[100:]], RAW_CUSTOMERS))
    fct = spark.createDataFrame([(i, 1, day, 5.0, "USD", "x", 5.0) for i, day in enumerate(days)], FCT_ORDERS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = point_in_time_orders(fct.hint("merge"), history).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert all(r.full_name == (r.order_date if r.order_id >= 100 else None) for r in found) and len(found) == 700
    assert max(Counter(r.task for r in found).values()) < 350


def test_orders_stay_as_they_are(spark):
    found = jobs.point_in_time_orders(spark, data_dir("odd"))
    orders = jobs.clean_orders(spark, data_dir("odd"))
    assert compare_rows(spark_rows(found.select(*orders.columns)), spark_rows(orders)) is None
