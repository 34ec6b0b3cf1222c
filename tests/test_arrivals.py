"""Order deliveries: the fact table and value report against a replay in plain Python."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from helpers import compare_rows, data_dir, plan_text, spark_rows
from valuetrail import jobs
from valuetrail.operators.customers import clean_customers
from valuetrail.operators.orders import clean_orders
from valuetrail.operators.reports import clv_report
from valuetrail.operators.sizing import join_lookup
from valuetrail.plans import arrivals as order_arrivals
from valuetrail.plans.arrivals import OrderTables, release_changes
from valuetrail.sources.releases import ReleasedTables
from valuetrail.sources.schemas import EXCHANGE_RATES, ORDER_ARRIVALS, RAW_CUSTOMERS, RAW_ORDERS
from valuetrail.sources.tables import read_arrivals, read_rates, read_sources


def _replay(orders, arrivals):
    """Raw orders after the deliveries; the last arrival of an id replaces all its rows."""
    kept = [tuple(row) for row in orders]
    for row in sorted(arrivals, key=lambda row: row.arrival_no):
        order = tuple(row)[2:]
        if row.order_id is not None:
            kept = [other for other in kept if other[0] != row.order_id]
        kept.append(order)
    return kept


def test_all_batches_equal_a_replay(spark, out_dir):
    source = data_dir("sf0.001")
    s, arrivals = read_sources(spark, source), read_arrivals(spark, source)
    final = spark.createDataFrame(_replay(s.orders.collect(), arrivals.collect()), RAW_ORDERS)
    found = jobs.fct_orders_upsert(spark, source, out_dir)
    assert compare_rows(spark_rows(found), spark_rows(clean_orders(final, s.rates))) is None


# All rows are made up: customer 1 loses an order, 2 gets one of 1, 3 is withdrawn from and 4 is untouched.
CUSTOMERS = [(i, f"name {i}", None, None, "2023-01-01") for i in (1, 2, 3, 4, None)]
ORDERS = [
    (10, 1, "2023-05-01", 100.1, "USD", "x"), (11, 1, "2023-05-01", 0.2, "EUR", "x"), (12, 3, "2023-05-01", 7.0, "USD", "x"),
    (13, 4, "2023-05-01", 9.0, "USD", "x"), (10, 1, "2023-05-01", 100.1, "USD", "x"), (None, 1, None, 3.3, "USD", "x"),
]
ARRIVALS = [
    (5, 1, 10, 2, "2023-05-01", 50.0, "USD", "x"), (4, 1, 10, 1, "2023-05-01", 1.0, "USD", "x"),
    (6, 2, 12, 3, "2023-05-01", 0.0, "USD", "x"), (7, 2, None, 2, None, 1.5, "USD", "x"), (8, 2, 99, 77, None, 2.0, "USD", "x"),
    (9, 3, 11, 1, "2023-05-01", float("nan"), "USD", "x"), (10, 3, 12, 3, "2023-05-01", 8.0, "EUR", "x"),
]


@pytest.fixture()
def small(spark, out_dir):
    tables = OrderTables(ReleasedTables(spark, out_dir), buckets=4)
    rates = spark.createDataFrame([("EUR", 1.5, "2023-05-01")], EXCHANGE_RATES)
    dim = clean_customers(spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS))
    tables.start(spark.createDataFrame(ORDERS, RAW_ORDERS), rates, dim)
    return tables, spark.createDataFrame(ARRIVALS, ORDER_ARRIVALS), rates, dim


def test_report_follows_every_batch(small):
    tables, arrivals, rates, dim = small
    for batch in (1, 2, 3):
        tables.apply(batch, arrivals.where(f"batch_no = {batch}"), rates)
        want = spark_rows(clv_report(dim, tables.fact_table()))
        assert compare_rows(spark_rows(tables.value_report()), want, ordered=True) is None
    changes = {(r.batch_no, r.customer_id): (r.total_orders_placed, r.lifetime_value_usd) for r in tables.value_changes().collect()}
    assert changes == {
        (1, 1): (1, pytest.approx(3.6)), (1, 2): (1, 50.0), (2, 2): (1, 51.5), (2, 3): (0, 0.0),
        (3, 1): (0, pytest.approx(3.3)), (3, 3): (1, 12.0),
    }


def test_report_follows_deliveries_too_large_to_broadcast(small, monkeypatch):
    monkeypatch.setattr(order_arrivals, "join_lookup", partial(join_lookup, max_rows=0))
    test_report_follows_every_batch(small)


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_a_large_lookup_shuffles_only_rows_that_may_match(spark, how):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, null, id div 2) AS order_id", "cast(id % 3 AS int) AS part")
    known = spark.sql("SELECT if(id = 0, null, 77 * id) AS _id, 2 AS _later FROM range(200)").hint("merge")
    later = F.col("part") < F.col("_later")
    found = join_lookup(rows, "order_id", known, "_id", how, later, max_rows=0)
    want = rows.join(known, (F.col("order_id") == F.col("_id")) & later, how)
    assert Counter(spark_rows(found)) == Counter(spark_rows(want))
    shuffled = [int(float(n)) for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_text(found))]
    assert shuffled and max(shuffled) < 1_000


def test_arrivals_are_read_once(spark, out_dir):
    spark.createDataFrame([*ARRIVALS, ARRIVALS[3]], ORDER_ARRIVALS).withColumn("part", F.col("batch_no").cast("int")).write.parquet(f"{out_dir}/t")
    found = order_arrivals.last_arrivals(spark.read.parquet(f"{out_dir}/t"))
    assert plan_text(found, "simple").count("FileScan") == 1
    # The later arrival of order 10 counts in its delivery; the two without an id both stay.
    assert Counter((r.arrival_no, r._until) for r in found.collect()) == {(5, None): 1, (6, 3): 1, (7, None): 2, (8, None): 1, (9, None): 1, (10, None): 1}


def test_orders_of_the_first_load_are_priced_once(spark, out_dir, monkeypatch):
    inputs, write = {}, ReleasedTables.write

    def noted(self, name, rows):
        inputs[name] = rows.inputFiles()
        return write(self, name, rows)

    monkeypatch.setattr(ReleasedTables, "write", noted)
    s = read_sources(spark, data_dir("sf0.001"))
    OrderTables(ReleasedTables(spark, out_dir)).start(s.orders, s.rates, clean_customers(s.customers))
    assert any("raw_orders" in file for file in inputs["fct_orders"])
    assert inputs["clv_report"] and all(out_dir in file for file in inputs["clv_report"])  # from the stored tables


def test_a_batch_applied_twice_changes_nothing(small):
    tables, arrivals, rates, _ = small
    tables.apply_all(arrivals, rates)
    before = spark_rows(tables.fact_table()), spark_rows(tables.value_report())
    tables.apply_all(arrivals, rates)
    assert (spark_rows(tables.fact_table()), spark_rows(tables.value_report())) == before


@pytest.fixture()
def stock(spark, out_dir):
    """Made-up orders of forty customers, and three deliveries of one known order each, all applied."""
    rates = spark.createDataFrame([], EXCHANGE_RATES)
    orders = [(i, i % 40, "2023-05-01", 5.0, "USD", "x") for i in range(200)]
    arrivals = [(i, i, i, i, "2023-05-01", 6.0, "USD", "y") for i in (1, 2, 3)]
    dim = clean_customers(spark.createDataFrame([(i, "name", None, None, "2023-01-01") for i in range(40)], RAW_CUSTOMERS))
    tables = OrderTables(ReleasedTables(spark, out_dir), buckets=2)
    tables.start(spark.createDataFrame(orders, RAW_ORDERS), rates, dim)
    tables.apply_all(spark.createDataFrame(arrivals, ORDER_ARRIVALS), rates)
    return tables, lambda name: spark.read.parquet(f"{out_dir}/{name}").count()


def test_a_delivery_writes_its_own_orders_only(stock):
    tables, written = stock
    assert written("fct_orders") == 200 + 3
    assert tables.fact_table().count() == 200


def test_a_delivery_writes_the_figures_of_its_customers_only(stock):
    tables, written = stock
    assert written("clv_report") + written("clv_changes") == 40 + 3
    assert {r.lifetime_value_usd for r in tables.value_changes().collect()} == {26.0}


def test_changes_between_releases_leave_out_what_stayed(stock):
    tables, _ = stock
    gone, new = (sorted((r.order_id, r.status) for r in rows.collect()) for rows in tables.fact_changes(2, 4))
    assert gone == [(2, "x"), (3, "x")] and new == [(2, "y"), (3, "y")]


def test_releases_count_what_changed(small):
    tables, arrivals, rates, _ = small
    tables.apply(1, arrivals, rates)
    first, last = Counter(spark_rows(tables.fact_table(1).drop("usd_amount"))), Counter(spark_rows(tables.fact_table(2).drop("usd_amount")))
    rows = {(r.release, r.table_name): tuple(r)[2:] for r in release_changes(tables, [1, 2]).collect()}
    assert rows == {
        (1, "dim_customers"): (5, 5, 0, False), (2, "dim_customers"): (5, 0, 0, True),
        (1, "fct_orders"): (6, 6, 0, False),
        (2, "fct_orders"): (last.total(), (last - first).total(), (first - last).total(), True),
    }


def test_comparing_releases_reads_only_what_differs(small):
    tables, arrivals, rates, _ = small
    tables.apply(1, arrivals, rates)
    counted = release_changes(tables, [1, 2])
    assert counted.schema["row_count"].dataType.simpleString() == "bigint"
    scans = re.findall(r"FileScan parquet \[.*?/(dim_customers|fct_orders)/run", plan_text(counted, "extended").split("Physical Plan")[1])
    assert Counter(scans) == {"dim_customers": 1, "fct_orders": 3}  # first release twice, then what came later


def test_customers_stored_anew_are_compared_as_often_as_they_occur(small, spark):
    tables, arrivals, rates, _ = small
    tables.apply(1, arrivals, rates)
    rows = [(1, "name 1", None, None, "2023-01-01"), (None, "other", None, None, "2023-01-01"), (9, "new", None, None, None), (9, "new", None, None, None)]
    tables.tables.publish({"dim_customers": spark.createDataFrame(rows, "customer_id long, full_name string, email string, phone string, signup_date string")})
    found = {r.release: tuple(r)[2:] for r in release_changes(tables, [1, 3]).where("table_name = 'dim_customers'").collect()}
    assert found == {1: (5, 5, 0, False), 2: (4, 2, 3, True)}


def test_report_upkeep_ends_at_the_final_report(spark, out_dir):
    source = data_dir("sf0.001")
    changes = jobs.clv_report_upkeep(spark, source, out_dir).collect()
    tables = OrderTables(ReleasedTables(spark, out_dir))
    want = clv_report(tables.customers(), tables.fact_table())
    assert compare_rows(spark_rows(tables.value_report()), spark_rows(want)) is None
    last = {r.customer_id: r for r in sorted(changes, key=lambda r: r.batch_no)}
    final = {r.customer_id: r for r in want.collect()}
    assert last and all(
        (r.total_orders_placed, pytest.approx(r.lifetime_value_usd)) == final[i][2:4] for i, r in last.items()
    )
