"""Order deliveries after the first load: the fact table and the value report kept current.

``raw_orders`` is the first load; later deliveries bring new orders and known
ones again.  The last arrival of an order counts: it replaces every stored row
with its ``order_id``, and an arrival whose amount is not above zero withdraws
the order.  Arrivals without an ``order_id`` cannot replace anything and are
added.

A delivery adds files and leaves the stored ones as they are: its rows, the
order ids that came with it and the new figures of the customers it touched.
Readers leave out the rows whose order came again later, and take the newest
figures of each customer.  What a delivery writes thus depends on its own size,
and a backlog of deliveries needs one pass over the stored orders.  Each one is
published as a release together with its number: readers never see the tables
out of step, and a batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.functions import combine_sums, fixed_sum, overflow_sum
from valuetrail.operators.orders import clean_orders, rate_lookup
from valuetrail.operators.reports import cohort_of, sort_by_lifetime_value
from valuetrail.operators.sizing import broadcast_if_small, join_lookup
from valuetrail.session import StagedTables
from valuetrail.sources.releases import DONE, PART, ReleasedTables
from valuetrail.sources.schemas import CLV_REPORT, CUSTOMER_COLUMNS, FACT_COLUMNS, ORDER_COLUMNS
from valuetrail.sources.sinks import nan_to_null

FCT_TABLE, DIM_TABLE, REPORT_TABLE, CHANGES_TABLE = "fct_orders", "dim_customers", "clv_report", "clv_changes"
ARRIVED_TABLE = "arrived_orders"
BUCKETS = 32  # about the report's size over 256 MB is a good number


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def last_arrivals(arrivals: DataFrame) -> DataFrame:
    """The latest arrival of each order id in each delivery (``part``); arrivals without an id all stay.

    ``_until`` is the next delivery with the same order, which replaces this arrival.
    """
    identified = F.col("order_id").isNotNull()
    # An arrival without an id is a group of its own.
    in_order = Window.partitionBy("order_id", F.when(~identified, F.col("arrival_no"))).orderBy(PART, "arrival_no")
    followed = arrivals.withColumn("_until", F.when(identified, F.lead(PART).over(in_order)))
    return followed.where(F.col("_until").isNull() | (F.col("_until") > F.col(PART)))


class OrderTables:
    """The fact table and what is derived from it, as one set of released tables.

    Part 0 of the fact table is the first load, part n the n-th delivery.  The
    first value report lies in hash buckets of the customer id, so that a small
    delivery reads only those of its customers.
    """

    def __init__(self, tables: ReleasedTables, buckets: int = BUCKETS) -> None:
        self.tables, self.buckets = tables, buckets

    def start(self, orders: DataFrame, rates: DataFrame, dim: DataFrame | None = None) -> None:
        """Store the first load; with ``dim`` also the customers and their value report.

        Tables that have it already stay, so that a stopped run can go on.
        """
        if (FCT_TABLE if dim is None else REPORT_TABLE) in self.tables.members():
            return
        dim = None if dim is None else self.tables.write(DIM_TABLE, dim)
        fct = self.tables.write(FCT_TABLE, nan_to_null(clean_orders(orders, rates)).select(*FACT_COLUMNS))
        changes = {FCT_TABLE: fct}
        if dim is not None:  # the report is made of the stored rows, so that orders are priced once
            totals = _signed_totals(fct.rows.withColumn("_sign", F.lit(1)))
            changes |= {DIM_TABLE: dim, REPORT_TABLE: self._report_rows(dim.rows, totals)}
        self.tables.publish(changes)

    def _report_rows(self, dim: DataFrame, totals: DataFrame) -> DataFrame:
        """One report row per customer with the exact sums behind it."""
        return dim.join(totals, "customer_id", "left").select(
            "customer_id", "full_name", cohort_of("signup_date").alias("customer_cohort"),
            *[F.coalesce(F.col(c), F.lit(0).cast(totals.schema[c].dataType)).alias(c) for c in SUMS],
            bucket_of("customer_id", self.buckets).alias(PART),
        )

    def apply(self, batch_no: int, arrivals: DataFrame, rates: DataFrame, lookup: DataFrame | None = None) -> None:
        """Bring one batch of arrivals into the fact table and, if stored, the value report."""
        self._apply([batch_no], arrivals.withColumn("batch_no", F.lit(batch_no).cast("long")), rates, lookup)

    def apply_all(self, arrivals: DataFrame, rates: DataFrame) -> None:
        """Apply every batch that is not yet part of the tables, in rising order."""
        batches = arrivals.select("batch_no").distinct().orderBy("batch_no").collect()  # one row per batch
        self._apply([row.batch_no for row in batches], arrivals, rates)

    def _apply(self, batches: list[int], arrivals: DataFrame, rates: DataFrame, lookup: DataFrame | None = None) -> None:
        """Bring batches into the tables in the given order, one release each."""
        done = self.tables.done()
        parts = {part: batch for part, batch in enumerate((b for b in batches if str(b) not in done), len(done) + 1)}
        if not parts:
            return
        spark = arrivals.sparkSession
        places = F.broadcast(spark.createDataFrame(list(parts.items()), f"{PART} int, batch_no long"))
        staged = StagedTables(spark, "arrivals")
        arrived = staged.keep(last_arrivals(arrivals.join(places, "batch_no")))
        priced = nan_to_null(clean_orders(arrived.select(*ORDER_COLUMNS, PART, "_until"), rates, lookup))
        ids = arrived.where(F.col("order_id").isNotNull()).select("order_id", PART)
        changes = {FCT_TABLE: priced.select(*FACT_COLUMNS, PART), ARRIVED_TABLE: ids}
        if REPORT_TABLE in self.tables.members():
            change = staged.keep(_running_totals(self._signed_rows(priced, ids)))
            groups = [r[0] for r in change.select(bucket_of("customer_id", self.buckets)).distinct().collect()]  # at most one per bucket
            changes[CHANGES_TABLE] = _add_totals(self._report(groups), change).join(places, PART)
        self.tables.publish_steps(changes, {part: str(batch) for part, batch in parts.items()})

    def _signed_rows(self, priced: DataFrame, ids: DataFrame) -> DataFrame:
        """The orders that each delivery adds (``_sign`` 1) and takes away (-1)."""
        first = ids.groupBy(F.col("order_id").alias("_id")).agg(F.min(PART).alias(PART))
        columns = ["order_id", "customer_id", "usd_amount", PART]
        stored = join_lookup(self._facts().drop(PART), "order_id", first, "_id", "inner").select(*columns)
        replaced = priced.where(F.col("_until").isNotNull()).withColumn(PART, F.col("_until")).select(*columns)
        gone = stored.unionByName(replaced).withColumn("_sign", F.lit(-1))
        return gone.unionByName(priced.select(*columns).withColumn("_sign", F.lit(1)))

    def _facts(self, release: int | None = None) -> DataFrame:
        """The fact rows that no later delivery replaced."""
        rows = self.tables.read(FCT_TABLE, release=release)
        return self._came_again(rows, "left_anti", release) if ARRIVED_TABLE in self.tables.members(release) else rows

    def _came_again(self, rows: DataFrame, how: str, release: int | None, after: int = 0) -> DataFrame:
        """The fact rows that a delivery behind ``after`` replaced (left_semi), or the others (left_anti)."""
        ids = self.tables.read(ARRIVED_TABLE, release=release).where(F.col(PART) > after)
        later = ids.select(F.col("order_id").alias("_id"), F.col(PART).alias("_later"))
        return join_lookup(rows, "order_id", later, "_id", how, F.col(PART) < F.col("_later"))

    def _report(self, groups: list[int] | None = None) -> DataFrame:
        """The newest report row of each customer, or of those in some buckets."""
        first = self.tables.read(REPORT_TABLE, groups).drop(PART)
        if CHANGES_TABLE not in self.tables.members():
            return first
        newest = Window.partitionBy("customer_id").orderBy(F.desc(PART))
        changed = self.tables.read(CHANGES_TABLE).withColumn("_place", F.row_number().over(newest)).where("_place = 1")
        if groups is not None:
            changed = changed.where(bucket_of("customer_id", self.buckets).isin(groups))
        return first.join(changed.select("customer_id"), "customer_id", "left_anti").unionByName(changed.select(*first.columns))

    def fact_table(self, release: int | None = None) -> DataFrame:
        return self._facts(release).select(*FACT_COLUMNS)

    def fact_changes(self, before: int, after: int) -> tuple[DataFrame, DataFrame]:
        """Fact rows of release ``before`` that a later delivery replaced up to ``after``, and the rows added since."""
        last = len(self.tables.members(before).get(DONE, []))
        gone = self._came_again(self._facts(before), "left_semi", after, last)
        return gone.select(*FACT_COLUMNS), self._facts(after).where(F.col(PART) > last).select(*FACT_COLUMNS)

    def customers(self, release: int | None = None) -> DataFrame:
        return self.tables.read(DIM_TABLE, release=release).select(*CUSTOMER_COLUMNS)

    def customer_changes(self, before: int, after: int) -> tuple[DataFrame, DataFrame]:
        """Customer rows stored for one of two releases only: those of ``before`` and those of ``after``."""
        gone, new = (self.tables.read(DIM_TABLE, release=a, besides=b) for a, b in ((before, after), (after, before)))
        return gone.select(*CUSTOMER_COLUMNS), new.select(*CUSTOMER_COLUMNS)

    def value_report(self) -> DataFrame:
        """The value report as it stands, highest value first."""
        return sort_by_lifetime_value(_public(self._report()).select(*CLV_REPORT.fieldNames()))

    def value_changes(self) -> DataFrame:
        """Per batch the customers it touched, with their figures right after it."""
        return _public(self.tables.read(CHANGES_TABLE)).select(
            "batch_no", "customer_id", "total_orders_placed", "lifetime_value_usd"
        )


SUMS = ["_rows", "_orders", "_usd", "_usd_big"]


def _signed_totals(fct: DataFrame, *within: str) -> DataFrame:
    """Rows, orders and dollars per customer (and ``within``), each row counting ``_sign`` times.

    Dollars are in fixed point, so taking an order away again leaves no trace.
    """
    sign = F.col("_sign")
    return fct.where(F.col("customer_id").isNotNull()).withColumn("_signed", F.col("usd_amount") * sign).groupBy("customer_id", *within).agg(
        F.sum(sign).alias("_rows"),
        F.sum(F.when(F.col("order_id").isNotNull(), sign).otherwise(0)).alias("_orders"),
        F.coalesce(fixed_sum("_signed"), F.lit(0).cast("decimal(38,6)")).alias("_usd"),
        F.coalesce(overflow_sum("_signed"), F.lit(0.0)).alias("_usd_big"),
    )


def _running_totals(rows: DataFrame) -> DataFrame:
    """Per delivery and customer it touches, what this and the deliveries before it change."""
    change = _signed_totals(rows, PART)
    so_far = Window.partitionBy("customer_id").orderBy(PART)  # at most one row per delivery
    return change.select(
        "customer_id", PART, *[F.sum(c).over(so_far).cast(change.schema[c].dataType).alias(c) for c in SUMS]
    )


def _add_totals(report: DataFrame, change: DataFrame) -> DataFrame:
    """The report rows of the customers that have a change, with it added; one per delivery."""
    renamed = change.select("customer_id", PART, *[F.col(c).alias(f"{c}_change") for c in SUMS])
    added = {c: (F.col(c) + F.col(f"{c}_change")).cast(report.schema[c].dataType).alias(c) for c in SUMS}
    joined = report.join(broadcast_if_small(renamed), "customer_id")
    return joined.select(*[added.get(c, F.col(c)) for c in report.columns], PART)


def _public(report: DataFrame) -> DataFrame:
    value = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(combine_sums("_usd", "_usd_big", zero_when_null=True))
    return report.withColumn("total_orders_placed", F.col("_orders")).withColumn("lifetime_value_usd", value)


def release_changes(orders: OrderTables, releases: list[int]) -> DataFrame:
    """Rows of both published tables per release, and what changed against the release before.

    ``releases`` are release numbers of the store, oldest first; they are
    reported as 1, 2 and so on.  Rows are compared as often as they occur:
    customers by id and signup day, orders by all columns but the dollars.
    Only the first release is counted in full; what changed since then gives
    the rows of the later ones.
    """
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    more = F.col("_more")
    parts = []
    for name, read, changed, keys in (
        (DIM_TABLE, orders.customers, orders.customer_changes, ["customer_id", "signup_date"]),
        (FCT_TABLE, orders.fact_table, orders.fact_changes, ORDER_COLUMNS),
    ):
        for place, number in enumerate(releases):
            if place:
                gone, new = changed(releases[place - 1], number)
                rows = gone.select(*keys, F.lit(-1).alias("_more")).unionByName(new.select(*keys, F.lit(1).alias("_more")))
                counts = rows.groupBy(*keys).agg(F.sum(more).alias("_more")).agg(
                    total(F.greatest(more, F.lit(0))).alias("rows_added"), total(F.greatest(-more, F.lit(0))).alias("rows_removed")
                )
            else:
                counts = read(number).agg(F.count(F.lit(1)).alias("rows_added"), F.lit(0).cast("long").alias("rows_removed"))
            parts.append(counts.select(F.lit(place + 1).alias("release"), F.lit(name).alias("table_name"), "*"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    so_far = Window.partitionBy("table_name").orderBy("release")  # one row per release
    return found.select(
        "release", "table_name", F.sum(F.col("rows_added") - F.col("rows_removed")).over(so_far).alias("row_count"),
        "rows_added", "rows_removed", (F.col("release") == len(releases)).alias("is_current"),
    )
