"""Auditing orders delivery by delivery, without reading earlier deliveries again.

Of every delivery the ledger keeps the number of findings per check, and for
the checks whose findings are distinct (orders without a rate, currencies never
quoted) the findings themselves.  A later total is the sum of what each
delivery added: rows for most checks, and for these two only findings that no
earlier delivery had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.functions import blank
from valuetrail.operators.quality import dq_missing_rate, dq_uncovered_currencies, invalid_amount, with_orphan_flag
from valuetrail.session import StagedTables
from valuetrail.sources.releases import PART, ReleasedTables

COUNTS, FINDINGS = "delivery_counts", "delivery_findings"
DISTINCT_CHECKS = (8, 9)


def audit_delivery(
    tables: ReleasedTables, delivery: int, orders: DataFrame, customers: DataFrame, rates: DataFrame
) -> None:
    """Run the order checks 5 to 10 on one delivery and add its findings to the ledger."""
    audit_deliveries(tables, [delivery], orders.withColumn(PART, F.lit(delivery).cast("int")), customers, rates)


def audit_deliveries(
    tables: ReleasedTables, deliveries: list[int], orders: DataFrame, customers: DataFrame, rates: DataFrame
) -> None:
    """Audit deliveries in rising order; ``part`` is the delivery of each order.

    All of them share one pass over their orders and the customers.  A delivery
    that the ledger knows is not audited again, so it counts once.
    """
    done, spark = tables.done(), orders.sparkSession
    waiting = sorted(number for number in deliveries if str(number) not in done)
    if not waiting:
        return
    orders = orders.where(F.col(PART).isin(waiting))
    flags = {5: invalid_amount(), 6: blank("currency"), 7: F.col("_orphan"), 10: blank("order_date")}
    rows = with_orphan_flag(orders, customers).groupBy(PART).agg(*[F.count_if(flag).alias(str(i)) for i, flag in flags.items()])
    per_row = rows.select(PART, F.explode(F.array(*[
        F.struct(F.lit(i).alias("check_id"), F.col(str(i)).alias("row_count"), F.col(str(i)).alias("new_count"))
        for i in flags
    ])).alias("c")).select("c.*", PART)
    # Equal findings have equal JSON, whatever columns a check returns.
    found = [
        df.select(
            F.lit(i).alias("check_id"),
            F.to_json(F.struct(*[c for c in df.columns if c != PART]), {"ignoreNullFields": "false"}).alias("finding"),
            PART,
        )
        for i, df in zip(DISTINCT_CHECKS, (dq_missing_rate(orders, rates, PART), dq_uncovered_currencies(orders, rates, PART)))
    ]
    staged = StagedTables(spark, "delivery-audit")
    found = staged.keep(found[0].unionByName(found[1]))
    new = found.groupBy("check_id", "finding").agg(F.min(PART).alias(PART))
    if FINDINGS in tables.members():
        new = new.join(tables.read(FINDINGS), ["check_id", "finding"], "left_anti")
    new = staged.keep(new)
    count = lambda df, name: df.groupBy("check_id", PART).agg(F.count(F.lit(1)).alias(name))
    distinct = count(found, "row_count").join(count(new, "new_count"), ["check_id", PART], "left")
    checks = spark.createDataFrame([(i, number) for number in waiting for i in (*flags, *DISTINCT_CHECKS)], f"check_id int, {PART} int")
    counts = checks.join(per_row.unionByName(distinct), ["check_id", PART], "left").na.fill(0)
    tables.publish_steps(
        {COUNTS: counts.select("check_id", "row_count", "new_count", PART), FINDINGS: new},
        {number: str(number) for number in waiting},
    )


def delivery_totals(tables: ReleasedTables) -> DataFrame:
    """Findings per delivery and check, and those of all deliveries up to it taken together."""
    so_far = Window.partitionBy("check_id").orderBy(PART)  # one row per delivery
    return tables.read(COUNTS).select(
        F.col(PART).cast("long").alias("delivery"),
        "check_id",
        "row_count",
        F.sum("new_count").over(so_far).alias("total_count"),
    )
