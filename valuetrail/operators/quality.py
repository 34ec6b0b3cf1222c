"""Data-quality audit of the raw sources.

Ten numbered checks look at raw values, before any cleaning, and each returns
the offending rows.  The checks differ from the cleaning rules on purpose (a
tab-only email is not blank to the audit, but the cleaned email replaces it):
the audit reports what arrived.

Plans are shaped for large order tables:

* single-row checks on one table are fused into one aggregation pass;
* the orphan check never shuffles the orders: the distinct order customer ids
  (partially aggregated) are anti-joined to the customer ids, and the usually
  small set of unknown ids is broadcast back after a count proves it small;
* rate lookups use the reduced rate keys, broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuetrail.functions import BASE_CURRENCY, blank, is_unreadable_instant, leading_day, month_text
from valuetrail.operators.orders import is_valid_amount
from valuetrail.operators.sizing import broadcast_if_small
from valuetrail.session import StagedTables

CheckBuilder = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Check:
    """A numbered check: metadata plus a builder of its offending rows.

    The builder takes (customers, orders, rates) and returns a DataFrame.
    """

    check_id: int
    name: str
    dimension: str
    description: str
    build: CheckBuilder


# ---------------------------------------------------------------- conditions


def invalid_amount() -> Column:
    """Amount at most zero.  NULL and NaN (above every number) are not flagged."""
    return F.col("total_amount") <= 0


def bad_phone() -> Column:
    """A phone holding any character outside ASCII 0-9 (empty is not flagged)."""
    return F.col("phone").isNotNull() & F.col("phone").rlike("[^0-9]")


def rate_keys(rates: DataFrame) -> DataFrame:
    """Distinct raw (currency, date) keys of the rates, flagged ``_quoted``.

    A quote with a NULL rate still counts as a quote for the audit.
    """
    return (
        rates.where(F.col("currency").isNotNull() & F.col("date").isNotNull())
        .select(F.col("currency").alias("_q_currency"), F.col("date").alias("_q_date"))
        .distinct()
        .withColumn("_quoted", F.lit(True))
    )


def with_missing_rate_flag(orders: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Add ``_missing_rate``: raw currency not NULL, not exactly the base code,
    and no quote with the same raw currency and date (compared as text)."""
    keys = broadcast_if_small(rate_keys(rates))
    joined = orders.join(
        keys,
        (F.col("currency") == F.col("_q_currency")) & (F.col("order_date") == F.col("_q_date")),
        "left",
    )
    missing = (
        F.col("currency").isNotNull() & (F.col("currency") != base) & F.col("_quoted").isNull()
    )
    return joined.withColumn("_missing_rate", missing).drop("_q_currency", "_q_date", "_quoted")


def orphan_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-NULL order customer ids that no raw customer row carries."""
    ordering = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ordering.join(known, "customer_id", "left_anti")


def with_orphan_flag(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``_orphan``: customer_id NULL or unknown to the raw customers.

    When the unknown ids are few (the usual case) they are broadcast, so the
    orders are never shuffled; otherwise the orders join the known ids in a
    shuffled join that adaptive execution splits where a hot id skews it.
    """
    # Kept once: the size check and the join both read these ids.
    orphan_ids = StagedTables(orders.sparkSession, "orphans").keep(
        orphan_customer_ids(orders, customers).withColumn("_unknown", F.lit(True))
    )
    small = broadcast_if_small(orphan_ids)
    if small is orphan_ids:
        known = (
            customers.where(F.col("customer_id").isNotNull())
            .select("customer_id")
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        joined = orders.join(known, "customer_id", "left")
        return joined.select(*orders.columns, F.col("_known").isNull().alias("_orphan"))
    joined = orders.join(small, "customer_id", "left")
    return joined.select(
        *orders.columns,
        (F.col("customer_id").isNull() | F.col("_unknown").isNotNull()).alias("_orphan"),
    )


# ---------------------------------------------------------------- the checks


def dq_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Check 1: customer ids on more than one row, with their signup texts.

    NULL ids form one group.  signup_dates joins the non-NULL texts in
    ascending order with ``', '`` (NULL when all are NULL).
    """
    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.expr("listagg(signup_date, ', ') WITHIN GROUP (ORDER BY signup_date)").alias(
                "signup_dates"
            ),
        )
        .where(F.col("row_count") > 1)
    )


def dq_missing_email(customers: DataFrame) -> DataFrame:
    """Check 2: email NULL or blank (spaces only)."""
    return customers.where(blank("email")).select("customer_id", "full_name", "email")


def dq_phone_format(customers: DataFrame) -> DataFrame:
    """Check 3: phone with a character outside ASCII 0-9."""
    return customers.where(bad_phone()).select("customer_id", "phone")


def dq_missing_phone(customers: DataFrame) -> DataFrame:
    """Check 4: phone NULL or blank (spaces only); ``n/a`` is not blank."""
    return customers.where(blank("phone")).select("customer_id", "full_name", "phone")


def dq_invalid_amount(orders: DataFrame) -> DataFrame:
    """Check 5: amount zero or negative."""
    return orders.where(invalid_amount()).select(
        "order_id", "customer_id", "total_amount", "currency", "status"
    )


def dq_missing_currency(orders: DataFrame) -> DataFrame:
    """Check 6: currency NULL or blank (spaces only)."""
    return orders.where(blank("currency")).select(
        "order_id", "customer_id", "order_date", "total_amount", "currency"
    )


def dq_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Check 7: orders whose customer is NULL or unknown to the raw customers."""
    return (
        with_orphan_flag(orders.select("order_id", "customer_id", "order_date", "total_amount"), customers)
        .where(F.col("_orphan"))
        .drop("_orphan")
    )


def dq_missing_rate(orders: DataFrame, rates: DataFrame, *within: str) -> DataFrame:
    """Check 8: distinct non-base orders (per ``within``) with no quote for their raw currency and day."""
    candidates = orders.where(F.col("currency").isNotNull() & (F.col("currency") != BASE_CURRENCY))
    keys = broadcast_if_small(rate_keys(rates))
    unmatched = candidates.join(
        keys,
        (F.col("currency") == F.col("_q_currency")) & (F.col("order_date") == F.col("_q_date")),
        "left_anti",
    )
    return unmatched.select("order_id", "currency", "order_date", "total_amount", *within).distinct()


def dq_uncovered_currencies(orders: DataFrame, rates: DataFrame, *within: str) -> DataFrame:
    """Check 9: distinct raw order currencies (per ``within``) never quoted on any day."""
    ordered = orders.where(F.col("currency").isNotNull()).select(F.col("currency").alias("order_currency"), *within)
    quoted = rates.select(F.col("currency").alias("order_currency"))
    return ordered.distinct().join(quoted, "order_currency", "left_anti")


def dq_missing_order_date(orders: DataFrame) -> DataFrame:
    """Check 10: order date NULL or blank (spaces only); malformed dates pass."""
    return orders.where(blank("order_date")).select(
        "order_id", "customer_id", "order_date", "total_amount"
    )


# The ten checks: number, name, quality dimension and a short description.
CHECKS: tuple[Check, ...] = (
    Check(1, "dq_duplicate_customers", "Uniqueness", "Duplicate customer_id",
          lambda c, o, r: dq_duplicate_customers(c)),
    Check(2, "dq_missing_email", "Completeness", "Missing or blank email",
          lambda c, o, r: dq_missing_email(c)),
    Check(3, "dq_phone_format", "Validity", "Phone holds characters other than digits",
          lambda c, o, r: dq_phone_format(c)),
    Check(4, "dq_missing_phone", "Completeness", "Missing or blank phone",
          lambda c, o, r: dq_missing_phone(c)),
    Check(5, "dq_invalid_amount", "Validity", "Order amount zero or negative",
          lambda c, o, r: dq_invalid_amount(o)),
    Check(6, "dq_missing_currency", "Completeness", "Missing or blank currency",
          lambda c, o, r: dq_missing_currency(o)),
    Check(7, "dq_orphan_orders", "Referential integrity", "Order without a known customer",
          lambda c, o, r: dq_orphan_orders(o, c)),
    Check(8, "dq_missing_rate", "Consistency", "Non-USD order without a rate for its day",
          lambda c, o, r: dq_missing_rate(o, r)),
    Check(9, "dq_uncovered_currencies", "Consistency", "Order currency never quoted in the rates",
          lambda c, o, r: dq_uncovered_currencies(o, r)),
    Check(10, "dq_missing_order_date", "Completeness", "Missing or blank order date",
          lambda c, o, r: dq_missing_order_date(o)),
)

VIOLATION_COLUMNS = [
    ("customer_id", "bigint"),
    ("full_name", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("row_count", "bigint"),
    ("signup_dates", "string"),
    ("order_id", "bigint"),
    ("order_date", "string"),
    ("total_amount", "double"),
    ("currency", "string"),
    ("status", "string"),
    ("order_currency", "string"),
]


def _summary_rows(counts: DataFrame, checks: tuple[Check, ...]) -> DataFrame:
    """Turn one row of ``c<id>`` counts into one row per check."""
    parts = ", ".join(
        f"{c.check_id}, '{c.dimension}', '{c.description}', `c{c.check_id}`" for c in checks
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {parts}) AS (check_id, dimension, description, row_count)"
    ).select(
        F.col("check_id").cast("int"),
        "dimension",
        "description",
        F.col("row_count").cast("bigint"),
    )


def dq_summary(
    customers: DataFrame,
    orders: DataFrame,
    rates: DataFrame,
    extra_checks: tuple[Check, ...] = (),
) -> DataFrame:
    """One row per check with the number of rows it returns (zeros included).

    The customer row checks (2-4) share one pass over the customers.  Checks
    5, 6, 7 and 10 share one pass over the orders, aggregated per customer id
    before the orphan test so only one row per id meets the customer ids.
    Checks 1, 8 and 9 count their own (distinct) results.  Extra checks are
    counted from their rows.  Findings never fail the job.
    """
    customer_counts = customers.agg(
        F.count_if(blank("email")).alias("c2"),
        F.count_if(bad_phone()).alias("c3"),
        F.count_if(blank("phone")).alias("c4"),
    )
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(invalid_amount()).alias("_c5"),
        F.count_if(blank("currency")).alias("_c6"),
        F.count_if(blank("order_date")).alias("_c10"),
    )
    known = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    order_counts = per_customer.join(known, "customer_id", "left").agg(
        F.coalesce(F.sum("_c5"), F.lit(0)).alias("c5"),
        F.coalesce(F.sum("_c6"), F.lit(0)).alias("c6"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).alias("c7"),
        F.coalesce(F.sum("_c10"), F.lit(0)).alias("c10"),
    )

    def count_of(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    counts = customer_counts.select(
        count_of(dq_duplicate_customers(customers)).alias("c1"),
        "c2",
        "c3",
        "c4",
        *[order_counts.select(c).scalar().alias(c) for c in ("c5", "c6", "c7", "c10")],
        count_of(dq_missing_rate(orders, rates)).alias("c8"),
        count_of(dq_uncovered_currencies(orders, rates)).alias("c9"),
        *[count_of(c.build(customers, orders, rates)).alias(f"c{c.check_id}") for c in extra_checks],
    )
    return _summary_rows(counts, CHECKS + tuple(extra_checks)).orderBy("check_id")


def _tagged(rows: DataFrame, check: Check) -> DataFrame:
    """A check's result rows in the common violation layout."""
    return rows.select(
        F.lit(check.check_id).cast("int").alias("check_id"),
        F.lit(check.dimension).alias("dimension"),
        *[
            (F.col(name) if name in rows.columns else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in VIOLATION_COLUMNS
        ],
    )


# Columns each single-row check returns, as in its own result.
ROW_CHECK_COLUMNS = {
    2: ("customer_id", "full_name", "email"),
    3: ("customer_id", "phone"),
    4: ("customer_id", "full_name", "phone"),
    5: ("order_id", "customer_id", "total_amount", "currency", "status"),
    6: ("order_id", "customer_id", "order_date", "total_amount", "currency"),
    7: ("order_id", "customer_id", "order_date", "total_amount"),
    10: ("order_id", "customer_id", "order_date", "total_amount"),
}


def _row_check_pass(rows: DataFrame, conditions: dict[int, Column]) -> DataFrame:
    """All single-row checks of one table in one pass over it.

    Each row yields one output row per check it fails (``explode`` of the
    failing check ids), so the table is scanned once however many checks
    look at it; every check keeps only the columns it returns.
    """
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(i)) for i, cond in conditions.items()]))
    exploded = rows.select("*", F.explode(failing).alias("_check"))
    dimension = F.lit(None).cast("string")
    for check in CHECKS:
        if check.check_id in conditions:
            dimension = F.when(F.col("_check") == check.check_id, check.dimension).otherwise(dimension)
    out = []
    for name, dtype in VIOLATION_COLUMNS:
        owners = [i for i in conditions if name in ROW_CHECK_COLUMNS[i]]
        value = F.when(F.col("_check").isin(owners), F.col(name)) if owners and name in rows.columns else F.lit(None)
        out.append(value.cast(dtype).alias(name))
    return exploded.select(F.col("_check").cast("int").alias("check_id"), dimension.alias("dimension"), *out)


def dq_violations(
    customers: DataFrame,
    orders: DataFrame,
    rates: DataFrame,
    extra_checks: tuple[Check, ...] = (),
) -> DataFrame:
    """Every row any check returns, tagged with check_id and dimension.

    Columns a check does not return are NULL; values stay raw.  Checks 2-4
    share one pass over the customers and checks 5, 6, 7 and 10 one pass over
    the orders (with the orphan flag attached without shuffling the orders);
    checks 1, 8 and 9 aggregate and are added as their own parts, as are any
    extra checks.
    """
    by_id = {c.check_id: c for c in CHECKS}
    customer_rows = _row_check_pass(
        customers, {2: blank("email"), 3: bad_phone(), 4: blank("phone")}
    )
    order_rows = _row_check_pass(
        with_orphan_flag(orders, customers),
        {5: invalid_amount(), 6: blank("currency"), 7: F.col("_orphan"), 10: blank("order_date")},
    )
    parts = [
        _tagged(dq_duplicate_customers(customers), by_id[1]),
        customer_rows,
        order_rows,
        _tagged(dq_missing_rate(orders, rates), by_id[8]),
        _tagged(dq_uncovered_currencies(orders, rates), by_id[9]),
        *[_tagged(c.build(customers, orders, rates), c) for c in extra_checks],
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- row flags


def dq_order_flags(
    orders: DataFrame, customers: DataFrame, rates: DataFrame, keep_order_date: bool = False
) -> DataFrame:
    """Every raw order with the order checks it fails and whether cleaning drops it."""
    base = orders.select(
        "order_id", "customer_id", "order_date", "total_amount", "currency",
    )
    flagged = with_missing_rate_flag(with_orphan_flag(base, customers), rates)
    return flagged.select(
        "order_id",
        "customer_id",
        F.coalesce(invalid_amount(), F.lit(False)).alias("invalid_amount"),
        blank("currency").alias("missing_currency"),
        F.col("_orphan").alias("orphan"),
        F.col("_missing_rate").alias("missing_rate"),
        blank("order_date").alias("missing_order_date"),
        (~F.coalesce(is_valid_amount(), F.lit(False))).alias("rejected"),
        *(["order_date"] if keep_order_date else []),
    )


def dq_order_trend(orders: DataFrame, customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Order checks month by month (month of the valid day the order date begins with)."""
    flags = dq_order_flags(orders, customers, rates, keep_order_date=True)
    return (
        flags.withColumn("order_month", month_text(leading_day("order_date")))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if("invalid_amount").alias("invalid_amount"),
            F.count_if("missing_currency").alias("missing_currency"),
            F.count_if("orphan").alias("orphan"),
            F.count_if("missing_rate").alias("missing_rate"),
            F.count_if("missing_order_date").alias("missing_order_date"),
        )
    )


def customer_quality_flags(customers: DataFrame) -> DataFrame:
    """Per raw customer id: versions and which customer checks any version fails."""
    return customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.bool_or(blank("email")).alias("missing_email"),
        F.bool_or(bad_phone()).alias("bad_phone"),
        F.bool_or(blank("phone")).alias("missing_phone"),
        (F.count(F.lit(1)) > 1).alias("duplicate"),
    )


# ---------------------------------------------------------------- profiles


def dq_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row, with how many distinct whole rows they hold.

    Two aggregation levels: whole rows first (NULLs equal, NaN equal to NaN),
    then order ids; both aggregate partially before their shuffle.
    """
    per_row = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def dq_duplicate_rates(rates: DataFrame) -> DataFrame:
    """(currency, date) keys holding more than one quote, with their rate spread."""
    return (
        rates.groupBy("currency", "date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("rate_to_usd").alias("distinct_rates"),
            F.min("rate_to_usd").alias("min_rate"),
            F.max("rate_to_usd").alias("max_rate"),
        )
        .where(F.col("row_count") > 1)
    )


def rate_coverage(rates: DataFrame) -> DataFrame:
    """Per raw currency code: quotes, days covered, first and last day, NULL
    rates and days quoted more than once."""
    per_day = rates.groupBy("currency", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("rate_to_usd").isNull()).alias("_nulls")
    )
    return per_day.groupBy("currency").agg(
        F.sum("_rows").alias("quote_rows"),
        F.count("date").alias("quote_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_nulls").alias("null_rates"),
        F.count_if(F.col("date").isNotNull() & (F.col("_rows") > 1)).alias("repeated_days"),
    )


def validate_signup_dates(customers: DataFrame) -> DataFrame:
    """Raw rows whose non-empty signup text is neither a valid day nor date-time."""
    return customers.where(is_unreadable_instant("signup_date")).select("customer_id", "signup_date")
