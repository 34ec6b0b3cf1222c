"""Customer operators: latest-version deduplication, the cleaned dimension,
version ranking and contact history.

A customer arrives in several versions; the one with the latest signup
instant wins whole.  Deduplication is ``row_number() == 1`` per customer_id,
which Spark plans as a partial top-1 before the shuffle (WindowGroupLimit):
every map task forwards at most one row per id, so a hot id cannot swamp the
task that finishes its group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.functions import (
    DEFAULT_EMAIL,
    day_text,
    parse_instant,
    parse_instant_strict,
    standardize_email,
    standardize_phone,
)
from valuetrail.operators.ranking import with_global_position
from valuetrail.sources.schemas import CUSTOMER_COLUMNS

TS = "_signup_ts"


def _extras(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in CUSTOMER_COLUMNS and c != TS]


def with_signup_instant(customers: DataFrame, strict: bool = True) -> DataFrame:
    """Add the signup instant (TIMESTAMP_NTZ) as a helper column.

    With ``strict`` an unreadable non-empty signup text fails the query; it is
    evaluated on every row, so a bad date on a losing version fails it too.
    """
    parse = parse_instant_strict if strict else parse_instant
    return customers.withColumn(TS, parse(F.col("signup_date")))


def latest_first(*tie_break: Column) -> list[Column]:
    """Ordering that puts the latest instant first and undated rows last."""
    return [F.col(TS).desc_nulls_last(), *tie_break]


def keep_first_per_customer(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of each customer id in ``order``; all columns stay, whatever their names."""
    w = Window.partitionBy("customer_id").orderBy(*order)
    place = _free_name(df, "_rn")
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) == 1).drop(place)


def _free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores ahead until no column is called so."""
    while name in df.columns:
        name = f"_{name}"
    return name


def _aside(customers: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The rows with an extra column named like the signup instant set aside, and how to name it back."""
    if TS not in customers.columns:
        return customers, lambda df: df
    other = _free_name(customers, TS)
    return customers.withColumnRenamed(TS, other), lambda df: df.withColumnRenamed(other, TS)


def dedup_latest_customer(customers: DataFrame) -> DataFrame:
    """One raw row per customer_id (NULL ids form one group), values unchanged.

    Ties on the winning instant are settled by the raw name, email, phone and
    signup text, ascending with NULLs last, so the result is repeatable.
    """
    customers, name_back = _aside(customers)
    ranked = with_signup_instant(customers)
    order = latest_first(
        *[F.col(c).asc_nulls_last() for c in ("full_name", "email", "phone", "signup_date")]
    )
    return name_back(keep_first_per_customer(ranked, order).drop(TS))


def clean_customers(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """The customer dimension: latest version per id, standardized.

    phone keeps its Unicode digits (NULL when none), email is stripped and
    defaulted, and signup_date becomes the winning instant's ``yyyy-MM-dd``.
    Ties are settled on the standardized values, so two tied versions that
    standardize alike give the same row whichever is picked.
    """
    customers, name_back = _aside(customers)
    std = (
        with_signup_instant(customers)
        .withColumn("email", standardize_email("email", default_email))
        .withColumn("phone", standardize_phone("phone"))
    )
    order = latest_first(
        F.col("full_name").asc_nulls_last(), F.col("email").asc(), F.col("phone").asc_nulls_last()
    )
    latest = keep_first_per_customer(std, order)
    return name_back(latest.select(
        "customer_id",
        "full_name",
        "email",
        "phone",
        day_text(TS).alias("signup_date"),
        *_extras(customers),
    ))


def customer_versions(customers: DataFrame) -> DataFrame:
    """Every raw row plus ``versions`` and ``recency_rank`` within its id.

    recency_rank is 1 plus the number of distinct instants of the id later
    than the row's; undated rows share the last rank.  The rank is computed on
    the distinct (id, instant) pairs, a partially aggregated and much smaller
    set than the rows.  Those pairs are numbered by one range-partitioned sort
    on (id, instant descending), not a window per id, so an id with a great
    many instants is spread over several tasks; an id's rank is its pair's
    number minus the first number of the id.  Ranks join back on both keys
    (NULL-safe).
    """
    rows = with_signup_instant(customers)
    instants = rows.groupBy("customer_id", TS).agg(F.count(F.lit(1)).alias("_rows"))
    placed = with_global_position(
        instants, [F.col("customer_id").asc_nulls_first(), F.col(TS).desc_nulls_last()], "_pos"
    )
    per_id = placed.groupBy("customer_id").agg(
        F.min("_pos").alias("_first"), F.sum("_rows").alias("versions")
    )
    ranked = placed.join(
        per_id.withColumnRenamed("customer_id", "_id"),
        F.col("customer_id").eqNullSafe(F.col("_id")),
    ).select(
        F.col("customer_id").alias("_cid"),
        F.col(TS).alias("_ts"),
        "versions",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("recency_rank"),
    )
    joined = rows.join(
        ranked,
        F.col("customer_id").eqNullSafe(F.col("_cid")) & F.col(TS).eqNullSafe(F.col("_ts")),
        "inner",
    )
    return joined.select(*customers.columns, "versions", "recency_rank")


def contact_history(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """Per customer id with several versions: how many distinct standardized
    phones and emails, and raw names, its versions carry."""
    std = customers.select(
        "customer_id",
        "full_name",
        standardize_phone("phone").alias("phone_std"),
        standardize_email("email", default_email).alias("email_std"),
    )
    return (
        std.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("phone_std").alias("phones"),
            F.countDistinct("email_std").alias("emails"),
            F.countDistinct("full_name").alias("names"),
        )
        .where(F.col("versions") > 1)
    )


def phone_standardization(customers: DataFrame) -> DataFrame:
    """customer_id, raw phone and its standardized digits, for every raw row."""
    return customers.select("customer_id", "phone", standardize_phone("phone").alias("phone_std"))


def email_standardization(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """customer_id, raw email and its standardized form, for every raw row."""
    return customers.select(
        "customer_id", "email", standardize_email("email", default_email).alias("email_std")
    )


def signup_parsing(customers: DataFrame) -> DataFrame:
    """customer_id, raw signup text and its instant; unreadable text fails."""
    return customers.select(
        "customer_id", "signup_date", parse_instant_strict(F.col("signup_date")).alias("signup_ts")
    )


def signup_day_formatting(customers: DataFrame) -> DataFrame:
    """customer_id, raw signup text and the ``yyyy-MM-dd`` day of its instant."""
    return customers.select(
        "customer_id",
        "signup_date",
        day_text(parse_instant_strict(F.col("signup_date"))).alias("signup_day"),
    )


def signup_cohorts(customers: DataFrame) -> DataFrame:
    """customer_id, raw signup text and its ``yyyy-MM`` cohort; never fails."""
    return customers.select(
        "customer_id",
        "signup_date",
        F.date_format(parse_instant(F.col("signup_date")), "yyyy-MM").alias("cohort"),
    )


def distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """The distinct customer ids (NULL, if present, once)."""
    return customers.select("customer_id").distinct()
