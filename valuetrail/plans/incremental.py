"""Incremental maintenance of the customer dimension without a full rebuild.

Without a transactional table format a table cannot be rewritten while it is
read, so incrementally maintained tables are versioned: each merge reads
version ``n - 1`` and writes version ``n`` as a new folder ``v=<n>``.  A merge
that is run again for the same ``n`` rewrites the same folder from the same
inputs, so reruns and streaming replays change nothing; readers take the
version they were told is complete.

``merge_customers`` keeps, per customer id, the version with the latest
signup instant seen so far (an undated version never replaces a dated one),
standardized as in the full dimension build.  Only the ids a batch carries
are ranked again; every other stored row is copied as it is.  The instant is stored beside
the public columns (``_signup_ts``) so later batches compare instants, not
day texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuetrail.functions import DEFAULT_EMAIL, day_text, standardize_email, standardize_phone
from valuetrail.operators.customers import TS, keep_first_per_customer, latest_first, with_signup_instant
from valuetrail.operators.sizing import broadcast_if_small
from valuetrail.sources.schemas import CUSTOMER_COLUMNS
from valuetrail.sources.sinks import read_table, write_table


def version_location(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:010d}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return read_table(spark, version_location(root, version))


def _standardized_versions(customers: DataFrame, default_email: str) -> DataFrame:
    """Raw versions as stored rows: standardized contact details plus the instant."""
    return with_signup_instant(customers).select(
        "customer_id",
        "full_name",
        standardize_email("email", default_email).alias("email"),
        standardize_phone("phone").alias("phone"),
        day_text(TS).alias("signup_date"),
        TS,
    )


def merge_customers(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    version: int,
    default_email: str = DEFAULT_EMAIL,
) -> None:
    """Merge one batch of raw customer versions into version ``version``.

    Version 0 is the first batch alone.  Ties on the instant are settled as
    in the full build (name, email, phone ascending), so the merged table
    equals a full rebuild over all rows seen so far.
    """
    incoming = _standardized_versions(batch, default_email)
    order = latest_first(
        F.col("full_name").asc_nulls_last(), F.col("email").asc(), F.col("phone").asc_nulls_last()
    )
    location = version_location(root, version)
    write_table(merged_customers(spark, incoming, root, version, order), location)


def merged_customers(
    spark: SparkSession, incoming: DataFrame, root: str, version: int, order: list[Column]
) -> DataFrame:
    """Version ``version`` of the merged table: stored version ``version - 1``
    with the standardized ``incoming`` rows contesting their ids."""
    if version == 0:
        return keep_first_per_customer(incoming, order)
    previous = read_version(spark, root, version - 1).select(*incoming.columns)
    # Only ids the batch carries can change.  Their ids are usually few and
    # are then broadcast, so the stored rows of every other id are copied
    # through without a shuffle; only the contested ids are ranked again.
    touched = broadcast_if_small(
        incoming.select(F.col("customer_id").alias("_id")).distinct()
    )
    same_id = F.col("customer_id").eqNullSafe(F.col("_id"))
    untouched = previous.join(touched, same_id, "left_anti")
    contested = previous.join(touched, same_id, "left_semi").unionByName(incoming)
    return untouched.unionByName(keep_first_per_customer(contested, order))


def dimension_view(stored: DataFrame) -> DataFrame:
    """The public dimension columns of a merged customer table."""
    return stored.select(*CUSTOMER_COLUMNS)


def merge_customer_batches(
    spark: SparkSession, batches: list[DataFrame], root: str, default_email: str = DEFAULT_EMAIL
) -> DataFrame:
    """Merge batches in order; return the final dimension."""
    for version, batch in enumerate(batches):
        merge_customers(spark, batch, root, version, default_email)
    return dimension_view(read_version(spark, root, len(batches) - 1))
