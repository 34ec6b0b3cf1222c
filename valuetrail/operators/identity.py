"""Identity resolution: customer ids sharing a phone or an email form one identity.

Links come from shared standardized contact values.  Linking every pair of
ids that share a value would emit a quadratic number of edges for a popular
value, so each id is linked only to the smallest id holding the same value
(a star per value); the identities are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.functions import DEFAULT_EMAIL, exact_sum_or_zero, standardize_email, standardize_phone
from valuetrail.operators.components import component_roots


def contact_links(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """Star edges (``src``, ``dst``): each id to the smallest id sharing a contact value."""
    ids = customers.where(F.col("customer_id").isNotNull())
    phones = ids.select("customer_id", F.concat(F.lit("p:"), standardize_phone("phone")).alias("_key"))
    emails = ids.select(
        "customer_id", F.lower(standardize_email("email", default_email)).alias("_email")
    ).where(F.col("_email") != default_email.lower())
    keys = (
        phones.where(F.col("_key").isNotNull())
        .unionByName(emails.select("customer_id", F.concat(F.lit("e:"), "_email").alias("_key")))
        .distinct()
    )
    roots = keys.groupBy("_key").agg(F.min("customer_id").alias("_root"))
    return (
        keys.join(roots, "_key")
        .where(F.col("customer_id") != F.col("_root"))
        .select(F.col("customer_id").alias("src"), F.col("_root").alias("dst"))
        .distinct()
    )


def customer_identity_clusters(customers: DataFrame, default_email: str = DEFAULT_EMAIL) -> DataFrame:
    """customer_id, cluster_id (smallest id of its identity) and cluster_size."""
    nodes = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("node")
    ).distinct()
    roots = component_roots(contact_links(customers, default_email))
    labels = nodes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def identity_value_report(clusters: DataFrame, report: DataFrame) -> DataFrame:
    """Value totals per cluster, highest first; the report's row without a customer id is left out."""
    return (
        clusters.join(report, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("customer_id").alias("customers"),
            F.coalesce(F.sum("total_orders_placed"), F.lit(0)).alias("total_orders_placed"),
            exact_sum_or_zero("lifetime_value_usd").alias("lifetime_value_usd"),
            F.min("customer_cohort").alias("first_cohort"),
        )
        .orderBy(F.col("lifetime_value_usd").desc())
    )
