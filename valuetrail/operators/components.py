"""Connected components of a large graph by alternating star contractions.

Each round points every node's larger neighbours at the smallest node in
sight (large star) and then every node's smaller neighbours at the smallest
of them (small star).  Distances halve, so the rounds grow with the logarithm
of the longest chain, not with its length.  When nothing changes, each
component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.session import StagedTables


def component_roots(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node of its component).

    ``edges`` has ``src`` and ``dst``, of one orderable type; links hold in
    both directions, and self-links, repeats and NULL ends are ignored.  Every
    linked node that is not its component's root gets one row.
    """
    staged = StagedTables(edges.sparkSession, "components")
    links = staged.keep(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .distinct()
    )
    before = _signature(links)
    while before[0]:
        links = staged.keep(_small_star(_large_star(links)))
        staged.drop_all_but_last()
        after = _signature(links)
        if after == before:
            break
        before = after
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of itself and its neighbours."""
    smallest = links.groupBy("node").agg(F.min("root").alias("least"))
    return (
        links.join(smallest.withColumnRenamed("node", "root"), "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (
        links.join(smallest, "node")
        .where(F.col("root") != F.col("least"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )
    return smallest.select("node", F.col("least").alias("root")).unionByName(moved).distinct()


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, equal for equal link tables."""
    digest = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(digest)).first())
