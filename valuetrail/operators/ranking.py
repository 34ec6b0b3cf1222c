"""Exact global positions without funnelling rows through one task.

A window with no PARTITION BY sends every row to a single task.  Instead the
rows are range-partitioned on the sort key and sorted inside each partition;
``monotonically_increasing_id`` then holds the partition index in its upper
bits and the position inside the partition in its lower 33 bits.  Counting
rows per partition gives one small row per partition, whose running total is
each partition's offset.  The sorted data is checkpointed first so both passes
see exactly the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuetrail.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` (1-based position in ``order``) and ``_total`` (row count).

    ``order`` must be a total order (end it with a unique key) for the
    positions to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    frozen = ranged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    per_part = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a bounded table, safe to order without a key
    # and to broadcast.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    positioned = frozen.join(F.broadcast(offsets), part == F.col("_part"))
    return positioned.withColumn(
        name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    ).drop("_mid", "_part", "_offset")


def with_next_row(df: DataFrame, order: list[Column], values: list[str], name: str = "following") -> DataFrame:
    """Add ``name``, a struct of ``values`` from the next row in ``order`` (NULL on the last row).

    Rows are range-partitioned and sorted once.  A window looks ahead inside
    each partition, and the last row of a partition takes the first row of the
    next one from a table with one row per partition.
    """
    checkpoint_root(df.sparkSession)
    frozen = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .checkpoint(eager=True)
    )
    here = F.struct(*values)
    firsts = frozen.groupBy("_part").agg(F.min_by(here, F.col("_mid")).alias("_first"))
    # One row per partition: a bounded table.
    after = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_after"))
    inside = F.lead(here).over(Window.partitionBy("_part").orderBy("_mid"))
    return (
        frozen.withColumn(name, inside)
        .join(F.broadcast(after), "_part")
        .withColumn(name, F.coalesce(name, "_after"))
        .drop("_mid", "_part", "_after")
    )


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of a 1-based position among ``total`` rows.

    Buckets are consecutive, their sizes differ by at most one and the larger
    ones come first; with fewer rows than buckets only the first numbers occur.
    """
    size = F.floor(total / buckets)
    rem = total % buckets
    big = rem * (size + 1)
    return F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1).otherwise(
        rem + F.floor((position - big - 1) / size) + 1
    ).cast("int")
