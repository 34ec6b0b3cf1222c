"""Structured Streaming versions of the cleaning and reporting jobs.

Sources are folders of Parquet files read with the declared schema; each
micro-batch takes the files that arrived (``max_files_per_trigger`` bounds a
batch).  Exchange rates are a static table, reduced and size-checked once,
then joined to every batch.  Progress lives in a checkpoint folder, and every
sink is idempotent per batch id, so a restart after a stop replays at most the
unfinished batch and neither loses nor repeats rows:

* appended facts use Spark's file sink, whose commit log makes it exactly-once;
* running aggregates emit changed keys per batch (update mode) into an
  append-only log, one folder per batch id overwritten on replay; the current
  value of a key is its row from the latest batch;
* the customer dimension is merged per batch into a versioned table.

No watermark is set: a late order updates its day however late it arrives,
and state is bounded by the number of distinct order days and customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from valuetrail.functions import blank, combine_sums, fixed_sum, overflow_sum
from valuetrail.operators.orders import clean_orders, rate_lookup
from valuetrail.operators.quality import invalid_amount
from valuetrail.operators.sizing import broadcast_if_small
from valuetrail.plans.incremental import dimension_view, merge_customers, read_version
from valuetrail.sources.schemas import FACT_COLUMNS, RAW_CUSTOMERS, RAW_ORDERS
from valuetrail.sources.sinks import nan_to_null, read_table


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output table and its progress."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str) -> StreamPaths:
        return cls(f"{root}/{name}", f"{root}/_checkpoints/{name}")


def stream_source(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``.

    A single file is streamed too: as the only file of its folder that counts.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(path) and system.getFileStatus(path).isFile():
        folder, file_glob = path.getParent().toString(), path.getName()
    reader: DataStreamReader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def order_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None):
    return stream_source(spark, folder, RAW_ORDERS, file_glob, max_files)


def customer_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None):
    return stream_source(spark, folder, RAW_CUSTOMERS, file_glob, max_files)


def _run_to_end(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _static_lookup(rates: DataFrame) -> DataFrame:
    return broadcast_if_small(rate_lookup(rates))


# ------------------------------------------------------------------ facts


def stream_clean_orders(orders: DataFrame, rates: DataFrame, paths: StreamPaths) -> DataFrame:
    """Clean each arriving order and append it to the fact table; return the table."""
    facts = nan_to_null(clean_orders(orders, rates, lookup=_static_lookup(rates))).select(*FACT_COLUMNS)
    _run_to_end(
        facts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.table)
    )
    return read_table(orders.sparkSession, paths.table)


# ------------------------------------------------------------------ running aggregates


def _update_log_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id:010d}")

    return write


def _latest_per_key(running: DataFrame, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key in an update log: its row of the latest batch.

    Before the first batch there is no log, which counts as an empty one.
    """
    spark = running.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        log = spark.read.parquet(table)
    else:
        log = spark.createDataFrame([], running.schema).withColumn("batch_id", F.lit(0))
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _run_update_log(aggregated: DataFrame, paths: StreamPaths) -> None:
    _run_to_end(
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_update_log_writer(paths.table))
    )


def stream_customer_value(orders: DataFrame, rates: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running order count and dollar value per customer id (NULL one group)."""
    facts = clean_orders(orders, rates, lookup=_static_lookup(rates))
    running = facts.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        fixed_sum("usd_amount").alias("_usd"),
        overflow_sum("usd_amount").alias("_usd_big"),
    )
    _run_update_log(running, paths)
    current = _latest_per_key(running, paths.table, ["customer_id"], ["orders", "_usd", "_usd_big"])
    return current.select(
        "customer_id", "orders", combine_sums("_usd", "_usd_big", zero_when_null=True).alias("usd_value")
    )


def stream_daily_revenue(orders: DataFrame, rates: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running orders, dollars and unpriced orders per stored order_date text."""
    facts = clean_orders(orders, rates, lookup=_static_lookup(rates))
    running = facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        fixed_sum("usd_amount").alias("_usd"),
        overflow_sum("usd_amount").alias("_usd_big"),
        F.count_if(F.col("usd_amount").isNull()).alias("unpriced_orders"),
    )
    _run_update_log(running, paths)
    current = _latest_per_key(
        running, paths.table, ["order_date"], ["orders", "_usd", "_usd_big", "unpriced_orders"]
    )
    return current.select(
        "order_date",
        "orders",
        combine_sums("_usd", "_usd_big", zero_when_null=True).alias("usd_value"),
        "unpriced_orders",
    )


def _check_rows(flags: dict[int, Column]) -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(i).alias("check_id"), f.cast("int").alias("hit")) for i, f in flags.items()])
    )


def stream_dq_order_counts(orders: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running counts of the single-table order checks 5, 6 and 10.

    Every order contributes one row per check (0 or 1), so all three checks
    appear from the first batch on, zeros included.
    """
    flags = {5: F.coalesce(invalid_amount(), F.lit(False)), 6: blank("currency"), 10: blank("order_date")}
    running = (
        orders.select(_check_rows(flags).alias("c"))
        .groupBy(F.col("c.check_id").alias("check_id"))
        .agg(F.sum("c.hit").cast("bigint").alias("row_count"))
    )
    _run_update_log(running, paths)
    current = _latest_per_key(running, paths.table, ["check_id"], ["row_count"])
    checks = orders.sparkSession.createDataFrame([(i,) for i in flags], "check_id int")
    return checks.join(current, "check_id", "left").select(
        "check_id", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count")
    )


# ------------------------------------------------------------------ dimension


def stream_latest_customers(customers: DataFrame, paths: StreamPaths) -> DataFrame:
    """Merge each batch of raw customer versions into the versioned dimension."""
    spark = customers.sparkSession
    last: dict[str, int] = {}

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_customers(spark, batch, paths.table, batch_id)
        last["version"] = batch_id

    _run_to_end(
        customers.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    )
    version = last.get("version")
    if version is None:
        version = _latest_version(spark, paths.table)
    return dimension_view(read_version(spark, paths.table, version))


def _latest_version(spark: SparkSession, table: str) -> int:
    """Newest committed version of a versioned table (after a restart with no new data)."""
    versions = spark.read.parquet(table).select("v").distinct().agg(F.max("v")).scalar()
    return int(spark.range(1).select(versions).first()[0])
