"""Pricing orders while orders and exchange rates both keep arriving.

Orders are stored as they come, priced with the quotes known by then.  Quotes
are stored too, and every batch of them prices the stored orders again that it
matches, so an order that waits for its quote is shown unconverted meanwhile.
Each batch is one release of the store that also names the batch: a restart
that repeats the last batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuetrail.operators.orders import clean_orders
from valuetrail.plans.late_rates import FCT_TABLE, correct_late_rates, fact_table, order_month
from valuetrail.session import StagedTables
from valuetrail.sources.releases import PART, ReleasedTables
from valuetrail.sources.schemas import EXCHANGE_RATES
from valuetrail.sources.sinks import nan_to_null

QUOTES_TABLE = "exchange_rates"


def known_quotes(tables: ReleasedTables) -> DataFrame:
    """The quotes that have arrived so far."""
    if QUOTES_TABLE not in tables.members():
        return tables.spark.createDataFrame([], EXCHANGE_RATES)
    return tables.read(QUOTES_TABLE).select(*EXCHANGE_RATES.fieldNames())


def price_arrivals(orders: DataFrame, quotes: DataFrame, tables: ReleasedTables, checkpoint: str) -> DataFrame:
    """Read both streams to their end and return the fact table.

    Both go through one query, so a batch holds whatever came of either.  How
    they interleave makes no difference in the end: an order's dollars always
    follow from all quotes of its currency and day.
    """
    tagged = orders.select(F.struct("*").alias("order"), F.lit(None).cast(EXCHANGE_RATES).alias("quote")).unionByName(
        quotes.select(F.lit(None).cast(orders.schema).alias("order"), F.struct("*").alias("quote"))
    )

    def bring_in(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in tables.done():
            return
        arrived = batch.where(F.col("order").isNotNull()).select("order.*")
        late = StagedTables(tables.spark, "late-quotes").keep(batch.where(F.col("quote").isNotNull()).select("quote.*"))
        known = known_quotes(tables).unionByName(late)
        # Stored orders first; doing this again after a stop gives the same amounts.
        if FCT_TABLE in tables.members() and not late.isEmpty():
            correct_late_rates(tables, known, late)
        added = nan_to_null(clean_orders(arrived, known)).withColumn(PART, order_month("order_date"))
        tables.publish(
            {FCT_TABLE: added, QUOTES_TABLE: late.withColumn(PART, F.lit(0))},
            parts={FCT_TABLE: [], QUOTES_TABLE: []},
            step=str(batch_id),
            steps_kept=1,  # a restart repeats no more than the last batch
        )

    query = (
        tagged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(bring_in)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return fact_table(tables)
