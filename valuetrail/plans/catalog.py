"""The refresh between named tables of the session's catalog.

Sources are read by name, whether they are tables or views, and both outputs
can be queried by name in SQL afterwards.  New contents are written to folders
of their own first; a name is only then pointed at its new folder, so a failed
run leaves the earlier tables as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuetrail.plans.refresh import DIM_TABLE, FCT_TABLE, assert_signup_dates_readable, dim_fct_for_write
from valuetrail.sources.sinks import table_location, write_table
from valuetrail.sources.tables import read_source

# The value report over the two named tables.  Amounts are summed in fixed
# point, so that totals do not depend on the order in which rows are met; what
# the fixed-point type cannot hold is added as a double.
CLV_REPORT_SQL = """
WITH priced AS (
  SELECT customer_id, order_id, usd_amount,
         CASE WHEN abs(usd_amount) < 1e31 THEN CAST(usd_amount AS DECIMAL(38, 6)) END AS fixed
  FROM {fct_orders}
  WHERE customer_id IS NOT NULL
), totals AS (
  SELECT customer_id,
         count(order_id) AS orders,
         CAST(sum(fixed) AS DOUBLE) AS fixed_sum,
         sum(usd_amount - coalesce(CAST(fixed AS DOUBLE), 0)) AS rest
  FROM priced
  GROUP BY customer_id
)
SELECT d.customer_id,
       d.full_name,
       coalesce(t.orders, 0) AS total_orders_placed,
       coalesce(t.fixed_sum + t.rest, t.fixed_sum, t.rest, 0) AS lifetime_value_usd,
       date_format(try_cast(d.signup_date AS DATE), 'yyyy-MM') AS customer_cohort
FROM {dim_customers} d
LEFT JOIN totals t ON d.customer_id = t.customer_id
ORDER BY lifetime_value_usd DESC, d.customer_id ASC NULLS LAST
"""


def point_table_at(spark: SparkSession, name: str, location: str) -> None:
    """Make ``name`` stand for the Parquet files at ``location``, in place of what it stood for.

    Files of the earlier table stay.  The catalog would delete those of a
    managed table, so such a table is refused.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table, whose files would be deleted; drop or rename it first")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")


def refresh_catalog(spark: SparkSession, output_root: str, database: str | None = None) -> DataFrame:
    """Replace ``dim_customers`` and ``fct_orders`` from the sources of the catalog; return the value report.

    Reads ``raw_customers``, ``raw_orders`` and ``exchange_rates`` of
    ``database`` (default: the current one, or temporary views) and checks them
    before anything is written.  The tables' files go to new folders under
    ``output_root``, which must not hold tables of an earlier run.
    """
    named = lambda table: f"{database}.{table}" if database else table
    customers, orders, rates = (
        read_source(spark, name, named(name), "table") for name in ("raw_customers", "raw_orders", "exchange_rates")
    )
    assert_signup_dates_readable(customers)
    outputs = dict(zip((DIM_TABLE, FCT_TABLE), dim_fct_for_write(customers, orders, rates)))
    for name, rows in outputs.items():
        write_table(rows, table_location(output_root, name))
    for name in outputs:
        point_table_at(spark, named(name), table_location(output_root, name))
    return spark.sql(CLV_REPORT_SQL.format(dim_customers=named(DIM_TABLE), fct_orders=named(FCT_TABLE)))
