"""Declared schemas of the three raw sources and the two published tables.

Every column is nullable: the raw feeds enforce no keys or constraints.  Text
stays text (phones and dates keep leading zeros and spaces), and a source may
carry extra columns, which pass through after the declared ones.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

RAW_CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("signup_date", StringType()),
    ]
)

RAW_ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("order_date", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate_to_usd", DoubleType()),
        StructField("date", StringType()),
    ]
)

ORDER_ARRIVALS = StructType(
    [StructField("arrival_no", LongType()), StructField("batch_no", LongType()), *RAW_ORDERS.fields]
)

DIM_CUSTOMERS = RAW_CUSTOMERS

FCT_ORDERS = StructType(RAW_ORDERS.fields + [StructField("usd_amount", DoubleType())])

CLV_REPORT = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("full_name", StringType()),
        StructField("total_orders_placed", LongType()),
        StructField("lifetime_value_usd", DoubleType()),
        StructField("customer_cohort", StringType()),
    ]
)

# Source name -> declared schema of its required columns.
SOURCES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "exchange_rates": EXCHANGE_RATES,
}

CUSTOMER_COLUMNS = RAW_CUSTOMERS.fieldNames()
ORDER_COLUMNS = RAW_ORDERS.fieldNames()
FACT_COLUMNS = FCT_ORDERS.fieldNames()
