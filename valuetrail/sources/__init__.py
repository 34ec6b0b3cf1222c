"""Declared schemas, source readers and table sinks."""

from valuetrail.sources.schemas import (
    CLV_REPORT,
    DIM_CUSTOMERS,
    EXCHANGE_RATES,
    FCT_ORDERS,
    RAW_CUSTOMERS,
    RAW_ORDERS,
    SOURCES,
)
from valuetrail.sources.sinks import (
    OutputIsInputError,
    read_table,
    table_location,
    write_table,
)
from valuetrail.sources.tables import (
    SourceNotFoundError,
    Sources,
    SourceSchemaError,
    read_customers,
    read_orders,
    read_rates,
    read_source,
    read_sources,
    source_location,
)

__all__ = [
    "CLV_REPORT",
    "DIM_CUSTOMERS",
    "EXCHANGE_RATES",
    "FCT_ORDERS",
    "OutputIsInputError",
    "RAW_CUSTOMERS",
    "RAW_ORDERS",
    "SOURCES",
    "SourceNotFoundError",
    "SourceSchemaError",
    "Sources",
    "read_customers",
    "read_orders",
    "read_rates",
    "read_source",
    "read_sources",
    "read_table",
    "source_location",
    "table_location",
    "write_table",
]
