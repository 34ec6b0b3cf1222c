"""Readers for the raw sources: files (Parquet, ORC, CSV, JSON), catalog
tables and JDBC databases, always with the declared schema.

A reader never infers types.  It fails with an error naming the source when
the source is missing or lacks a required column, and it rejects a stored type
that cannot hold the declared values losslessly (a phone stored as a float has
already lost its leading zeros).  Required columns come first, cast only where
the widening is lossless; extra columns follow unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from valuetrail.sources.schemas import ORDER_ARRIVALS, SOURCES

FILE_FORMATS = ("parquet", "orc", "csv", "json")

# Options that make CSV lossless for text: RFC 4180 quoting (a quote inside a
# value is doubled), no trimming of surrounding white space, values spanning
# lines allowed, and NULL written as the marker \N so that it stays distinct
# from empty text (written as ""); a text that is exactly \N reads back NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}

_INTEGRAL = (LongType, IntegerType, ShortType, ByteType)


class SourceNotFoundError(FileNotFoundError):
    """A raw source does not exist."""


class SourceSchemaError(ValueError):
    """A raw source lacks a required column or stores it in an unusable type."""


def _lossless(stored: DataType, declared: DataType) -> bool:
    if isinstance(declared, StringType):
        return isinstance(stored, StringType)
    if isinstance(declared, LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, DoubleType):
        return isinstance(stored, (DoubleType, FloatType, IntegerType, ShortType, ByteType))
    return stored == declared


def conform(df: DataFrame, declared: StructType, source: str) -> DataFrame:
    """Put the declared columns first, in declared types; extras follow.

    Raises :class:`SourceSchemaError` naming the source for a missing column or
    a stored type that cannot carry the declared values unchanged.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SourceSchemaError(f"source {source} lacks required column(s): {', '.join(missing)}")
    wrong = [
        f"{f.name} is {stored[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if not _lossless(stored[f.name], f.dataType)
    ]
    if wrong:
        raise SourceSchemaError(f"source {source} has unusable column type(s): {'; '.join(wrong)}")
    required = [
        F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    extras = [F.col(name) for name in df.columns if name not in declared.fieldNames()]
    return df.select(*required, *extras)


def _csv_with_declared_types(df: DataFrame, declared: StructType) -> DataFrame:
    """CSV carries text only; cast the declared columns from their text."""
    return df.select(
        *[
            F.col(c).cast(declared[c].dataType).alias(c) if c in declared.fieldNames() else F.col(c)
            for c in df.columns
        ]
    )


def read_source(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one raw source with its declared schema.

    ``fmt`` is a file format (``location`` is then a path), ``"table"``
    (``location`` is a catalog table name, default ``name``) or ``"jdbc"``
    (``options`` carry ``url`` and ``dbtable`` plus, for large tables,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` so the
    read is split across executors).
    """
    declared = schema or SOURCES[name]
    opts = dict(options or {})
    if fmt == "table":
        table = location or name
        if not spark.catalog.tableExists(table):
            raise SourceNotFoundError(f"source {name} not found: table {table} does not exist")
        raw = spark.table(table)
    elif fmt == "jdbc":
        try:
            raw = spark.read.format("jdbc").options(**opts).load()
        except Exception as exc:
            raise SourceNotFoundError(f"source {name} not readable over JDBC: {exc}") from exc
    elif fmt in FILE_FORMATS:
        if not location:
            raise ValueError(f"source {name}: a location is required for format {fmt}")
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(**{**CSV_OPTIONS, "inferSchema": "false", **opts})
        else:
            reader = reader.options(**opts)
        try:
            raw = reader.load(location)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise SourceNotFoundError(f"source {name} not found at {location}") from exc
            raise
        if fmt == "csv":
            raw = _csv_with_declared_types(raw, declared)
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    return conform(raw, declared, name)


def source_location(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Conventional location of a source inside a folder: ``<dir>/<name>.<fmt>``."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


@dataclass(frozen=True)
class Sources:
    """The three raw sources of one run."""

    customers: DataFrame
    orders: DataFrame
    rates: DataFrame


def read_customers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, "raw_customers", source_location(source_dir, "raw_customers", fmt), fmt)


def read_orders(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, "raw_orders", source_location(source_dir, "raw_orders", fmt), fmt)


def read_arrivals(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Orders delivered after the first load, with the number of each arrival and its batch."""
    location = source_location(source_dir, "order_arrivals", fmt)
    return read_source(spark, "order_arrivals", location, fmt, schema=ORDER_ARRIVALS)


def read_rates(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_source(spark, "exchange_rates", source_location(source_dir, "exchange_rates", fmt), fmt)


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Sources:
    """Read ``raw_customers``, ``raw_orders`` and ``exchange_rates`` from a folder."""
    return Sources(
        read_customers(spark, source_dir, fmt),
        read_orders(spark, source_dir, fmt),
        read_rates(spark, source_dir, fmt),
    )
