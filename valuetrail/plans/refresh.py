"""The full refresh and the jobs that publish its tables.

``etl_refresh`` reads the three raw sources with their declared schemas,
validates every signup date before the first write, then replaces
``dim_customers`` and ``fct_orders``.  Each write is one distributed job; a
rerun over the same inputs rebuilds both tables completely, which is also how
a failed or stopped run is recovered.  The row-count report observes the
refresh's own reads and writes (``DataFrame.observe``) instead of extra scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from valuetrail.operators.customers import clean_customers
from valuetrail.operators.orders import clean_orders
from valuetrail.operators.quality import validate_signup_dates
from valuetrail.operators.reports import clv_report
from valuetrail.sources.schemas import SOURCES
from valuetrail.sources.sinks import nan_to_null, read_table, table_location, write_table
from valuetrail.sources.tables import (
    CSV_OPTIONS,
    FILE_FORMATS,
    SourceNotFoundError,
    read_source,
    source_location,
)

DIM_TABLE = "dim_customers"
FCT_TABLE = "fct_orders"
REPORT_TABLE = "clv_report"


class UnreadableSignupDateError(ValueError):
    """Raw customers hold signup text the refresh cannot read."""


@dataclass(frozen=True)
class RefreshResult:
    """Where a refresh wrote, and what it read and produced (observed counts)."""

    dim_location: str
    fct_location: str
    observed: list[tuple[str, str, int]]  # (stage, table_name, rows)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def assert_signup_dates_readable(customers: DataFrame) -> None:
    """Fail before any write when a non-empty signup text is unreadable."""
    bad = validate_signup_dates(customers).limit(5).collect()
    if bad:
        sample = ", ".join(repr(r["signup_date"]) for r in bad)
        raise UnreadableSignupDateError(f"unreadable signup_date values, e.g. {sample}")


def dim_fct_for_write(customers: DataFrame, orders: DataFrame, rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two output tables as they are stored (a NaN dollar amount as NULL)."""
    return clean_customers(customers), nan_to_null(clean_orders(orders, rates))


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    output_root: str,
    fmt: str = "parquet",
    observe: bool = False,
) -> RefreshResult:
    """Read, validate, clean and replace both tables.

    With ``observe`` the rows read and produced are counted while the writes
    run (``DataFrame.observe``); otherwise no counters are attached.
    """
    customers = read_source(spark, "raw_customers", source_location(source_dir, "raw_customers", fmt), fmt)
    orders = read_source(spark, "raw_orders", source_location(source_dir, "raw_orders", fmt), fmt)
    rates = read_source(spark, "exchange_rates", source_location(source_dir, "exchange_rates", fmt), fmt)
    assert_signup_dates_readable(customers)

    dim_location = table_location(output_root, DIM_TABLE)
    fct_location = table_location(output_root, FCT_TABLE)
    if not observe:
        dim, fct = dim_fct_for_write(customers, orders, rates)
        write_table(dim, dim_location)
        write_table(fct, fct_location)
        return RefreshResult(dim_location, fct_location, [])

    customers_in, obs_c = _counted(customers, "extract_customers")
    orders_in, obs_o = _counted(orders, "extract_orders")
    rates_in, obs_r = _counted(rates, "extract_exchange_rates")
    dim, fct = dim_fct_for_write(customers_in, orders_in, rates_in)
    dim_out, obs_dim = _counted(dim, "transform_customers")
    fct_out, obs_fct = _counted(fct, "transform_orders")
    write_table(dim_out, dim_location)
    write_table(fct_out, fct_location)

    def rows(obs: Observation) -> int:
        return int(obs.get.get("rows", 0))

    observed = [
        ("extract", "customers", rows(obs_c)),
        ("extract", "orders", rows(obs_o)),
        ("extract", "exchange_rates", rows(obs_r)),
        ("transform", "customers", rows(obs_dim)),
        ("transform", "orders", rows(obs_fct)),
    ]
    return RefreshResult(dim_location, fct_location, observed)


def load_counts(spark: SparkSession, result: RefreshResult) -> DataFrame:
    """Rows in each written table, counted from the written files.

    Reading back, rather than trusting in-flight counters, keeps the numbers
    right even when lost executors made Spark redo part of the work.
    """
    parts = [
        read_table(spark, location).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, location in ((DIM_TABLE, result.dim_location), (FCT_TABLE, result.fct_location))
    ]
    return parts[0].unionByName(parts[1])


COUNT_SCHEMA = StructType(
    [StructField("stage", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
)


def etl_refresh(spark: SparkSession, source_dir: str, output_root: str) -> DataFrame:
    """Run the refresh; one row per written table with the rows written."""
    return load_counts(spark, run_refresh(spark, source_dir, output_root))


def etl_row_counts(spark: SparkSession, source_dir: str, output_root: str) -> DataFrame:
    """Run the refresh and report the rows each stage read, produced and wrote.

    Extract and transform counts are observed on the refresh's own reads and
    writes; load counts come from the written tables.
    """
    result = run_refresh(spark, source_dir, output_root, observe=True)
    observed = spark.createDataFrame(result.observed, COUNT_SCHEMA)
    loaded = load_counts(spark, result).select(F.lit("load").alias("stage"), "table_name", "row_count")
    return observed.unionByName(loaded)


def publish_clv_report(spark: SparkSession, output_root: str) -> DataFrame:
    """Replace table ``clv_report`` from the last refreshed tables; read it back."""
    dim = read_table(spark, table_location(output_root, DIM_TABLE))
    fct = read_table(spark, table_location(output_root, FCT_TABLE))
    location = table_location(output_root, REPORT_TABLE)
    write_table(clv_report(dim, fct), location)
    return read_table(spark, location)


def sink_table(df: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``df`` and return it read back."""
    write_table(df, location)
    return read_table(df.sparkSession, location)


def export_clean_csv(dim: DataFrame, fct: DataFrame, output_root: str) -> DataFrame:
    """Write both cleaned tables as CSV with a header and read them back.

    The CSV options keep text lossless (see ``CSV_OPTIONS``): NULL is written
    as ``\\N``, empty text as a quoted empty field, surrounding spaces stay.
    Returns one row per folder with the rows read back.
    """
    spark = dim.sparkSession
    parts = []
    for name, df in (("clean_customers", dim), ("clean_orders", fct)):
        location = table_location(output_root, name)
        write_table(df, location, fmt="csv")
        back = spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(location)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    return parts[0].unionByName(parts[1])


def _raw_source(spark: SparkSession, name: str, location: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**{**CSV_OPTIONS, "inferSchema": "false"})
    try:
        return reader.load(location)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceNotFoundError(f"source {name} not found at {location}") from exc
        raise


def validate_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per required column: present, stored type and NULL count.

    A missing source fails the job.  Each source's NULL counts come from a
    single aggregation pass over that source.
    """
    if fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported source format {fmt!r}")
    parts = []
    for name, declared in SOURCES.items():
        raw = _raw_source(spark, name, source_location(source_dir, name, fmt), fmt)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        nulls = raw.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in declared.fieldNames() if c in stored],
            F.count(F.lit(1)).alias("_rows"),
        )
        entries = []
        for c in declared.fieldNames():
            if c in stored:
                entries.append(f"'{c}', true, '{stored[c].simpleString()}', `{c}`")
            else:
                entries.append(f"'{c}', false, CAST(NULL AS STRING), CAST(NULL AS BIGINT)")
        parts.append(
            nulls.selectExpr(
                f"'{name}' AS table_name",
                f"stack({len(entries)}, {', '.join(entries)}) AS (column_name, present, data_type, null_count)",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.selectExpr(
        "table_name", "column_name", "present", "data_type", "CAST(null_count AS BIGINT) AS null_count"
    )
