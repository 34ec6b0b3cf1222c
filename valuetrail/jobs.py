"""One entry point per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding ``raw_customers.parquet``,
``raw_orders.parquet`` and ``exchange_rates.parquet``.  Jobs that write tables
put them under ``output_root`` (default: the session's warehouse folder) and
streaming jobs keep their progress under the session's checkpoint folder.
Every job returns a DataFrame; none collects table rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuetrail.operators import approx, history, identity, models
from valuetrail.operators import customers as cust
from valuetrail.operators import orders as ords
from valuetrail.operators import quality as dq
from valuetrail.operators import reports as rep
from valuetrail.plans import catalog, refresh
from valuetrail.plans.arrivals import OrderTables, release_changes
from valuetrail.plans.deliveries import audit_deliveries, delivery_totals
from valuetrail.session import StagedTables, new_run_folder
from valuetrail.sources.releases import PART, ReleasedTables
from valuetrail.sources.schemas import EXCHANGE_RATES, ORDER_COLUMNS, SOURCES
from valuetrail.sources.sinks import nan_to_null, table_location
from valuetrail.sources.tables import (
    Sources,
    read_arrivals,
    read_customers,
    read_orders,
    read_rates,
    read_sources,
    source_location,
)
from valuetrail.streaming import jobs as streams
from valuetrail.streaming.jobs import StreamPaths
from valuetrail.streaming.late_quotes import price_arrivals


def _dim_fct(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    s = read_sources(spark, source_dir)
    return cust.clean_customers(s.customers), ords.clean_orders(s.orders, s.rates)


def _values(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.customer_values(*_dim_fct(spark, source_dir))


def _root(spark: SparkSession, output_root: str | None) -> str:
    return output_root or new_run_folder(spark, "tables")


# ------------------------------------------------------------------ sources


def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_customers(spark, source_dir)


def scan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_orders(spark, source_dir)


def scan_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_rates(spark, source_dir)


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.validate_sources(spark, source_dir)


def validate_signup_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.validate_signup_dates(read_customers(spark, source_dir))


# ------------------------------------------------------------------ columns


def standardize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.phone_standardization(read_customers(spark, source_dir))


def standardize_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.email_standardization(read_customers(spark, source_dir))


def parse_signup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.signup_parsing(read_customers(spark, source_dir))


def format_signup_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.signup_day_formatting(read_customers(spark, source_dir))


def signup_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.signup_cohorts(read_customers(spark, source_dir))


def normalize_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.currency_normalization(read_orders(spark, source_dir))


def round_to_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.cents_rounding(read_orders(spark, source_dir))


def convert_to_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.convert_to_usd(read_orders(spark, source_dir), read_rates(spark, source_dir))


def fx_rate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.fx_rate_lookup(read_orders(spark, source_dir), read_rates(spark, source_dir))


# ------------------------------------------------------------------ cleaning


def filter_valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.filter_valid_orders(read_orders(spark, source_dir))


def quarantine_rejected_orders(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    rejected = ords.quarantine_rejected_orders(read_orders(spark, source_dir))
    return refresh.sink_table(rejected, table_location(_root(spark, output_root), "rejected_orders"))


def dedup_latest_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.dedup_latest_customer(read_customers(spark, source_dir))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.clean_customers(read_customers(spark, source_dir))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.clean_orders(read_orders(spark, source_dir), read_rates(spark, source_dir))


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.customer_versions(read_customers(spark, source_dir))


def contact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.contact_history(read_customers(spark, source_dir))


def distinct_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.distinct_customer_ids(read_customers(spark, source_dir))


# ------------------------------------------------------------------ audit


def _audit_sources(spark: SparkSession, source_dir: str) -> Sources:
    return read_sources(spark, source_dir)


def dq_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_duplicate_customers(read_customers(spark, source_dir))


def dq_missing_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_missing_email(read_customers(spark, source_dir))


def dq_phone_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_phone_format(read_customers(spark, source_dir))


def dq_missing_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_missing_phone(read_customers(spark, source_dir))


def dq_invalid_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_invalid_amount(read_orders(spark, source_dir))


def dq_missing_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_missing_currency(read_orders(spark, source_dir))


def dq_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_orphan_orders(read_orders(spark, source_dir), read_customers(spark, source_dir))


def dq_missing_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_missing_rate(read_orders(spark, source_dir), read_rates(spark, source_dir))


def dq_uncovered_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_uncovered_currencies(read_orders(spark, source_dir), read_rates(spark, source_dir))


def dq_missing_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_missing_order_date(read_orders(spark, source_dir))


def dq_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _audit_sources(spark, source_dir)
    return dq.dq_summary(s.customers, s.orders, s.rates)


def dq_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _audit_sources(spark, source_dir)
    return dq.dq_violations(s.customers, s.orders, s.rates)


def dq_order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _audit_sources(spark, source_dir)
    return dq.dq_order_flags(s.orders, s.customers, s.rates)


def dq_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _audit_sources(spark, source_dir)
    return dq.dq_order_trend(s.orders, s.customers, s.rates)


def customer_quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.customer_quality_flags(read_customers(spark, source_dir))


def dq_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_duplicate_orders(read_orders(spark, source_dir))


def dq_duplicate_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.dq_duplicate_rates(read_rates(spark, source_dir))


def rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.rate_coverage(read_rates(spark, source_dir))


# ------------------------------------------------------------------ reports


def clv_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.clv_report(*_dim_fct(spark, source_dir))


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.customer_orders(dim, fct)


def customer_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.customer_order_totals(dim, fct)


def sort_by_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.sort_by_lifetime_value(rep.customer_order_totals(dim, fct))


def top_customers_by_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.top_customers_by_clv(_values(spark, source_dir), k=100)


def clv_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.clv_deciles(_values(spark, source_dir))


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.cohort_summary(_values(spark, source_dir))


def cohort_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.cohort_repeat_rate(_values(spark, source_dir))


def cohort_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.cohort_month_revenue(dim, fct)


def customer_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.customer_order_span(dim, fct)


def revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.revenue_by_status(clean_orders(spark, source_dir))


def daily_usd_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.daily_usd_revenue(clean_orders(spark, source_dir))


def _fct_with_case(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.clean_orders(read_orders(spark, source_dir), read_rates(spark, source_dir), keep_fx_case=True)


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.revenue_by_currency(_fct_with_case(spark, source_dir))


def fx_match_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.fx_match_breakdown(_fct_with_case(spark, source_dir))


def orphan_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.orphan_order_revenue(dim, fct)


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.report_reconciliation(dim, fct, rep.customer_values(dim, fct))


def customer_monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.customer_monthly_retention(dim, fct)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return rep.customer_rfm_scores(dim, fct)


def no_rate_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return ords.no_rate_exposure(read_orders(spark, source_dir), read_rates(spark, source_dir))


# ------------------------------------------------------------------ tables


def etl_refresh(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return refresh.etl_refresh(spark, source_dir, _root(spark, output_root))


def etl_row_counts(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return refresh.etl_row_counts(spark, source_dir, _root(spark, output_root))


def catalog_refresh(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The refresh between named tables; the files of ``source_dir`` are named as temporary views first."""
    for name in SOURCES:
        spark.read.parquet(source_location(source_dir, name)).createOrReplaceTempView(name)
    return catalog.refresh_catalog(spark, _root(spark, output_root))


def dim_customers_history(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    found = history.customer_history(read_customers(spark, source_dir))
    return refresh.sink_table(found, table_location(_root(spark, output_root), "dim_customers_history"))


def point_in_time_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    versions = StagedTables(spark, "history").keep(history.customer_history(s.customers))
    return history.point_in_time_orders(nan_to_null(ords.clean_orders(s.orders, s.rates)), versions)


def _order_tables(spark: SparkSession, name: str, root: str | None) -> OrderTables:
    return OrderTables(ReleasedTables(spark, root or new_run_folder(spark, name)))


def fct_orders_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact table after all deliveries in ``order_arrivals``, the last arrival of each order counting."""
    s, tables = read_sources(spark, source_dir), _order_tables(spark, "fct_orders_upsert", root)
    tables.start(s.orders, s.rates)
    tables.apply_all(read_arrivals(spark, source_dir), s.rates)
    return tables.fact_table()


def clv_report_upkeep(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per delivery the customers it touched, with their order count and value right after it."""
    s, tables = read_sources(spark, source_dir), _order_tables(spark, "clv_report_upkeep", root)
    tables.start(s.orders, s.rates, cust.clean_customers(s.customers))
    tables.apply_all(read_arrivals(spark, source_dir), s.rates)
    return tables.value_changes()


def delivery_audit(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Findings of the order checks per delivery, the first load being delivery 0, with running totals."""
    s, arrivals = read_sources(spark, source_dir), read_arrivals(spark, source_dir)
    tables = ReleasedTables(spark, root or new_run_folder(spark, "delivery_audit"))
    known = cust.distinct_customer_ids(s.customers)
    batches = [row.batch_no for row in arrivals.select("batch_no").distinct().collect() if row.batch_no != 0]  # one row per delivery
    first = s.orders.select(*ORDER_COLUMNS, F.lit(0).alias(PART))
    later = arrivals.where(F.col("batch_no").isin(batches)).select(*ORDER_COLUMNS, F.col("batch_no").cast("int").alias(PART))
    audit_deliveries(tables, [0, *batches], first.unionByName(later), known, s.rates)
    return delivery_totals(tables)


def refresh_releases(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish both tables after the first load and after all deliveries; count what changed."""
    s, tables = read_sources(spark, source_dir), _order_tables(spark, "refresh_releases", root)
    tables.start(s.orders, s.rates, cust.clean_customers(s.customers))
    tables.apply(0, read_arrivals(spark, source_dir), s.rates)
    return release_changes(tables, [1, 2])


def sink_dim_customers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    dim = cust.clean_customers(read_customers(spark, source_dir))
    return refresh.sink_table(dim, table_location(_root(spark, output_root), refresh.DIM_TABLE))


def sink_fct_orders(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    fct = nan_to_null(ords.clean_orders(read_orders(spark, source_dir), read_rates(spark, source_dir)))
    return refresh.sink_table(fct, table_location(_root(spark, output_root), refresh.FCT_TABLE))


def publish_clv_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, output_root)
    refresh.run_refresh(spark, source_dir, root)
    return refresh.publish_clv_report(spark, root)


def export_clean_csv(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return refresh.export_clean_csv(dim, fct, _root(spark, output_root))


# ------------------------------------------------------------------ streams


def _stream_root(spark: SparkSession, name: str, root: str | None) -> StreamPaths:
    """Where a stream keeps its table and progress; a given root lets a later run resume."""
    return StreamPaths.under(root or new_run_folder(spark, name), name)


def stream_clean_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    orders = streams.order_stream(spark, source_location(source_dir, "raw_orders"))
    return streams.stream_clean_orders(orders, read_rates(spark, source_dir), _stream_root(spark, "fct_orders", root))


def stream_customer_value(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    orders = streams.order_stream(spark, source_location(source_dir, "raw_orders"))
    return streams.stream_customer_value(
        orders, read_rates(spark, source_dir), _stream_root(spark, "customer_value", root)
    )


def stream_daily_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    orders = streams.order_stream(spark, source_location(source_dir, "raw_orders"))
    return streams.stream_daily_revenue(
        orders, read_rates(spark, source_dir), _stream_root(spark, "daily_revenue", root)
    )


def stream_dq_order_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    orders = streams.order_stream(spark, source_location(source_dir, "raw_orders"))
    return streams.stream_dq_order_counts(orders, _stream_root(spark, "dq_order_counts", root))


def stream_latest_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    customers = streams.customer_stream(spark, source_location(source_dir, "raw_customers"))
    return streams.stream_latest_customers(customers, _stream_root(spark, "dim_customers", root))


# ------------------------------------------------------------------ estimates


def stream_orders_and_quotes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact table priced while orders and exchange rates both arrive as streams."""
    paths = _stream_root(spark, "fct_orders", root)
    orders = streams.order_stream(spark, source_location(source_dir, "raw_orders"))
    quotes = streams.stream_source(spark, source_location(source_dir, "exchange_rates"), EXCHANGE_RATES)
    return price_arrivals(orders, quotes, ReleasedTables(spark, paths.table), paths.checkpoint)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(read_orders(spark, source_dir))


def approx_clv_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_clv_quantiles(_values(spark, source_dir))


def approx_amount_quantiles_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_currency(read_orders(spark, source_dir))


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(read_orders(spark, source_dir))


# ------------------------------------------------------------------ identities and scores


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(read_customers(spark, source_dir))


def identity_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and lifetime value per real customer: ids that share contact details count as one."""
    return identity.identity_value_report(customer_identity_clusters(spark, source_dir), _values(spark, source_dir))


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return models.customer_value_segments(dim, fct)


def clv_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    dim, fct = _dim_fct(spark, source_dir)
    return models.clv_forecast(dim, fct)


def order_amount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.order_amount_anomalies(clean_orders(spark, source_dir))
