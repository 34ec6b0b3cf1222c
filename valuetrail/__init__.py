"""valuetrail: customer-value ETL and data-quality audit on Apache Spark.

The package audits raw customer, order and exchange-rate tables, cleans them
into a customer dimension and an order fact table (latest version per
customer, standardized contact details, amounts converted to US dollars at the
day's rate) and reports each customer's lifetime value and signup cohort.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark SQL built-ins, so the same code runs on a laptop and
on a cluster.  Sub-packages:

* :mod:`valuetrail.functions` - column expressions (text, dates, money).
* :mod:`valuetrail.sources` - declared schemas, source readers and table sinks.
* :mod:`valuetrail.operators` - cleaning, quality checks, reports, sketches.
* :mod:`valuetrail.plans` - multi-step jobs: refresh, publish, incremental merge.
* :mod:`valuetrail.streaming` - Structured Streaming versions of the jobs.
* :mod:`valuetrail.jobs` - one ``(spark, source_dir)`` entry point per job.
"""

__version__ = "0.1.0"
