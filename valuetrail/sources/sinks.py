"""Table sinks: replace a table's rows and schema, refusing to overwrite an input.

Tables are folders of files (Parquet by default) under a root location, so
every executor writes its own part in parallel and a rerun simply replaces the
folder.  Spark's overwrite removes the earlier content only once the new job
starts writing; callers validate their inputs before the first write so a bad
input never costs the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from valuetrail.sources.tables import CSV_OPTIONS


# Values may span lines, so a CSV file is read by one task; this keeps files at some tens of MB.
CSV_ROWS_PER_FILE = 500_000


class OutputIsInputError(ValueError):
    """The output location would overwrite one of the query's own inputs."""


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def refuse_overwriting_inputs(df: DataFrame, location: str) -> None:
    """Fail before writing when ``location`` holds or lies inside an input."""
    out = _qualified(df.sparkSession, location)
    for src in _input_roots(df):
        if src == out or src.startswith(out + "/") or out.startswith(src + "/"):
            raise OutputIsInputError(f"output {location} is also an input of the query ({src})")


def _qualified(spark: SparkSession, location: str) -> str:
    """The location with its file system's scheme, spaces and the like not encoded."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString().rstrip("/")


def _input_roots(df: DataFrame) -> list[str]:
    """The files and folders the query reads, as they were named, without listing their contents."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots += [_qualified(df.sparkSession, paths.apply(i).toString()) for i in range(paths.size())]
    return roots


def nan_to_null(df: DataFrame) -> DataFrame:
    """Store NaN in floating-point columns as NULL (a missing value, not a number)."""
    return df.select(
        *[
            F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_table(
    df: DataFrame,
    location: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> None:
    """Replace the table at ``location`` (rows and schema) with ``df``."""
    refuse_overwriting_inputs(df, location)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def read_table(spark: SparkSession, location: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
    return reader.load(location)
