"""Spark session helpers and the shared storage locations jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from
# measured sizes (broadcast only what really is small), coalesces tiny shuffle
# partitions and splits skewed join partitions; the hot-customer skew of the
# order table is the case it exists for.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "valuetrail",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package defaults; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts live there.  A session without the
    setting is refused: a machine-local default would not survive the loss of
    an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder for output tables: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/valuetrail/{purpose}/{uuid.uuid4().hex}"


class StagedTables:
    """Intermediate tables of one run, kept as Parquet in the shared checkpoint folder.

    Writing a table and reading it back cuts its lineage like a checkpoint,
    survives the loss of an executor, and also resets the planner's size
    estimates, which otherwise multiply with every join of an iterative job.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._root = new_run_folder(spark, purpose)
        self._made: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return the table read from it."""
        path = f"{self._root}/{len(self._made)}"
        df.write.parquet(path)
        self._made.append(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop_all_but_last(self) -> None:
        """Delete the folders written so far, except the newest one."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for path in filter(None, self._made[:-1]):
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
        self._made = [*[""] * (len(self._made) - 1), self._made[-1]]
