"""Numbered releases: which folders belong together, switched for all readers at once.

Data goes to new folders first.  A release is then published as one small file
that names them; it is written aside and renamed into place, which shared file
systems do in one step.  A run that stops earlier leaves folders that no release
names, and readers keep the release before.  One run publishes at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

Members = dict[str, list[str]]  # name of a part -> what belongs to it, such as its folders
PART = "part"
DONE = "done"


def _file_system(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/releases")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _parts(spark: SparkSession, folder: str) -> list[int]:
    """The parts that were written to a folder, from the names of its subfolders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name.removeprefix(f"{PART}=")) for name in names if name.startswith(f"{PART}="))


def release_numbers(spark: SparkSession, root: str) -> list[int]:
    """The published releases, oldest first."""
    system, folder = _file_system(spark, root)
    if not system.exists(folder):
        return []
    names = [status.getPath().getName() for status in system.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())


def publish_release(spark: SparkSession, root: str, members: Members) -> int:
    """Make ``members`` the current release; returns its number, counted from 1."""
    number = max(release_numbers(spark, root), default=0) + 1
    system, folder = _file_system(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside, final = path(folder, f"_{number}.json"), path(folder, f"{number}.json")
    out = system.create(aside, True)
    out.write(json.dumps(members).encode())
    out.close()
    if not system.rename(aside, final):
        raise RuntimeError(f"release {number} of {root} was published by another run")
    return number


def release_members(spark: SparkSession, root: str, number: int | None = None) -> Members:
    """What belongs to a release (default: the current one)."""
    numbers = release_numbers(spark, root)
    if not numbers or (number is not None and number not in numbers):
        raise FileNotFoundError(f"{root} has no release {number or ''}".rstrip())
    system, folder = _file_system(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, f"{number or numbers[-1]}.json")
    stream = system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


@dataclass(frozen=True)
class WrittenRows:
    """Rows of a table in a new folder that no release names yet."""

    rows: DataFrame
    schema: StructType
    folders: dict[int, str]  # folder of each part


class ReleasedTables:
    """Tables under one root that change together, a part at a time.

    Every row has an integer column ``part``, such as a hash bucket or a month;
    a table written without one has the single part 0.
    A change brings new rows for some parts; the files of all others stay.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def members(self, release: int | None = None) -> Members:
        """The members of a release; none before the first one."""
        return release_members(self.spark, self.root, release) if release_numbers(self.spark, self.root) else {}

    def read(
        self, name: str, parts: Iterable[int] | None = None, release: int | None = None, besides: int | None = None
    ) -> DataFrame:
        """A table, or some of its parts, as of a release (default: the current one).

        ``besides`` leaves out the folders that another release has too.
        """
        members = self.members(release)
        shared = {} if besides is None else self.members(besides)
        if name not in members:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        schema = StructType.fromJson(json.loads(members[name][0]))
        wanted = None if parts is None else {f"{name}/{part}" for part in parts}
        paths = [
            f"{self.root}/{folder}/{PART}={key.rpartition('/')[2]}"
            for key, folders in members.items()
            if key.startswith(f"{name}/") and (wanted is None or key in wanted)
            for folder in folders
            if folder not in shared.get(key, [])
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return found.select(*schema.fieldNames())

    def done(self) -> list[str]:
        """The steps that the current release contains (see ``publish``)."""
        return self.members().get(DONE, [])

    def publish(
        self,
        changes: dict[str, DataFrame | WrittenRows],
        parts: dict[str, Iterable[int]] | None = None,
        step: str | None = None,
        steps_kept: int | None = None,
    ) -> int:
        """Bring new rows into one or more tables and switch to the new state; returns its number.

        ``parts`` names the parts of a table that its new rows replace, also by
        nothing; rows of other parts are added.  Without an entry the whole
        table is replaced.  ``step`` is kept with the release, so that a caller
        can tell that it was applied; ``steps_kept`` forgets all but the last ones.
        Rows that come from ``write`` are not written again.
        """
        members = self.members()
        for name, rows in changes.items():
            replaced = None if not parts or name not in parts else {f"{name}/{part}" for part in parts[name]}
            members = {
                key: value for key, value in members.items()
                if not key.startswith(f"{name}/") or (replaced is not None and key not in replaced)
            }
            written = rows if isinstance(rows, WrittenRows) else self.write(name, rows)
            _add(members, name, written.schema, written.folders)
        if step is not None:
            members[DONE] = [*members.get(DONE, []), step][-(steps_kept or 0) :]
        return publish_release(self.spark, self.root, members)

    def publish_steps(self, changes: dict[str, DataFrame], steps: dict[int, str]) -> None:
        """Write the new rows of several steps at once, then publish one release per step.

        ``steps`` names the step of each part, in the order to publish; the
        release of a step adds the rows of its part to those before.
        """
        written = {name: self.write(name, rows) for name, rows in changes.items()}
        members = self.members()
        for part, step in steps.items():
            for name, new in written.items():
                _add(members, name, new.schema, {part: new.folders[part]} if part in new.folders else {})
            members[DONE] = [*members.get(DONE, []), step]
            publish_release(self.spark, self.root, members)

    def write(self, name: str, rows: DataFrame) -> WrittenRows:
        """Write rows to a new folder, for a later ``publish`` and for what is derived from them.

        Rows without a column ``part`` are all of part 0 and stay in the tasks that made them.
        """
        folder = f"{name}/run={uuid.uuid4().hex}"
        read = self.spark.read.schema(rows.schema)
        if PART not in rows.columns:
            rows.write.parquet(f"{self.root}/{folder}/{PART}=0")
            schema = StructType([*rows.schema.fields, StructField(PART, IntegerType())])
            return WrittenRows(read.parquet(f"{self.root}/{folder}/{PART}=0"), schema, {0: folder})
        # Few files per part; adaptive execution splits parts that are large.
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        written = read.parquet(f"{self.root}/{folder}").select(*rows.columns)
        return WrittenRows(written, rows.schema, {part: folder for part in _parts(self.spark, f"{self.root}/{folder}")})


def _add(members: Members, name: str, schema: StructType, folders: dict[int, str]) -> None:
    members[name] = [schema.json()]
    for part, folder in folders.items():
        members[f"{name}/{part}"] = [*members.get(f"{name}/{part}", []), folder]
