"""Output and state of incremental jobs, stored as Parquet folders versioned by step.

A step (one micro-batch or one merged file) reads the previous commit, writes only to its own
folders, and then commits by creating a small JSON file. Output from an interrupted step is not
visible to readers, and retrying the step is idempotent::

    <output>/_commits/7.json          settings, counters and current table folders
    <output>/totals/step=7/           a table that is fully replaced in every step
    <output>/usage/step=6/day=20154/  a table in which only affected partitions are replaced
    <output>/alerts/step=0/ ...       an append-only table
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowscope.sources.files import (
    CreatedFileTracker,
    create_text,
    exists,
    list_names,
    read_text,
)
from flowscope.sources.tables import constant_table


@dataclass(frozen=True)
class Table:
    """A table that is replaced either in full or by time partition.

    ``period`` is the SQL expression for a row's integer partition value. ``unit`` is the time unit
    and the name of the partition column.
    """

    name: str
    schema: str
    period: str | None = None
    unit: str = "day"

    def periods_in(self, df: DataFrame) -> list[int]:
        """Collect the distinct periods in ``df``. The time range bounds the result size."""
        return [period for (period,) in df.selectExpr(self.period).distinct().collect()]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the table schema, rebalancing by period if partitioned."""
        fields = StructType.fromDDL(self.schema)
        casts = [
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        ]
        if not self.period:
            return df.selectExpr(*casts)
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        return df.selectExpr(*casts, f"{self.period} AS {self.unit}").hint(
            "rebalance", self.unit
        )


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """A table that only supports appending rows."""


class Commit:
    """A snapshot of a job's counters and tables at its last committed step (-1 if none)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        names = list_names(spark, f"{path}/_commits")
        self.step = max((int(name.removesuffix(".json")) for name in names), default=-1)
        manifest = (
            json.loads(read_text(spark, _commit_file(path, self.step))) if names else {}
        )
        self.settings: dict[str, Any] = manifest.get("settings", {})
        self.counters: dict[str, Any] = manifest.get("counters", {})
        self.folders: dict[str, list[str]] = manifest.get("folders", {})

    def periods(self, table: Table) -> set[int]:
        """Return the committed periods of a replaceable table."""
        return {
            _parse_partition_period(folder)
            for folder in self.folders.get(table.name, [])
        }

    def logged_periods(self, table: AppendOnlyTable) -> set[int]:
        """Return the periods of an append-only table, including those from an interrupted step."""
        return {
            _parse_partition_period(name)
            for name in list_names(self.spark, f"{self.path}/{table.name}")
        }

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read committed rows. If ``periods`` is given, list and scan only those partitions."""
        root = f"{self.path}/{table.name}"
        paths = self._paths_of(table, root, periods)
        if not paths:
            return constant_table(self.spark, [], table.schema).limit(0)
        reader = self.spark.read.schema(f"{table.schema}, step BIGINT").option(
            "basePath", root
        )
        return (
            reader.parquet(*paths)
            .filter(f"step <= {self.step}")
            .drop("step", table.unit)
        )

    def current_paths(self) -> list[str]:
        """Return the current folders of the replaceable tables, usable by any Parquet reader."""
        return _resolve_table_paths(self.path, self.folders)

    def superseded_paths(self) -> list[str]:
        """Return folders from earlier steps that are no longer referenced and can be deleted."""
        superseded = []
        for table, current in self.folders.items():
            root = f"{self.path}/{table}"
            for version in list_names(self.spark, root):
                if (
                    version in current
                    or int(version.removeprefix("step=")) >= self.step
                ):
                    continue
                periods = list_names(self.spark, f"{root}/{version}")
                partitions = {f"{version}/{period}" for period in periods}
                unused = (
                    [version]
                    if partitions.isdisjoint(current)
                    else sorted(partitions - set(current))
                )
                superseded += [f"{root}/{name}" for name in unused]
        return superseded

    def _paths_of(
        self, table: Table, root: str, periods: Collection[int] | None
    ) -> list[str]:
        if not isinstance(table, AppendOnlyTable):
            names = self.folders.get(table.name, [])
        elif periods is not None:
            names = list_names(self.spark, root)
        else:
            return [root] if exists(self.spark, root) else []
        if periods is not None:
            requested_periods = set(periods)
            names = [
                name
                for name in names
                if _parse_partition_period(name) in requested_periods
            ]
        return [f"{root}/{name}" for name in names]


class Step:
    """One step's table writes and ``counters`` updates, which are committed atomically."""

    def __init__(self, previous_commit: Commit):
        self.before = previous_commit
        self.number = previous_commit.step + 1
        self.counters = dict(previous_commit.counters)
        self.folders = dict(previous_commit.folders)
        self.replacements: list[str] = []

    def append(
        self, table: AppendOnlyTable, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> None:
        """Append this step's rows to ``table``, overwriting any from an interrupted attempt.

        ``sort_by`` sorts the rows within each period's files to enable data skipping on read.
        """
        root = f"{self.before.path}/{table.name}"
        if table.period:
            step_df = table.conform(df).selectExpr("*", f"{self.number} AS step")
            sorted_df = step_df.sortWithinPartitions(table.unit, "step", *sort_by)
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(table.unit, "step").parquet(root)
        else:
            table.conform(df).write.mode("overwrite").parquet(
                f"{root}/step={self.number}"
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the entire table with ``df`` and read back the written rows."""
        folder = f"step={self.number}"
        path = f"{self.before.path}/{table.name}/{folder}"
        table.conform(df).write.mode("overwrite").parquet(path)
        self.folders[table.name] = [folder]
        self.replacements.append(path)
        return self.before.spark.read.schema(table.schema).parquet(path)

    def replace_periods(
        self, table: Table, periods: Collection[int], df: DataFrame
    ) -> None:
        """Drop the partitions for ``periods`` and add ``df``, which may contain any period."""
        root = f"{self.before.path}/{table.name}"
        path = f"{root}/step={self.number}"
        table.conform(df).write.mode("overwrite").partitionBy(table.unit).parquet(path)
        new_folders = [
            f"step={self.number}/{name}" for name in list_names(self.before.spark, path)
        ]
        dropped_periods = set(periods)
        retained_folders = [
            name
            for name in self.folders.get(table.name, [])
            if _parse_partition_period(name) not in dropped_periods
        ]
        self.folders[table.name] = retained_folders + new_folders
        self.replacements += [path, *(f"{root}/{name}" for name in new_folders)]


class JobStore:
    """A single-writer store for one job's output. Resuming with different ``settings`` fails."""

    def __init__(self, spark: SparkSession, path: str, settings: Mapping[str, Any]):
        self._spark = spark
        self._path = path.rstrip("/")
        self._settings = json.loads(json.dumps(dict(settings)))
        self._own_files = CreatedFileTracker(spark)
        mismatches = [
            f"{name} was {value} and is now {self._settings.get(name)}"
            for name, value in self.latest().settings.items()
            if value != self._settings.get(name)
        ]
        if mismatches:
            raise ValueError(f"cannot resume {path}: {'; '.join(mismatches)}")

    def latest(self) -> Commit:
        """Return the latest commit."""
        return Commit(self._spark, self._path)

    @contextmanager
    def next_step(self) -> Iterator[Step]:
        """Yield the next step and commit it unless the block raises.

        Folders written by this run are deleted one step after they are superseded, giving readers
        of the previous commit time to finish.
        """
        previous_commit = self.latest()
        step = Step(previous_commit)
        yield step
        manifest = {
            "settings": self._settings,
            "counters": step.counters,
            "folders": step.folders,
        }
        commit_file = _commit_file(self._path, step.number)
        create_text(self._spark, commit_file, json.dumps(manifest))
        self._own_files.add(commit_file, *step.replacements)
        recent_commit_files = [
            commit_file,
            _commit_file(self._path, previous_commit.step),
        ]
        active_paths = previous_commit.current_paths() + _resolve_table_paths(
            self._path, step.folders
        )
        self._own_files.keep_only(recent_commit_files + active_paths)


def _commit_file(path: str, step: int) -> str:
    return f"{path}/_commits/{step}.json"


def _resolve_table_paths(path: str, folders: Mapping[str, list[str]]) -> list[str]:
    return [
        f"{path}/{table}/{name}" for table, names in folders.items() for name in names
    ]


def _parse_partition_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])
