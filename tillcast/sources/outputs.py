"""Crash-safe writes for a job's output tables.

Each table is a plain Parquet folder that any reader can open. A job writes new rows to
``_staging`` and then commits them, along with its progress state, through renames. The renames are
first recorded in a manifest, so if a job fails mid-commit, the next one completes them before it
starts. Replaced data is moved to ``_replaced``; nothing is deleted.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.execution import run_in_parallel, create_temp_folder
from tillcast.sources.filesystem import Folder

_PROGRESS = "_progress.json"
_SWITCH = "_switch.json"
# Parquet readers get a partitioned table's schema from this file, even if the table is empty.
_SCHEMA_FILE = "_common_metadata"


@dataclass(frozen=True)
class Write:
    """A pending write to one table.

    Attributes:
        partition_by: The date or integer partition columns.
        replacing: The partitions to overwrite, as values or tuples of values. Rows in other
            partitions are appended. By default the whole table is overwritten.
        clustered: Whether each task already holds only a few partition values. If not, the rows are
            rebalanced first, so small partitions get one file and large ones span many tasks.
    """

    table: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    replacing: Sequence[date | int | tuple] | None = None
    clustered: bool = False

    @classmethod
    def append(
        cls, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> "Write":
        return cls(table, rows, partition_by, replacing=())


class OutputFolder:
    """A folder of output tables that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.root = Folder(spark, uri)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "OutputFolder":
        """Create a temporary folder for a dry run. It is deleted when the application exits."""
        return cls(spark, create_temp_folder(spark).uri)

    def names(self) -> list[str]:
        return [name for name in self.root.names() if name[0] not in "_."]

    def has(self, table: str) -> bool:
        return self.root.has(table)

    def read(self, table: str) -> DataFrame:
        """Read a table, using its staged version if a commit stopped between its two renames."""
        if self.has(table):
            return self.spark.read.parquet(self.root.path(table))
        for source, target in self._pending_moves():
            if target == table:
                return self.spark.read.parquet(self.root.path(source))
        raise FileNotFoundError(f"No table {table!r} is published in {self.root.uri}")

    def progress(self) -> dict[str, Any]:
        """Return the small JSON state committed with the tables, such as input offsets."""
        return (
            json.loads(self.root.read_text(_PROGRESS))
            if self.root.has(_PROGRESS)
            else {}
        )

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Publish all writes in the ``with`` block together, or none if it raises."""
        update = Update(self)
        yield update
        update.publish()

    def finish_switch(self) -> None:
        for source, target in self._pending_moves():
            if not self.root.has(target):
                self.root.move(source, target)

    def _pending_moves(self) -> list[list[str]]:
        return (
            json.loads(self.root.read_text(_SWITCH)) if self.root.has(_SWITCH) else []
        )


class Update:
    """Staged changes to output tables and ``progress``, invisible to readers until published."""

    def __init__(self, output: OutputFolder):
        output.finish_switch()
        self.progress = output.progress()
        self._output = output
        self._root = output.root
        self._id = uuid.uuid4().hex
        self._staging = self._root.child(f"_staging/{self._id}")
        self._writes: list[Write] = []

    def write(self, *writes: Write) -> None:
        """Run writes in parallel. An update writes each table at most once."""
        schema_writes = [
            write for write in writes if write.partition_by and self._is_whole(write)
        ]
        steps = [partial(self._save, write) for write in writes]
        steps += [partial(self._save_columns, write) for write in schema_writes]
        run_in_parallel(self._root.spark, steps)
        for table in (write.table for write in schema_writes):
            *_, empty_file = self._staging.child(f"_columns/{table}").names()
            self._staging.move(
                f"_columns/{table}/{empty_file}", f"{table}/{_SCHEMA_FILE}"
            )
        self._writes += writes

    def written(self, table: str) -> DataFrame:
        """Read the rows staged for a table. They are readable until the update is published."""
        [schema] = [write.rows.schema for write in self._writes if write.table == table]
        reader = self._root.spark.read.schema(schema)
        return reader.parquet(self._staging.path(table)).select(schema.names)

    def publish(self) -> None:
        self._staging.create_text(_PROGRESS, json.dumps(self.progress))
        moves = [move for write in self._writes for move in self._moves(write)]
        moves += [*self._replace(_PROGRESS), self._retire(_SWITCH)]
        self._root.create_text(_SWITCH, json.dumps(moves))
        self._output.finish_switch()

    def _save(self, write: Write) -> None:
        df = write.rows
        if write.partition_by and not write.clustered:
            df = df.hint("rebalance", *write.partition_by)
        path = self._staging.path(write.table)
        df.write.parquet(path, partitionBy=list(write.partition_by), compression="zstd")

    def _save_columns(self, write: Write) -> None:
        write.rows.limit(0).write.parquet(self._staging.path(f"_columns/{write.table}"))

    def _is_whole(self, write: Write) -> bool:
        return write.replacing is None or not self._root.has(write.table)

    def _moves(self, write: Write) -> Iterator[tuple[str, str]]:
        if self._is_whole(write):
            yield from self._replace(write.table)
            return
        replaced = set()
        for values in write.replacing:
            pairs = zip(
                write.partition_by, values if isinstance(values, tuple) else [values]
            )
            replaced.add(
                "/".join([write.table, *(f"{name}={value}" for name, value in pairs)])
            )
        for path in sorted(replaced):
            yield from self._replace(path)
        yield from self._add(write.table, replaced)

    def _replace(self, path: str) -> Iterator[tuple[str, str]]:
        if self._root.has(path):
            yield self._retire(path)
        if self._staging.has(path):
            yield self._install(path)

    def _add(self, folder: str, replaced: set[str]) -> Iterator[tuple[str, str]]:
        for name in self._staging.child(folder).names():
            path = f"{folder}/{name}"
            if name[0] in "_." or path in replaced:
                continue
            yield from (
                self._add(path, replaced)
                if self._root.has(path)
                else [self._install(path)]
            )

    def _retire(self, path: str) -> tuple[str, str]:
        return path, f"_replaced/{self._id}/{path}"

    def _install(self, path: str) -> tuple[str, str]:
        return f"_staging/{self._id}/{path}", path


def build_partition_filter(
    columns: str | Sequence[str], partitions: Collection[date | int | tuple]
) -> Column:
    """Build a predicate that matches the given partitions and allows partition pruning."""
    if isinstance(columns, str):
        return build_partition_filter([columns], [(value,) for value in partitions])
    literals = ", ".join(f"'{'/'.join(map(str, values))}'" for values in partitions)
    return (
        F.expr(f"concat_ws('/', {', '.join(columns)}) IN ({literals})")
        if literals
        else F.lit(False)
    )


def collect_partition_values(df: DataFrame, column: Column | str) -> list[date | int]:
    """Collect sorted distinct years, dates or buckets. Their number doesn't grow with row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
