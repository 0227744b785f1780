"""Parquet table store with atomic multi-table commits.

Every write goes to a new folder. A versioned JSON commit, written last, records each table's folders and the
job's progress, so partial writes from an interrupted job are never visible to readers. Files are never
overwritten, and a job can delete only the data it has written since opening the store.
A store supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydesk.session import run_in_parallel, create_literal_df
from tallydesk.storage.files import Folder

# Tiered compaction threshold: this many folders at one level are merged into one at the next, to limit small files.
FOLDERS_PER_MERGE = 64

_PARTITION_COLUMN = "part"
_ROUTED = "routed"


class AppendResult(NamedTuple):
    """The appended rows, read back from storage, and the partitions they were written to."""

    rows: DataFrame
    partitions: set[str]


class Snapshot:
    """A store's tables and job progress metadata (`notes`) at a single version."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        version: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.notes = notes
        self._tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Later commits do not affect the returned DataFrame."""
        selected = set(self.partitions(table) if partitions is None else partitions)
        folders = [
            folder
            for label, folder in self.parts(table).items()
            if _parse_partition(label) in selected
        ]
        return self._read_folders(self.schema(table), folders)

    def schema(self, table: str) -> StructType:
        """Return the table's schema from its metadata, without opening any data files."""
        if table not in self:
            raise KeyError(f"{self.folder.location} holds no table {table!r}")
        return StructType.fromJson(self._tables[table]["schema"])

    def parts(self, table: str) -> dict[str, str]:
        """Return the table's folders, relative to the store, keyed by a label prefixed with the partition name."""
        return dict(self._tables[table]["parts"]) if table in self else {}

    def partitions(self, table: str) -> Counter[str]:
        """Return the number of folders in each partition of the table."""
        return Counter(map(_parse_partition, self.parts(table)))

    def location(self, table: str) -> str:
        """Return a path or glob pattern that Spark can use to read this table version as plain Parquet."""
        first, *others = self.parts(table).values()
        return self.folder.locate(
            "{" + ",".join([first, *others]) + "}" if others else first
        )

    def _read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder.locate(folder) for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Threads may write to different tables concurrently."""

    def __init__(self, base: Snapshot, owned_folders: set[str]):
        super().__init__(
            base.spark,
            base.folder,
            base.version + 1,
            dict(base._tables),
            dict(base.notes),
        )
        self._committed = base._tables
        self._own_folders = owned_folders

    def replace(self, table: str, rows: DataFrame, partition: str = "all") -> DataFrame:
        """Replace the table's contents with `rows` and return them, read back from storage."""
        self._define(table, rows.schema, {partition: self._write(table, rows)})
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables in parallel and return them, read back from storage."""
        write_tasks = [partial(self.replace, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, write_tasks), strict=True))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        label: Column,
        stale_partitions: Collection[str],
        gather: bool = False,
        kept: DataFrame | None = None,
    ) -> None:
        """Replace `stale_partitions` with `rows`, leaving the files of other partitions untouched.

        `label` must evaluate to a stale or new partition for every row.
        With `gather`, rows are first shuffled by partition to avoid writing one file per task per partition.
        `kept` holds additional rows read directly from the stale partitions, which need no shuffle.
        """
        labelled_df = _with_partition_label(rows, label, gather)
        if kept is not None:
            labelled_df = labelled_df.unionByName(_with_partition_label(kept, label))
        new_parts = (
            self._write_partitioned(table, labelled_df) if stale_partitions else {}
        )
        self._define(
            table, rows.schema, self._parts_outside(table, stale_partitions) | new_parts
        )

    def drop_partitions(self, table: str, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        self._define(table, self.schema(table), self._parts_outside(table, partitions))

    def append_partitions(
        self, table: str, rows: DataFrame, label: Column, gather: bool = False
    ) -> AppendResult:
        """Append each row to the partition given by `label`. Only partitions that receive rows get a new folder."""
        partition_folders = self._write_partitioned(
            table, _with_partition_label(rows, label, gather)
        )
        new_parts = {
            f"{partition}:{folder}": folder
            for partition, folder in partition_folders.items()
        }
        self._define(table, rows.schema, self.parts(table) | new_parts)
        return AppendResult(
            self._read_folders(rows.schema, partition_folders.values()),
            set(partition_folders),
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return them, read back from storage."""
        return self._attach(table, rows.schema, self._write(table, rows))

    def append_routed(
        self, rows: DataFrame, target_table: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to its `target_table` in a single pass and return the appended rows per table.

        `tables` maps each table name to its columns.
        """
        table_folders = self._write_partitioned(
            _ROUTED, _with_partition_label(rows, target_table)
        )
        appended_dfs = {}
        for table, columns in tables.items():
            schema = StructType([rows.schema[name] for name in columns])
            if table in table_folders:
                appended_dfs[table] = self._attach(table, schema, table_folders[table])
                continue
            appended_dfs[table] = create_literal_df(self.spark, [], schema)
            if not self.parts(table):
                # Write an empty file so the table has a valid location for external readers.
                self.append(table, appended_dfs[table])
        return appended_dfs

    def clear(self, table: str, schema: StructType) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._define(table, schema, {})

    def revert(self, tables: Iterable[str]) -> None:
        """Roll back this transaction's changes to the given tables."""
        for table in tables:
            del self._tables[table]
            if table in self._committed:
                self._tables[table] = self._committed[table]

    def _parts_outside(self, table: str, partitions: Iterable[str]) -> dict[str, str]:
        excluded = set(partitions)
        return {
            label: folder
            for label, folder in self.parts(table).items()
            if _parse_partition(label) not in excluded
        }

    def _attach(
        self, table: str, schema: StructType, folder: str, level: int = 0
    ) -> DataFrame:
        parts = self.parts(table) | {f"{level}:{folder}": folder}
        level_labels = [label for label in parts if label.startswith(f"{level}:")]
        to_compact = (
            [parts.pop(label) for label in level_labels]
            if len(level_labels) >= FOLDERS_PER_MERGE
            else []
        )
        self._define(table, schema, parts)
        if to_compact:
            self._attach(
                table,
                schema,
                self._write(table, self._read_folders(schema, to_compact)),
                level + 1,
            )
        return self._read_folders(schema, [folder])

    def _write(self, parent: str, rows: DataFrame, *partition_columns: str) -> str:
        folder = f"{parent}/{self.version:08d}-{uuid4().hex[:12]}"
        self._own_folders.add(folder)
        rows.write.parquet(
            self.folder.locate(folder), partitionBy=partition_columns or None
        )
        return folder

    def _write_partitioned(self, parent: str, rows: DataFrame) -> dict[str, str]:
        folder = self._write(parent, rows, _PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        partition_dirs = [
            name for name in self.folder.names(folder) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    def _define(self, table: str, schema: StructType, parts: dict[str, str]) -> None:
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
        }


class Store(Snapshot):
    """A store opened at its latest commit. Later commits are visible only if made through this instance."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        version = _find_latest_version(folder)
        manifest = (
            json.loads(folder.read_text(_get_commit_path(version))) if version else {}
        )
        super().__init__(
            spark,
            folder,
            version,
            manifest.get("tables", {}),
            manifest.get("notes", {}),
        )
        self._own_folders: set[str] = set()

    @contextmanager
    def transaction(self, **notes) -> Iterator[Transaction]:
        """Atomically commit the block's writes and `notes` if the block exits without an error."""
        pending = Transaction(self, self._own_folders)
        pending.notes.update(notes)
        yield pending
        manifest = {"tables": pending._tables, "notes": pending.notes}
        self.folder.create_text(_get_commit_path(pending.version), json.dumps(manifest))
        self.version, self._tables, self.notes = (
            pending.version,
            pending._tables,
            pending.notes,
        )

    def note(self, **notes) -> None:
        """Commit metadata without changing any table."""
        with self.transaction(**notes):
            pass

    def unused_folders(self, up_to: int | None = None) -> list[str]:
        """List unreferenced folders left by earlier versions and interrupted runs.

        An operator may delete them once they have no active readers.
        With `up_to`, list only folders written for that version or earlier.
        """
        referenced = self._used_folders()
        upper_bound = f"{(self.version if up_to is None else up_to) + 1:08d}"
        parents = [
            parent for parent in (*self._tables, _ROUTED) if self.folder.exists(parent)
        ]
        return [
            self.folder.locate(f"{parent}/{name}")
            for parent in parents
            for name in sorted(self.folder.names(parent))
            if f"{parent}/{name}" not in referenced and name < upper_bound
        ]

    def discard_own_unused_folders(self) -> None:
        """Delete unreferenced folders written by this instance. Reads of earlier versions will then fail."""
        for folder in self._own_folders - self._used_folders():
            self.folder.remove(folder)
            self._own_folders.remove(folder)

    def _used_folders(self) -> set[str]:
        return {
            "/".join(part.split("/")[:2])
            for table in self._tables
            for part in self.parts(table).values()
        }


def _with_partition_label(
    rows: DataFrame, label: Column, gather: bool = False
) -> DataFrame:
    labelled_df = rows.withColumn(_PARTITION_COLUMN, label)
    return labelled_df.hint("rebalance", _PARTITION_COLUMN) if gather else labelled_df


def _parse_partition(label: str) -> str:
    return label.partition(":")[0]


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search. Commits are consecutive from 1, so no listing is needed."""
    upper_bound = 1
    while folder.exists(_get_commit_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not folder.exists(_get_commit_path(version)),
    )
