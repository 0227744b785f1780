"""Incremental sync of raw tables from their sheets' change feeds.

The base rows, pending changes and position of each id's latest change are all range-partitioned by id, and a run
reads only the ranges affected by its changes. It appends the changes that are the latest for their id, and readers
apply them to the base rows (merge-on-read). Pending changes are compacted into the base rows only once they have
grown large. Each run also stores the exact rows removed from and added to the table. These deltas serve as its audit
trail and feed the incremental marts.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallydesk.functions.columns import total
from tallydesk.functions.frames import nullify_columns, union_by_name
from tallydesk.operators.changes import (
    CHANGE_ORDER,
    apply_changes,
    get_latest_changes,
    filter_newer_changes,
    build_weighted_deltas,
)
from tallydesk.operators.joins import rows_with_keys, split_by_keys
from tallydesk.operators.tallies import WEIGHT_COLUMN
from tallydesk.session import bounded_tasks, estimated_bytes, run_in_parallel
from tallydesk.sources.schemas import INT, LONG, Sheet, build_schema
from tallydesk.storage.ranges import (
    FIRST_RANGE,
    FOLDERS_PER_RANGE,
    KEYS_PER_RANGE,
    KeyRanges,
    needs_shuffle_before_write,
)
from tallydesk.storage.store import Snapshot, Store, Transaction
from tallydesk.streaming.runner import start_stream

# Compacting at a fraction of the ranges' size keeps the cost proportional to change volume, at any run frequency.
COMPACTION_THRESHOLD = 0.25

_NULL_ID_PARTITION = "without-id"
_DROPS_PERSONAL_DATA = "drops_personal_data"
_ERASED_IN = "erased_in"
_ERASURES = "erasures"
_RUN_LOG_SCHEMA = build_schema(
    run=LONG, rows_inserted=LONG, rows_replaced=LONG, rows_deleted=LONG
)


@dataclass(frozen=True)
class SyncedTable:
    """A sheet's raw table in a store. Pending changes are compacted at `fold_at_share` of their ranges' size."""

    sheet: Sheet
    fold_at_share: float
    keys_per_range: int

    def seed(self, transaction: Transaction, rows: DataFrame) -> None:
        """Initialize the table with the rows loaded before the change feed began."""
        change_schema = self.sheet.change_schema
        new_ranges = self._ranges.starting_in(rows)
        range_label = self._ranges.label(transaction, new_ranges)
        needs_shuffle = bool(new_ranges) and needs_shuffle_before_write(
            rows, range_label
        )
        self._replace_rows(
            transaction,
            rows.select(*self.sheet.raw_schema.names),
            range_label,
            [FIRST_RANGE],
            needs_shuffle,
        )
        transaction.clear(self._table("pending"), change_schema)
        transaction.clear(
            self._table("positions"),
            StructType([change_schema[name] for name in self._position]),
        )
        transaction.clear(self._table("quarantine"), change_schema)
        transaction.clear(
            self._table("history"),
            self.sheet.raw_schema.add(WEIGHT_COLUMN, INT).add("run", LONG),
        )
        transaction.clear(self._table("runs"), _RUN_LOG_SCHEMA)

    def merge(self, transaction: Transaction, changes: DataFrame) -> DataFrame:
        """Merge changes and return the resulting deltas: rows removed (weight -1) and rows added (+1)."""
        key = self.sheet.key
        range_label = self._ranges.label(transaction)
        empty_deltas = transaction.read(self._table("history"), [])
        received_changes, affected_ranges = self._receive(
            transaction, changes.select(*self.sheet.change_schema.names), range_label
        )
        if not affected_ranges:
            return empty_deltas
        base_and_pending = self._rows_and_pending(transaction, affected_ranges)
        newer_changes = filter_newer_changes(
            received_changes, self._known_changes(transaction, affected_ranges), key
        )
        effective_changes, changed_ranges = transaction.append_partitions(
            self._table("pending"), newer_changes, range_label, len(affected_ranges) > 1
        )
        if not changed_ranges:
            return empty_deltas
        previous_rows = apply_changes(
            *[rows_with_keys(df, effective_changes, key) for df in base_and_pending],
            key,
        )
        run_id = lit(transaction.version).cast("bigint")
        deltas = transaction.append(
            self._table("history"),
            build_weighted_deltas(previous_rows, effective_changes).withColumn(
                "run", run_id
            ),
        )
        self.fold(transaction, self._due(transaction, changed_ranges))
        return deltas

    def log_run(self, transaction: Transaction, deltas: DataFrame) -> None:
        """Append row counts for the deltas returned by `merge` to the run log."""
        counts_by_id = deltas.groupBy(self.sheet.key).agg(
            expr(f"count_if({WEIGHT_COLUMN} > 0) AS entered"),
            expr(f"count_if({WEIGHT_COLUMN} < 0) AS removed"),
        )
        run_counts = counts_by_id.select(
            lit(transaction.version).cast("bigint"),
            count_if(col("removed") == 0),
            total("removed", col("entered") > 0),
            total("removed", col("entered") == 0),
        )
        transaction.append(self._table("runs"), run_counts.toDF(*_RUN_LOG_SCHEMA.names))

    def fold(
        self, transaction: Transaction, ranges: Collection[str] | None = None
    ) -> None:
        """Compact `ranges` (by default, all with pending changes), splitting any that have grown too large.

        The position of each id's latest change is retained, so a late-arriving older change cannot overwrite it.
        """
        ranges = (
            transaction.partitions(self._table("pending")) if ranges is None else ranges
        )
        if not ranges:
            return
        base_rows, pending_changes = self._rows_and_pending(transaction, ranges)
        positions = get_latest_changes(
            self._known_changes(transaction, ranges), self.sheet.key
        )
        new_ranges = self._ranges.starting_in(pending_changes)
        partition_args = (
            self._ranges.label(transaction, new_ranges),
            ranges,
            len(new_ranges.union(ranges)) > 1,
        )
        affected_rows, unchanged_rows = split_by_keys(
            base_rows, pending_changes, self.sheet.key
        )
        rewrite_tasks = [
            partial(
                self._replace_rows,
                transaction,
                apply_changes(affected_rows, pending_changes, self.sheet.key),
                *partition_args,
                unchanged_rows,
            ),
            partial(
                transaction.replace_partitions,
                self._table("positions"),
                positions,
                *partition_args,
            ),
        ]
        with bounded_tasks(base_rows):
            run_in_parallel(transaction.spark, rewrite_tasks)
        transaction.drop_partitions(self._table("pending"), ranges)

    def erase_personal_cells(self, transaction: Transaction) -> list[str]:
        """Set personal data to null in every table that has the sheet's columns, and return the table names."""
        name = self.sheet.name
        range_label = self._ranges.label(transaction)
        pending, received, history, quarantine = map(
            self._table, ("pending", "received", "history", "quarantine")
        )
        ranges = self._ranges.names(transaction)
        partition_args = (range_label, ranges, len(ranges) > 1)

        def read_redacted(table: str) -> DataFrame:
            return nullify_columns(transaction.read(table), self.sheet.personal_cells)

        rewrite_tasks = [
            partial(
                self._replace_rows, transaction, read_redacted(name), *partition_args
            ),
            partial(
                transaction.replace_partitions,
                pending,
                read_redacted(pending),
                *partition_args,
            ),
            partial(
                transaction.replace_all,
                {table: read_redacted(table) for table in (history, quarantine)},
            ),
        ]
        run_in_parallel(transaction.spark, rewrite_tasks)
        transaction.clear(received, self.sheet.change_schema)
        return [name, pending, received, history, quarantine]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the raw table with pending changes applied."""
        return apply_changes(*self._rows_and_pending(snapshot), self.sheet.key)

    def quarantined(self, snapshot: Snapshot) -> DataFrame:
        """Return the distinct changes that could not be applied because their id is null."""
        return snapshot.read(self._table("quarantine")).distinct()

    def run_log(self, snapshot: Snapshot) -> DataFrame:
        """Return the inserted, replaced and deleted row counts for each run."""
        return snapshot.read(self._table("runs"))

    @property
    def _ranges(self) -> KeyRanges:
        tables = (self.sheet.name, self._table("pending"), self._table("positions"))
        return KeyRanges(self.sheet.key, tables, self.keys_per_range)

    @property
    def _position(self) -> tuple[str, ...]:
        return self.sheet.key, *CHANGE_ORDER

    def _receive(
        self, transaction: Transaction, changes: DataFrame, range_label: Column
    ) -> tuple[DataFrame, set[str]]:
        """Write the latest changes per id so their size and ranges are known, and quarantine those with a null id."""
        table = self._table("received")
        is_null_id = isnull(self.sheet.key)
        received_changes = get_latest_changes(changes, self.sheet.key).union(
            changes.filter(is_null_id)
        )
        target_partition = when(is_null_id, _NULL_ID_PARTITION).otherwise(range_label)
        needs_shuffle = len(self._ranges.names(transaction)) > 1
        transaction.clear(table, changes.schema)
        written_partitions = transaction.append_partitions(
            table, received_changes, target_partition, needs_shuffle
        ).partitions
        if _NULL_ID_PARTITION in written_partitions:
            transaction.append(
                self._table("quarantine"), transaction.read(table, [_NULL_ID_PARTITION])
            )
        return transaction.read(
            table, written_partitions - {_NULL_ID_PARTITION}
        ), written_partitions - {_NULL_ID_PARTITION}

    def _due(self, snapshot: Snapshot, changed_ranges: set[str]) -> set[str]:
        """Return the changed ranges that are due for compaction."""
        base_bytes, pending_bytes = map(
            estimated_bytes, self._rows_and_pending(snapshot, changed_ranges)
        )
        folder_counts = snapshot.partitions(self._table("pending"))
        fragmented_ranges = {
            name for name in changed_ranges if folder_counts[name] >= FOLDERS_PER_RANGE
        }
        return (
            changed_ranges
            if pending_bytes >= self.fold_at_share * base_bytes
            else fragmented_ranges
        )

    def _replace_rows(
        self,
        transaction: Transaction,
        rows: DataFrame,
        range_label: Column,
        stale_ranges: Collection[str],
        needs_shuffle: bool,
        unchanged_rows: DataFrame | None = None,
    ) -> None:
        transaction.replace_partitions(
            self.sheet.name,
            rows,
            range_label,
            stale_ranges,
            needs_shuffle,
            unchanged_rows,
        )
        if not transaction.parts(self.sheet.name):
            # Write one empty file so the table has a location that other readers can use.
            transaction.replace(
                self.sheet.name, transaction.read(self.sheet.name), FIRST_RANGE
            )

    def _rows_and_pending(
        self, snapshot: Snapshot, ranges: Collection[str] | None = None
    ) -> list[DataFrame]:
        return [
            snapshot.read(table, ranges)
            for table in (self.sheet.name, self._table("pending"))
        ]

    def _known_changes(self, snapshot: Snapshot, ranges: Collection[str]) -> DataFrame:
        tables = map(self._table, ("pending", "positions"))
        return union_by_name(
            snapshot.read(table, ranges).select(*self._position) for table in tables
        )

    def _table(self, suffix: str) -> str:
        return f"{self.sheet.name}_{suffix}"


class SheetSync:
    """A job that merges the change feeds of `sheets` into their raw tables, one atomic commit per run.

    DataFrames are passed by sheet name, as in `job.seed(tickets=rows)`. Subclasses update derived tables within
    the same commit. A subclass that sets `needed_cells` stores only those columns and the id. Once
    `drop_personal_data` is enabled, birth dates are stored as null, even by later jobs that do not set it.
    Use `erase_personal_data` to remove those already stored.
    """

    needed_cells: Collection[str] | None = None

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sheets: Sequence[Sheet],
        fold_at_share: float = COMPACTION_THRESHOLD,
        keys_per_range: int = KEYS_PER_RANGE,
        drop_personal_data: bool = False,
    ):
        self.store = Store(spark, location)
        self.tables = {
            sheet.name: SyncedTable(sheet, fold_at_share, keys_per_range)
            for sheet in sheets
        }
        self._drop_personal_data = drop_personal_data

    @property
    def is_seeded(self) -> bool:
        """Whether the initial load has completed."""
        return self.store.version > 0

    @property
    def drops_personal_data(self) -> bool:
        """Whether birth dates are stored as null, as configured by this job or an earlier one."""
        return self._drop_personal_data or self.store.notes.get(
            _DROPS_PERSONAL_DATA, False
        )

    def seed(self, **raw_tables: DataFrame) -> None:
        """Run the initial load from the raw tables. This is a no-op if the store is already seeded."""
        if self.is_seeded:
            return
        with self.store.transaction(
            **{_DROPS_PERSONAL_DATA: self.drops_personal_data}
        ) as transaction:
            seed_tasks = [
                partial(self.tables[name].seed, transaction, df)
                for name, df in self._needed(raw_tables)
            ]
            with bounded_tasks(max(raw_tables.values(), key=estimated_bytes)):
                run_in_parallel(self.store.spark, seed_tasks)
            self.derive(
                transaction, {name: transaction.read(name) for name in self.tables}
            )

    def apply(self, **changes: DataFrame) -> None:
        """Merge batch DataFrames of changes in one run. Replaying changes from an earlier run has no effect."""
        with self.store.transaction() as transaction:
            self._merge(transaction, dict(self._needed(changes)))

    def start(
        self, every: str | None = None, **change_streams: DataFrame
    ) -> StreamingQuery:
        """Start merging unprocessed changes. If `every` is set, keep polling at that interval."""
        tagged_stream = union_by_name(
            df.withColumn("sheet", lit(name))
            for name, df in self._needed(change_streams)
        )
        return start_stream(tagged_stream, self.store, self._merge_batch, every=every)

    def run(self, **change_streams: DataFrame) -> None:
        """Process only the new files in the change streams, then stop. Nothing is committed if there are none."""
        self.start(**change_streams).awaitTermination()

    def fold(self) -> None:
        """Compact all pending changes, so that `store.location(sheet)` holds the complete raw table."""
        with self.store.transaction() as transaction:
            for table in self.tables.values():
                table.fold(transaction)

    def erase_personal_data(self) -> list[str]:
        """Erase birth dates from all tables in one commit, and exclude them from all later runs.

        Files from earlier versions are deleted only if this job wrote them. It does not own those from other runs,
        so their folders are returned instead: the erasure is complete only once an operator has removed them.
        Repeated calls rewrite nothing and return the remaining folders.
        """
        self._require_seeded()
        pii_tables = [
            table for table in self.tables.values() if table.sheet.personal_cells
        ]
        if not pii_tables:
            return []
        if _ERASED_IN not in self.store.notes:
            with self.store.transaction(**{_DROPS_PERSONAL_DATA: True}) as transaction:
                table_names = [
                    name
                    for table in pii_tables
                    for name in table.erase_personal_cells(transaction)
                ]
                transaction.replace(
                    _ERASURES,
                    union_by_name(
                        self._size_of(name)
                        for name in table_names
                        if name in self.store
                    ),
                )
                transaction.notes[_ERASED_IN] = transaction.version
        self.store.discard_own_unused_folders()
        return self.store.unused_folders(up_to=self.store.notes[_ERASED_IN])

    def erasures(self) -> DataFrame:
        """Return each table covered by the erasure and its row count then, including rows without personal data."""
        return self.store.read(_ERASURES)

    def read(self, name: str) -> DataFrame:
        """Return the current state of a raw or derived table."""
        return (
            self.tables[name].read(self.store)
            if name in self.tables
            else self.store.read(name)
        )

    def derive(self, transaction: Transaction, deltas: Mapping[str, DataFrame]) -> None:
        """Update derived tables from each sheet's weighted deltas, or from all rows on the initial load."""

    def _require_seeded(self) -> None:
        if not self.is_seeded:
            raise RuntimeError(
                f"{self.store.folder.location} must be seeded before it can take in changes"
            )

    def _size_of(self, table: str) -> DataFrame:
        return self.store.read(table).select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )

    def _needed(
        self, inputs: Mapping[str, DataFrame]
    ) -> Iterator[tuple[str, DataFrame]]:
        for name, table in self.tables.items():
            required_columns = {
                table.sheet.key,
                *(self.needed_cells or table.sheet.cells),
            }
            if self.drops_personal_data:
                required_columns -= set(table.sheet.personal_cells)
            yield name, nullify_columns(
                inputs[name],
                [
                    column
                    for column in table.sheet.cells
                    if column not in required_columns
                ],
            )

    def _merge_batch(self, transaction: Transaction, batch_df: DataFrame) -> None:
        self._merge(
            transaction,
            {name: batch_df.filter(col("sheet") == name) for name in self.tables},
        )

    def _merge(
        self, transaction: Transaction, changes: Mapping[str, DataFrame]
    ) -> None:
        self._require_seeded()
        transaction.notes[_DROPS_PERSONAL_DATA] = self.drops_personal_data
        merge_tasks = [
            partial(table.merge, transaction, changes[name])
            for name, table in self.tables.items()
        ]
        deltas = dict(
            zip(
                self.tables, run_in_parallel(self.store.spark, merge_tasks), strict=True
            )
        )
        log_tasks = [
            partial(table.log_run, transaction, deltas[name])
            for name, table in self.tables.items()
        ]
        has_deltas = any(len(df.inputFiles()) for df in deltas.values())
        run_in_parallel(
            self.store.spark,
            (
                [*log_tasks, partial(self.derive, transaction, deltas)]
                if has_deltas
                else log_tasks
            ),
        )
