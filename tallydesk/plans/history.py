"""Maintain the full version history of each ticket (SCD Type 2) for point-in-time queries as of any past load."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.frames import union_by_name
from tallydesk.operators.history import (
    ENTRY_COLUMNS,
    build_change_entries,
    build_initial_versions,
    get_versions_as_of,
    with_validity_periods,
)
from tallydesk.operators.joins import split_by_keys
from tallydesk.session import bounded_tasks
from tallydesk.storage.ranges import (
    FIRST_RANGE,
    KEYS_PER_RANGE,
    KeyRanges,
    needs_shuffle_before_write,
)
from tallydesk.storage.scratch import materialize
from tallydesk.storage.store import Transaction
from tallydesk.streaming.runner import LiveTable, start_stream

_HISTORY, _RECEIVED = "ticket_history", "received"


class TicketHistory(LiveTable):
    """A history table with one row per ticket version, including its validity period and end reason.

    The table is range-partitioned by ID. A run rewrites only the affected partitions and shuffles little more than
    the changed IDs. Deletes are stored as tombstones, since a late-arriving change may immediately precede one.
    """

    def __init__(
        self, spark: SparkSession, location: str, keys_per_range: int = KEYS_PER_RANGE
    ):
        super().__init__(spark, location)
        self._ranges = KeyRanges("ticket_id", [_HISTORY], keys_per_range)

    @property
    def is_seeded(self) -> bool:
        """Whether the initial load has completed."""
        return _HISTORY in self.store

    def seed(self, raw_tickets_df: DataFrame) -> None:
        """Run the initial load from the raw table. This is a no-op if the history is already seeded."""
        if self.is_seeded:
            return
        versions_df = build_initial_versions(raw_tickets_df)
        with bounded_tasks(versions_df), self.store.transaction() as transaction:
            new_ranges = self._ranges.starting_in(versions_df)
            partition_expr = self._ranges.label(transaction, new_ranges)
            needs_shuffle = bool(new_ranges) and needs_shuffle_before_write(
                versions_df, partition_expr
            )
            transaction.replace_partitions(
                _HISTORY, versions_df, partition_expr, {FIRST_RANGE}, needs_shuffle
            )

    def start(
        self, ticket_changes_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges unprocessed changes. If `every` is set, keep running at that interval."""
        if not self.is_seeded:
            raise RuntimeError(
                f"{self.store.folder.location} must be seeded before it can take in changes"
            )
        return start_stream(
            build_change_entries(ticket_changes_df),
            self.store,
            self._merge,
            every=every,
        )

    def read(self) -> DataFrame:
        return self.store.read(_HISTORY).filter("NOT _deleted").drop("_deleted")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the state of the tickets after all loads up to and including `timestamp`."""
        return get_versions_as_of(self.read(), timestamp)

    def _merge(self, transaction: Transaction, entries_df: DataFrame) -> None:
        existing_ranges = self._ranges.names(transaction)
        partition_expr = self._ranges.label(transaction)
        transaction.clear(_RECEIVED, entries_df.schema)
        received_df, affected_ranges = transaction.append_partitions(
            _RECEIVED, entries_df, partition_expr, len(existing_ranges) > 1
        )
        if not affected_ranges:
            return
        history_df = transaction.read(_HISTORY, affected_ranges)
        new_ranges = self._ranges.starting_in(received_df)
        affected_df, unchanged_df = split_by_keys(history_df, received_df, "ticket_id")
        partition_expr = self._ranges.label(transaction, new_ranges)
        needs_shuffle = len(affected_ranges | new_ranges) > 1
        with bounded_tasks(history_df):
            versions_df = with_validity_periods(
                materialize(
                    union_by_name([affected_df.select(*ENTRY_COLUMNS), received_df])
                )
            )
            transaction.replace_partitions(
                _HISTORY,
                versions_df,
                partition_expr,
                affected_ranges,
                needs_shuffle,
                unchanged_df,
            )
