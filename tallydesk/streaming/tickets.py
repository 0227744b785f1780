"""Per-ticket tracking over the change feed.

Changes may arrive late, out of order and more than once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallydesk.analytics.transitions import ticket_transitions, ticket_versions
from tallydesk.operators.changes import CHANGE_ORDER
from tallydesk.operators.joins import rows_with_keys, rows_without_keys
from tallydesk.operators.staging import with_staged_tickets
from tallydesk.session import run_in_parallel
from tallydesk.storage.keyed import UpsertTable
from tallydesk.storage.ranges import FOLDERS_PER_RANGE, KEYS_PER_RANGE, KeyRanges
from tallydesk.storage.store import Transaction
from tallydesk.streaming.runner import LiveTable, start_stream
from tallydesk.vocabulary import SLA_TARGET_DAYS


class TransitionTracker(LiveTable):
    """Tracks reassignments, escalations and reopenings per ticket.

    A late change can fall between any two versions, so the full history is retained. It is stored in a table
    rather than the state store, where each ticket's history would be a single unbounded value. The table is
    range-partitioned by ticket ID. A micro-batch reads only affected ranges and recomputes only affected tickets.
    """

    _transitions = UpsertTable("transitions", ("ticket_id",))

    def __init__(
        self, spark: SparkSession, location: str, keys_per_range: int = KEYS_PER_RANGE
    ):
        super().__init__(spark, location)
        self._ranges = KeyRanges("ticket_id", ["versions"], keys_per_range)

    def start(
        self, ticket_changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Track transitions in the `ticket_changes` stream."""
        return start_stream(
            ticket_versions(ticket_changes), self.store, self._recount, every=every
        )

    def read(self) -> DataFrame:
        return self._transitions.read(self.store)

    def _recount(self, transaction: Transaction, versions_df: DataFrame) -> None:
        ranges = self._ranges.names(transaction)
        label = self._ranges.label(transaction)
        added_df, partitions = transaction.append_partitions(
            "versions", versions_df.distinct(), label, len(ranges) > 1
        )
        ids_df = added_df.select("ticket_id").distinct()
        counts_df = ticket_transitions(
            rows_with_keys(
                transaction.read("versions", partitions), ids_df, "ticket_id"
            )
        )
        upsert_counts = partial(self._transitions.update, transaction, counts_df)
        run_in_parallel(
            transaction.spark,
            [upsert_counts, partial(self._tidy, transaction, added_df, partitions)],
        )

    def _tidy(
        self, transaction: Transaction, added_df: DataFrame, affected_ranges: set[str]
    ) -> None:
        """Split ranges that contain a new range boundary, and compact those with many small folders."""
        new_ranges = self._ranges.starting_in(added_df) - affected_ranges
        stale = {
            max(name for name in affected_ranges if name < boundary)
            for boundary in new_ranges
        }
        stale |= {
            name
            for name, count in transaction.partitions("versions").items()
            if count >= FOLDERS_PER_RANGE
        }
        if stale:
            label = self._ranges.label(transaction, new_ranges)
            transaction.replace_partitions(
                "versions",
                transaction.read("versions", stale),
                label,
                stale,
                gather=True,
            )


class BreachAlerts(LiveTable):
    """Maintains one active alert per ticket that is still open after its due date.

    The current date is the latest load date seen, so an alert can fire without any change to the ticket. It is
    cleared when the ticket is closed, redated or deleted. The state store holds the latest change per ticket ID,
    and the watch list table holds open tickets that are not yet overdue. A micro-batch writes only the tickets it
    affects and, when the date advances, newly overdue tickets. Days overdue are computed at read time.
    """

    _alerts = UpsertTable("alerts", ("ticket_id",), present_if="due_date IS NOT NULL")
    _watch_list = UpsertTable(
        "watch_list", ("ticket_id",), present_if="due_date IS NOT NULL"
    )

    def __init__(
        self, spark: SparkSession, location: str, target_days: int = SLA_TARGET_DAYS
    ):
        super().__init__(spark, location)
        self._target_days = target_days

    def start(
        self, ticket_changes: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Monitor the `ticket_changes` stream for SLA breaches."""
        is_open = expr("NOT _deleted AND resolution_days IS NULL")
        due_date = when(is_open, date_add("ticket_date", self._target_days)).alias(
            "due_date"
        )
        # Keep changes with a null ticket ID as one group, since they also advance the current date.
        latest_df = (
            with_staged_tickets(ticket_changes)
            .groupBy("ticket_id")
            .agg(
                F.max(
                    struct(*CHANGE_ORDER, "agent_id", "severity_level", due_date)
                ).alias("last")
            )
            .select("ticket_id", "last.*")
        )
        return start_stream(latest_df, self.store, self._update_alerts, "update", every)

    def read(self) -> DataFrame:
        days_overdue = lit(self.store.notes.get("today")) - unix_date("due_date")
        return self._alerts.read(self.store).withColumn("days_overdue", days_overdue)

    def _update_alerts(self, transaction: Transaction, latest_df: DataFrame) -> None:
        batch_df = transaction.replace("last_touched", latest_df)
        previous_day = transaction.notes.get("today")
        today = batch_df.select(
            greatest(expr("unix_date(date(max(_synced_at)))"), lit(previous_day))
        ).first()[0]
        is_overdue = unix_date("due_date") < lit(today)
        changed_df = batch_df.filter("ticket_id IS NOT NULL").drop(*CHANGE_ORDER)
        if today != previous_day and self._watch_list.name in transaction:
            newly_overdue_df = self._watch_list.read(transaction).filter(is_overdue)
            changed_df = changed_df.union(
                rows_without_keys(newly_overdue_df, changed_df, "ticket_id")
            )
        table_predicates = {
            self._alerts: is_overdue,
            self._watch_list: ~is_overdue.eqNullSafe(True),
        }
        upsert_tasks = [
            partial(
                table.update,
                transaction,
                changed_df.withColumn("due_date", when(predicate, col("due_date"))),
            )
            for table, predicate in table_predicates.items()
        ]
        run_in_parallel(transaction.spark, upsert_tasks)
        transaction.notes["today"] = today
