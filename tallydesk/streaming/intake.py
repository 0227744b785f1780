"""Ingestion monitoring: row validation and daily change feed metrics.

Late-arriving rows are never dropped.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tallydesk.functions.columns import totals
from tallydesk.functions.frames import union_by_name
from tallydesk.operators.staging import clean_tickets, with_staged_tickets
from tallydesk.quality.screening import with_failed_checks
from tallydesk.storage.store import Transaction
from tallydesk.streaming.repeats import track_row_occurrences
from tallydesk.streaming.runner import LiveTable, start_stream

# Load monitor metrics, each counting the day's distinct changes that match a SQL predicate.
_CHANGE_COUNTS = {
    "changes": "true",
    "deletions": "_deleted",
    "null_ids": "lacks_id",
    "undated": "lacks_date",
    "unknown_agents": "agent_id IS NOT NULL AND known_agent IS NULL",
}


class TicketValidator(LiveTable):
    """Stages incoming tickets, routing valid rows to a staging table and invalid rows to a quarantine table."""

    _SOUND = "staged_tickets"
    _FAULTY = "quarantined_tickets"

    def start(
        self,
        raw_tickets: DataFrame,
        today: date | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Validate the `raw_tickets` stream. `today` defaults to each micro-batch's own date."""
        checked_df = with_failed_checks(clean_tickets(raw_tickets), today)
        return start_stream(checked_df, self.store, self._append, every=every)

    def sound(self) -> DataFrame:
        """Return the staged rows that passed all checks."""
        return self.store.read(self._SOUND)

    def quarantined(self) -> DataFrame:
        """Return the staged rows that failed validation, with the check names in `failed_checks`."""
        return self.store.read(self._FAULTY)

    def read(self) -> DataFrame:
        """Return the union of valid and quarantined rows."""
        return self.sound().unionByName(self.quarantined())

    def _append(self, transaction: Transaction, batch_df: DataFrame) -> None:
        target_table = when(col("failed_checks") == "", self._SOUND).otherwise(
            self._FAULTY
        )
        transaction.append_routed(
            batch_df,
            target_table,
            dict.fromkeys([self._SOUND, self._FAULTY], batch_df.columns),
        )


class LoadMonitor(LiveTable):
    """Ticket feed metrics per load date: rows received, distinct changes, and their deletes and quality issues."""

    _DAYS = "load_days"

    def start(
        self, ticket_changes: DataFrame, raw_agents: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Monitor the `ticket_changes` stream, using `raw_agents` as a static lookup table."""
        changes_df = with_staged_tickets(ticket_changes).selectExpr(
            "date(_synced_at) AS load_date",
            "change_id",
            "agent_id",
            "_deleted",
            "ticket_id IS NULL AS lacks_id",
            "ticket_date IS NULL AS lacks_date",
        )
        # Count each row at two grains: per change (redeliveries are exact duplicates) and per load date only.
        occurrences_df = track_row_occurrences(
            union_by_name([changes_df, changes_df.select("load_date")])
        )
        return start_stream(
            occurrences_df,
            self.store,
            partial(self._add_batch, raw_agents),
            "update",
            every,
        )

    def read(self) -> DataFrame:
        return self.store.read(self._DAYS)

    def _add_batch(
        self, raw_agents: DataFrame, transaction: Transaction, occurrences_df: DataFrame
    ) -> None:
        # The date-only row holds the day's running delivery count, which dominates that of any single change.
        counts_df = occurrences_df.groupBy(
            "load_date", "agent_id", "_deleted", "lacks_id", "lacks_date"
        ).agg(
            F.max("times_seen").alias("deliveries"),
            expr("count_if(is_new AND change_id IS NOT NULL) AS new_changes"),
        )
        known_agents_df = raw_agents.selectExpr("agent_id AS known_agent").distinct()
        metrics_df = counts_df.join(
            known_agents_df, expr("agent_id = known_agent"), "left"
        ).selectExpr(
            "load_date",
            "deliveries",
            *[
                f"if({condition}, new_changes, 0) AS {name}"
                for name, condition in _CHANGE_COUNTS.items()
            ],
        )
        existing_dfs = (
            [transaction.read(self._DAYS)] if self._DAYS in transaction else []
        )
        by_date = union_by_name([*existing_dfs, metrics_df]).groupBy("load_date")
        transaction.replace(
            self._DAYS,
            by_date.agg(
                F.max("deliveries").alias("deliveries"), *totals(*_CHANGE_COUNTS)
            ),
        )
