"""Streaming KPI aggregates, updated as tickets are loaded and changed.

A sheet row may be loaded or edited years after the ticket was opened and must still be counted, so none of
these streams has a watermark.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallydesk.operators.marts import MIX_KEYS, SLA_KEYS
from tallydesk.operators.staging import clean_agents, clean_tickets
from tallydesk.operators.tallies import aggregate_staged_tickets
from tallydesk.operators.throughput import (
    CLOSURE_KEYS,
    deduplicate_agents,
    get_closed_tickets,
)
from tallydesk.plans.incremental import apply_aggregate_deltas
from tallydesk.plans.sync import SheetSync
from tallydesk.sources.schemas import TICKETS
from tallydesk.storage.keyed import CounterTable, UpsertTable
from tallydesk.storage.store import Transaction
from tallydesk.streaming.repeats import track_row_occurrences
from tallydesk.streaming.runner import LiveTable, start_stream


class LiveSlaCounts(LiveTable):
    """SLA and first-week counts per opening month, issue type, category and severity level.

    The state store holds one row of counters per output row.
    """

    _counts = UpsertTable("sla_counts", SLA_KEYS)

    def start(self, raw_tickets: DataFrame, every: str | None = None) -> StreamingQuery:
        """Aggregate every resolved row in the `raw_tickets` stream."""
        resolved_df = clean_tickets(raw_tickets).filter("resolution_days IS NOT NULL")
        counts_df = aggregate_staged_tickets(resolved_df, *SLA_KEYS).selectExpr(
            *SLA_KEYS,
            "resolved AS resolved_ticket_count",
            "within_sla AS tickets_within_sla",
            "resolved - within_sla AS tickets_breached_sla",
            "within_7_days AS resolved_within_7_days",
        )
        return start_stream(counts_df, self.store, self._counts.update, "update", every)

    def read(self) -> DataFrame:
        return self._counts.read(self.store)


class LiveAgentClosures(LiveTable):
    """Distinct tickets closed per known agent and week. Reloaded tickets are deduplicated."""

    _closures = CounterTable("agent_closures", ("agent_id", "agent_name", "week_start"))

    def start(
        self, raw_tickets: DataFrame, raw_agents: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Count closures in the `raw_tickets` stream, using `raw_agents` as a static lookup table."""
        agents_df = deduplicate_agents(clean_agents(raw_agents))

        def update_closure_counts(
            transaction: Transaction, batch_df: DataFrame
        ) -> None:
            counts_df = batch_df.groupBy(*CLOSURE_KEYS).agg(
                count("*").alias("tickets_resolved")
            )
            self._closures.update(transaction, agents_df.join(counts_df, "agent_id"))

        closed_df = get_closed_tickets(
            clean_tickets(raw_tickets).filter("ticket_id IS NOT NULL")
        )
        new_closures_df = track_row_occurrences(
            closed_df.select(*CLOSURE_KEYS, "ticket_id")
        ).filter("is_new")
        return start_stream(
            new_closures_df, self.store, update_closure_counts, "update", every
        )

    def read(self) -> DataFrame:
        return self._closures.read(self.store)


class LiveTicketMix(SheetSync):
    """Maintains the current tickets and their counts by severity level, priority level and status."""

    def __init__(self, spark: SparkSession, location: str, **options):
        super().__init__(spark, location, [TICKETS], **options)

    def derive(self, transaction: Transaction, deltas: Mapping[str, DataFrame]) -> None:
        transaction.replace(
            "mix_tally",
            apply_aggregate_deltas(
                transaction, "mix_tally", deltas[TICKETS.name], MIX_KEYS
            ),
        )

    def counts(self) -> DataFrame:
        """Return the current ticket count for each non-empty group."""
        return self.read("mix_tally").select(*MIX_KEYS, "ticket_count")
