"""Job that writes a repaired copy of the raw tickets, with an audit trail of all changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.operators import repair
from tallydesk.operators.staging import (
    TICKET_COLUMNS,
    to_raw_tickets,
    clean_tickets,
    with_staged_tickets,
)
from tallydesk.session import bounded_tasks, run_in_parallel
from tallydesk.storage.scratch import materialize
from tallydesk.storage.store import Snapshot, Store, Transaction

_REPAIRED = "repaired_tickets"
_CORRECTIONS = "corrections"
_MERGED_AWAY = "merged_away"


class TicketRepair:
    """Corrects typos and deduplicates tickets to avoid inflating the marts.

    The output uses the raw sheet format, so any build or job can read `location()` as its raw tickets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_edits: int = repair.MAX_EDIT_DISTANCE,
    ):
        self.store = Store(spark, location)
        self._max_edits = max_edits

    def run(self, raw_tickets: DataFrame) -> None:
        """Overwrite the repaired tickets, corrections and dropped duplicates in a single commit."""
        tickets = clean_tickets(raw_tickets)
        with bounded_tasks(raw_tickets), self.store.transaction() as transaction:
            deduplicate = partial(
                self._merge,
                transaction,
                repair.standardize_tickets(tickets, self._max_edits),
            )
            write_corrections = partial(
                transaction.replace,
                _CORRECTIONS,
                repair.corrections(tickets, self._max_edits),
            )
            run_in_parallel(transaction.spark, [deduplicate, write_corrections])

    def location(self) -> str:
        """Return the location of the repaired raw tickets table."""
        return self.store.location(_REPAIRED)

    def tickets(self) -> DataFrame:
        """Return the repaired tickets in staged form, each with its `source_rows` count."""
        return _read_repaired_tickets(self.store)

    def corrections(self) -> DataFrame:
        """Return each corrected value with its column, replacement and row count."""
        return self.store.read(_CORRECTIONS)

    def merged_away(self) -> DataFrame:
        """Return the corrected rows dropped by deduplication. Identical rows appear once, with a `row_count`."""
        return self.store.read(_MERGED_AWAY)

    def _merge(self, transaction: Transaction, tickets: DataFrame) -> None:
        transaction.replace(
            _REPAIRED, to_raw_tickets(repair.deduplicate_tickets(tickets))
        )
        merged_tickets = materialize(
            _read_repaired_tickets(transaction).filter("source_rows > 1")
        )
        transaction.replace(_MERGED_AWAY, repair.merged_away(tickets, merged_tickets))


def _read_repaired_tickets(snapshot: Snapshot) -> DataFrame:
    return with_staged_tickets(snapshot.read(_REPAIRED)).select(
        *TICKET_COLUMNS, "source_rows"
    )
