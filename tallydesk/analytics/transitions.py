"""Ticket state transitions derived from change history: reassignments, escalations and reopenings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, lag, lead, shiftright

from tallydesk.functions.columns import totals
from tallydesk.operators.changes import CHANGE_ORDER
from tallydesk.operators.staging import with_staged_tickets

_STATE_COLUMNS = ("agent_id", "severity_level", "is_resolved")

# Predicates comparing a segment's first version with the previous version. Triage from level 0 is not an escalation.
_TRANSITIONS = {
    "reassignments": "previous_agent_id != first_agent_id",
    "escalations": "previous_severity_level >= 1 AND previous_severity_level < first_severity_level",
    "reopenings": "previous_is_resolved AND NOT first_is_resolved",
}


def ticket_versions(changes: DataFrame) -> DataFrame:
    """Select the columns that `ticket_transitions` needs from ticket changes, excluding null ids and deletes."""
    staged = with_staged_tickets(changes).withColumn(
        "is_resolved", isnotnull("resolution_days")
    )
    return staged.filter("ticket_id IS NOT NULL AND NOT _deleted").select(
        "ticket_id", *CHANGE_ORDER, *_STATE_COLUMNS
    )


def ticket_transitions(versions: DataFrame) -> DataFrame:
    """Return each ticket's version count, transition counts and final resolution status.

    Duplicate versions count once. To limit skew, histories are pre-aggregated into segments of one load and
    at most 65,536 changes, so a placeholder id shared by many rows is not sorted in a single task.
    """
    segment_keys = ["ticket_id", "_synced_at", "block"]
    # Repartition explicitly, because Spark would skip the shuffle if the input were partitioned by ticket_id alone.
    repartitioned = versions.withColumn(
        "block", shiftright("change_id", 16)
    ).repartition(*segment_keys)
    single_version_segments = repartitioned.distinct().selectExpr(
        *segment_keys,
        "change_id",
        *[
            f"{name} AS {boundary}_{name}"
            for name in _STATE_COLUMNS
            for boundary in ("first", "last")
        ],
        "1 AS versions",
        *[f"0 AS {name}" for name in _TRANSITIONS],
    )
    segments = _merge_segments(
        single_version_segments, segment_keys, order=["change_id"]
    )
    histories = _merge_segments(segments, ["ticket_id"], order=["_synced_at", "block"])
    return histories.select(
        "ticket_id",
        "versions",
        *_TRANSITIONS,
        col("last_is_resolved").alias("is_resolved"),
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive segments into one, adding the transitions at segment boundaries."""
    segment_window = Window.partitionBy(*keys).orderBy(*order)
    window_cols = {
        **{
            f"previous_{name}": lag(f"last_{name}").over(segment_window)
            for name in _STATE_COLUMNS
        },
        "is_first": lag(order[0]).over(segment_window).isNull(),
        "is_last": lead(order[0]).over(segment_window).isNull(),
    }
    boundary_states = [
        expr(f"max(if(is_{boundary}, {boundary}_{name}, NULL)) AS {boundary}_{name}")
        for name in _STATE_COLUMNS
        for boundary in ("first", "last")
    ]
    transition_counts = [
        expr(f"sum({name} + if({condition}, 1, 0)) AS {name}")
        for name, condition in _TRANSITIONS.items()
    ]
    return (
        segments.withColumns(window_cols)
        .groupBy(*keys)
        .agg(*boundary_states, *totals("versions"), *transition_counts)
    )
