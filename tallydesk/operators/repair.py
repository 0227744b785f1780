"""Standardize and deduplicate manually entered tickets instead of rejecting them. All functions take staged tickets."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    levenshtein,
    lit,
    size,
    struct,
    translate,
    trim,
    when,
)

from tallydesk.functions.columns import lookup
from tallydesk.functions.frames import evaluate_once, union_by_name
from tallydesk.operators.joins import rows_with_keys
from tallydesk.operators.staging import TICKET_COLUMNS
from tallydesk.vocabulary import (
    ISSUE_TYPES,
    PRIORITY_LABELS,
    REQUEST_CATEGORIES,
    SEVERITY_LABELS,
)

MAX_EDIT_DISTANCE = 2

_ACCEPTED_VALUES = {"issue_type": ISSUE_TYPES, "request_category": REQUEST_CATEGORIES}
_LABELS = {"priority": PRIORITY_LABELS, "severity": SEVERITY_LABELS}
_CORRECTED_COLUMNS = (
    *_ACCEPTED_VALUES,
    *[f"{field}_{suffix}" for field in _LABELS for suffix in ("level", "label")],
)
# Unrelated tickets can share a placeholder id such as "TBD", so ticket_id alone is not a unique key.
_DEDUP_KEYS = ("ticket_id", "employee_id", "ticket_date")
_LOAD_TIMESTAMP_COLUMN = "source_load_timestamp"


def standardize_tickets(
    tickets: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Correct mistyped values without dropping any rows.

    An issue type or category is replaced by the accepted value within Levenshtein distance `max_edits`, ignoring
    surrounding spaces and ASCII case. It is left unchanged if there is no unique match. For priority and severity,
    a known level determines the label; otherwise a known label determines the level; otherwise both are set to null.
    """
    parsed = evaluate_once(tickets, *_CORRECTED_COLUMNS)
    return parsed.withColumns(_build_standardized_columns(max_edits)).select(
        *TICKET_COLUMNS
    )


def corrections(tickets: DataFrame, max_edits: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Summarize what `standardize_tickets` changes: column_name, old_value and new_value as strings, and row_count."""
    changes = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("old_value"),
            value.cast("string").alias("new_value"),
        )
        for name, value in _build_standardized_columns(max_edits).items()
    ]
    return (
        tickets.groupBy(*_CORRECTED_COLUMNS)
        .count()
        .select(inline(array(*changes)), "count")
        .filter("NOT old_value <=> new_value")
        .groupBy("column_name", "old_value", "new_value")
        .agg(F.sum("count").alias("row_count"))
    )


def deduplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each ticket, with its input row count as `source_rows`.

    Rows with the same id, requester and ticket date are duplicates; rows with a null id are all kept. Ties on load
    time go to the greatest remaining column values. Using an aggregation avoids skew from heavily duplicated tickets.
    """
    order_columns = [
        _LOAD_TIMESTAMP_COLUMN,
        *[
            name
            for name in TICKET_COLUMNS
            if name not in (*_DEDUP_KEYS, _LOAD_TIMESTAMP_COLUMN)
        ],
    ]
    latest = (
        tickets.filter("ticket_id IS NOT NULL")
        .groupBy(*_DEDUP_KEYS)
        .agg(
            F.max(struct(*order_columns)).alias("latest"),
            count("*").alias("source_rows"),
        )
        .select(*_DEDUP_KEYS, "latest.*", "source_rows")
    )
    null_id_rows = tickets.filter("ticket_id IS NULL").withColumn("source_rows", lit(1))
    return union_by_name([latest, null_id_rows]).select(*TICKET_COLUMNS, "source_rows")


def merged_away(tickets: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct rows that `deduplicate_tickets` dropped to produce `deduplicated`, each with a `row_count`."""
    dedup_key = struct(*_DEDUP_KEYS).alias("identity")
    retained = deduplicated.filter("source_rows > 1").select(
        *TICKET_COLUMNS, dedup_key, lit(-1).alias("row_count")
    )
    duplicates = rows_with_keys(
        tickets.select("*", dedup_key, lit(1).alias("row_count")), retained, "identity"
    )
    net_counts = (
        union_by_name([duplicates, retained])
        .groupBy(*TICKET_COLUMNS)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return net_counts.filter("row_count > 0")


def _build_standardized_columns(max_edits: int) -> dict[str, Column]:
    columns = {
        name: _fuzzy_match(col(name), accepted, max_edits)
        for name, accepted in _ACCEPTED_VALUES.items()
    }
    for field, labels in _LABELS.items():
        columns |= _standardize_level_and_label(
            f"{field}_level", f"{field}_label", labels
        )
    return columns


def _fuzzy_match(column: Column, accepted: Sequence[str], max_edits: int) -> Column:
    normalized = translate(trim(column), ascii_uppercase, ascii_lowercase)

    def is_within_edit_distance(value: Column) -> Column:
        # Check the length first to avoid computing the edit distance for long text, such as a pasted note.
        has_similar_length = F.abs(length(normalized) - length(value)) <= max_edits
        return has_similar_length & (
            levenshtein(normalized, translate(value, ascii_uppercase, ascii_lowercase))
            <= max_edits
        )

    matches = F.filter(lit(list(accepted)), is_within_edit_distance)
    return when(~column.isin(*accepted) & (size(matches) == 1), matches[0]).otherwise(
        column
    )


def _standardize_level_and_label(
    level_col: str, label_col: str, labels: Mapping[int, str]
) -> dict[str, Column]:
    levels = {label: level for level, label in labels.items()}
    return {
        level_col: when(col(level_col).isin(*labels), col(level_col)).otherwise(
            lookup(label_col, levels)
        ),
        label_col: coalesce(
            lookup(level_col, labels),
            when(col(label_col).isin(*levels), col(label_col)),
        ),
    }
