"""Ticket version history with validity periods (SCD Type 2).

A history entry is a staged row from the raw table or the change feed, with `change_id` (null for raw rows),
`valid_from` and `_deleted`. For each id, raw rows come first, followed by changes ordered by load time and change id.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallydesk.functions.dates import timestamp_ntz_literal
from tallydesk.functions.frames import union_by_name
from tallydesk.operators.joins import join_summary
from tallydesk.operators.staging import TICKET_COLUMNS, with_staged_tickets

_DATA_COLUMNS = [name for name in TICKET_COLUMNS if name != "source_load_timestamp"]
ENTRY_COLUMNS = (*_DATA_COLUMNS, "change_id", "valid_from", "_deleted")

_ORDER_COLUMNS = ("valid_from", "change_id", "_deleted")
# An id with more changes than this is a hot key, and its changes are spread across multiple tasks.
_BUSY_CHANGES = 2**16
# Progressively coarser window partitions within an id: a chunk of one load, one day, and the full history.
_WINDOW_PARTITION_LEVELS = (
    ("valid_from", "shiftright(change_id, 16)"),
    ("date(valid_from)",),
    (),
)


def build_initial_versions(raw_tickets: DataFrame) -> DataFrame:
    """Convert every raw row, including duplicates and null ids, to an open-ended history entry."""
    rows = raw_tickets.selectExpr("*", "bigint(NULL) AS change_id", "false AS _deleted")
    return _to_history_entries(rows).selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS valid_to", "string(NULL) AS ended_by"
    )


def build_change_entries(ticket_changes: DataFrame) -> DataFrame:
    """Convert changes with a non-null ticket id to history entries."""
    return _to_history_entries(ticket_changes).filter("ticket_id IS NOT NULL")


def with_validity_periods(entries: DataFrame) -> DataFrame:
    """Add `valid_to` (exclusive) and `ended_by` to each entry, based on the next change for the same id.

    `entries` must contain the full history of each id in it. Redelivered changes are deduplicated. A period may be
    empty, but `valid_to` is never earlier than `valid_from`.
    """
    changes = entries.filter("change_id IS NOT NULL")
    first_changes = changes.groupBy("ticket_id").agg(
        F.min(struct(*_ORDER_COLUMNS)).alias("next")
    )
    initial_versions = join_summary(
        entries.filter("change_id IS NULL"), first_changes, "ticket_id", "left"
    )
    hot_keys = broadcast(
        changes.groupBy("ticket_id").count().filter(col("count") > _BUSY_CHANGES)
    )
    non_skewed = (
        changes.join(hot_keys, "ticket_id", "left_anti")
        .repartition("ticket_id")
        .distinct()
    )
    next_change = lead(struct(*_ORDER_COLUMNS)).over(
        Window.partitionBy("ticket_id").orderBy(*_ORDER_COLUMNS)
    )
    linked = [
        non_skewed.withColumn("next", next_change),
        _with_next_change(changes.join(hot_keys, "ticket_id", "left_semi").distinct()),
    ]
    return union_by_name([initial_versions, *linked]).selectExpr(
        *ENTRY_COLUMNS,
        "if(next IS NOT NULL, greatest(next.valid_from, valid_from), NULL) AS valid_to",
        "CASE next._deleted WHEN true THEN 'deletion' WHEN false THEN 'edit' END AS ended_by",
    )


def get_versions_as_of(versions: DataFrame, load_time: datetime) -> DataFrame:
    """Return the versions that were valid at `load_time`."""
    as_of = timestamp_ntz_literal(load_time)
    return versions.filter(
        (col("valid_from") <= as_of) & (isnull("valid_to") | (col("valid_to") > as_of))
    )


def _to_history_entries(rows: DataFrame) -> DataFrame:
    return (
        with_staged_tickets(rows)
        .withColumnRenamed("source_load_timestamp", "valid_from")
        .select(*ENTRY_COLUMNS)
    )


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add `next`, the position of the next change for the same id, to deduplicated changes.

    Partitioning the window by id alone would send a hot key to a single task. Instead, changes are linked within
    small partitions first, and only the first and last row of each partition are linked at the next level.
    """
    position = struct(*_ORDER_COLUMNS)
    is_boundary = col("is_end")
    linked = changes.withColumns({"next": lit(None), "is_end": lit(True)})
    for partition_exprs in _WINDOW_PARTITION_LEVELS:
        interior_salt = when(~is_boundary, col("change_id"))
        window = Window.partitionBy(
            "ticket_id", *map(expr, partition_exprs), interior_salt
        ).orderBy(*_ORDER_COLUMNS)
        previous_id = lag("change_id").over(window)
        next_position = lead(position).over(window)
        is_still_boundary = is_boundary & (
            previous_id.isNull() | next_position.isNull()
        )
        linked = linked.withColumns(
            {"next": coalesce("next", next_position), "is_end": is_still_boundary}
        )
    return linked.drop("is_end")
