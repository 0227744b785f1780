"""Change data capture (CDC): apply a sheet's change feed to its raw table.

Changes are ordered by load time, then change id. Only the latest change per id is applied, so the result
is unaffected by out-of-order or duplicate delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallydesk.functions.frames import latest_per_key
from tallydesk.operators.joins import rows_with_keys, rows_without_keys
from tallydesk.operators.tallies import WEIGHT_COLUMN

CHANGE_ORDER = ("_synced_at", "change_id")


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, including deletes. Changes with a null key are dropped."""
    return latest_per_key(changes.filter(col(key).isNotNull()), [key], CHANGE_ORDER)


def filter_newer_changes(
    changes: DataFrame, known_changes: DataFrame, key: str
) -> DataFrame:
    """Return the changes that are newer than all `known_changes` for the same key."""
    position = struct(*CHANGE_ORDER)
    known_positions = rows_with_keys(known_changes, changes, key).select(
        col(key).alias("known_id"), position.alias("known_position")
    )
    is_stale = (col(key) == col("known_id")) & (position <= col("known_position"))
    return changes.join(known_positions, is_stale, "left_anti")


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the raw table with upserts and deletes applied.

    The latest change for a key replaces all of that key's rows with a single row, or removes them if it is a
    delete. All other rows are unchanged, including duplicates and rows with null keys.
    """
    unchanged = rows_without_keys(target, changes.select(key).distinct(), key)
    return unchanged.unionByName(
        get_latest_changes(changes, key).filter("NOT _deleted").select(*target.columns)
    )


def build_weighted_deltas(
    old_rows: DataFrame, effective_changes: DataFrame
) -> DataFrame:
    """Return the replaced or deleted raw rows with weight -1 and the upserted rows with weight +1."""
    new_rows = effective_changes.filter("NOT _deleted").select(*old_rows.columns)
    return new_rows.withColumn(WEIGHT_COLUMN, lit(1)).unionByName(
        old_rows.withColumn(WEIGHT_COLUMN, lit(-1))
    )
