"""Key range partitioning for stored tables, so that a job reads and rewrites only the affected partitions.

IDs are assigned sequentially and most changes affect recent ones, so a run touches few ranges. Every key whose hash
is a multiple of `keys_per_range` is a range boundary. This needs no sort, and ranges split automatically as they grow.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    lit,
    pmod,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tallydesk.storage.store import Snapshot

KEYS_PER_RANGE = 2_000_000
# A range is due for compaction after this many appends.
FOLDERS_PER_RANGE = 32

# A range name is this prefix plus the hex-encoded leading bytes of its first key, so names sort in key order.
FIRST_RANGE = "from-"
_NAME_BYTES = 32
_FILES_PER_TASK = 8


def needs_shuffle_before_write(df: DataFrame, partition_col: Column) -> bool:
    """Return whether writing `df` by `partition_col` without a shuffle would produce many small files.

    Data that is already in key order needs no shuffle.
    """
    files_df = df.select(
        spark_partition_id().alias("task"), partition_col.alias("label")
    ).distinct()
    return files_df.selectExpr(
        f"count(*) > count(DISTINCT label) + {_FILES_PER_TASK} * count(DISTINCT task)"
    ).first()[0]


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on `key`, shared by `tables`. Null keys belong to the first range."""

    key: str
    tables: Sequence[str]
    keys_per_range: int = KEYS_PER_RANGE

    def names(self, snapshot: Snapshot) -> set[str]:
        """Return the names of all existing ranges."""
        return {FIRST_RANGE}.union(*map(snapshot.partitions, self.tables))

    def starting_in(self, df: DataFrame) -> set[str]:
        """Return the ranges that start at a key in `df`.

        A new range takes effect once the range containing it is rewritten.
        """
        boundaries_df = df.filter(
            pmod(xxhash64(self.key), lit(self.keys_per_range)) == 0
        )
        return {
            name for (name,) in boundaries_df.select(self._place()).distinct().collect()
        }

    def label(self, snapshot: Snapshot, new_ranges: Iterable[str] = ()) -> Column:
        """Return each row's range name, found by binary search over the stored ranges and `new_ranges`."""
        range_names = sorted(self.names(snapshot).union(new_ranges))
        if len(range_names) == 1:
            return lit(FIRST_RANGE)
        boundaries = from_json(lit(json.dumps(range_names)), "array<string>")
        steps = lit(
            [2**power for power in reversed(range(len(range_names).bit_length()))]
        )

        def find_range(encoded_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(boundaries, index + step) <= encoded_key, index + step
                ).otherwise(index)

            return boundaries[aggregate(steps, lit(0), advance)]

        return transform(array(self._place()), find_range)[0]

    def _place(self) -> Column:
        return expr(
            f"'{FIRST_RANGE}' || hex(left(binary(coalesce(string({self.key}), '')), {_NAME_BYTES}))"
        )
