"""Merge-on-read keyed tables, whose write cost scales with the update size rather than the table size.

Updates are appended and then merged by key at read time. A table is compacted once it has more than
`max_parts` parts.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallydesk.functions.columns import totals
from tallydesk.functions.frames import latest_per_key
from tallydesk.storage.store import Snapshot, Transaction

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class KeyedTable(ABC):
    """A stored table that returns one row per combination of `keys` when read."""

    name: str
    keys: tuple[str, ...]
    max_parts: int = 32

    def update(self, transaction: Transaction, updates_df: DataFrame) -> None:
        """Append `updates_df`, which must have at most one row per key, and compact the table if needed."""
        version = lit(transaction.version).cast("bigint")
        transaction.append(self.name, updates_df.withColumn(_VERSION_COLUMN, version))
        if len(transaction.parts(self.name)) > self.max_parts:
            transaction.replace(
                self.name, self.read(transaction).withColumn(_VERSION_COLUMN, version)
            )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table with all updates applied."""
        return self._combine(snapshot.read(self.name))

    @abstractmethod
    def _combine(self, updates_df: DataFrame) -> DataFrame:
        """Merge updates into one row per key and drop the version column."""


@dataclass(frozen=True)
class UpsertTable(KeyedTable):
    """A keyed table where each update replaces the key's row, or deletes it if the update fails `present_if`."""

    present_if: str = "true"

    def _combine(self, updates_df: DataFrame) -> DataFrame:
        return (
            latest_per_key(updates_df, self.keys, [_VERSION_COLUMN])
            .filter(self.present_if)
            .drop(_VERSION_COLUMN)
        )


class CounterTable(KeyedTable):
    """A keyed table where each update is a delta added to the key's counts."""

    def _combine(self, updates_df: DataFrame) -> DataFrame:
        count_columns = [
            name
            for name in updates_df.columns
            if name not in (*self.keys, _VERSION_COLUMN)
        ]
        return updates_df.groupBy(*self.keys).agg(*totals(*count_columns))
