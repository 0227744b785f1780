"""Backfill daily snapshots of the monthly KPIs, which show how long a month's values continue to change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.analytics.snapshots import AS_OF, kpi_snapshots, get_load_dates
from tallydesk.storage.store import Store

_SNAPSHOTS_TABLE = "kpi_snapshots"


class KpiBackfill:
    """Maintains a KPI snapshot table with one partition per date on which changes were loaded."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def run(
        self,
        raw_tickets_df: DataFrame,
        changes: DataFrame,
        first: date = date.min,
        last: date = date.max,
    ) -> None:
        """Overwrite the snapshots from `first` to `last` inclusive in one commit. Other partitions are untouched."""
        load_dates = get_load_dates(changes, first, last)
        existing_partitions = {
            partition
            for partition in self.store.partitions(_SNAPSHOTS_TABLE)
            if str(first) <= partition <= str(last)
        }
        snapshots_df = kpi_snapshots(raw_tickets_df, changes, load_dates)
        partition_expr = col(AS_OF).cast("string")
        with self.store.transaction() as transaction:
            transaction.replace_partitions(
                _SNAPSHOTS_TABLE,
                snapshots_df,
                partition_expr,
                existing_partitions.union(map(str, load_dates)),
                gather=True,
            )

    def read(self) -> DataFrame:
        """Return all stored snapshots."""
        return self.store.read(_SNAPSHOTS_TABLE)
