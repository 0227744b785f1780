"""Source freshness checks and load gap detection for the raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, localtimestamp, when

from tallydesk.functions.dates import seconds_between, timestamp_ntz_literal
from tallydesk.functions.frames import union_by_name

_SECONDS_PER_HOUR = 3600


@dataclass(frozen=True)
class FreshnessThresholds:
    """Maximum hours a source may go without a load. A threshold triggers only when strictly exceeded."""

    warn_hours: int = 24
    error_hours: int = 72

    def status(self, seconds: Column) -> Column:
        """Classify the time since a load as 'pass', 'warn' or 'error'. Null (never loaded) is an 'error'."""
        return (
            when(seconds <= self.warn_hours * _SECONDS_PER_HOUR, "pass")
            .when(seconds <= self.error_hours * _SECONDS_PER_HOUR, "warn")
            .otherwise("error")
        )


DEFAULT_FRESHNESS_THRESHOLDS = FreshnessThresholds()


def check_source_freshness(
    sources: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return one row per raw table with its latest load time, age at `as_of` (default: now) and status."""
    latest_loads = union_by_name(
        df.select(lit(name).alias("source"), F.max("_synced_at").alias("newest_load"))
        for name, df in sources.items()
    )
    age_seconds = seconds_between(
        col("newest_load"),
        localtimestamp() if as_of is None else timestamp_ntz_literal(as_of),
    )
    return latest_loads.withColumns(
        {"age_seconds": age_seconds, "status": thresholds.status(age_seconds)}
    )


def any_source_in_error(freshness_df: DataFrame) -> bool:
    """Return whether a `check_source_freshness` result should fail the run. Warnings alone do not."""
    return not freshness_df.filter("status = 'error'").isEmpty()


def find_load_gaps(
    sources: Mapping[str, DataFrame],
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Return the gaps between consecutive loads of each source that exceeded the warning threshold.

    Loads are grouped into time buckets as wide as that threshold. No such gap fits inside a bucket, so only the
    first and last load of each bucket need sorting, regardless of the number of distinct load times.
    """
    loads = union_by_name(
        df.select(lit(name).alias("source"), "_synced_at")
        for name, df in sources.items()
    )
    elapsed_seconds = seconds_between(
        timestamp_ntz_literal(datetime.min), col("_synced_at")
    )
    buckets = loads.groupBy(
        "source", floor(elapsed_seconds / (thresholds.warn_hours * _SECONDS_PER_HOUR))
    ).agg(
        F.min("_synced_at").alias("next_load"), F.max("_synced_at").alias("last_load")
    )
    previous_load = lag("last_load").over(
        Window.partitionBy("source").orderBy("next_load")
    )
    gap_seconds = seconds_between(col("previous_load"), col("next_load"))
    return (
        buckets.select("source", previous_load.alias("previous_load"), "next_load")
        .withColumns(
            {"gap_seconds": gap_seconds, "status": thresholds.status(gap_seconds)}
        )
        .filter("previous_load IS NOT NULL AND status != 'pass'")
    )
