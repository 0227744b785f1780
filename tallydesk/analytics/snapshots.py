"""Point-in-time snapshots of the monthly KPIs as of the end of each load date.

The ticket table is never rebuilt per date. Each row version emits a +1 delta when inserted and a -1 when replaced or
deleted. Snapshots are running sums of the aggregated deltas, so any number of dates costs about as much as one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    to_date,
)

from tallydesk.functions.columns import totals
from tallydesk.functions.frames import latest_per_key, union_by_name
from tallydesk.operators.changes import CHANGE_ORDER
from tallydesk.operators.joins import join_summary
from tallydesk.operators.tallies import WEIGHT_COLUMN, tally
from tallydesk.session import create_literal_df
from tallydesk.sources.schemas import TICKETS

AS_OF = "as_of_date"

_GROUP_KEYS = ("month_start", "request_category")
_MEASURES = (
    "ticket_count",
    "resolved",
    "within_sla",
    "within_7_days",
    "responses",
    "csat_points_sum",
)
_SCHEMA = f"{AS_OF} date, month_start date, request_category string, " + ", ".join(
    f"{name} long" for name in _MEASURES
)


def get_load_dates(
    changes: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> list[date]:
    """Return the sorted load dates of `changes` in the inclusive date range. Collects at most one row per day."""
    load_dates = changes.selectExpr(f"date(_synced_at) AS {AS_OF}").filter(
        col(AS_OF).between(str(start_date), str(end_date))
    )
    return sorted(load_date for (load_date,) in load_dates.distinct().collect())


def kpi_snapshots(
    raw_tickets: DataFrame, changes: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Compute KPI counts as of the end of each load date, for each opening month and category that has tickets.

    `load_dates` comes from `get_load_dates`. All of `raw_tickets` forms the initial state, regardless of load time.
    """
    spark = raw_tickets.sparkSession
    if not load_dates:
        return create_literal_df(spark, [], _SCHEMA)
    date_index = create_literal_df(
        spark, enumerate(load_dates), f"number int, {AS_OF} date"
    )
    deltas = tally(
        _weighted_deltas(raw_tickets, changes, load_dates[0], load_dates[-1]),
        AS_OF,
        *_GROUP_KEYS,
    )
    daily_deltas = (
        deltas.groupBy(AS_OF, *_GROUP_KEYS)
        .agg(*totals(*_MEASURES))
        .join(date_index, AS_OF)
    )
    date_window = Window.partitionBy(*_GROUP_KEYS).orderBy("number")
    running_totals = daily_deltas.select(
        *_GROUP_KEYS,
        sequence(
            "number", lead("number", default=len(load_dates)).over(date_window) - 1
        ).alias("holds_on"),
        *[F.sum(name).over(date_window).alias(name) for name in _MEASURES],
    )
    daily_snapshots = running_totals.filter("ticket_count > 0").withColumn(
        "number", explode("holds_on")
    )
    return daily_snapshots.join(date_index, "number").select(
        AS_OF, *_GROUP_KEYS, *_MEASURES
    )


def _weighted_deltas(
    raw_tickets: DataFrame, changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return raw rows weighted +1 on the date added and -1 on the date removed, with dates floored at `start_date`."""
    key = TICKETS.key
    effective_date = greatest(to_date("_synced_at"), lit(start_date))
    dated_changes = changes.filter(
        isnotnull(key) & (effective_date <= end_date)
    ).withColumn(AS_OF, effective_date)
    # Deduplicating to one change per id and day keeps window partitions small, even for frequently updated ids.
    replaced_on = lead(AS_OF).over(Window.partitionBy(key).orderBy(AS_OF))
    daily_versions = latest_per_key(
        dated_changes, [key, AS_OF], CHANGE_ORDER
    ).withColumn("replaced_on", replaced_on)
    first_changes = dated_changes.groupBy(key).agg(F.min(AS_OF).alias("replaced_on"))
    initial_versions = join_summary(raw_tickets, first_changes, key, "left").withColumn(
        AS_OF, lit(start_date)
    )
    versions = union_by_name([initial_versions, daily_versions.filter("NOT _deleted")])
    deltas_sql = f"stack(2, {AS_OF}, 1, replaced_on, -1) AS ({AS_OF}, {WEIGHT_COLUMN})"
    return versions.selectExpr(*TICKETS.cells, deltas_sql).filter(isnotnull(AS_OF))
