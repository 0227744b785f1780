"""KPIs for every combination of breakouts.

The cubes are taken over a tally, so it is the tally's rows that get multiplied, not the tickets. In both,
`rolled_up` has one bit per breakout, the first being the highest, set where that breakout is summed over.
This tells a total from the group of tickets whose value is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id

from tallydesk.functions.columns import lookup, totals
from tallydesk.operators.marts import duration_measures
from tallydesk.operators.tallies import roll_up
from tallydesk.vocabulary import SEVERITY_TIERS

_CUBE_DIMENSIONS = ("month_start", "issue_type", "request_category")

KPI_CUBE_KEYS = (*_CUBE_DIMENSIONS, "severity_level")
DURATION_CUBE_KEYS = (*_CUBE_DIMENSIONS, "resolution_days")


def kpi_cube(counts: DataFrame) -> DataFrame:
    """The additive measures by any of month, issue type, category and tier, from a tally by KPI_CUBE_KEYS."""
    tiered = roll_up(counts, *KPI_CUBE_KEYS).withColumn(
        "severity_tier", lookup("severity_level", SEVERITY_TIERS)
    )
    measures = totals(
        "ticket_count",
        "resolved",
        "within_sla",
        "within_7_days",
        "responses",
        "csat_points_sum",
    )
    return _build_cube(tiered, (*_CUBE_DIMENSIONS, "severity_tier"), measures)


def duration_cube(counts: DataFrame) -> DataFrame:
    """Exact percentiles by any of month, issue type and category, from a tally by DURATION_CUBE_KEYS."""
    return _build_cube(
        roll_up(counts, *DURATION_CUBE_KEYS).filter("resolved > 0"),
        _CUBE_DIMENSIONS,
        duration_measures(),
    )


def _build_cube(
    counts: DataFrame, breakouts: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    cube = counts.cube(*breakouts).agg(
        *measures, grouping_id().cast("int").alias("rolled_up")
    )
    return cube.select("rolled_up", *cube.columns[:-1])
