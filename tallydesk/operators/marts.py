"""KPI marts built from tallies (pre-aggregated counts). Each function documents the grouping keys it requires.

Marts store counts and sums rather than rates, so they remain correct under any filter or rollup.

Dimensions are joined on level only. A level with two labels therefore fans out and double-counts its
tickets; the data quality rules and the reconciliation audit report this. Labels are free text of unbounded
size, so there is no broadcast hint and Spark decides from the dimension's runtime size. Tallies are rolled
up to the mart's keys before joining, so the joins emit at most one row per group and label combination.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile

from tallydesk.functions.columns import totals

MIX_KEYS = ("severity_level", "priority_level", "is_resolved")
DURATION_KEYS = ("issue_type", "request_category", "resolution_days")
SLA_KEYS = ("month_start", "issue_type", "request_category", "severity_level")
CSAT_KEYS = ("request_category",)
FIRST_WEEK_KEYS = ("month_start", "request_category", "severity_level")

# Map dimension columns to their names in the marts.
_SEVERITY_ALIASES = {
    "display_label": "severity",
    "business_tier": "severity_tier",
    "sort_key": "severity_sort",
}
_PRIORITY_ALIASES = {
    "display_label": "priority",
    "p_code": "priority_code",
    "business_tier": "priority_tier",
    "sort_key": "priority_sort",
}

_PERCENTILES = {
    "median_resolution_days": 0.5,
    "p75_resolution_days": 0.75,
    "p95_resolution_days": 0.95,
}


def ticket_mix(
    counts: DataFrame, severity_dim: DataFrame, priority_dim: DataFrame
) -> DataFrame:
    """Count tickets by severity, priority and open or resolved status, from a tally grouped by MIX_KEYS."""
    enriched = _with_priority(
        _with_severity(_sum_measures(counts, MIX_KEYS, "ticket_count"), severity_dim),
        priority_dim,
    )
    grain = [*_SEVERITY_ALIASES.values(), *_PRIORITY_ALIASES.values(), "is_resolved"]
    return enriched.groupBy(*grain).agg(*totals("ticket_count"))


def resolution_time(counts: DataFrame) -> DataFrame:
    """Compute exact resolution time percentiles by issue type and category, from a tally grouped by DURATION_KEYS."""
    return (
        counts.filter("resolved > 0")
        .groupBy("issue_type", "request_category")
        .agg(*duration_measures())
    )


def duration_measures() -> list[Column]:
    """Return resolved ticket count and interpolated percentile aggregates for a tally grouped by `resolution_days`.

    Day counts have at most four digits, so a group never has more than 19,999 distinct values.
    """
    values = percentile("resolution_days", list(_PERCENTILES.values()), col("resolved"))
    percentiles = [
        F.round(values[index], 2).alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return [F.sum("resolved").alias("tickets_resolved"), *percentiles]


def sla_compliance(counts: DataFrame, severity_dim: DataFrame) -> DataFrame:
    """Count resolved tickets that met or breached the SLA by month opened, from a tally grouped by SLA_KEYS.

    Open tickets are excluded regardless of age.
    """
    aggregated = _sum_measures(
        counts, (*SLA_KEYS, "sla_target_days"), "resolved", "within_sla"
    )
    return (
        _with_severity(aggregated.filter("resolved > 0"), severity_dim)
        .groupBy(
            "month_start",
            "issue_type",
            "request_category",
            *_SEVERITY_ALIASES.values(),
            "sla_target_days",
        )
        .agg(
            F.sum("resolved").alias("resolved_ticket_count"),
            F.sum("within_sla").alias("tickets_within_sla"),
            (F.sum("resolved") - F.sum("within_sla")).alias("tickets_breached_sla"),
        )
    )


def csat_by_category(counts: DataFrame) -> DataFrame:
    """Compute CSAT per category over all rated tickets, open or resolved, from a tally grouped by CSAT_KEYS."""
    # Use decimal division so exact halves round away from zero; a floating-point quotient may fall just short.
    mean = F.sum("csat_points_sum").cast("decimal(20,0)") / F.sum("responses")
    return (
        counts.filter("responses > 0")
        .groupBy("request_category")
        .agg(
            *totals("responses", "csat_points_sum"),
            F.round(mean, 2).cast("double").alias("avg_csat"),
            *totals("promoters", "detractors"),
        )
    )


def first_week_resolution(counts: DataFrame, severity_dim: DataFrame) -> DataFrame:
    """Count all resolved tickets and those resolved within seven days, from a tally grouped by FIRST_WEEK_KEYS."""
    aggregated = _sum_measures(counts, FIRST_WEEK_KEYS, "resolved", "within_7_days")
    return (
        _with_severity(aggregated.filter("resolved > 0"), severity_dim)
        .groupBy("month_start", "request_category", *_SEVERITY_ALIASES.values())
        .agg(
            F.sum("resolved").alias("total_resolved"),
            F.sum("within_7_days").alias("resolved_within_7_days"),
        )
    )


def _sum_measures(counts: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*totals(*measures))


def _with_severity(counts: DataFrame, severity_dim: DataFrame) -> DataFrame:
    labels = severity_dim.select(*_SEVERITY_ALIASES).toDF(*_SEVERITY_ALIASES.values())
    return counts.join(labels, expr("severity_level = severity_sort"), "left")


def _with_priority(counts: DataFrame, priority_dim: DataFrame) -> DataFrame:
    labels = priority_dim.select(*_PRIORITY_ALIASES).toDF(*_PRIORITY_ALIASES.values())
    return counts.join(labels, expr("priority_level = priority_sort"), "left")
