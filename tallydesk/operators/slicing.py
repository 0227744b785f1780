"""Dashboard filters: date range, status, severity tiers and request categories.

A filter applies only to marts that contain its column, and is applied before any rate is computed.
Unset date bounds, empty lists and any status other than 'open' or 'resolved' are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    try_divide,
)

from tallydesk.functions.columns import all_of, lookup, percent, total, totals
from tallydesk.functions.frames import join_null_safe, union_by_name
from tallydesk.storage.scratch import materialize

_STATUS_TO_IS_RESOLVED = {"open": False, "resolved": True}
_FILTER_COLUMNS = ("is_resolved", "severity_tier", "request_category")

# The numerator and denominator columns that each mart contributes to the KPIs.
_RATIO_COLUMNS = {
    "ticket_mix": ("ticket_count", "ticket_count"),
    "sla_compliance": ("tickets_within_sla", "resolved_ticket_count"),
    "first_week_resolution": ("resolved_within_7_days", "total_resolved"),
    "csat_by_category": ("csat_points_sum", "responses"),
}
SLICED_MARTS = tuple(_RATIO_COLUMNS)


@dataclass(frozen=True)
class DashboardFilters:
    """The selected dashboard filter values. The dates are inclusive bounds on `month_start`."""

    date_from: date | None = None
    date_to: date | None = None
    status: str | None = None
    severity_tiers: Sequence[str] | None = None
    request_categories: Sequence[str] | None = None


def slice_mart(mart_df: DataFrame, filters: DashboardFilters) -> DataFrame:
    """Return the rows of a mart that match the dashboard filters, for use in a report."""
    filter_specs = [
        ("month_start", filters.date_from, lambda column, bound: column >= bound),
        ("month_start", filters.date_to, lambda column, bound: column <= bound),
        (
            "is_resolved",
            _STATUS_TO_IS_RESOLVED.get(filters.status),
            lambda column, value: column == value,
        ),
        (
            "severity_tier",
            filters.severity_tiers or None,
            lambda column, values: column.isin(*values),
        ),
        (
            "request_category",
            filters.request_categories or None,
            lambda column, values: column.isin(*values),
        ),
    ]
    predicates = [
        build_predicate(col(column), value)
        for column, value, build_predicate in filter_specs
        if value is not None and column in mart_df.columns
    ]
    return mart_df.filter(all_of(predicates)) if predicates else mart_df


def compute_kpis_per_setting(
    settings_df: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the headline KPIs for each row of filter settings, given the SLICED_MARTS keyed by name.

    To avoid comparing every setting with every mart row, each mart is pre-aggregated for all filter
    combinations (one value or a wildcard per filter). Each setting then joins only to its own combinations.
    """
    join_keys = ("mart", *_FILTER_COLUMNS)
    # Each collected array has one entry per month with tickets, so four-digit years bound its size.
    monthly_series_df = materialize(
        union_by_name(_cells(name, marts[name]) for name in SLICED_MARTS)
        .groupBy(*join_keys, "month_start")
        .agg(*totals("part", "whole"))
        .groupBy(*join_keys)
        .agg(collect_list(struct("month_start", "part", "whole")).alias("months"))
    )
    combinations_df = union_by_name(
        _expand_filter_combinations(name, marts[name].columns, settings_df)
        for name in SLICED_MARTS
    )
    in_date_range = (
        "(date_from IS NULL OR month.month_start >= date_from) "
        "AND (date_to IS NULL OR month.month_start <= date_to)"
    )
    filtered_df = join_null_safe(
        combinations_df, monthly_series_df, join_keys, "left"
    ).selectExpr(
        "filter_id", "mart", f"inline_outer(filter(months, month -> {in_date_range}))"
    )

    def sum_ratio_columns(mart_name: str) -> tuple:
        return total("part", col("mart") == mart_name), total(
            "whole", col("mart") == mart_name
        )

    return filtered_df.groupBy("filter_id").agg(
        sum_ratio_columns("ticket_mix")[1].alias("ticket_count"),
        sum_ratio_columns("sla_compliance")[1].alias("resolved_ticket_count"),
        percent(*sum_ratio_columns("sla_compliance")).alias("sla_pct"),
        percent(*sum_ratio_columns("first_week_resolution")).alias("first_week_pct"),
        try_divide(*sum_ratio_columns("csat_by_category")).alias("avg_csat"),
    )


def _cells(mart_name: str, mart_df: DataFrame) -> DataFrame:
    """Explode each mart row into its matching filter combinations. Null is the wildcard; nothing else matches nulls."""
    numerator, denominator = _RATIO_COLUMNS[mart_name]
    filter_columns = [
        column
        for column in ("month_start", *_FILTER_COLUMNS)
        if column in mart_df.columns
    ]
    cells_df = mart_df.selectExpr(
        f"'{mart_name}' AS mart",
        *filter_columns,
        f"{numerator} AS part",
        f"{denominator} AS whole",
    )
    for column in _FILTER_COLUMNS:
        if column in filter_columns:
            cells_df = cells_df.withColumn(
                column, explode(expr(f"array_distinct(array({column}, NULL))"))
            )
    return cells_df


def _expand_filter_combinations(
    mart_name: str, mart_columns: Sequence[str], settings_df: DataFrame
) -> DataFrame:
    """Expand each setting into disjoint filter combinations for one mart.

    A list containing only nulls matches nothing. Its setting is retained as a row with a null `mart`.
    """
    date_columns = ["date_from", "date_to"] if "month_start" in mart_columns else []
    combinations_df = settings_df.withColumns(
        {
            "mart": lit(mart_name),
            "is_resolved": lookup("status", _STATUS_TO_IS_RESOLVED),
        }
    )
    for column, array_column in (
        ("severity_tier", "severity_tiers"),
        ("request_category", "request_categories"),
    ):
        if column in mart_columns:
            combinations_df = combinations_df.withColumn(
                column, explode_outer(array_distinct(array_compact(array_column)))
            )
            has_only_nulls = f"{column} IS NULL AND array_size({array_column}) > 0"
            combinations_df = combinations_df.withColumn(
                "mart", expr(f"if({has_only_nulls}, NULL, mart)")
            )
    return combinations_df.select(
        "filter_id",
        "mart",
        *date_columns,
        *[c for c in _FILTER_COLUMNS if c in mart_columns],
    )
