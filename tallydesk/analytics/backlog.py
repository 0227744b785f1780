"""Backlog size, aging and survival analysis for open tickets, which the resolution marts exclude."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    current_date,
    datediff,
    desc,
    explode,
    expr,
    lit,
    product,
)

from tallydesk.functions.columns import totals
from tallydesk.functions.dates import closure_date, mondays, week_start
from tallydesk.functions.frames import union_by_name
from tallydesk.storage.scratch import checkpoint_df

BACKLOG_KEYS = ("request_category", "ticket_date", "resolution_days")

_AGE_BUCKETS = {
    "within_sla": "age <= 3",
    "days_4_to_7": "age BETWEEN 4 AND 7",
    "days_8_to_30": "age BETWEEN 8 AND 30",
    "over_30_days": "age > 30",
    "undated": "age IS NULL",
}


def weekly_backlog(counts: DataFrame) -> DataFrame:
    """Count tickets opened, closed and still open on Sunday, per category and week in the weekly calendar.

    `counts` is aggregated by BACKLOG_KEYS. Tickets with no date or a negative resolution time are excluded.
    """
    intervals = checkpoint_df(
        counts.filter("ticket_date IS NOT NULL")
        .groupBy(
            "request_category",
            week_start("ticket_date").alias("opening_week"),
            week_start(closure_date()).alias("closure_week"),
            expr("coalesce(resolution_days, 0) >= 0 AS is_plausible"),
        )
        .agg(*totals("ticket_count"))
    )
    week_range = intervals.selectExpr(
        "struct(min(opening_week) AS first_week, max(closure_week) AS last_week)"
    ).scalar()
    valid_intervals = intervals.filter("is_plausible").withColumn("span", week_range)
    events = valid_intervals.selectExpr(
        "request_category",
        "span",
        "stack(2, opening_week, ticket_count, 0L, closure_week, 0L, ticket_count) AS (week_start, opened, closed)",
    )
    all_weeks = explode(expr(mondays("span.first_week", "span.last_week")))
    week_spine = (
        valid_intervals.select("request_category", "span")
        .distinct()
        .withColumn("week_start", all_weeks)
    )
    cumulative_window = Window.partitionBy("request_category").orderBy("week_start")
    return (
        union_by_name([events.filter("week_start <= span.last_week"), week_spine])
        .groupBy("week_start", "request_category")
        .agg(*totals("opened", "closed"))
        .withColumn("backlog", F.sum(expr("opened - closed")).over(cumulative_window))
    )


def open_ticket_aging(tickets: DataFrame, today: date | None = None) -> DataFrame:
    """Count open staged tickets per agent and severity level, bucketed by age in days as of `today`."""
    return (
        tickets.filter("resolution_days IS NULL")
        .withColumn("age", _age_at(today))
        .groupBy("agent_id", "severity_level")
        .agg(
            count("*").alias("open_tickets"),
            *[
                expr(f"count_if({condition}) AS {bucket}")
                for bucket, condition in _AGE_BUCKETS.items()
            ],
            F.max("age").alias("oldest_age_days"),
        )
    )


def resolution_survival(tickets: DataFrame, today: date | None = None) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per category: the share of staged tickets still open after N days.

    Open tickets are right-censored at `today` and remain in the risk set until then. Excluding them would
    understate resolution times. Each category's window partition has one row per distinct duration.
    """
    duration_counts = (
        tickets.groupBy(
            "request_category",
            coalesce("resolution_days", _age_at(today)).alias("duration_days"),
        )
        .agg(count("*").alias("tickets"), count("resolution_days").alias("resolved"))
        .filter("duration_days >= 0")
    )
    category_window = Window.partitionBy("request_category")
    survival = product(expr("1 - resolved / at_risk")).over(
        category_window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn(
            "at_risk",
            F.sum("tickets").over(category_window.orderBy(desc("duration_days"))),
        )
        .filter("resolved > 0")
        .select(
            "request_category",
            "duration_days",
            "at_risk",
            "resolved",
            survival.alias("still_open_share"),
        )
    )


def _age_at(today: date | None) -> Column:
    return datediff(current_date() if today is None else lit(today), "ticket_date")
