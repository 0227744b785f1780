"""Analyses of how satisfaction ratings relate to resolution time and repeat requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, grouping, try_divide

from tallydesk.functions.columns import percent, total, totals
from tallydesk.functions.frames import evaluate_once
from tallydesk.vocabulary import RATINGS, SLA_TARGET_DAYS

SPEED_KEYS = ("request_category", "resolution_days", "satisfaction_rate")

_CORRELATION_EPSILON = 1e-9


def speed_vs_satisfaction(
    counts: DataFrame, target_days: int = SLA_TARGET_DAYS
) -> DataFrame:
    """Compute mean CSAT within and beyond the SLA, and the Pearson correlation of resolution days and rating.

    Returns one row per category plus a grand total (`is_total`), from counts aggregated by SPEED_KEYS. Moments are
    exact integers, so zero variance is detected reliably and yields a null correlation.
    """
    valid_counts = counts.filter(
        (col("resolution_days") >= 0) & col("satisfaction_rate").isin(*RATINGS)
    )
    observations = valid_counts.selectExpr(
        "request_category",
        "resolution_days AS x",
        "satisfaction_rate AS y",
        "responses",
        "csat_points_sum",
    )

    def mean_rating(condition: Column) -> Column:
        return try_divide(
            total("csat_points_sum", condition), total("responses", condition)
        )

    def moment_sql(term: str) -> str:
        return f"sum(CAST(responses AS decimal(19, 0)) * ({term}))"

    def scaled_cov_sql(left: str, right: str) -> str:
        return f"double({moment_sql('1')} * {moment_sql(f'{left} * {right}')} - {moment_sql(left)} * {moment_sql(right)})"

    correlation = expr(
        f"try_divide({scaled_cov_sql('x', 'y')}, sqrt({scaled_cov_sql('x', 'x')} * {scaled_cov_sql('y', 'y')}))"
    )
    metrics = observations.rollup("request_category").agg(
        (grouping("request_category") == 1).alias("is_total"),
        *totals("responses"),
        mean_rating(col("x") <= target_days).alias("avg_csat_within"),
        mean_rating(col("x") > target_days).alias("avg_csat_breached"),
        correlation.alias("correlation"),
    )
    return metrics.selectExpr(
        "is_total",
        "request_category",
        "responses",
        "avg_csat_within",
        "avg_csat_breached",
        f"if(abs(correlation) <= {_CORRELATION_EPSILON}, 0, correlation) AS correlation",
    )


def repeat_requests(tickets: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute how often a requester opens another same-category ticket soon after a closure, per category and rating.

    To avoid a self-join, openings and closures are aggregated per requester, category and day, and a window finds
    the next opening after each closure. The cost of a shared account depends only on its number of distinct days.
    """
    partition_keys = ("employee_id", "request_category")
    valid_tickets = evaluate_once(
        tickets.select(
            *partition_keys, "ticket_date", "resolution_days", "satisfaction_rate"
        ),
        "ticket_date",
    ).filter(
        "employee_id IS NOT NULL AND request_category IS NOT NULL AND ticket_date IS NOT NULL"
    )
    open_event_sql = "ticket_date, true, CAST(NULL AS int)"
    close_event_sql = "if(resolution_days >= 0, date_add(ticket_date, resolution_days), NULL), false, satisfaction_rate"
    events = (
        valid_tickets.selectExpr(
            *partition_keys,
            f"stack(2, {open_event_sql}, {close_event_sql}) AS (day, is_opening, rating)",
        )
        .filter("day IS NOT NULL")
        .groupBy(*partition_keys, "day", "is_opening", "rating")
        .count()
    )
    # Sort by day descending, closures first, so a closure's window frame contains only strictly later openings.
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        desc("day"), "is_opening"
    )
    next_opening = F.min(expr("if(is_opening, day, NULL)")).over(
        descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repeat_counts = (
        events.withColumn("days_to_return", datediff(next_opening, "day"))
        .filter("NOT is_opening")
        .groupBy("request_category", col("rating").alias("satisfaction_rate"))
        .agg(
            total("count").alias("closed_tickets"),
            total("count", col("days_to_return") <= within_days).alias("came_back"),
        )
    )
    return repeat_counts.withColumn(
        "came_back_pct", percent("came_back", "closed_tickets")
    )
