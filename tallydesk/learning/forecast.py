"""Weekly ticket volume forecasts using multiplicative decomposition: a linear trend times yearly seasonality.

After the first aggregation, all processing uses one row per category and week.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    weekofyear,
)

from tallydesk.functions.columns import totals
from tallydesk.functions.dates import mondays, week_start
from tallydesk.session import create_literal_df
from tallydesk.storage.scratch import materialize
from tallydesk.vocabulary import REQUEST_CATEGORIES

FORECAST_KEYS = ("request_category", "ticket_date")

_WEEKS_PER_YEAR = 52

# A week of the year needs about this many tickets before a deviation is more likely seasonality than noise.
_SEASON_PRIOR_TICKETS = 50


def forecast_weekly_volume(
    counts_df: DataFrame,
    first_week: date,
    weeks: int = 13,
    categories: Sequence[str] = REQUEST_CATEGORIES,
    half_life_weeks: float = 26,
) -> DataFrame:
    """Return forecast and actual ticket volume per category for `weeks` weeks from `first_week` (a Monday).

    Takes ticket counts grouped by FORECAST_KEYS and trains on all weeks before `first_week`. Trend weights
    decay exponentially with a half-life of `half_life_weeks`. A category without history is forecast as 0.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    weekly_counts_df = materialize(
        counts_df.filter(col("request_category").isin(*categories))
        .groupBy("request_category", week_start("ticket_date").alias("week_start"))
        .agg(*totals("ticket_count"))
    )
    history_df = _fill_missing_weeks(
        weekly_counts_df.filter(col("week_start") < first_week), first_week
    )
    seasonality_df = _seasonal_indices(history_df)
    horizon_df = create_literal_df(
        counts_df.sparkSession,
        [
            (category, first_week + timedelta(weeks=step), step)
            for category in categories
            for step in range(weeks)
        ],
        "request_category string, week_start date, step int",
    )
    return (
        _with_seasonal_index(horizon_df, seasonality_df)
        .join(
            _fit_trends(
                _with_seasonal_index(history_df, seasonality_df), half_life_weeks
            ),
            "request_category",
            "left",
        )
        .join(weekly_counts_df, ["request_category", "week_start"], "left")
        .selectExpr(
            "request_category",
            "week_start",
            "coalesce(ticket_count, 0) AS actual_tickets",
            "greatest((mean_level + slope * (step - mean_step)) * season, 0) AS forecast_tickets",
        )
    )


def _fill_missing_weeks(weekly_counts_df: DataFrame, end: date) -> DataFrame:
    """Zero-fill missing weeks from each category's first ticket until `end`. `step` is the week offset from `end`."""
    next_week = lead("week_start").over(
        Window.partitionBy("request_category").orderBy("week_start")
    )
    return (
        weekly_counts_df.withColumn(
            "last_quiet_week", date_sub(coalesce(next_week, lit(end)), 7)
        )
        .withColumn("week", explode(expr(mondays("week_start", "last_quiet_week"))))
        .selectExpr(
            "request_category",
            "week AS week_start",
            "if(week = week_start, ticket_count, 0) AS tickets",
        )
        .withColumn("step", datediff("week_start", lit(end)) / 7)
    )


def _seasonal_indices(history_df: DataFrame) -> DataFrame:
    """Compute the seasonal index per week of the year: total volume relative to its centered 52-week moving average.

    Years are combined with a volume-weighted median, which is robust to outages and outlier dates.
    """
    half_year_weeks = _WEEKS_PER_YEAR // 2
    centered_window = (
        Window.partitionBy("request_category")
        .orderBy("week_start")
        .rowsBetween(-half_year_weeks, half_year_weeks - 1)
    )
    median_ratio_expr = "percentile(tickets / usual, 0.5, ceil(usual))"
    shrinkage_expr = f"sum(usual) / (sum(usual) + {_SEASON_PRIOR_TICKETS})"
    return (
        history_df.withColumns(
            {
                "usual": avg("tickets").over(centered_window),
                "weeks": count("*").over(centered_window),
            }
        )
        .filter(f"weeks = {_WEEKS_PER_YEAR} AND usual > 0")
        .groupBy("week_start")
        .agg(*totals("tickets", "usual"))
        .groupBy(weekofyear("week_start").alias("week_of_year"))
        .agg(expr(f"1 + {shrinkage_expr} * ({median_ratio_expr} - 1) AS season"))
    )


def _with_seasonal_index(weeks: DataFrame, seasonality_df: DataFrame) -> DataFrame:
    week_of_year_df = weeks.withColumn("week_of_year", weekofyear("week_start"))
    return week_of_year_df.join(seasonality_df, "week_of_year", "left").fillna(
        {"season": 1.0}
    )


def _fit_trends(history_df: DataFrame, half_life_weeks: float) -> DataFrame:
    """Fit a weighted linear trend to each category's deseasonalized weekly volume.

    The slope is shrunk as if one extra half-life of flat volume had been observed, which stabilizes short histories.
    """
    level = col("tickets") / col("season")
    step = col("step")
    weight = F.pow(2, step / half_life_weeks)
    mean_level, mean_step = (
        F.sum(weight * value) / F.sum(weight) for value in (level, step)
    )
    sum_of_products = F.sum(weight * step * level) - F.sum(weight * step) * mean_level
    sum_of_squares = F.sum(weight * step * step) - F.sum(weight * step) * mean_step
    slope = sum_of_products / (sum_of_squares + half_life_weeks**3 / 12)
    return history_df.groupBy("request_category").agg(
        mean_level.alias("mean_level"),
        mean_step.alias("mean_step"),
        slope.alias("slope"),
    )
