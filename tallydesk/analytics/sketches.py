"""Approximations of non-additive measures using compact, mergeable sketches."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tallydesk.functions.columns import totals
from tallydesk.functions.dates import month_start
from tallydesk.functions.frames import evaluate_once
from tallydesk.operators.tallies import roll_up

SUMMARY_KEYS = ("request_category", "month_start", "resolution_days")

_PERCENTILES = {"p50_days": 50, "p75_days": 75, "p95_days": 95}
_SKETCHES_PER_MERGE = 1000


def duration_summaries(counts: DataFrame, num_buckets: int = 200) -> DataFrame:
    """Build a quantile sketch of resolution days per category and month, from counts aggregated by SUMMARY_KEYS.

    Each month's tickets are sorted into equal-frequency buckets. Values that start in the same bucket are
    merged into their maximum. This moves less than one bucket of tickets past any given value, so the rank
    error stays below 1/num_buckets regardless of how many sketches are merged.
    """
    group_keys = ("request_category", "month_start")
    cumulative_window = Window.partitionBy(*group_keys).orderBy("resolution_days")
    preceding_count = F.sum("resolved").over(cumulative_window) - col("resolved")
    total_count = F.sum("resolved").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        roll_up(counts, *SUMMARY_KEYS)
        .filter("resolved > 0 AND month_start IS NOT NULL")
        .withColumn("slice", floor(preceding_count * num_buckets / total_count))
        .groupBy(*group_keys, "slice")
        .agg(F.max("resolution_days").alias("days"), F.sum("resolved").alias("tickets"))
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("days", "tickets"))).alias("summary"))
    )


def percentiles_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate percentiles per category for each month ('2024-03'), year ('2024') and 'all'."""
    group_keys = ("request_category", "period")
    periods = expr(
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("days")
    period_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile_exprs = [
        expr(
            f"double(min(if(reached * 100 >= {percentile} * tickets_resolved, days, NULL))) AS {name}"
        )
        for name, percentile in _PERCENTILES.items()
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .select(*group_keys, inline("summary"))
        .groupBy(*group_keys, "days")
        .agg(*totals("tickets"))
        .withColumns(
            {
                "reached": F.sum("tickets").over(cumulative_window),
                "tickets_resolved": F.sum("tickets").over(period_window),
            }
        )
        .groupBy(*group_keys, "tickets_resolved")
        .agg(*percentile_exprs)
    )


def distinct_requesters(tickets: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct requesters per category for each month and its trailing 12 months.

    Builds one HyperLogLog sketch per category and month, and unions twelve for the trailing year. With 14 bits a
    sketch takes 8 KB and has a standard error below 1%.
    """
    requester_tickets = evaluate_once(
        tickets.filter("employee_id IS NOT NULL"), "ticket_date"
    )
    monthly_sketches = (
        requester_tickets.filter("ticket_date IS NOT NULL")
        .groupBy(month_start("ticket_date").alias("month_start"), "request_category")
        .agg(
            count("*").alias("ticket_count"),
            hll_sketch_agg("employee_id", precision_bits).alias("sketch"),
        )
    )
    month_index = expr("year(month_start) * 12 + month(month_start)")
    trailing_year_window = (
        Window.partitionBy("request_category").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "month_start",
        "request_category",
        "ticket_count",
        hll_sketch_estimate("sketch").alias("requesters"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_year_window)).alias(
            "requesters_12_months"
        ),
    )


def frequent_requesters(tickets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the employee accounts that filed at least `min_share` of the tickets with a non-null requester.

    Builds frequent-items sketches in one scan, avoiding a shuffle by requester. Estimates never undercount, and
    overcount by less than `min_share` / 7 of all tickets, so accounts just below the threshold may be included.
    """
    max_items_tracked = ceil(20 / min_share)
    # Merge the per-task sketches in two stages, so that no single task receives them all.
    sketches = (
        tickets.filter("employee_id IS NOT NULL")
        .groupBy(floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            expr(
                f"approx_top_k_accumulate(employee_id, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("tickets"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {ceil(2 / min_share)})"
    return (
        sketches.groupBy(lit(True))
        .agg(expr(f"{top_k_sql} AS heaviest"), *totals("tickets"))
        .select("tickets", inline("heaviest").alias("employee_id", "estimated_tickets"))
        .filter(col("estimated_tickets") / col("tickets") >= min_share)
        .drop("tickets")
    )
