"""The throughput mart: closures per agent and week, zero-filled for weeks without closures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tallydesk.functions.dates import closure_date, mondays, week_start
from tallydesk.functions.frames import evaluate_once
from tallydesk.operators.tallies import aggregate_staged_tickets

CLOSURE_KEYS = ("agent_id", "week_start")


def get_closed_tickets(tickets_df: DataFrame) -> DataFrame:
    """Return staged tickets that have an agent and a closure date, adding the closure week as `week_start`."""
    assigned_df = tickets_df.filter("agent_id IS NOT NULL").withColumn(
        "week_start", week_start(closure_date())
    )
    return evaluate_once(assigned_df, "week_start").filter("week_start IS NOT NULL")


def count_weekly_closures(tickets_df: DataFrame) -> DataFrame:
    """Count `tickets_resolved` per agent and closure week, omitting weeks without closures."""
    aggregate_df = aggregate_staged_tickets(
        get_closed_tickets(tickets_df), *CLOSURE_KEYS
    )
    return aggregate_df.select(
        *CLOSURE_KEYS, col("ticket_count").alias("tickets_resolved")
    )


def agent_throughput(
    weekly_closures_df: DataFrame, agents_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return one row per staged agent row and calendar week, with its count from `count_weekly_closures`.

    Closures by unknown agents are dropped. To avoid shuffling the dense result, both sides are joined at one
    row per agent and year, holding at most 53 weeks, and are exploded only after the join.
    """
    year = F.year("week_start").alias("year")
    year_bounds_df = calendar_df.groupBy(year).agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")
    )
    # The collected array has one entry per calendar year, so at most about 10,000.
    all_years = year_bounds_df.agg(
        collect_list(struct("year", "first_week", "last_week"))
    ).scalar()
    agent_years_df = agents_df.select(
        "agent_id", "full_name", all_years.alias("years")
    ).select("agent_id", col("full_name").alias("agent_name"), inline("years"))
    closures_by_year_df = weekly_closures_df.groupBy("agent_id", year).agg(
        map_from_entries(collect_list(struct("week_start", "tickets_resolved"))).alias(
            "by_week"
        )
    )
    # Force a sort-merge join: Spark estimates the size of the counts from the compressed ticket files,
    # and would otherwise collect millions of them for a broadcast.
    return (
        agent_years_df.join(
            closures_by_year_df.hint("merge"), ["agent_id", "year"], "left"
        )
        .withColumn("week_start", explode(expr(mondays("first_week", "last_week"))))
        .select(
            "agent_id",
            "agent_name",
            "week_start",
            coalesce(try_element_at("by_week", "week_start"), lit(0)).alias(
                "tickets_resolved"
            ),
        )
    )


def deduplicate_agents(agents_df: DataFrame) -> DataFrame:
    """Return one row per non-null agent ID to prevent join fan-out, keeping the name that sorts first."""
    return (
        agents_df.filter("agent_id IS NOT NULL")
        .groupBy("agent_id")
        .agg(F.min("full_name").alias("agent_name"))
    )
