"""Dashboard metrics computed from the marts.

Every rate is a ratio of sums rather than an average of rates, so it is correct for any slice of a mart.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc_nulls_first,
    explode,
    expr,
    length,
    lit,
    sequence,
    try_divide,
    when,
)

from tallydesk.functions.columns import percent, total, totals
from tallydesk.functions.frames import join_null_safe, cross_join_single_rows
from tallydesk.operators.slicing import DashboardFilters, slice_mart
from tallydesk.session import create_literal_df
from tallydesk.storage.scratch import materialize
from tallydesk.vocabulary import PRIORITY_CODES, SEVERITY_TIERS


def sla_rate(sla_compliance: DataFrame, *by: str) -> DataFrame:
    """Compute SLA counts and `sla_pct`, grouped by the given columns or as a single overall row."""
    counts = totals(
        "resolved_ticket_count", "tickets_within_sla", "tickets_breached_sla"
    )
    aggregated = sla_compliance.groupBy(*by).agg(*counts)
    return aggregated.withColumn(
        "sla_pct", percent("tickets_within_sla", "resolved_ticket_count")
    )


def first_week_rate(first_week_resolution: DataFrame, *by: str) -> DataFrame:
    """Compute first-week counts and `first_week_pct`, grouped by the given columns or as a single overall row."""
    aggregated = first_week_resolution.groupBy(*by).agg(
        *totals("total_resolved", "resolved_within_7_days")
    )
    return aggregated.withColumn(
        "first_week_pct", percent("resolved_within_7_days", "total_resolved")
    )


def csat_overall(csat_by_category: DataFrame) -> DataFrame:
    """Return one row with the total responses, average rating and promoter percentage."""
    return csat_by_category.agg(
        *totals("responses"),
        try_divide(F.sum("csat_points_sum"), F.sum("responses")).alias("avg_csat"),
        percent(F.sum("promoters"), F.sum("responses")).alias("promoter_pct"),
    )


def csat_split(csat_by_category: DataFrame) -> DataFrame:
    """Compute promoter and detractor percentages for each category."""
    return csat_by_category.select(
        "request_category",
        "responses",
        percent("promoters", "responses").alias("promoter_pct"),
        percent("detractors", "responses").alias("detractor_pct"),
    )


def mix_share(ticket_mix: DataFrame, status: str = "all") -> DataFrame:
    """Filter by `status` ('open', 'resolved' or 'all') and compute each row's percentage of the filtered total."""
    filtered = slice_mart(ticket_mix, DashboardFilters(status=status))
    return filtered.select(
        "severity", "priority", "ticket_count", _percent_of_total(filtered)
    )


def mix_rollup(ticket_mix: DataFrame) -> DataFrame:
    """Compute ticket counts and percentages separately by severity, priority and status."""
    unpivoted = ticket_mix.withColumn("status", _status_label()).unpivot(
        "ticket_count", ["severity", "priority", "status"], "dimension", "label"
    )
    aggregated = unpivoted.groupBy("dimension", "label").agg(*totals("ticket_count"))
    return aggregated.select("*", _percent_of_total(ticket_mix))


def mix_heatmap(ticket_mix: DataFrame) -> DataFrame:
    """Build the full matrix of severity tiers (most severe first) by P-code for all, open and resolved tickets."""
    tiers = list(enumerate(reversed(SEVERITY_TIERS.values()), start=1))
    grid = create_literal_df(
        ticket_mix.sparkSession,
        [
            (status, tier, order)
            for status in ("all", "open", "resolved")
            for order, tier in tiers
        ],
        "status string, severity_tier string, display_order int",
    )
    codes = sorted(PRIORITY_CODES.values())
    cells = (
        _explode_status_filters(ticket_mix)
        .groupBy("status", "severity_tier")
        .agg(
            *[
                total("ticket_count", col("priority_code") == code).alias(code.lower())
                for code in codes
            ]
        )
    )
    return grid.join(cells, ["status", "severity_tier"], "left").fillna(0)


def mix_heatmap_shares(ticket_mix: DataFrame) -> DataFrame:
    """Unpivot `mix_heatmap` and add each cell's percentage of its status total, or null if that status has no tickets.

    Tickets without a tier or P-code are not in any cell, so the percentages may sum to less than 100.
    """
    code_columns = [col(code.lower()).alias(code) for code in PRIORITY_CODES.values()]
    cells = mix_heatmap(ticket_mix).unpivot(
        ["status", "severity_tier"], code_columns, "priority_code", "ticket_count"
    )
    status_totals = (
        _explode_status_filters(ticket_mix)
        .groupBy("status")
        .agg(F.sum("ticket_count").alias("selected"))
    )
    share = percent("ticket_count", "selected").alias("pct_of_total")
    return cells.join(status_totals, "status", "left").select(*cells.columns, share)


def agent_ranking(agent_throughput: DataFrame) -> DataFrame:
    """Rank agents by tickets resolved and compute their weekly average, including idle weeks.

    Ties share a rank and leave a gap, as with SQL RANK. Only the distinct totals are sorted, not the agents:
    k distinct totals sum to at least k(k-1)/2, so even a trillion resolved tickets yield fewer than 1.5 million
    of them. The window is partitioned into buckets by the total's bit length, and each bucket starts with an
    offset row that counts the agents in all higher buckets.
    """
    agents = materialize(
        agent_throughput.groupBy("agent_id", "agent_name").agg(
            F.sum("tickets_resolved").alias("total_resolved"),
            avg("tickets_resolved").alias("avg_per_week"),
        )
    )
    bit_length = length(F.bin("total_resolved"))
    rank_window = Window.partitionBy("band").orderBy(desc_nulls_first("total_resolved"))
    ranks = (
        agents.withColumn("band", explode(sequence(lit(1), bit_length)))
        .groupBy(
            "band",
            when(col("band") == bit_length, col("total_resolved")).alias(
                "total_resolved"
            ),
        )
        .count()
        .select(
            "total_resolved",
            (F.sum("count").over(rank_window) - col("count") + 1)
            .cast("int")
            .alias("rank"),
        )
    )
    return agents.join(ranks, "total_resolved").select(*agents.columns, "rank")


def agent_weeks(agent_throughput: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return tickets resolved per agent and week, including idle weeks, with rank and average from `agent_ranking`."""
    agent_keys = ["agent_id", "agent_name"]
    weekly_counts = agent_throughput.groupBy(*agent_keys, "week_start").agg(
        F.sum("tickets_resolved").alias("ticket_count")
    )
    # Force a shuffle join: the weekly counts compress so well that Spark would otherwise broadcast millions of rows.
    return join_null_safe(
        weekly_counts, ranking.hint("shuffle_hash"), agent_keys
    ).select(*weekly_counts.columns, "rank", "avg_per_week")


def headline_kpis(marts: Mapping[str, DataFrame], ranking: DataFrame) -> DataFrame:
    """Return the dashboard's headline KPIs as one row, from the marts (keyed by name) and the `agent_ranking` output."""
    is_urgent = expr("severity_tier = 'Critical' AND priority_code = 'P1'")
    return cross_join_single_rows(
        [
            marts["ticket_mix"].agg(
                total("ticket_count").alias("total_tickets"),
                total("ticket_count", ~col("is_resolved")).alias("open_tickets"),
                total("ticket_count", is_urgent).alias("urgent_p1_tickets"),
            ),
            ranking.agg(F.max("total_resolved").alias("top_agent_resolved")),
            marts["resolution_time"].agg(
                F.max("median_resolution_days").alias("slowest_median_days")
            ),
            sla_rate(marts["sla_compliance"]).select("sla_pct"),
            first_week_rate(marts["first_week_resolution"]).select("first_week_pct"),
            csat_overall(marts["csat_by_category"]).select("avg_csat", "promoter_pct"),
        ]
    )


def _status_label() -> Column:
    return when(col("is_resolved"), "resolved").otherwise("open")


def _explode_status_filters(ticket_mix: DataFrame) -> DataFrame:
    return ticket_mix.withColumn("status", explode(array(lit("all"), _status_label())))


def _percent_of_total(mix_rows: DataFrame) -> Column:
    return percent("ticket_count", mix_rows.agg(F.sum("ticket_count")).scalar()).alias(
        "pct_of_total"
    )
