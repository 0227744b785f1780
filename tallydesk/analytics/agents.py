"""Agent performance reports. All take staged tickets and include only known agents.

Tickets are always aggregated per agent before the join to the agent table, so a shared queue account
that owns a large share of the tickets does not cause join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    percentile,
    rank,
    struct,
    try_divide,
    try_element_at,
    year,
)

from tallydesk.analytics.identity import identity_clusters
from tallydesk.functions.columns import percent
from tallydesk.functions.dates import closure_date, month_start
from tallydesk.functions.frames import evaluate_once
from tallydesk.operators.changes import CHANGE_ORDER
from tallydesk.operators.staging import AGENT_COLUMNS
from tallydesk.operators.tallies import aggregate_staged_tickets
from tallydesk.operators.throughput import deduplicate_agents, count_weekly_closures
from tallydesk.storage.scratch import materialize
from tallydesk.vocabulary import RATINGS, SLA_TARGET_DAYS


def sla_leaderboard(
    tickets: DataFrame,
    agents: DataFrame,
    targets: DataFrame,
    policy: str = "tiered",
    top_n: int = 10,
) -> DataFrame:
    """Return the top agents per closure month by number of closures within the policy's per-severity target."""
    # A policy has at most one target for each of the ten single-digit severity levels.
    policy_targets = targets.filter(
        (col("policy") == policy) & col("severity_level").between(0, 9)
    )
    target_map = policy_targets.agg(
        map_from_entries(collect_set(struct("severity_level", "target_days")))
    ).scalar()
    target_days = coalesce(
        try_element_at(target_map, "severity_level"), lit(SLA_TARGET_DAYS)
    )
    compliant_tickets = tickets.filter(col("resolution_days") <= target_days).select(
        month_start(closure_date()).alias("month_start"), "agent_id"
    )
    closure_counts = (
        evaluate_once(compliant_tickets, "month_start")
        .filter("month_start IS NOT NULL")
        .groupBy("month_start", "agent_id")
        .agg(count("*").alias("compliant_closures"))
    )
    return _top_agents(
        closure_counts, agents, "month_start", "compliant_closures", top_n
    )


def csat_leaderboard(
    tickets: DataFrame, agents: DataFrame, min_responses: int = 20, top_n: int = 10
) -> DataFrame:
    """Return the top agents per opening year by mean CSAT, requiring at least `min_responses` valid ratings."""
    rated_tickets = evaluate_once(
        tickets.filter(col("satisfaction_rate").isin(*RATINGS)), "ticket_date"
    )
    csat_scores = (
        rated_tickets.filter("ticket_date IS NOT NULL")
        .groupBy(year("ticket_date").alias("ticket_year"), "agent_id")
        .agg(count("*").alias("responses"), avg("satisfaction_rate").alias("avg_csat"))
        .filter(col("responses") >= min_responses)
    )
    return _top_agents(csat_scores, agents, "ticket_year", "avg_csat", top_n)


def workload_balance(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of closures across active agents per closure week. A `gini` of 0 is an even load.

    The coefficient is derived from a histogram of closure counts with exact integer sums, avoiding a self-join.
    """
    known_agent_ids = agents.select("agent_id").distinct()
    load_histogram = (
        count_weekly_closures(tickets)
        .join(known_agent_ids, "agent_id", "left_semi")
        .groupBy("week_start", col("tickets_resolved").alias("load"))
        .agg(count("*").alias("agents"))
    )
    cumulative_window = Window.partitionBy("week_start").orderBy("load")
    week_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_load_count = F.sum("agents").over(cumulative_window) - col("agents")
    higher_load_count = F.sum("agents").over(week_window) - F.sum("agents").over(
        cumulative_window
    )
    # In the sum of pairwise differences, each load is added once per lower load and subtracted once per higher load.
    weekly_stats = (
        load_histogram.withColumn("net_lighter", lower_load_count - higher_load_count)
        .groupBy("week_start")
        .agg(
            F.sum("agents").alias("active_agents"),
            expr("sum(load * agents)").alias("tickets_resolved"),
            F.max("load").alias("max_per_agent"),
            expr("sum(CAST(load * agents AS decimal(19, 0)) * net_lighter)").alias(
                "differences"
            ),
        )
    )
    gini = expr("double(differences) / (double(active_agents) * tickets_resolved)")
    return weekly_stats.withColumn("gini", gini).drop("differences")


def scorecard(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Return volume, backlog, resolution time, SLA and first-week rates and CSAT per agent, including idle agents."""
    return _join_scorecard_metrics(
        deduplicate_agents(agents),
        aggregate_staged_tickets(tickets, "agent_id", "resolution_days"),
        "agent_id",
    )


def person_scorecard(tickets: DataFrame, agent_history: DataFrame) -> DataFrame:
    """Return the `scorecard` per person from `identity_clusters`, combining tickets across their agent ids.

    `agent_history` holds the raw agent records and their changes, up to the same cutoff as the tickets. Names are
    derived from each person's latest email address, and are null only if they never had an address.
    """
    identities = materialize(identity_clusters(agent_history))
    person_counts = aggregate_staged_tickets(
        tickets, "agent_id", "resolution_days"
    ).join(identities, "agent_id")
    email_version = struct(isnotnull("change_id"), *CHANGE_ORDER, "email")
    latest_emails = (
        agent_history.filter("contains(email, '@')")
        .groupBy("agent_id")
        .agg(F.max(email_version).alias("latest"))
    )
    people = (
        identities.join(latest_emails, "agent_id", "left")
        .groupBy("person_id", "id_count")
        .agg(F.max("latest")["email"].alias("email"))
        .selectExpr(
            "person_id", "id_count", f"{AGENT_COLUMNS['full_name']} AS agent_name"
        )
    )
    return _join_scorecard_metrics(people, person_counts, "person_id")


def _join_scorecard_metrics(
    roster: DataFrame, counts: DataFrame, join_key: str
) -> DataFrame:
    metrics = counts.groupBy(join_key).agg(
        F.sum("ticket_count").alias("ticket_count"),
        (F.sum("ticket_count") - F.sum("resolved")).alias("open_tickets"),
        percentile("resolution_days", 0.5, col("resolved")).alias(
            "median_resolution_days"
        ),
        percent(F.sum("within_sla"), F.sum("resolved")).alias("sla_pct"),
        percent(F.sum("within_7_days"), F.sum("resolved")).alias("first_week_pct"),
        try_divide(F.sum("csat_points_sum"), F.sum("responses")).alias("avg_csat"),
    )
    return roster.join(metrics, join_key, "left").fillna(
        0, ["ticket_count", "open_tickets"]
    )


def _top_agents(
    scores: DataFrame, agents: DataFrame, period_col: str, score_col: str, top_n: int
) -> DataFrame:
    """Return the `top_n` known agents by score for each period, including ties.

    Spark applies the rank limit within each task before the shuffle, so no task sorts an entire period.
    """
    rank_window = Window.partitionBy(period_col).orderBy(desc(score_col))
    metric_cols = [
        name for name in scores.columns if name not in (period_col, "agent_id")
    ]
    return (
        scores.join(deduplicate_agents(agents), "agent_id")
        .select(
            period_col,
            "agent_id",
            "agent_name",
            *metric_cols,
            rank().over(rank_window).alias("rank"),
        )
        .filter(col("rank") <= top_n)
    )
