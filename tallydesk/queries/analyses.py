"""Analytical queries that complement the KPI marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydesk.analytics import (
    agents,
    backlog,
    cubes,
    identity,
    satisfaction,
    sketches,
    sla,
    spikes,
    triage,
)
from tallydesk.functions.frames import union_by_name
from tallydesk.operators.changes import apply_changes
from tallydesk.operators.staging import clean_tickets
from tallydesk.queries.inputs import (
    TODAY,
    load_staged_agents,
    load_staged_tickets,
    load_ticket_counts,
)
from tallydesk.sources.schemas import TICKETS
from tallydesk.sources.tables import load
from tallydesk.storage.scratch import materialize


def sla_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly compliance per severity for each candidate SLA policy."""
    return sla.sla_by_policy(
        load_ticket_counts(spark, data_dir, sla.POLICY_KEYS),
        load(spark, data_dir, "sla_targets"),
    )


def sla_target_curve(
    spark: SparkSession, data_dir: str, longest_target_days: int = 30
) -> DataFrame:
    """Compute compliance for each possible SLA target, by category and severity."""
    return sla.sla_target_curve(
        load_ticket_counts(spark, data_dir, sla.CURVE_KEYS), longest_target_days
    )


def volume_spikes(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    factor: float = 2,
    margin: int = 6,
) -> DataFrame:
    """Detect daily volume spikes per ticket segment and report SLA compliance for the affected tickets."""
    counts = load_ticket_counts(spark, data_dir, spikes.SPIKE_KEYS)
    return spikes.volume_spikes(
        counts, load_staged_tickets(spark, data_dir), today, factor, margin
    )


def sla_by_queue_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SLA compliance by the assigned agent's number of open tickets."""
    return sla.sla_by_queue_length(load_staged_tickets(spark, data_dir))


def agent_sla_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents per month by tickets closed within the severity-specific SLA targets."""
    targets = load(spark, data_dir, "sla_targets")
    return agents.sla_leaderboard(
        load_staged_tickets(spark, data_dir),
        load_staged_agents(spark, data_dir),
        targets,
    )


def agent_csat_leaderboard(
    spark: SparkSession, data_dir: str, min_responses: int = 20
) -> DataFrame:
    """Return the top ten agents per year by mean rating."""
    return agents.csat_leaderboard(
        load_staged_tickets(spark, data_dir),
        load_staged_agents(spark, data_dir),
        min_responses,
    )


def agent_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly ticket closures are distributed across agents each week."""
    return agents.workload_balance(
        load_staged_tickets(spark, data_dir), load_staged_agents(spark, data_dir)
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPIs for each agent."""
    return agents.scorecard(
        load_staged_tickets(spark, data_dir), load_staged_agents(spark, data_dir)
    )


def agent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agent IDs that belong to the same person, linked transitively by shared emails."""
    return identity.identity_clusters(_load_agents_and_changes(spark, data_dir))


def person_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all change records and compute all KPIs per person, aggregated across their agent IDs."""
    current = apply_changes(
        load(spark, data_dir, "tickets"),
        load(spark, data_dir, "ticket_syncs"),
        TICKETS.key,
    )
    return agents.person_scorecard(
        clean_tickets(current), _load_agents_and_changes(spark, data_dir)
    )


def untriaged_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets with a missing priority or severity, by month and category."""
    return triage.untriaged_volume(
        load_ticket_counts(spark, data_dir, triage.VOLUME_KEYS)
    )


def untriaged_drivers(
    spark: SparkSession, data_dir: str, min_tickets: int = 30
) -> DataFrame:
    """Find requesters, agents, ticket segments and weekdays with above-average untriaged rates."""
    return triage.untriaged_lift(load_staged_tickets(spark, data_dir), min_tickets)


def speed_vs_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between ratings and resolution speed, overall and per category."""
    return satisfaction.speed_vs_satisfaction(
        load_ticket_counts(spark, data_dir, satisfaction.SPEED_KEYS)
    )


def repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of repeat requests within a week of closure, by category and rating."""
    return satisfaction.repeat_requests(load_staged_tickets(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the additive measures of all KPIs for every combination of dashboard dimensions."""
    return cubes.kpi_cube(load_ticket_counts(spark, data_dir, cubes.KPI_CUBE_KEYS))


def resolution_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles at monthly and coarser grains, which cannot be rolled up from the percentile mart."""
    return cubes.duration_cube(
        load_ticket_counts(spark, data_dir, cubes.DURATION_CUBE_KEYS)
    )


def open_backlog_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly arrivals, closures and end-of-week open ticket backlog per category."""
    return backlog.weekly_backlog(
        load_ticket_counts(spark, data_dir, backlog.BACKLOG_KEYS)
    )


def open_ticket_aging(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize open tickets, which the SLA mart excludes, by agent, severity and age."""
    return backlog.open_ticket_aging(load_staged_tickets(spark, data_dir), today)


def resolution_survival(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the survival curve (share of tickets unresolved by days elapsed), accounting for open tickets."""
    return backlog.resolution_survival(load_staged_tickets(spark, data_dir), today)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and overall percentiles from one materialized sketch per month and category."""
    summaries = sketches.duration_summaries(
        load_ticket_counts(spark, data_dir, sketches.SUMMARY_KEYS)
    )
    return sketches.percentiles_by_period(materialize(summaries))


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct requester count per category for each month and trailing year."""
    return sketches.distinct_requesters(load_staged_tickets(spark, data_dir))


def approx_frequent_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: requesters that account for a large share of all tickets."""
    return sketches.frequent_requesters(load_staged_tickets(spark, data_dir))


def _load_agents_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        load(spark, data_dir, name) for name in ("agents", "agent_syncs")
    )
