"""Queries for the two raw tables and the eleven models derived directly from them."""

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.derive import DeskModels
from tallydesk.queries.inputs import load_desk_models
from tallydesk.sources.schemas import AGENTS, TICKETS
from tallydesk.sources.tables import RawSources, read_verified_table
from tallydesk.vocabulary import SLA_TARGET_DAYS, Thresholds


def scan_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tickets with their declared schema. Fails if a declared column is missing."""
    return read_verified_table(
        spark, RawSources.in_folder(data_dir).tickets, TICKETS.raw_schema
    )


def scan_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw agents with their declared schema. Fails if a declared column is missing."""
    return read_verified_table(
        spark, RawSources.in_folder(data_dir).agents, AGENTS.raw_schema
    )


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the raw ticket columns, parse the date, and split the priority and severity fields."""
    return load_desk_models(spark, data_dir).clean_tickets()


def clean_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw agent columns and derive names from email addresses."""
    return load_desk_models(spark, data_dir).clean_agents()


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per week from the first ticket opened to the last ticket closed."""
    return load_desk_models(spark, data_dir).week_calendar()


def severity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the severity dimension from observed values, with corrected labels and business tiers."""
    return load_desk_models(spark, data_dir).severity_dimension()


def priority_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the priority dimension from observed values, with corrected labels, P-codes and business tiers."""
    return load_desk_models(spark, data_dir).priority_dimension()


def ticket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by severity, priority and status (open or resolved)."""
    return load_desk_models(spark, data_dir).ticket_mix()


def agent_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved tickets per agent and closure week, zero-filling weeks with no closures."""
    return load_desk_models(spark, data_dir).agent_throughput()


def resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p75 and p95 of days to resolution, by issue type and category."""
    return load_desk_models(spark, data_dir).resolution_time()


def sla_compliance(
    spark: SparkSession, data_dir: str, target_days: int = SLA_TARGET_DAYS
) -> DataFrame:
    """Count resolved tickets that met or breached the SLA, by month opened, issue type, category and severity."""
    return DeskModels(
        spark, RawSources.in_folder(data_dir), Thresholds(sla_target_days=target_days)
    ).sla_compliance()


def csat_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses, mean rating, promoters and detractors per request category."""
    return load_desk_models(spark, data_dir).csat_by_category()


def first_week_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved tickets and those resolved within seven days, by month opened, category and severity."""
    return load_desk_models(spark, data_dir).first_week_resolution()
