"""Individual data quality checks and audits, each applied to the most relevant columns."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallydesk import vocabulary
from tallydesk.functions.frames import union_by_name
from tallydesk.models import MARTS, TABLES
from tallydesk.operators import marts
from tallydesk.operators.dimensions import severity_dimension
from tallydesk.quality import audits, checks, freshness
from tallydesk.queries.inputs import (
    NOW,
    TODAY,
    load_desk_models,
    load_staged_agents,
    load_staged_tickets,
)
from tallydesk.sources.tables import load


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged tickets with a null ID."""
    return checks.check_not_null(load_staged_tickets(spark, data_dir), "ticket_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ticket IDs."""
    return checks.check_unique(load_staged_tickets(spark, data_dir), "ticket_id")


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate composite keys that violate a mart's declared grain."""
    tables = load_desk_models(spark, data_dir).tables()
    return union_by_name(
        checks.check_grain(tables[name], TABLES[name].grain).select(
            lit(name).alias("model"), "*"
        )
        for name in MARTS
        if len(TABLES[name].grain) > 1
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings, issue types and request categories outside the accepted values."""
    accepted_values = {
        "satisfaction_rate": vocabulary.RATINGS,
        "issue_type": vocabulary.ISSUE_TYPES,
        "request_category": vocabulary.REQUEST_CATEGORIES,
    }
    tickets = load_staged_tickets(spark, data_dir)
    return union_by_name(
        checks.check_accepted_values(tickets, column, values).select(
            lit(column).alias("column_name"), "*"
        )
        for column, values in accepted_values.items()
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose agent is missing from the agent table. The standard rules treat these as warnings."""
    tickets = load_staged_tickets(spark, data_dir)
    agents = load_staged_agents(spark, data_dir)
    return checks.check_relationship(tickets, "agent_id", agents, "agent_id").select(
        "ticket_id", "agent_id"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a negative resolution time."""
    violations = checks.check_non_negative(
        load_staged_tickets(spark, data_dir), "resolution_days"
    )
    return violations.select("ticket_id", "resolution_days")


def check_not_in_future(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return tickets opened after `today`."""
    violations = checks.check_not_in_future(
        load_staged_tickets(spark, data_dir), "ticket_date", today
    )
    return violations.select("ticket_id", "ticket_date")


def check_numerator_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA mart rows whose within-SLA count exceeds the resolved ticket count in staging."""
    counts = load_desk_models(spark, data_dir).shared_tally("service_tally")
    return audits.find_overcounted_sla_rows(
        marts.sla_compliance(counts, severity_dimension(counts)), counts
    )


def check_level_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose priority or severity has a mismatched level and label."""
    allowed_labels = {
        "priority": vocabulary.PRIORITY_LABELS,
        "severity": vocabulary.SEVERITY_LABELS,
    }
    tickets = load_staged_tickets(spark, data_dir)
    return union_by_name(
        checks.check_level_label_pairs(
            tickets, f"{field}_level", f"{field}_label", labels.items()
        ).selectExpr(
            "ticket_id",
            f"'{field}' AS field",
            f"{field}_level AS level",
            f"{field}_label AS label",
        )
        for field, labels in allowed_labels.items()
    )


def check_email_format(
    spark: SparkSession, data_dir: str, domain: str = vocabulary.EMAIL_DOMAIN
) -> DataFrame:
    """Return agents whose email does not match `first.last@<domain>`."""
    return checks.check_email_format(
        load_staged_agents(spark, data_dir), "email", domain
    ).select("agent_id", "email")


def check_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of agents whose birth year, month and day do not form a valid date."""
    agents = load_staged_agents(spark, data_dir)
    return checks.check_birth_date(
        agents, "agent_id", "year_of_birth", "month_of_birth", "day_of_birth"
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Check each raw table's freshness, reporting a warning after 24 hours and an error after 72."""
    return freshness.check_source_freshness(
        {name: load(spark, data_dir, name) for name in ("tickets", "agents")}, as_of
    )


def sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical gaps between source loads that exceeded the freshness thresholds."""
    tables = {
        "tickets": ("tickets", "ticket_syncs"),
        "agents": ("agents", "agent_syncs"),
    }
    return freshness.find_load_gaps(
        {
            source: union_by_name(load(spark, data_dir, name) for name in names)
            for source, names in tables.items()
        }
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's total against staging to detect double-counted or dropped tickets."""
    models = load_desk_models(spark, data_dir)
    return audits.reconcile(models.tables(), models.tally())


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA metrics that applying the pending ticket changes would add, remove or restate."""
    return audits.find_pending_restatements(
        load(spark, data_dir, "tickets"), load(spark, data_dir, "ticket_syncs")
    )
