"""Streaming job entry points, each backfilling from a data directory in `batches` micro-batches until caught up."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallydesk.plans.ingest import ExportIngest
from tallydesk.queries.inputs import (
    TODAY,
    load_archived_exports,
    create_export_folder,
    create_replay,
)
from tallydesk.sources.schemas import SHEETS
from tallydesk.sources.tables import load
from tallydesk.storage.scratch import new_scratch_path
from tallydesk.streaming.intake import LoadMonitor, TicketValidator
from tallydesk.streaming.kpis import LiveAgentClosures, LiveSlaCounts, LiveTicketMix
from tallydesk.streaming.tickets import BreachAlerts, TransitionTracker

DEFAULT_BATCHES = 3


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Ingest sheet exports as they arrive; return one audit row per file."""
    num_files = load_archived_exports(spark, data_dir, SHEETS).count()
    job = ExportIngest(spark, new_scratch_path(spark, "raw"))
    job.run(
        create_export_folder(spark, data_dir, SHEETS),
        files_per_batch=ceil(num_files / batches),
    )
    return job.landed_files()


def stream_clean_tickets(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    today: date = TODAY,
) -> DataFrame:
    """Stage and validate tickets as they are loaded; return both valid and quarantined rows."""
    job = TicketValidator(spark, new_scratch_path(spark, "validated"))
    job.start(
        create_replay(spark, data_dir, "tickets", batches).all_at_once(), today
    ).awaitTermination()
    return job.read()


def stream_sla_compliance(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Update the SLA and first-week counts as tickets are loaded, with no cutoff for late-arriving data."""
    job = LiveSlaCounts(spark, new_scratch_path(spark, "sla-counts"))
    job.start(
        create_replay(spark, data_dir, "tickets", batches).all_at_once()
    ).awaitTermination()
    return job.read()


def stream_agent_closures(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Deduplicate the ticket stream and maintain weekly closure counts per agent, enriched with agent names."""
    job = LiveAgentClosures(spark, new_scratch_path(spark, "closures"))
    tickets = create_replay(spark, data_dir, "tickets", batches).all_at_once()
    job.start(tickets, load(spark, data_dir, "agents")).awaitTermination()
    return job.read()


def stream_ticket_mix(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Apply the ticket change stream and maintain counts by severity, priority and status."""
    job = LiveTicketMix(spark, new_scratch_path(spark, "mix"))
    job.seed(tickets=load(spark, data_dir, "tickets"))
    job.run(
        tickets=create_replay(spark, data_dir, "ticket_syncs", batches).all_at_once()
    )
    return job.counts()


def stream_ticket_transitions(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Track each ticket's state transitions and count reassignments, escalations and reopenings."""
    job = TransitionTracker(spark, new_scratch_path(spark, "transitions"))
    job.start(
        create_replay(spark, data_dir, "ticket_syncs", batches).all_at_once()
    ).awaitTermination()
    return job.read()


def stream_sla_breach_alerts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Raise an alert when an open ticket breaches the SLA, and clear it when the ticket is closed or deleted."""
    job = BreachAlerts(spark, new_scratch_path(spark, "alerts"))
    job.start(
        create_replay(spark, data_dir, "ticket_syncs", batches).all_at_once()
    ).awaitTermination()
    return job.read()


def stream_load_monitor(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Monitor the ticket feed's daily volume, duplicate deliveries, deletes and data quality errors."""
    job = LoadMonitor(spark, new_scratch_path(spark, "load-monitor"))
    changes = create_replay(spark, data_dir, "ticket_syncs", batches).all_at_once()
    job.start(changes, load(spark, data_dir, "agents")).awaitTermination()
    return job.read()
