"""Batch job entry points, each run end to end in a new scratch directory."""

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallydesk.functions.dates import timestamp_ntz_literal
from tallydesk.functions.frames import union_by_name
from tallydesk.models import VIEWS
from tallydesk.operators.repair import MAX_EDIT_DISTANCE
from tallydesk.operators.staging import AGENT_COLUMNS
from tallydesk.plans import build, incremental, warehouse
from tallydesk.plans.backfill import KpiBackfill
from tallydesk.plans.dashboard import (
    WORKLOAD_MARTS,
    refresh_dashboard,
    refresh_workload_charts,
)
from tallydesk.plans.history import TicketHistory
from tallydesk.plans.ingest import ExportIngest
from tallydesk.plans.repair import TicketRepair
from tallydesk.plans.scheduled_run import ScheduledRun
from tallydesk.plans.sync import SheetSync
from tallydesk.quality.profiling import profile_columns
from tallydesk.queries.inputs import (
    ERASURE_TIME,
    NOW,
    TODAY,
    load_desk_models,
    create_export_folder,
    quality_rules,
    create_replay,
)
from tallydesk.sources.policies import read_policy
from tallydesk.sources.schemas import AGENTS, SHEETS, TICKETS, Sheet
from tallydesk.sources.tables import RawSources, load
from tallydesk.storage.scratch import new_scratch_path

_CHANGE_TABLES = {"tickets": "ticket_syncs", "agents": "agent_syncs"}


def ingest_ticket_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ticket sheet exports into a raw table, quarantining malformed lines."""
    return _run_ingest(spark, data_dir, TICKETS).landed(TICKETS)


def ingest_agent_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest agent sheet exports into a raw table, quarantining malformed lines."""
    return _run_ingest(spark, data_dir, AGENTS).landed(AGENTS)


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected export line with its location and rejection reason so the source desk can correct it."""
    return _run_ingest(spark, data_dir, *SHEETS).rejected_lines()


def sync_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sheet's inserts, updates and deletes into the raw ticket table and return it."""
    return _build_compacted_table(spark, data_dir, TICKETS)


def sync_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sheet's inserts, updates and deletes into the raw agent table and return it."""
    return _build_compacted_table(spark, data_dir, AGENTS)


def ticket_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ticket rows inserted, updated and deleted by merging the change records."""
    job = _run_sync(spark, data_dir, TICKETS)
    return job.tables[TICKETS.name].run_log(job.store).drop("run")


def birth_date_purge(
    spark: SparkSession, data_dir: str, erased_at: datetime = ERASURE_TIME
) -> DataFrame:
    """Purge birth dates from a synced agent table and later changes; return the table and its quarantined rows."""
    job = SheetSync(spark, new_scratch_path(spark, "sync"), [AGENTS])
    changes = load(spark, data_dir, "agent_syncs")
    is_before_purge = col("_synced_at") < timestamp_ntz_literal(erased_at)
    job.seed(agents=load(spark, data_dir, "agents"))
    job.apply(agents=changes.filter(is_before_purge))
    job.erase_personal_data()
    job.apply(agents=changes.filter(~is_before_purge))
    job.fold()
    tables = {
        "agents": job.store.read(AGENTS.name),
        "quarantine": job.tables[AGENTS.name].quarantined(job.store),
    }
    return union_by_name(
        df.withColumn("stored_in", lit(name)) for name, df in tables.items()
    ).selectExpr(
        "stored_in",
        "change_id",
        "agent_id",
        "email",
        f"{AGENT_COLUMNS['full_name']} AS full_name",
        "_synced_at",
    )


def ticket_history(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Build SCD Type 2 ticket history over incremental runs; return each version with its validity period."""
    job = TicketHistory(spark, new_scratch_path(spark, "history"))
    job.seed(load(spark, data_dir, "tickets"))
    for changes in create_replay(spark, data_dir, "ticket_syncs", runs).one_by_one():
        job.start(changes).awaitTermination()
    return job.read()


def kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots of the monthly KPIs as of each day's loads to show how long they take to stabilize."""
    job = KpiBackfill(spark, new_scratch_path(spark, "snapshots"))
    job.run(load(spark, data_dir, "tickets"), load(spark, data_dir, "ticket_syncs"))
    return job.read()


def repair_tickets(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Correct typos in ticket values and merge duplicate records."""
    job = TicketRepair(spark, new_scratch_path(spark, "repair"), max_edits)
    job.run(load(spark, data_dir, "tickets"))
    return job.tickets()


def incremental_build(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Incrementally update the dimensions and additive marts over multiple runs; return the SLA mart."""
    job = incremental.AdditiveMarts(spark, new_scratch_path(spark, "additive-marts"))
    return _seed_and_replay_changes(job, data_dir, runs).read("sla_compliance")


def sla_policy_rollout(
    spark: SparkSession, data_dir: str, policy: str = "tiered"
) -> DataFrame:
    """Publish the SLA mart with the flat target, then restate it and apply ticket changes under `policy`."""
    job = incremental.AdditiveMarts(spark, new_scratch_path(spark, "additive-marts"))
    job.seed(tickets=load(spark, data_dir, "tickets"))
    job.switch_to(read_policy(load(spark, data_dir, "sla_targets"), policy))
    job.apply(tickets=load(spark, data_dir, "ticket_syncs"))
    return job.read("sla_compliance")


def incremental_agent_throughput(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Incrementally apply ticket and agent changes to the throughput mart over multiple runs."""
    job = incremental.ThroughputMart(spark, new_scratch_path(spark, "throughput"))
    return _seed_and_replay_changes(job, data_dir, runs).read("agent_throughput")


def incremental_resolution_time(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Keep the exact resolution-time percentiles current over several runs of edits and deletions."""
    job = incremental.ResolutionTimeMart(
        spark, new_scratch_path(spark, "resolution-time")
    )
    return _seed_and_replay_changes(job, data_dir, runs).read("resolution_time")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged tables and the calendar as temporary views and profile their columns."""
    warehouse.publish_views(spark, RawSources.in_folder(data_dir))
    return union_by_name(
        profile_columns(spark.table(name)).select(lit(name).alias("view_name"), "*")
        for name in VIEWS
    )


def publish_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the dimensions and marts to `database` (default: current) and list them with their comments."""
    target = warehouse.Warehouse(
        spark, new_scratch_path(spark, "warehouse"), mart_database=database
    )
    target.publish(load_desk_models(spark, data_dir).tables())
    return target.describe()


def preview_mart(
    spark: SparkSession, data_dir: str, mart: str = "agent_throughput", rows: int = 5
) -> DataFrame:
    """Publish one dimension or mart and return its first rows as a smoke test."""
    target = _create_warehouse(spark)
    target.publish({mart: load_desk_models(spark, data_dir).model(mart)})
    return target.preview(mart, rows)


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all eleven models, and list each with its row count and control total."""
    return _build_warehouse(spark, data_dir).summary()


def quality_report(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the models and report which data quality rules pass, warn or fail."""
    return build.run_quality_rules(
        _build_warehouse(spark, data_dir), quality_rules(spark, data_dir), today
    ).rows


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, write the data for the six dashboard views, and return the headline KPIs."""
    return refresh_dashboard(_build_warehouse(spark, data_dir))


def workload_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two workload marts, then refresh the heatmap shares and each ranked agent's weekly series."""
    target = _create_warehouse(spark)
    models = load_desk_models(spark, data_dir)
    target.publish({mart: models.model(mart) for mart in WORKLOAD_MARTS})
    return refresh_workload_charts(target)


def validated_build(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build from valid rows only, publish if the data quality rules pass, and return row counts by outcome."""
    rules = quality_rules(spark, data_dir)
    return build.build_validated(
        RawSources.in_folder(data_dir), _create_warehouse(spark), rules, today
    ).outcomes


def exports_to_dashboard(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Ingest the sheet exports, build and test the models, and refresh the dashboard; return the run totals."""
    job = ScheduledRun(
        spark,
        new_scratch_path(spark, "run"),
        quality_rules(spark, data_dir),
        *_generate_database_names(),
    )
    return job.run(create_export_folder(spark, data_dir, SHEETS), today, as_of=NOW)


def _run_ingest(spark: SparkSession, data_dir: str, *sheets: Sheet) -> ExportIngest:
    job = ExportIngest(spark, new_scratch_path(spark, "raw"), sheets)
    job.run(create_export_folder(spark, data_dir, sheets))
    return job


def _run_sync(spark: SparkSession, data_dir: str, sheet: Sheet) -> SheetSync:
    job = SheetSync(spark, new_scratch_path(spark, "sync"), [sheet])
    job.seed(**{sheet.name: load(spark, data_dir, sheet.name)})
    job.apply(**{sheet.name: load(spark, data_dir, _CHANGE_TABLES[sheet.name])})
    return job


def _build_compacted_table(
    spark: SparkSession, data_dir: str, sheet: Sheet
) -> DataFrame:
    """Sync and compact the raw table, then return it as a build would read it."""
    job = _run_sync(spark, data_dir, sheet)
    job.fold()
    return job.store.read(sheet.name)


def _seed_and_replay_changes(job: SheetSync, data_dir: str, runs: int) -> SheetSync:
    """Seed the job with the raw tables, then replay the change records over `runs` runs."""
    spark = job.store.spark
    job.seed(**{sheet: load(spark, data_dir, sheet) for sheet in job.tables})
    feeds = [
        create_replay(spark, data_dir, _CHANGE_TABLES[sheet], runs).one_by_one()
        for sheet in job.tables
    ]
    for streams in zip(*feeds, strict=True):
        job.run(**dict(zip(job.tables, streams, strict=True)))
    return job


def _build_warehouse(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    target = _create_warehouse(spark)
    build.build_models(RawSources.in_folder(data_dir), target)
    return target


def _create_warehouse(spark: SparkSession) -> warehouse.Warehouse:
    return warehouse.Warehouse(
        spark, new_scratch_path(spark, "warehouse"), *_generate_database_names()
    )


def _generate_database_names() -> tuple[str, str]:
    suffix = uuid4().hex[:12]
    return f"tallydesk_staging_{suffix}", f"tallydesk_marts_{suffix}"
