"""Command-line interface. Exits with status 1 if a rule fails, a source is stale or an erasure is incomplete."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tallydesk.models import TABLES
from tallydesk.operators.repair import MAX_EDIT_DISTANCE
from tallydesk.plans import incremental
from tallydesk.plans.backfill import KpiBackfill
from tallydesk.plans.build import (
    QualityReport,
    build_models,
    build_validated,
    run_quality_rules,
)
from tallydesk.plans.dashboard import refresh_dashboard
from tallydesk.plans.history import TicketHistory
from tallydesk.plans.ingest import ExportIngest
from tallydesk.plans.repair import TicketRepair
from tallydesk.plans.scheduled_run import ScheduledRun
from tallydesk.plans.sync import SheetSync
from tallydesk.plans.warehouse import Warehouse
from tallydesk.quality.freshness import any_source_in_error, check_source_freshness
from tallydesk.quality.rules import Rule, read_rules
from tallydesk.quality.standard_rules import build_standard_rules
from tallydesk.queries import all_queries
from tallydesk.session import create_session
from tallydesk.sources.feeds import read_feed_stream
from tallydesk.sources.policies import read_policy
from tallydesk.sources.schemas import AGENTS, TABLE_SCHEMAS, TICKETS, Sheet
from tallydesk.sources.tables import RawSources, read_table, read_verified_table
from tallydesk.storage.scratch import checkpoint_df
from tallydesk.storage.store import Store
from tallydesk.streaming import intake, kpis, tickets
from tallydesk.vocabulary import SLA_TARGET_DAYS, DEFAULT_THRESHOLDS, Thresholds

_SYNC_JOBS = {
    "tickets": partial(SheetSync, sheets=[TICKETS]),
    "agents": partial(SheetSync, sheets=[AGENTS]),
    "additive-marts": incremental.AdditiveMarts,
    "resolution-time": incremental.ResolutionTimeMart,
    "throughput": incremental.ThroughputMart,
    "ticket-mix": kpis.LiveTicketMix,
}

# Monitor name -> (monitor class, feed table name, whether it requires the agents table).
_MONITORS = {
    "validation": (intake.TicketValidator, "tickets", False),
    "sla-counts": (kpis.LiveSlaCounts, "tickets", False),
    "agent-closures": (kpis.LiveAgentClosures, "tickets", True),
    "transitions": (tickets.TransitionTracker, "ticket_syncs", False),
    "breach-alerts": (tickets.BreachAlerts, "ticket_syncs", False),
    "loads": (intake.LoadMonitor, "ticket_syncs", True),
}


def _parse_days_by_level(text: str) -> dict[int, int]:
    return {
        int(level): int(days)
        for level, days in (entry.split("=") for entry in text.split(","))
    }


_ARGUMENTS = {
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name from the list command",
    },
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "tickets": {"help": "raw ticket table: a Parquet path or a catalog name"},
    "agents": {"help": "raw agent table: a Parquet path or a catalog name"},
    "changes": {
        "help": "table of all ticket changes: a Parquet path or a catalog name"
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "a load time, such as 2026-02-01T06:00",
    },
    "exports": {"help": "folder into which sheet exports are dropped"},
    "feed": {"help": "folder into which Parquet files are delivered"},
    "target": {"help": "folder in which the job keeps its tables and its progress"},
    "table": {"choices": TABLES},
    "job": {"choices": _SYNC_JOBS},
    "monitor": {"choices": _MONITORS},
    "--tickets": {"help": "raw ticket table to start from"},
    "--agents": {"help": "raw agent table"},
    "--tickets-feed": {"help": "folder into which ticket changes are delivered"},
    "--agents-feed": {"help": "folder into which agent changes are delivered"},
    "--staging-database": {
        "help": "database for the views; by default they last for the session"
    },
    "--mart-database": {
        "help": "database for dimensions and marts; by default the current one"
    },
    "--rules": {"help": "table of quality rules; by default the standard rules"},
    "--today": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; by default the current date",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time at which freshness is judged; by default now",
    },
    "--sla-days": {
        "type": int,
        "help": f"most days that meet the SLA; by default {SLA_TARGET_DAYS}",
    },
    "--sla-days-by-severity": {
        "type": _parse_days_by_level,
        "default": {},
        "help": "targets of some levels, as in 4=1,3=2",
    },
    "--sla-policy": {
        "help": "name of the policy in --sla-targets that gives each severity its target"
    },
    "--sla-targets": {
        "help": "table of SLA policies: a Parquet path or a catalog name"
    },
    "--max-edits": {
        "type": int,
        "default": MAX_EDIT_DISTANCE,
        "help": "most typing errors that are corrected in a value",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first snapshot to replace",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last snapshot to replace",
    },
    "--every": {"help": "keep running, with a trigger interval such as '1 minute'"},
    "--drop-personal-data": {"action": "store_true", "help": "store no birth dates"},
    "--fold": {
        "action": "store_true",
        "help": "finish by writing the raw table as plain Parquet, ready for a build",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
}
_DATABASE_ARGS = ("--staging-database", "--mart-database")
_SLA_TARGET_ARGS = (
    "--sla-days",
    "--sla-days-by-severity",
    "--sla-policy",
    "--sla-targets",
)
_QUALITY_CHECK_ARGS = (*_DATABASE_ARGS, *_SLA_TARGET_ARGS, "--rules", "--today")
_SYNC_INPUT_ARGS = ("--tickets", "--agents", "--tickets-feed", "--agents-feed")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory."""
    _write_or_show(all_queries()[options.query](spark, options.data_dir), options)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and publish all models."""
    warehouse = _get_warehouse(spark, options)
    build_models(
        RawSources(options.tickets, options.agents),
        warehouse,
        _resolve_thresholds(spark, options),
    )
    warehouse.summary().show(truncate=False)


def _validated_build(spark: SparkSession, options: Namespace) -> bool:
    """Build from valid rows only, and publish only if no rule fails."""
    sources = RawSources(options.tickets, options.agents)
    rules = _load_rules(spark, options)
    result = build_validated(
        sources,
        _get_warehouse(spark, options),
        rules,
        options.today,
        _resolve_thresholds(spark, options),
    )
    result.outcomes.orderBy("source", "outcome").show(truncate=False)
    return _show_and_check_report(result.report, rules)


def _test(spark: SparkSession, options: Namespace) -> bool:
    """Run the quality rules against the published models."""
    rules = _load_rules(spark, options)
    return _show_and_check_report(
        run_quality_rules(
            _get_published_warehouse(spark, options), rules, options.today
        ),
        rules,
    )


def _freshness(spark: SparkSession, options: Namespace) -> bool:
    """Check the freshness of the raw tables."""
    raw_tables = {
        sheet.name: _read_raw_table(spark, options, sheet)
        for sheet in (TICKETS, AGENTS)
    }
    freshness_df = checkpoint_df(check_source_freshness(raw_tables, options.as_of))
    freshness_df.show(truncate=False)
    return not any_source_in_error(freshness_df)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the dashboard datasets from the published marts."""
    refresh_dashboard(_get_published_warehouse(spark, options)).show(vertical=True)


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a published dimension or mart."""
    _get_published_warehouse(spark, options).preview(options.table, options.rows).show(
        options.rows, truncate=40
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest new sheet exports into the raw tables."""
    job = ExportIngest(
        spark, options.target, drop_personal_data=options.drop_personal_data
    )
    job.run(options.exports, every=options.every)
    job.landed_files().groupBy("sheet").sum("lines_landed", "lines_rejected").show()
    _show_skipped(job)
    for name, location in vars(job.raw_sources()).items():
        print(f"raw {name}: {location}")


def _run(spark: SparkSession, options: Namespace) -> bool:
    """Ingest the exports, build and test the models, and refresh the dashboard."""
    settings = (
        options.staging_database,
        options.mart_database,
        _resolve_thresholds(spark, options),
    )
    job = ScheduledRun(
        spark,
        options.target,
        _load_rules(spark, options),
        *settings,
        options.drop_personal_data,
    )
    totals_df = job.run(options.exports, options.today or date.today(), options.as_of)
    job.stage_outcomes().show(truncate=False)
    _show_skipped(job.ingest)
    job.freshness().show(truncate=False)
    totals_df.show(vertical=True)
    return totals_df.first().rules_failed == 0 and not any_source_in_error(
        job.freshness()
    )


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Merge new changes into a raw table and incrementally update the job's marts."""
    job_factory = _SYNC_JOBS[options.job]
    job_kwargs = (
        {"thresholds": _thresholds_from_options(spark, options)}
        if job_factory is incremental.AdditiveMarts
        else {}
    )
    job = job_factory(
        spark,
        options.target,
        drop_personal_data=options.drop_personal_data,
        **job_kwargs,
    )
    sheets = {name: table.sheet for name, table in job.tables.items()}
    feeds = {
        name: read_feed_stream(
            spark, _needed(options, f"{name}_feed"), sheet.change_schema
        )
        for name, sheet in sheets.items()
    }
    if not job.is_seeded:
        job.seed(
            **{
                name: _read_raw_table(spark, options, sheet)
                for name, sheet in sheets.items()
            }
        )
    job.start(options.every, **feeds).awaitTermination()
    if options.fold:
        job.fold()
        for name in sheets:
            print(f"raw {name}: {job.store.location(name)}")
    print(f"{options.target} is at version {job.store.version}")


def _switch_policy(spark: SparkSession, options: Namespace) -> None:
    """Recompute the synced additive marts with new SLA targets, which also apply to later runs."""
    thresholds = _thresholds_from_options(spark, options)
    if thresholds is None:
        raise SystemExit(
            f"tallydesk {options.command}: this job needs --sla-policy or other targets"
        )
    job = incremental.AdditiveMarts(spark, options.target)
    job.switch_to(thresholds)
    print(f"in force: {job.thresholds}")


def _erase(spark: SparkSession, options: Namespace) -> bool:
    """Permanently erase birth dates from a synced agent table and list the old directories that still need deleting."""
    job = SheetSync(spark, options.target, [AGENTS])
    dirs_to_delete = job.erase_personal_data()
    job.erasures().show(truncate=False)
    for directory in dirs_to_delete:
        print(f"remove: {directory}")
    return not dirs_to_delete


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Correct typos and merge duplicate tickets, writing a raw table that a build can read."""
    job = TicketRepair(spark, options.target, options.max_edits)
    job.run(_read_raw_table(spark, options, TICKETS))
    job.corrections().orderBy(desc("row_count")).show(options.rows, truncate=40)
    print(f"raw tickets: {job.location()}")


def _history(spark: SparkSession, options: Namespace) -> None:
    """Add new changes to the ticket history."""
    job = TicketHistory(spark, options.target)
    if not job.is_seeded:
        job.seed(_read_raw_table(spark, options, TICKETS))
    job.start(
        read_feed_stream(spark, options.feed, TICKETS.change_schema), options.every
    ).awaitTermination()
    print(f"{options.target} is at version {job.store.version}")


def _as_of(spark: SparkSession, options: Namespace) -> None:
    """Query the ticket history as of a past load time."""
    _write_or_show(TicketHistory(spark, options.target).as_of(options.moment), options)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill snapshots of the monthly KPIs as of each day's last load."""
    job = KpiBackfill(spark, options.target)
    changes_df = read_verified_table(spark, options.changes, TICKETS.change_schema)
    job.run(
        _read_raw_table(spark, options, TICKETS),
        changes_df,
        options.first_day,
        options.last_day,
    )
    print(f"{options.target} is at version {job.store.version}")


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Update a live table from a stream of tickets or ticket changes."""
    monitor_cls, table_name, needs_agents = _MONITORS[options.monitor]
    job = monitor_cls(spark, options.target)
    agent_args = [_read_raw_table(spark, options, AGENTS)] if needs_agents else []
    job.start(
        read_feed_stream(spark, options.feed, TABLE_SCHEMAS[table_name]),
        *agent_args,
        every=options.every,
    ).awaitTermination()
    print(f"{options.target} is at version {job.store.version}")


def _list_unused(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a job's tables no longer need. Nothing is deleted."""
    for directory in Store(spark, options.target).unused_folders():
        print(directory)


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "query": (_query, ("query", "data_dir", "--output", "--rows")),
    "build": (
        _build,
        ("tickets", "agents", "target", *_DATABASE_ARGS, *_SLA_TARGET_ARGS),
    ),
    "validated-build": (
        _validated_build,
        ("tickets", "agents", "target", *_QUALITY_CHECK_ARGS),
    ),
    "test": (_test, ("target", *_QUALITY_CHECK_ARGS)),
    "freshness": (_freshness, ("tickets", "agents", "--as-of")),
    "dashboard": (_dashboard, ("target", *_DATABASE_ARGS)),
    "preview": (_preview, ("target", "table", *_DATABASE_ARGS, "--rows")),
    "ingest": (_ingest, ("exports", "target", "--drop-personal-data", "--every")),
    "run": (
        _run,
        ("exports", "target", *_QUALITY_CHECK_ARGS, "--as-of", "--drop-personal-data"),
    ),
    "sync": (
        _sync,
        (
            "job",
            "target",
            *_SYNC_INPUT_ARGS,
            *_SLA_TARGET_ARGS,
            "--drop-personal-data",
            "--every",
            "--fold",
        ),
    ),
    "switch-policy": (_switch_policy, ("target", *_SLA_TARGET_ARGS)),
    "erase-birth-dates": (_erase, ("target",)),
    "repair": (_repair, ("tickets", "target", "--max-edits", "--rows")),
    "history": (_history, ("feed", "target", "--tickets", "--every")),
    "as-of": (_as_of, ("target", "moment", "--output", "--rows")),
    "backfill": (
        _backfill,
        ("tickets", "changes", "target", "--first-day", "--last-day"),
    ),
    "watch": (_watch, ("monitor", "feed", "target", "--agents", "--every")),
    "unused": (_list_unused, ("target",)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or create_session(options.master)
    handler, _ = _COMMANDS[options.command]
    return 1 if handler(spark, options) is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallydesk", description="Support-desk analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; by default spark-submit decides",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _needed(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise SystemExit(
            f"tallydesk {options.command}: this job needs --{name.replace('_', '-')}"
        )
    return getattr(options, name)


def _read_raw_table(spark: SparkSession, options: Namespace, sheet: Sheet) -> DataFrame:
    return read_verified_table(spark, _needed(options, sheet.name), sheet.raw_schema)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _resolve_thresholds(spark: SparkSession, options: Namespace) -> Thresholds:
    return _thresholds_from_options(spark, options) or DEFAULT_THRESHOLDS


def _thresholds_from_options(
    spark: SparkSession, options: Namespace
) -> Thresholds | None:
    """Build thresholds from the CLI options, or return None if no SLA targets are specified."""
    days = options.sla_days
    days_by_severity = options.sla_days_by_severity
    policy = options.sla_policy
    base_thresholds = Thresholds(
        SLA_TARGET_DAYS if days is None else days, sla_days_by_severity=days_by_severity
    )
    if policy is None:
        return base_thresholds if days is not None or days_by_severity else None
    if days_by_severity:
        raise SystemExit(
            f"tallydesk {options.command}: give either --sla-policy or --sla-days-by-severity"
        )
    targets_df = read_table(
        spark, _needed(options, "sla_targets"), TABLE_SCHEMAS["sla_targets"]
    )
    thresholds = read_policy(targets_df, policy, base_thresholds)
    if not thresholds.sla_days_by_severity:
        raise SystemExit(
            f"tallydesk {options.command}: {options.sla_targets} has no targets for {policy!r}"
        )
    return thresholds


def _show_skipped(job: ExportIngest) -> None:
    agg_exprs = count("*").alias("skipped_files"), F.min("path").alias("example")
    job.skipped_files().groupBy("reason").agg(*agg_exprs).show(truncate=False)


def _load_rules(spark: SparkSession, options: Namespace) -> list[Rule]:
    if options.rules is None:
        return build_standard_rules(_resolve_thresholds(spark, options))
    return read_rules(read_table(spark, options.rules, TABLE_SCHEMAS["quality_rules"]))


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.target, options.staging_database, options.mart_database
    )


def _get_published_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = _get_warehouse(spark, options)
    if not any(table in warehouse.store for table in TABLES):
        raise SystemExit(
            f"tallydesk {options.command}: nothing is published in {options.target}"
        )
    warehouse.register()
    return warehouse


def _show_and_check_report(report: QualityReport, rules: Sequence[Rule]) -> bool:
    """Print the rules that did not pass and return whether the overall report passed."""
    columns_by_rule = {
        rule.rule_id: ", ".join(map(str, rule.column_names)) for rule in rules
    }
    findings = sorted(report.rows.filter("status != 'pass'").collect())
    for rule_id, model, check_kind, failures, status in findings:
        print(
            f"{status:7} rule {rule_id}: {check_kind} on {model} ({columns_by_rule[rule_id]}), failures: {failures}"
        )
    print(f"{len(rules) - len(findings)} of {len(rules)} rules pass")
    return report.passed
