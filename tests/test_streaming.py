"""Tests for streaming output tables after each micro-batch and after failure recovery."""

import shutil
from datetime import date

import pytest

from tallydesk.sources.feeds import FeedReplay, read_feed_stream
from tallydesk.sources.schemas import TABLE_SCHEMAS, TICKETS
from tallydesk.sources.tables import load, get_table_path
from tallydesk.storage.store import Store
from tallydesk.streaming.intake import LoadMonitor, TicketValidator
from tallydesk.streaming.kpis import LiveAgentClosures, LiveSlaCounts
from tallydesk.streaming.runner import CheckpointMismatchError, start_stream
from tallydesk.streaming.tickets import BreachAlerts, TransitionTracker
from tests.compare import assert_matches_sql, assert_same_rows
from tests.desk_data import (
    generate_edge_case_tables,
    make_change_record,
    append_feed_file,
    ticket,
    write_data_folder,
)
from tests.spies import files_read
from tests.stops import FAILURE_POINTS, stopped

# Maps each query name to its job class, streaming source table and static input tables.
JOBS = {
    "stream_clean_tickets": (TicketValidator, "tickets", []),
    "stream_sla_compliance": (LiveSlaCounts, "tickets", []),
    "stream_agent_closures": (LiveAgentClosures, "tickets", ["agents"]),
    "stream_ticket_transitions": (TransitionTracker, "ticket_syncs", []),
    "stream_sla_breach_alerts": (BreachAlerts, "ticket_syncs", []),
    "stream_load_monitor": (LoadMonitor, "ticket_syncs", ["agents"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_processing_is_exactly_once_across_restarts(spark, tmp_path, name):
    job_class, source_table, static_tables = JOBS[name]
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_data_folder(tmp_path / "data", **tables)
    for part in range(3):
        append_feed_file(tmp_path / "feed", source_table, tables[source_table][part::3])
    options = {"today": date(2026, 1, 1)} if job_class is TicketValidator else {}

    def process_available_batches():
        job = job_class(spark, str(tmp_path / "store"))
        stream = read_feed_stream(
            spark,
            str(tmp_path / "feed"),
            TABLE_SCHEMAS[source_table],
            files_per_batch=1,
        )
        job.start(
            stream,
            *[load(spark, data_dir, table) for table in static_tables],
            **options,
        ).awaitTermination()
        return job

    for failure_point, commit_number in zip(FAILURE_POINTS, (2, 1), strict=True):
        with stopped(failure_point, commit_number):
            process_available_batches()
    job = process_available_batches()
    assert job.store.version == 3
    assert_matches_sql(job.read(), name, data_dir)


def apply_changes_and_read(job, tmp_path, *changes):
    append_feed_file(tmp_path / "feed", "ticket_syncs", changes)
    job.start(
        read_feed_stream(job.store.spark, str(tmp_path / "feed"), TICKETS.change_schema)
    ).awaitTermination()
    return job.read()


def test_alert_fires_on_elapsed_time_and_clears_on_closure(spark, tmp_path):
    job = BreachAlerts(spark, str(tmp_path / "store"))
    open_ticket = ticket("A", date="3/1/2016", resolution_time_days_=None)
    assert apply_changes_and_read(
        job, tmp_path, make_change_record(1, open_ticket, day=3.9)
    ).isEmpty()
    alerts_df = apply_changes_and_read(
        job, tmp_path, make_change_record(2, ticket(None), day=5)
    )
    assert_same_rows(alerts_df, [("A", 1, 2, date(2016, 3, 4), 2)])
    closure_change = make_change_record(4, ticket("A", date="3/1/2016"), day=6)
    late_change = make_change_record(3, open_ticket, day=6)
    assert apply_changes_and_read(job, tmp_path, closure_change).isEmpty()
    assert apply_changes_and_read(job, tmp_path, late_change).isEmpty()


def test_late_arriving_version_is_counted_in_change_order(spark, tmp_path):
    job = TransitionTracker(spark, str(tmp_path / "store"))
    first_change = make_change_record(1, ticket("A"), day=1)
    last_change = make_change_record(900_000, ticket("A"), day=1)
    assert_same_rows(
        apply_changes_and_read(job, tmp_path, first_change, last_change),
        [("A", 2, 0, 0, 0, True)],
    )
    late_change = make_change_record(
        70_000,
        ticket("A", agent_id=2, severity="4 - Urgent", resolution_time_days_=None),
        day=1,
    )
    assert_same_rows(
        apply_changes_and_read(job, tmp_path, late_change, first_change),
        [("A", 3, 2, 1, 1, True)],
    )


def test_single_ticket_batch_reads_one_version_partition(spark, tmp_path):
    job = TransitionTracker(spark, str(tmp_path / "store"), keys_per_range=30)
    apply_changes_and_read(
        job, tmp_path, *[make_change_record(i, ticket(f"T{i:03d}")) for i in range(500)]
    )
    files_before = set(job.store.read("versions").inputFiles())
    with files_read() as scanned_files:
        transitions_df = apply_changes_and_read(
            job, tmp_path, make_change_record(999, ticket("T250", agent_id=2))
        )
    assert len(files_before) > 8 and len(scanned_files & files_before) == 1
    assert transitions_df.count() == job.store.read("versions").count() - 1 == 500
    assert_same_rows(
        transitions_df.filter("versions > 1"), [("T250", 2, 1, 0, 0, True)]
    )


def test_single_ticket_batch_writes_only_changed_and_newly_due_alerts(spark, tmp_path):
    job = BreachAlerts(spark, str(tmp_path / "store"))
    opened_dates = {f"T{i}": "1/4/2016" for i in range(50)} | {
        "soon": "3/1/2016",
        "later": "3/20/2016",
    }
    open_tickets = [
        ticket(ticket_id, date=opened_date, resolution_time_days_=None)
        for ticket_id, opened_date in opened_dates.items()
    ]
    apply_changes_and_read(
        job, tmp_path, *[make_change_record(1, row) for row in open_tickets]
    )
    for day, rows_written, active_alert_count in ((1, 1, 49), (4, 2, 49)):
        before_df = job.store.read("alerts")
        assert (
            apply_changes_and_read(
                job, tmp_path, make_change_record(2, ticket(f"T{day}"), day)
            ).count()
            == active_alert_count
        )
        assert set(job.store.read("alerts").inputFiles()) > set(before_df.inputFiles())
        assert job.store.read("alerts").count() == before_df.count() + rows_written


def test_missing_or_mismatched_checkpoint_raises(spark, tmp_path):
    for name in ("store", "other"):
        apply_changes_and_read(
            TransitionTracker(spark, str(tmp_path / name)),
            tmp_path,
            make_change_record(1, ticket("A")),
        )
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    for _ in ("a lost checkpoint", "that of another store"):
        with pytest.raises(CheckpointMismatchError):
            apply_changes_and_read(
                TransitionTracker(spark, str(tmp_path / "copy")),
                tmp_path,
                make_change_record(2, ticket("B")),
            )
        shutil.copytree(
            tmp_path / "other/_checkpoint",
            tmp_path / "copy/_checkpoint",
            dirs_exist_ok=True,
        )


@pytest.mark.parametrize("layout", ["one file", "six files", "partitioned"])
def test_replay_emits_each_row_once_across_batches(
    spark, tmp_path, awkward_data, layout
):
    tickets_df = load(spark, awkward_data, "tickets")
    source_path = (
        get_table_path(awkward_data, "tickets")
        if layout == "one file"
        else str(tmp_path / "tickets")
    )
    if layout == "six files":
        tickets_df.repartition(6).write.parquet(source_path)
    elif layout == "partitioned":
        tickets_df.write.partitionBy("satisfaction_rate").parquet(source_path)
    store = Store(spark, str(tmp_path / "store"))
    stream = FeedReplay(
        spark, source_path, TICKETS.raw_schema, deliveries=3
    ).all_at_once()
    start_stream(
        stream,
        store,
        lambda transaction, batch_df: transaction.append("seen", batch_df),
    ).awaitTermination()
    assert store.version == 3
    assert_same_rows(store.read("seen"), tickets_df)


def test_running_stream_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    append_feed_file(tmp_path / "feed", "tickets", [ticket()])
    original_conf = dict(spark.conf.getAll)
    job = LiveSlaCounts(spark, str(tmp_path / "store"))
    query = job.start(
        read_feed_stream(spark, str(tmp_path / "feed"), TICKETS.raw_schema),
        every="100 milliseconds",
    )
    try:
        assert dict(spark.conf.getAll) == original_conf
        query.processAllAvailable()
        append_feed_file(
            tmp_path / "feed", "tickets", [ticket(resolution_time_days_=5)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(), [(date(2016, 1, 1), "IT Request", "Hardware", 2, 2, 1, 1, 2)]
    )
