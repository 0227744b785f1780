"""Tests for merging change feeds into raw tables and incrementally updating downstream marts."""

import math
from datetime import date

import pytest

from tallydesk.plans.derive import DeskModels
from tallydesk.plans.incremental import (
    AdditiveMarts,
    ResolutionTimeMart,
    ThroughputMart,
)
from tallydesk.plans.sync import SheetSync
from tallydesk.session import session_settings
from tallydesk.sources.feeds import read_feed_stream
from tallydesk.sources.schemas import TICKETS
from tallydesk.sources.tables import RawSources, load
from tallydesk.vocabulary import Thresholds
from tests.compare import assert_matches_sql, assert_same_rows
from tests.desk_data import (
    EXAMPLE_AGENTS,
    EXAMPLE_TICKETS,
    agent,
    make_change_record,
    append_feed_file,
    make_table_df,
    ticket,
)
from tests.spies import files_read
from tests.stops import FAILURE_POINTS, stopped


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def ticket_feed(spark, tmp_path):
    """Return a function that appends any given changes to the feed and returns a stream of the entire feed."""

    def append_and_read_stream(*changes):
        if changes:
            append_feed_file(tmp_path / "feed", "ticket_syncs", changes)
        return read_feed_stream(spark, str(tmp_path / "feed"), TICKETS.change_schema)

    return append_and_read_stream


def assert_matches_full_rebuild(spark, job, *marts):
    for name in job.tables:
        job.read(name).createOrReplaceTempView(f"current_{name}")
    rebuilt_models = DeskModels(spark, RawSources("current_tickets", "current_agents"))
    for mart in marts:
        assert_same_rows(job.read(mart), rebuilt_models.model(mart))


def test_each_run_logs_change_counts(spark, target):
    job = SheetSync(spark, target, [TICKETS])
    job.seed(
        tickets=make_table_df(
            spark, "tickets", map(ticket, ["A", "A", "B", "C", "C", None])
        )
    )
    changes = [
        make_change_record(1, ticket("A", agent_id=None)),
        make_change_record(2, ticket("B"), deleted=True),
        make_change_record(3, ticket("a")),
        make_change_record(4, ticket("never seen"), deleted=True),
        make_change_record(5, ticket(None)),
    ]
    for _ in range(2):
        job.apply(tickets=make_table_df(spark, "ticket_syncs", changes))

    table = job.tables["tickets"]
    current_df = job.read("tickets").select("id_ticket", "agent_id")
    assert_same_rows(current_df, [("A", None), ("a", 1), ("C", 1), ("C", 1), (None, 1)])
    assert_same_rows(table.run_log(job.store), [(2, 1, 2, 1), (3, 0, 0, 0)])
    assert_same_rows(table.quarantined(job.store).select("change_id"), [(5,)])


def test_changes_are_rejected_before_seeding(spark, target):
    with pytest.raises(RuntimeError, match="must be seeded"):
        SheetSync(spark, target, [TICKETS]).apply(
            tickets=make_table_df(spark, "ticket_syncs", [])
        )


def test_stale_change_does_not_restore_deleted_key(spark, target):
    job = SheetSync(spark, target, [TICKETS], fold_at_share=math.inf)
    job.seed(tickets=make_table_df(spark, "tickets", [ticket("A"), ticket("B")]))
    job.apply(
        tickets=make_table_df(
            spark,
            "ticket_syncs",
            [make_change_record(1, ticket("A"), day=5, deleted=True)],
        )
    )
    job.fold()
    assert_same_rows(
        spark.read.parquet(job.store.location("tickets")).select("id_ticket"), [("B",)]
    )

    job.apply(
        tickets=make_table_df(
            spark, "ticket_syncs", [make_change_record(2, ticket("A"), day=4)]
        )
    )
    assert_same_rows(job.read("tickets").select("id_ticket"), [("B",)])
    job.apply(
        tickets=make_table_df(
            spark, "ticket_syncs", [make_change_record(3, ticket("A"), day=5)]
        )
    )
    assert_same_rows(job.read("tickets").select("id_ticket"), [("A",), ("B",)])


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_batching_and_compaction_do_not_change_result(
    spark, target, awkward_data, broadcast_threshold
):
    job = SheetSync(spark, target, [TICKETS], fold_at_share=1, keys_per_range=300)
    job.seed(tickets=load(spark, awkward_data, "tickets"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        for changes_df in load(spark, awkward_data, "ticket_syncs").randomSplit(
            [1.0] * 5, seed=3
        ):
            job.apply(tickets=changes_df)
        assert_matches_sql(job.read("tickets"), "sync_tickets", awkward_data)
    assert (
        1 < len(job.store.folder.names("tickets")) < 6
    ), "some runs should fold, and some should not"


def test_run_reads_and_compacts_only_affected_key_ranges(spark, target):
    job = SheetSync(spark, target, [TICKETS], fold_at_share=math.inf, keys_per_range=40)
    ticket_ids = [f"T{i:04d}" for i in range(1000)]
    job.seed(
        tickets=make_table_df(spark, "tickets", map(ticket, [*ticket_ids[:800], None]))
    )
    initial_partitions = job.store.partitions("tickets").keys()
    job.apply(
        tickets=make_table_df(
            spark,
            "ticket_syncs",
            [
                make_change_record(1, ticket(ticket_id))
                for ticket_id in ticket_ids[400:]
            ],
        )
    )
    job.fold()
    assert (
        job.store.partitions("tickets").keys() > initial_partitions
    ), "the range that took the new ids should be split"

    def list_data_files() -> set[str]:
        return {
            file
            for table in ("tickets", "tickets_positions")
            for file in job.store.read(table).inputFiles()
        }

    files_before = list_data_files()
    with files_read() as scanned_files:
        job.apply(
            tickets=make_table_df(
                spark,
                "ticket_syncs",
                [make_change_record(2, ticket("T0500"), deleted=True)],
            )
        )
        job.fold()
    assert len(files_before) > 30 and len(scanned_files & files_before) == 2
    assert files_before - list_data_files() == scanned_files & files_before
    assert_same_rows(
        job.read("tickets").select("id_ticket"),
        [(ticket_id,) for ticket_id in [*ticket_ids, None] if ticket_id != "T0500"],
    )


def test_reapplying_changes_modifies_only_run_log(spark, target):
    job = ResolutionTimeMart(spark, target)
    changes_df = make_table_df(
        spark, "ticket_syncs", [make_change_record(1, ticket("A"))]
    )
    job.seed(tickets=make_table_df(spark, "tickets", []))
    job.apply(tickets=changes_df)
    tables = (
        "tickets",
        "tickets_pending",
        "tickets_quarantine",
        "tickets_history",
        "resolution_time",
    )
    parts_before = list(map(job.store.parts, tables))
    job.apply(tickets=changes_df)
    assert list(map(job.store.parts, tables)) == parts_before


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_failed_run_recovers_without_data_loss_or_duplicates(
    spark, target, ticket_feed, moment
):
    raw_df = make_table_df(spark, "tickets", EXAMPLE_TICKETS)
    with stopped(moment):
        ResolutionTimeMart(spark, target).seed(tickets=raw_df)
    ResolutionTimeMart(spark, target).seed(tickets=raw_df)
    changes = [
        make_change_record(1, ticket("A", resolution_time_days_=30)),
        make_change_record(2, ticket("H"), deleted=True),
    ]
    with stopped(moment):
        ResolutionTimeMart(spark, target).run(tickets=ticket_feed(*changes))

    job = ResolutionTimeMart(spark, target)
    job.run(
        tickets=ticket_feed(
            make_change_record(3, ticket("E", resolution_time_days_=None))
        )
    )
    assert_same_rows(
        job.read("resolution_time"),
        [
            ("IT Request", "Hardware", 4, 6.0, 13.5, 26.7),
            ("IT Error", "System", 1, 1.0, 1.0, 1.0),
        ],
    )
    version = job.store.version
    job.run(tickets=ticket_feed())
    assert job.store.version == version


def test_additive_marts_rewrite_only_affected_months(spark, target, ticket_feed):
    job = AdditiveMarts(spark, target)
    march_ticket = ticket("M", date="3/1/2016", severity="3 - Mayor")
    job.seed(
        tickets=make_table_df(
            spark, "tickets", [*EXAMPLE_TICKETS, march_ticket, ticket("U", date=None)]
        )
    )

    def apply_and_get_rewritten_months(*changes) -> set[str]:
        parts_before = job.store.parts("sla_compliance")
        job.run(tickets=ticket_feed(*changes))
        assert_matches_full_rebuild(spark, job, "sla_compliance")
        return {
            month
            for month, _ in parts_before.items()
            ^ job.store.parts("sla_compliance").items()
        }

    assert (
        apply_and_get_rewritten_months(
            make_change_record(
                1, march_ticket | {"satisfaction_rate": 1, "priority": "2 - Medium"}
            )
        )
        == set()
    )
    new_label_ticket = ticket(
        "N", date="5/1/2016", severity="3 - Grave", resolution_time_days_=None
    )
    assert apply_and_get_rewritten_months(make_change_record(2, new_label_ticket)) == {
        "2016-01-01",
        "2016-03-01",
    }
    assert apply_and_get_rewritten_months(
        make_change_record(3, ticket("U", date="4/1/2016"))
    ) == {"undated", "2016-04-01"}
    assert apply_and_get_rewritten_months(
        make_change_record(4, new_label_ticket, deleted=True)
    ) == {"2016-01-01", "2016-03-01"}
    other_models = (
        "severity_dimension",
        "priority_dimension",
        "ticket_mix",
        "csat_by_category",
        "first_week_resolution",
    )
    assert_matches_full_rebuild(spark, job, *other_models)


def test_additive_marts_use_stored_thresholds_and_reject_mismatches(spark, target):
    thresholds = Thresholds(5, sla_days_by_severity={4: 0})
    job = AdditiveMarts(spark, target, thresholds)
    job.seed(
        tickets=make_table_df(
            spark, "tickets", [ticket("A", resolution_time_days_=5), ticket("B")]
        )
    )
    job.apply(
        tickets=make_table_df(
            spark,
            "ticket_syncs",
            [make_change_record(1, ticket("B", severity="4 - Urgent"))],
        )
    )
    counts_df = job.read("sla_compliance").select(
        "severity", "sla_target_days", "tickets_within_sla"
    )
    assert_same_rows(counts_df, [("Normal", 5, 1), ("Urgent", 0, 0)])
    assert AdditiveMarts(spark, target, thresholds).is_seeded
    assert AdditiveMarts(spark, target).thresholds == thresholds
    with pytest.raises(ValueError, match="other thresholds"):
        AdditiveMarts(spark, target, Thresholds())


@pytest.mark.parametrize(
    ("broadcast_threshold", "lay_out_at_share"), [("10m", 0), ("-1", math.inf)]
)
def test_throughput_reflects_ticket_agent_and_calendar_changes(
    spark, target, broadcast_threshold, lay_out_at_share
):
    job = ThroughputMart(spark, target, lay_out_at_share)
    agents = [*EXAMPLE_AGENTS, agent(3, "listed.twice@example.com"), agent(None)]
    job.seed(
        tickets=make_table_df(spark, "tickets", EXAMPLE_TICKETS),
        agents=make_table_df(spark, "agents", agents),
    )

    def apply_and_verify(
        ticket_changes, agent_changes, rewritten_years=frozenset()
    ) -> None:
        parts_before = job.store.parts("grid").keys()
        change_dfs = make_table_df(
            spark, "ticket_syncs", ticket_changes
        ), make_table_df(spark, "agent_syncs", agent_changes)
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            job.apply(tickets=change_dfs[0], agents=change_dfs[1])
            assert_matches_full_rebuild(spark, job, "agent_throughput")
        removed_parts = parts_before - job.store.parts("grid").keys()
        assert removed_parts == {
            part
            for part in parts_before
            if part[:4] in rewritten_years or not lay_out_at_share
        }

    apply_and_verify([make_change_record(1, EXAMPLE_TICKETS[3] | {"agent_id": 1})], [])
    roster_changes = [
        make_change_record(1, agent(9, "late.entry@example.com")),
        make_change_record(2, agent(1, "ana.married@example.com")),
        make_change_record(3, agent(2), deleted=True),
    ]
    apply_and_verify(
        [make_change_record(2, EXAMPLE_TICKETS[1] | {"agent_id": 3})], roster_changes
    )
    late_agent_df = job.read("agent_throughput").filter(
        "agent_id = 9 AND tickets_resolved > 0"
    )
    assert_same_rows(late_agent_df, [(9, "Late Entry", date(2016, 2, 1), 1)])

    latest_ticket = ticket("Z", date="6/1/2018", agent_id=None)
    earliest_ticket = ticket("Y", date="12/1/2015")
    apply_and_verify(
        [make_change_record(3, latest_ticket), make_change_record(4, earliest_ticket)],
        [make_change_record(4, agent(2)), make_change_record(5, agent(1))],
    )
    apply_and_verify([], [make_change_record(6, agent(3))])
    apply_and_verify(
        [make_change_record(5, latest_ticket, deleted=True)],
        [],
        rewritten_years={"2016", "2017", "2018"},
    )
