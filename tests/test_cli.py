"""Tests for the CLI, run in the shared test Spark session."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallydesk.cli import main
from tallydesk.plans.backfill import KpiBackfill
from tallydesk.plans.incremental import AdditiveMarts, ResolutionTimeMart
from tallydesk.queries import all_queries
from tallydesk.sources.schemas import AGENTS
from tallydesk.sources.tables import RawSources
from tallydesk.streaming.intake import LoadMonitor
from tests.compare import assert_matches_sql, assert_same_rows
from tests.desk_data import agent, make_change_record, append_feed_file, ticket

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def raw(worked_data) -> RawSources:
    return RawSources.in_folder(worked_data)


@pytest.fixture
def databases() -> list[str]:
    return [
        "--staging-database",
        f"s{uuid4().hex}",
        "--mart-database",
        f"m{uuid4().hex}",
    ]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_query_writes_parquet_output(spark, worked_data, tmp_path):
    assert (
        main(["query", "sla_overall", worked_data, "--output", str(tmp_path / "out")])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "sla_overall", worked_data
    )


def test_build_test_and_refresh(raw, databases, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(SystemExit, match="nothing is published"):
        main(["test", warehouse_dir])
    assert main(["build", raw.tickets, raw.agents, warehouse_dir, *databases]) == 0
    assert main(["test", warehouse_dir, *databases, "--today", "2016-01-01"]) == 1
    assert "not_in_future" in capsys.readouterr().out
    assert (
        main(["validated-build", raw.tickets, raw.agents, warehouse_dir, *databases])
        == 0
    )
    assert main(["dashboard", warehouse_dir, *databases]) == 0
    assert main(["preview", warehouse_dir, "severity_dimension", *databases]) == 0
    assert "Unclassified" in capsys.readouterr().out
    assert main(["unused", warehouse_dir]) == 0
    assert "/ticket_mix/00000001-" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("as_of", "status"), [("2016-03-03T00:00", 0), ("2016-03-05T00:00", 1)]
)
def test_freshness_check_fails_only_on_error_status(raw, as_of, status):
    assert main(["freshness", raw.tickets, raw.agents, "--as-of", as_of]) == status


def test_ingest_and_run_process_exports(databases, tmp_path, capsys):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "tickets_1_20160301T000000.csv").write_text(
        "header\nT,1,1,1/4/2016,IT Error,System,1 - Low,1 - Minor,9,2"
    )
    assert main(["ingest", str(drop_dir), str(tmp_path / "raw")]) == 0
    assert "tickets" in capsys.readouterr().out
    assert main(["run", str(drop_dir), str(tmp_path / "run"), *databases]) == 1


def test_run_with_valid_data_fails_only_when_sources_are_stale(
    spark, databases, tmp_path
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "tickets_1_20160301T000000.csv").write_text(
        "header\nT,1,1,1/4/2016,IT Error,System,1 - Low,1 - Minor,4,2"
    )
    (drop_dir / "agents_2_20160301T000000.csv").write_text(
        "header\n1,made.up@example.com,1990,1,1"
    )
    run_args = [
        "run",
        str(drop_dir),
        str(tmp_path / "run"),
        *databases,
        "--sla-days",
        "1",
        "--as-of",
    ]
    assert [
        main([*run_args, as_of]) for as_of in ("2016-03-04T00:00", "2016-03-04T00:01")
    ] == [0, 1]
    assert (
        spark.table(f"{databases[-1]}.sla_compliance").first().tickets_breached_sla == 1
    )


def test_per_severity_sla_targets_apply_to_published_mart(
    spark, raw, databases, tmp_path
):
    sla_args = ["--sla-days", "2", "--sla-days-by-severity", "3=4,4=7"]
    assert (
        main(
            [
                "validated-build",
                raw.tickets,
                raw.agents,
                str(tmp_path),
                *databases,
                *sla_args,
            ]
        )
        == 0
    )
    mart_df = spark.table(f"{databases[-1]}.sla_compliance")
    assert_same_rows(
        mart_df.groupBy("severity", "sla_target_days").sum(
            "tickets_within_sla", "tickets_breached_sla"
        ),
        [
            ("Unclassified", 2, 1, 0),
            ("Normal", 2, 2, 1),
            ("Major", 4, 1, 1),
            ("Urgent", 7, 1, 0),
        ],
    )


def test_sync_can_exclude_birth_dates_from_all_tables(raw, tmp_path):
    append_feed_file(
        tmp_path / "feed",
        "agent_syncs",
        [
            make_change_record(1, agent(1)),
            make_change_record(2, agent(7)),
            make_change_record(3, agent(None)),
        ],
    )
    input_args = ["--agents", raw.agents, "--agents-feed", str(tmp_path / "feed")]
    assert (
        main(
            [
                "sync",
                "agents",
                str(tmp_path / "synced"),
                *input_args,
                "--drop-personal-data",
            ]
        )
        == 0
    )
    files = (tmp_path / "synced").rglob("*.parquet")
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert any(row.get("email") for row in stored_rows)
    assert not any(
        row.get(column) for row in stored_rows for column in AGENTS.personal_cells
    )


def test_sync_and_watch_consume_change_feed(spark, raw, tmp_path):
    feed_dir, mart_dir, monitor_dir = (
        str(tmp_path / name) for name in ("feed", "mart", "monitor")
    )
    append_feed_file(
        tmp_path / "feed",
        "ticket_syncs",
        [make_change_record(1, ticket("new", agent_id=77))],
    )
    with pytest.raises(SystemExit, match="needs --tickets$"):
        main(["sync", "resolution-time", mart_dir, "--tickets-feed", feed_dir])
    assert (
        main(
            [
                "sync",
                "resolution-time",
                mart_dir,
                "--tickets",
                raw.tickets,
                "--tickets-feed",
                feed_dir,
            ]
        )
        == 0
    )
    assert ResolutionTimeMart(spark, mart_dir).read("tickets").count() == 9
    assert main(["watch", "loads", feed_dir, monitor_dir, "--agents", raw.agents]) == 0
    assert_same_rows(
        LoadMonitor(spark, monitor_dir).read().select("changes", "unknown_agents"),
        [(1, 1)],
    )


def test_compacted_raw_table_is_readable_as_plain_parquet(spark, raw, tmp_path, capsys):
    append_feed_file(
        tmp_path / "feed",
        "ticket_syncs",
        [make_change_record(1, ticket("A"), deleted=True)],
    )
    input_args = ["--tickets", raw.tickets, "--tickets-feed", str(tmp_path / "feed")]
    assert (
        main(["sync", "tickets", str(tmp_path / "synced"), *input_args, "--fold"]) == 0
    )
    location = capsys.readouterr().out.splitlines()[0].removeprefix("raw tickets: ")
    assert_same_rows(
        spark.read.parquet(location).select("id_ticket"),
        [(ticket_id,) for ticket_id in "BCDEFGH"],
    )


@pytest.fixture
def policy(tmp_path) -> list[str]:
    append_feed_file(
        tmp_path / "targets",
        "sla_targets",
        [{"policy": "tiered", "severity_level": 4, "target_days": 7}],
    )
    return ["--sla-targets", str(tmp_path / "targets"), "--sla-policy", "tiered"]


def test_named_sla_policy_applies_to_mart_and_its_assertions(
    spark, raw, databases, policy, tmp_path
):
    build_args = [
        "validated-build",
        raw.tickets,
        raw.agents,
        str(tmp_path / "warehouse"),
        *databases,
    ]
    with pytest.raises(SystemExit, match="no targets for 'Tiered'"):
        main([*build_args, *policy[:-1], "Tiered"])
    assert main([*build_args, *policy]) == 0
    assert_same_rows(
        spark.table(f"{databases[-1]}.sla_compliance")
        .select("sla_target_days")
        .distinct(),
        [(3,), (7,)],
    )


def test_sync_uses_active_sla_policy_after_switch(spark, raw, policy, tmp_path):
    marts_dir = str(tmp_path / "marts")
    AdditiveMarts(spark, marts_dir).seed(tickets=raw.read_tickets(spark))
    assert main(["switch-policy", marts_dir, *policy]) == 0
    append_feed_file(
        tmp_path / "feed",
        "ticket_syncs",
        [make_change_record(1, ticket(severity="4 - Urgent", resolution_time_days_=6))],
    )
    assert (
        main(
            [
                "sync",
                "additive-marts",
                marts_dir,
                "--tickets-feed",
                str(tmp_path / "feed"),
            ]
        )
        == 0
    )
    urgent_df = (
        AdditiveMarts(spark, marts_dir)
        .read("sla_compliance")
        .filter("severity_sort = 4")
    )
    assert_same_rows(
        urgent_df.select("sla_target_days", "tickets_within_sla"), [(7, 1), (7, 1)]
    )


def test_build_reads_repaired_tickets(spark, raw, databases, tmp_path, capsys):
    append_feed_file(
        tmp_path / "typed",
        "tickets",
        [ticket("A"), ticket("A"), ticket("B", severity="2 - Normol")],
    )
    assert main(["repair", str(tmp_path / "typed"), str(tmp_path / "repaired")]) == 0
    repaired_dir = (
        capsys.readouterr().out.splitlines()[-1].removeprefix("raw tickets: ")
    )
    assert (
        main(
            ["build", repaired_dir, raw.agents, str(tmp_path / "warehouse"), *databases]
        )
        == 0
    )
    assert_same_rows(
        spark.table(f"{databases[-1]}.ticket_mix").select("severity", "ticket_count"),
        [("Normal", 2)],
    )


def test_history_and_backfill_reconstruct_point_in_time_state(spark, raw, tmp_path):
    feed_dir, history_dir, output_dir, snapshots_dir = (
        str(tmp_path / name) for name in ("feed", "history", "found", "snapshots")
    )
    append_feed_file(
        tmp_path / "feed",
        "ticket_syncs",
        [
            make_change_record(1, ticket("A"), 1, deleted=True),
            make_change_record(2, ticket("new"), 2),
        ],
    )
    assert main(["history", feed_dir, history_dir, "--tickets", raw.tickets]) == 0
    assert main(["as-of", history_dir, "2016-03-02T12:00", "--output", output_dir]) == 0
    assert_same_rows(
        spark.read.parquet(output_dir).select("ticket_id"),
        [(ticket_id,) for ticket_id in "BCDEFGH"],
    )
    assert (
        main(
            [
                "backfill",
                raw.tickets,
                feed_dir,
                snapshots_dir,
                "--last-day",
                "2016-03-02",
            ]
        )
        == 0
    )
    assert_same_rows(
        KpiBackfill(spark, snapshots_dir).read().groupBy().sum("ticket_count"), [(7,)]
    )


def test_erasure_fails_while_stale_directories_remain(raw, tmp_path, capsys):
    append_feed_file(
        tmp_path / "feed", "agent_syncs", [make_change_record(1, agent(7))]
    )
    input_args = ["--agents", raw.agents, "--agents-feed", str(tmp_path / "feed")]
    assert main(["sync", "agents", str(tmp_path / "synced"), *input_args]) == 0
    assert main(["erase-birth-dates", str(tmp_path / "synced")]) == 1
    assert "/synced/agents/00000001-" in capsys.readouterr().out
