"""Tests for erasing birth dates from a synced agent table. All people and dates are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallydesk.plans.derive import DeskModels
from tallydesk.plans.sync import SheetSync
from tallydesk.sources.schemas import AGENTS
from tallydesk.sources.tables import RawSources
from tests.compare import assert_matches_sql, assert_same_rows
from tests.desk_data import EXAMPLE_AGENTS, agent, make_change_record, make_table_df
from tests.stops import FAILURE_POINTS, stopped


@pytest.fixture
def open_sync(spark, tmp_path):
    return lambda: SheetSync(
        spark, str(tmp_path), [AGENTS], fold_at_share=100, keys_per_range=2
    )


@pytest.fixture
def synced(spark, open_sync) -> SheetSync:
    job = open_sync()
    job.seed(
        agents=make_table_df(
            spark, "agents", [*EXAMPLE_AGENTS, agent(1, born=(1970, 1, 1)), agent(None)]
        )
    )
    job.apply(
        agents=make_table_df(
            spark,
            "agent_syncs",
            [
                make_change_record(5, agent(2), 2, deleted=True),
                make_change_record(6, agent(None)),
            ],
        )
    )
    return job


def find_files_with_birth_dates(directory: Path) -> set[Path]:
    rows = [
        (file, row)
        for file in directory.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    return {file for file, row in rows if any(map(row.get, AGENTS.personal_cells))}


def test_no_file_contains_birth_dates_after_erasure_or_later_run(
    spark, tmp_path, synced, open_sync
):
    assert find_files_with_birth_dates(tmp_path)
    assert synced.erase_personal_data() == []
    later_job = open_sync()
    later_job.apply(
        agents=make_table_df(
            spark,
            "agent_syncs",
            [
                make_change_record(1, agent(2)),
                make_change_record(6, agent(None)),
                make_change_record(7, agent(7)),
            ],
        )
    )
    assert (
        later_job.erase_personal_data() == []
        and later_job.store.version == synced.store.version + 1
    )

    assert not find_files_with_birth_dates(tmp_path)
    assert_same_rows(
        later_job.read("agents").select("agent_id"), [(1,), (1,), (3,), (7,), (None,)]
    )
    assert later_job.tables["agents"].quarantined(later_job.store).count() == 1
    expected_counts = {
        "agents": 5,
        "agents_pending": 1,
        "agents_received": 2,
        "agents_history": 1,
        "agents_quarantine": 1,
    }
    assert_same_rows(later_job.erasures(), expected_counts.items())


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_restarted_erasure_preserves_rows_and_reports_directories_from_other_runs(
    tmp_path, synced, open_sync, moment
):
    files_before = find_files_with_birth_dates(tmp_path)
    with stopped(moment):
        synced.erase_personal_data()
    job = open_sync()
    stale_dirs = tuple(
        directory.removeprefix("file:") for directory in job.erase_personal_data()
    )
    assert find_files_with_birth_dates(tmp_path) == files_before
    assert all(str(file).startswith(stale_dirs) for file in files_before)
    assert_same_rows(
        job.read("agents").select("agent_id", "year_of_birth"),
        [(agent_id, None) for agent_id in (1, 1, 3, None)],
    )


def test_kpis_do_not_depend_on_birth_dates(spark, open_sync, worked_data):
    job = open_sync()
    sources = RawSources.in_folder(worked_data)
    job.seed(agents=sources.read_agents(spark))
    job.erase_personal_data()
    models = DeskModels(
        spark, RawSources(sources.tickets, job.store.location("agents"))
    )
    assert_matches_sql(models.agent_throughput(), "agent_throughput", worked_data)
