"""Tests for ingesting sheet exports. All exports, including email addresses and malformed lines, are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallydesk.plans.ingest import ExportIngest
from tallydesk.session import session_settings
from tallydesk.sources.schemas import AGENTS, TICKETS
from tests.compare import assert_same_rows
from tests.stops import FAILURE_POINTS, stopped

HEADER = "agent_id,email,year_of_birth,month_of_birth,day_of_birth"


@pytest.fixture
def drop(tmp_path) -> Path:
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def ingest(spark, tmp_path, drop):
    def run_ingest(**options) -> ExportIngest:
        job = ExportIngest(spark, str(tmp_path / "raw"), **options)
        job.run(str(drop), files_per_batch=2)
        return job

    return run_ingest


def write_agents_export(
    directory: Path, export_id: int, *lines: str, made_at: str = "20260308T023000"
) -> Path:
    path = directory / f"agents_{export_id}_{made_at}.csv"
    path.write_bytes("\n".join(lines).encode())
    return path


def test_every_line_is_ingested_or_rejected_with_reason(ingest, drop):
    write_agents_export(
        drop,
        7,
        "",
        '"+1"," a, ""b"" ",,"",03\r',
        "",
        ",,,,",
        '2,"open,1,1,1',
        '3,mid"dle,1,1,1',
        " ",
        "4,x,1,1,1,",
        "5,x,2147483648,1,1",
        "6 ,x,1,1,1",
        HEADER,
        made_at="20260308T023000.25",
    )
    job = ingest()
    exported_at = datetime(2026, 3, 8, 2, 30, 0, 250_000)
    assert_same_rows(
        job.landed(AGENTS),
        [
            (7, 1, ' a, "b" ', None, None, 3, exported_at),
            (7, None, None, None, None, None, exported_at),
        ],
    )
    assert_same_rows(
        job.rejected_lines().select("export_id", "line_number", "line", "reason"),
        [
            (7, 5, '2,"open,1,1,1', "stray or unclosed quote"),
            (7, 6, '3,mid"dle,1,1,1', "stray or unclosed quote"),
            (7, 7, " ", "too few cells"),
            (7, 8, "4,x,1,1,1,", "too many cells"),
            (7, 9, "5,x,2147483648,1,1", "bad number in year_of_birth"),
            (7, 10, "6 ,x,1,1,1", "bad number in agent_id"),
            (7, 11, HEADER, "bad number in agent_id"),
        ],
    )
    assert_same_rows(job.landed_files(), [(7, "agents", 2, 7)])
    assert job.landed(TICKETS).isEmpty()


def test_very_long_lines_are_not_truncated(ingest, drop):
    long_text = 'he said "no", ' * 50_000
    write_agents_export(
        drop,
        1,
        HEADER,
        '1,"{}",,,'.format(long_text.replace('"', '""')),
        '"",' * 100_000,
    )
    job = ingest()
    assert job.landed(AGENTS).first().email == long_text
    assert job.rejected_lines().first().reason == "too many cells"


def test_line_numbers_are_continuous_across_file_splits(spark, ingest, drop):
    lines = [
        f"{line_number},x,,,\r" if line_number % 40 else "broken\r"
        for line_number in range(2, 201)
    ]
    write_agents_export(drop, 1, f"\ufeff{HEADER}\r", *lines)
    write_agents_export(drop, 2, f"\ufeff{HEADER}\r", *lines, "")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        job = ingest()
    assert_same_rows(job.landed_files(), [(1, "agents", 194, 5), (2, "agents", 194, 5)])
    mid_file_rejects = [
        (export_id, line_number, "broken")
        for export_id in (1, 2)
        for line_number in (40, 80, 120, 160)
    ]
    rejected_df = job.rejected_lines().select("export_id", "line_number", "line")
    assert_same_rows(
        rejected_df, [*mid_file_rejects, (1, 200, "broken\r"), (2, 200, "broken")]
    )


def test_rerun_ingests_only_new_exports(ingest, drop):
    write_agents_export(drop, 1, HEADER, "1,a.b@example.com,,,")
    version = ingest().store.version
    assert ingest().store.version == version

    write_agents_export(
        drop, 1, HEADER, "1,a.b@example.com,,,", made_at="20260309T000000"
    )
    os.utime(
        write_agents_export(drop, 2, HEADER, "2,c.d@example.com,,,"), (86_400, 86_400)
    )
    write_agents_export(drop, 3, HEADER)
    job = ingest()
    assert_same_rows(
        job.landed(AGENTS).select("export_id", "agent_id"), [(1, 1), (2, 2)]
    )
    assert_same_rows(
        job.landed_files(),
        [(1, "agents", 1, 0), (2, "agents", 1, 0), (3, "agents", 0, 0)],
    )


def collect_skipped_files(job: ExportIngest) -> list[tuple[str, str]]:
    return [
        (path.split("/drop/")[1], reason)
        for path, reason in job.skipped_files().collect()
    ]


def test_every_file_is_ingested_or_skipped_with_reason(ingest, drop):
    invalid_names = [
        "tickets.csv",
        "Agents_3_20260101T060000.csv",
        "agents_1_20261399T000000.csv",
    ]
    invalid_names.append(f"agents_{10**30}_20260101T060000.csv")
    for name in [*invalid_names, "tickets_2_20260101T060000.csv"]:
        (drop / name).write_text("header\n9,x,,,")
    (drop / "empty.txt").touch()
    write_agents_export(drop, 1)
    job = ingest(sheets=[AGENTS])
    assert_same_rows(job.landed_files(), [(1, "agents", 0, 0)])
    skip_reasons = [
        (name, "not named like an export") for name in [*invalid_names, "empty.txt"]
    ]
    assert_same_rows(
        collect_skipped_files(job),
        [*skip_reasons, ("tickets_2_20260101T060000.csv", "not a sheet of this job")],
    )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_redelivered_export_is_ingested_once(spark, tmp_path, drop, files_per_batch):
    for subdir in ("a copy", "b%20copy", "c"):
        (drop / subdir).mkdir()
        write_agents_export(drop / subdir, 1, HEADER, "1,a.b@example.com,,,", "broken")
    job = ExportIngest(spark, str(tmp_path / "raw"))
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        job.run(str(drop), files_per_batch)
    assert (job.landed(AGENTS).count(), job.rejected_lines().count()) == (1, 1)
    assert_same_rows(job.landed_files(), [(1, "agents", 1, 1)])
    assert [reason for _, reason in collect_skipped_files(job)] == [
        "export already landed"
    ] * 2


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_restart_ingests_each_file_exactly_once(ingest, drop, moment):
    for export_id in range(5):
        write_agents_export(drop, export_id, HEADER, f"{export_id},x,,,", "broken")
    with stopped(moment, commit=2):
        ingest()
    job = ingest()
    expected_ids = [(export_id,) for export_id in range(5)]
    for df in (job.landed(AGENTS), job.rejected_lines(), job.landed_files()):
        assert_same_rows(df.select("export_id"), expected_ids)


def test_drop_personal_data_excludes_birth_dates_from_storage(ingest, drop, tmp_path):
    write_agents_export(
        drop,
        1,
        "0,no.header@example.com,1987,4,23",
        "1,a.b@example.com,1987,4,23",
        "2,1987,4,23",
    )
    job = ingest(drop_personal_data=True)
    assert_same_rows(job.landed_files(), [(1, "agents", 1, 1)])
    stored_rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in (tmp_path / "raw").rglob("*.parquet")
    ]
    assert "a.b@example.com" in str(stored_rows)
    assert "1987" not in str(stored_rows)
