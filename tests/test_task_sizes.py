"""Tests that full-table sorts and aggregations scale task counts with input size, regardless of session config."""

import pytest
from pyspark.sql import DataFrameWriter

from tallydesk.queries import jobs
from tallydesk.session import estimated_bytes, get_shuffle_partitions
from tallydesk.sources.tables import load
from tests.compare import assert_matches_sql
from tests.desk_data import ticket, write_data_folder


def assert_task_count_scales_with_input(
    job_name: str, spark, base_dir, monkeypatch
) -> None:
    data_dir = write_data_folder(
        base_dir, tickets=[ticket(f"T{i % 2900}") for i in range(3000)]
    )
    input_bytes = estimated_bytes(load(spark, data_dir, "tickets"))
    original_write = DataFrameWriter.parquet
    partition_counts = []
    monkeypatch.setattr("tallydesk.session.TASK_BYTES", input_bytes // 10)

    def get_partition_counts() -> tuple[int, int]:
        tickets_df = load(spark, data_dir, "tickets")
        return (
            tickets_df.rdd.getNumPartitions(),
            spark._jsparkSession.sessionState().conf().numShufflePartitions(),
        )

    def spy_on_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        partition_counts.append(get_partition_counts())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    assert_matches_sql(getattr(jobs, job_name)(spark, data_dir), job_name, data_dir)
    assert any(
        scan_partitions >= 10 and shuffle_partitions >= 20
        for scan_partitions, shuffle_partitions in partition_counts
    )
    assert get_partition_counts() == (1, get_shuffle_partitions(spark))


def test_repair_task_count_scales_with_input(spark, tmp_path, monkeypatch):
    assert_task_count_scales_with_input("repair_tickets", spark, tmp_path, monkeypatch)


def test_profiling_task_count_scales_with_input(spark, tmp_path, monkeypatch):
    assert_task_count_scales_with_input("publish_views", spark, tmp_path, monkeypatch)
