"""Tests that rewriting a stored table shuffles the changed rows rather than the whole table."""

import pytest
from pyspark.sql.functions import expr

from tallydesk.operators.history import build_change_entries, with_validity_periods
from tallydesk.operators.joins import split_by_keys
from tallydesk.queries import jobs
from tallydesk.session import session_settings
from tallydesk.sources.tables import load
from tallydesk.storage.ranges import needs_shuffle_before_write
from tests.compare import assert_matches_sql, assert_same_rows
from tests.desk_data import make_change_record, ticket, write_data_folder
from tests.spies import frames_written, rows_shuffled


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def few_changes(tmp_path) -> str:
    tickets = [ticket(f"T{i}") for i in range(2000)]
    return write_data_folder(
        tmp_path,
        tickets=tickets,
        ticket_syncs=[make_change_record(i, tickets[i]) for i in range(4)],
    )


def test_history_job_does_not_shuffle_unchanged_tickets(spark, few_changes):
    with frames_written() as written_dfs:
        assert_matches_sql(
            jobs.ticket_history(spark, few_changes), "ticket_history", few_changes
        )
    assert (
        max(rows_shuffled(df) for df in written_dfs if "valid_to" in df.columns) < 100
    )


def test_cdc_merge_does_not_shuffle_unchanged_tickets(spark, few_changes):
    with frames_written() as written_dfs:
        assert_matches_sql(
            jobs.sync_tickets(spark, few_changes), "sync_tickets", few_changes
        )
    assert max(map(rows_shuffled, written_dfs)) < 100


def test_split_by_keys_preserves_rows_and_key_groups_despite_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("tallydesk.operators.joins.FILTER_WORDS", 1)
    df = spark.range(600).selectExpr("id", "nullif(id % 200, 0) AS key")
    parts = [part.collect() for part in split_by_keys(df, df.filter("id < 20"), "key")]
    candidate_keys, unmatched_keys = ({row.key for row in part} for part in parts)
    assert sorted(row.id for part in parts for row in part) == list(range(600))
    assert (
        candidate_keys > set(range(1, 20))
        and None in unmatched_keys
        and candidate_keys.isdisjoint(unmatched_keys)
    )


def test_hot_key_handling_preserves_validity_periods(spark, awkward_data, monkeypatch):
    entries_df = build_change_entries(load(spark, awkward_data, "ticket_syncs"))
    expected = [tuple(row) for row in with_validity_periods(entries_df).collect()]
    monkeypatch.setattr("tallydesk.operators.history._BUSY_CHANGES", 1)
    assert_same_rows(with_validity_periods(entries_df), expected)


def test_write_needs_shuffle_only_when_rows_are_not_clustered_by_key(spark):
    df = spark.range(4000, numPartitions=4)
    assert needs_shuffle_before_write(
        df, expr("id % 40")
    ) and not needs_shuffle_before_write(df, expr("id div 100"))
