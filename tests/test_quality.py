"""Tests for data quality assertions, the rule report and freshness. Invalid rows and addresses are synthetic."""

from datetime import date, timedelta

import pytest
from tallydesk.quality.freshness import (
    any_source_in_error,
    find_load_gaps,
    check_source_freshness,
)
from tallydesk.sources.tables import load
from tests.compare import assert_same_rows
from tests.desk_data import RAW_LOADED_AT, make_table_df, ticket


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (timedelta(seconds=-1.5), -1, "pass"),
        (timedelta(hours=24, microseconds=999_999), 86_400, "pass"),
        (timedelta(hours=24, seconds=1), 86_401, "warn"),
        (timedelta(hours=72), 259_200, "warn"),
        (timedelta(hours=72, seconds=1), 259_201, "error"),
        (timedelta(days=30), 2_592_000, "error"),
    ],
)
def test_freshness_thresholds_trigger_only_when_strictly_exceeded(
    spark, age, seconds, status
):
    freshness_df = check_source_freshness(
        {"tickets": make_table_df(spark, "tickets", [ticket()])},
        as_of=RAW_LOADED_AT + age,
    )
    assert_same_rows(freshness_df, [("tickets", RAW_LOADED_AT, seconds, status)])
    assert any_source_in_error(freshness_df) == (status == "error")


def test_finds_gaps_between_consecutive_loads(spark):
    load_times = [
        RAW_LOADED_AT + timedelta(hours=hours) for hours in (0, 24, 47, 72, 72, 145)
    ]
    gaps_df = find_load_gaps(
        {
            "tickets": make_table_df(
                spark, "tickets", [ticket(_synced_at=ts) for ts in load_times]
            )
        }
    )
    assert_same_rows(
        gaps_df,
        [
            ("tickets", load_times[2], load_times[3], 25 * 3600, "warn"),
            ("tickets", load_times[4], load_times[5], 73 * 3600, "error"),
        ],
    )
