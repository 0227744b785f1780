"""Tests for ticket history and daily KPI snapshots."""

from datetime import date, datetime, timedelta

import pytest

from tallydesk.operators.history import build_change_entries, with_validity_periods
from tallydesk.plans.backfill import KpiBackfill
from tallydesk.plans.history import TicketHistory
from tallydesk.sources.feeds import read_feed_stream
from tallydesk.sources.schemas import TICKETS
from tests.compare import assert_same_rows
from tests.desk_data import (
    RAW_LOADED_AT,
    make_change_record,
    append_feed_file,
    make_table_df,
    ticket,
)
from tests.stops import FAILURE_POINTS, stopped

VALIDITY_PERIOD_COLUMNS = (
    "ticket_id",
    "change_id",
    "valid_from",
    "valid_to",
    "ended_by",
)


def get_load_timestamp(day: float) -> datetime:
    return RAW_LOADED_AT + timedelta(days=day)


@pytest.fixture
def history(spark, tmp_path):
    return lambda **options: TicketHistory(spark, str(tmp_path / "history"), **options)


@pytest.fixture
def take_in(spark, tmp_path, history):
    def ingest_changes(changes: list[dict], **options) -> TicketHistory:
        append_feed_file(tmp_path / "feed", "ticket_syncs", changes)
        job = history(**options)
        job.start(
            read_feed_stream(spark, str(tmp_path / "feed"), TICKETS.change_schema)
        ).awaitTermination()
        return job

    return ingest_changes


def test_late_arriving_change_is_merged_into_history_in_order(spark, history, take_in):
    history().seed(
        make_table_df(
            spark,
            "tickets",
            [
                ticket("A"),
                ticket("A"),
                ticket(None),
                ticket("B", _synced_at=get_load_timestamp(5)),
            ],
        )
    )
    deletion = make_change_record(3, ticket("A"), 3, deleted=True)
    take_in(
        [
            deletion,
            make_change_record(4, ticket("A"), 4),
            make_change_record(9, ticket(None), 1),
        ]
    )
    job = take_in(
        [
            make_change_record(2, ticket("A"), 1),
            make_change_record(1, ticket("A"), 1),
            deletion,
            make_change_record(5, ticket("B"), 2),
        ]
    )
    assert_same_rows(
        job.read().select(*VALIDITY_PERIOD_COLUMNS),
        [
            *[("A", None, get_load_timestamp(0), get_load_timestamp(1), "edit")] * 2,
            ("A", 1, get_load_timestamp(1), get_load_timestamp(1), "edit"),
            ("A", 2, get_load_timestamp(1), get_load_timestamp(3), "deletion"),
            ("A", 4, get_load_timestamp(4), None, None),
            ("B", None, get_load_timestamp(5), get_load_timestamp(5), "edit"),
            ("B", 5, get_load_timestamp(2), None, None),
            (None, None, get_load_timestamp(0), None, None),
        ],
    )
    for day, expected in {
        -1: [],
        1: [("A", 2), (None, None)],
        3: [("B", 5), (None, None)],
    }.items():
        assert_same_rows(
            job.as_of(get_load_timestamp(day)).select("ticket_id", "change_id"),
            expected,
        )


def test_validity_periods_of_one_id_are_contiguous_across_loads_and_days(spark):
    indices = range(-60, 60)
    changes = [make_change_record(i * 20_000, ticket(), i % 7 / 3) for i in indices]
    sort_keys = sorted((row["_synced_at"], row["change_id"]) for row in changes)
    end_times = [*(start for start, _ in sort_keys[1:]), None]
    periods_df = with_validity_periods(
        build_change_entries(make_table_df(spark, "ticket_syncs", changes * 2))
    )
    expected = [
        (*sort_key, end) for sort_key, end in zip(sort_keys, end_times, strict=True)
    ]
    assert_same_rows(periods_df.select("valid_from", "change_id", "valid_to"), expected)


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_run_does_not_lose_or_duplicate_versions(
    spark, history, take_in, moment
):
    history().seed(make_table_df(spark, "tickets", [ticket()]))
    with stopped(moment):
        take_in([make_change_record(1, ticket())])
    history().seed(make_table_df(spark, "tickets", [ticket("ignored")]))
    periods_df = take_in([]).read().select(*VALIDITY_PERIOD_COLUMNS)
    assert_same_rows(
        periods_df,
        [
            ("T", None, get_load_timestamp(0), get_load_timestamp(1), "edit"),
            ("T", 1, get_load_timestamp(1), None, None),
        ],
    )


def test_run_rewrites_only_affected_key_range(spark, history, take_in):
    history(keys_per_range=20).seed(
        make_table_df(spark, "tickets", [ticket(f"T{i:03}") for i in range(200)])
    )
    parts_before = history().store.parts("ticket_history")
    job = take_in([make_change_record(1, ticket("T100"))], keys_per_range=20)
    assert (
        len(parts_before) > 4
        and len(parts_before.items() - job.store.parts("ticket_history").items()) == 1
    )
    assert job.read().count() == 201


JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)
INITIAL_TICKETS = [
    ticket("A"),
    ticket("A"),
    ticket(None, date=None, satisfaction_rate=None, _synced_at=get_load_timestamp(99)),
]
CHANGE_FEED = [
    make_change_record(4, ticket("A"), 5, deleted=True),
    make_change_record(1, ticket(None), 1),
    make_change_record(
        3,
        ticket("A", date="2/1/2016", resolution_time_days_=4, satisfaction_rate=2),
        2.99,
    ),
    make_change_record(2, ticket("A", request_category="System"), 2),
    make_change_record(5, ticket("B", resolution_time_days_=None), 4),
]


def test_snapshots_reflect_state_after_last_load_of_each_day(spark, tmp_path):
    job = KpiBackfill(spark, str(tmp_path))
    job.run(
        make_table_df(spark, "tickets", INITIAL_TICKETS),
        make_table_df(spark, "ticket_syncs", CHANGE_FEED * 2),
    )
    assert_same_rows(
        job.read().drop("request_category"),
        [
            *[
                (get_load_timestamp(day).date(), None, 1, 1, 1, 1, 0, 0)
                for day in (1, 2, 4, 5)
            ],
            (get_load_timestamp(1).date(), JANUARY, 2, 2, 2, 2, 2, 10),
            *[
                (get_load_timestamp(day).date(), FEBRUARY, 1, 1, 0, 1, 1, 2)
                for day in (2, 4)
            ],
            *[
                (get_load_timestamp(day).date(), JANUARY, 1, 0, 0, 0, 1, 5)
                for day in (4, 5)
            ],
        ],
    )


def test_rerun_overwrites_only_snapshots_in_its_date_range(spark, tmp_path):
    job = KpiBackfill(spark, str(tmp_path))
    tickets_df = make_table_df(spark, "tickets", INITIAL_TICKETS)
    job.run(tickets_df, make_table_df(spark, "ticket_syncs", CHANGE_FEED))
    corrected_feed_df = make_table_df(
        spark,
        "ticket_syncs",
        [
            *CHANGE_FEED[:-1],
            make_change_record(6, ticket("C"), 1),
            make_change_record(7, ticket("D"), 3),
        ],
    )
    job.run(
        tickets_df,
        corrected_feed_df,
        get_load_timestamp(3).date(),
        get_load_timestamp(4).date(),
    )
    totals_df = job.read().groupBy("as_of_date").sum("ticket_count")
    assert_same_rows(
        totals_df,
        [
            (get_load_timestamp(day).date(), count)
            for day, count in {1: 3, 2: 2, 3: 4, 5: 2}.items()
        ],
    )
