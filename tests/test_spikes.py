"""Tests for ticket volume spike detection."""

from datetime import date, timedelta

from tallydesk.queries.analyses import volume_spikes
from tests.compare import assert_same_rows
from tests.desk_data import ticket, write_data_folder

START_DATE = date(2016, 1, 4)


def make_tickets_opened_on(day_offset: int, count: int, **overrides) -> list[dict]:
    return [
        ticket(date=f"{START_DATE + timedelta(day_offset):%m/%d/%Y}", **overrides)
    ] * count


def test_daily_volume_is_compared_with_same_weekday_median(spark, tmp_path):
    baseline_mondays = [
        row
        for week, count in enumerate([50, 4, 0, 3, 2, 0, 1])
        for row in make_tickets_opened_on(7 * week, count)
    ]
    at_threshold = [
        *make_tickets_opened_on(49, 7, resolution_time_days_=3),
        *make_tickets_opened_on(49, 2, employee_id=None, resolution_time_days_=None),
        *make_tickets_opened_on(49, 1, employee_id=101, resolution_time_days_=4),
    ]
    during_warmup = make_tickets_opened_on(48, 30)
    below_threshold = make_tickets_opened_on(56, 9)
    opened_today = make_tickets_opened_on(57, 30)
    rows = [
        *baseline_mondays,
        *at_threshold,
        *during_warmup,
        *below_threshold,
        *opened_today,
        *make_tickets_opened_on(50, 6, issue_type=None),
    ]
    assert_same_rows(
        volume_spikes(
            spark,
            write_data_folder(tmp_path, tickets=rows),
            today=START_DATE + timedelta(57),
        ),
        [
            (START_DATE + timedelta(49), "IT Request", "Hardware", 10, 2, 2, 8, 7),
            (START_DATE + timedelta(50), None, "Hardware", 6, 0, 1, 6, 6),
        ],
    )
