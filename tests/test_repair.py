"""Tests for ticket standardization and deduplication. The typos are synthetic."""

from datetime import date, timedelta

import pytest

from tallydesk.operators.repair import standardize_tickets
from tallydesk.operators.staging import clean_tickets
from tallydesk.plans.repair import TicketRepair
from tests.compare import assert_same_rows
from tests.desk_data import RAW_LOADED_AT, make_table_df, ticket


@pytest.mark.parametrize(
    ("max_edits", "outcomes"),
    [
        (
            2,
            {
                "  SYSTEM ": "System",
                "Sys😀é": "Sys😀é",
                "Syst😀é": "System",
                "ware": "ware",
                None: None,
                "": "",
            },
        ),
        (
            2,
            {
                "Sordware": "Sordware",
                "Hordware": "Hardware",
                "loginaccess": "Login Access",
            },
        ),
        (0, {"software": "Software", "Softwar": "Softwar"}),
    ],
)
def test_corrects_value_when_exactly_one_accepted_value_is_within_edit_distance(
    spark, max_edits, outcomes
):
    staged_df = clean_tickets(
        make_table_df(
            spark,
            "tickets",
            [ticket(value, request_category=value) for value in outcomes],
        )
    )
    assert_same_rows(
        standardize_tickets(staged_df, max_edits).select(
            "ticket_id", "request_category"
        ),
        outcomes.items(),
    )


def test_valid_level_takes_precedence_over_valid_label(spark):
    cases = [
        ("1 - High", 1, "Low"),
        ("7 - High", 3, "High"),
        ("x - Mid", 2, "Mid"),
        ("7 - high", None, None),
    ]
    staged_df = clean_tickets(
        make_table_df(
            spark, "tickets", [ticket(value, priority=value) for value, *_ in cases]
        )
    )
    assert_same_rows(
        standardize_tickets(staged_df).select(
            "ticket_id", "priority_level", "priority_label"
        ),
        cases,
    )


def test_merges_duplicates_and_records_audit_trail(spark, tmp_path):
    resynced_at = RAW_LOADED_AT + timedelta(days=1)
    ticket_date = date(2016, 1, 4)
    rows = [
        *[ticket("A", agent_id=9, issue_type="it request")] * 2,
        *[
            ticket("A", agent_id=agent_id, _synced_at=resynced_at)
            for agent_id in (None, 2, 2)
        ],
        ticket("A", date="2/3/0016"),
        *[ticket("B", employee_id=None, date=text) for text in (None, "soon")],
        *[ticket(None, severity="9 - Normal")] * 2,
    ]
    job = TicketRepair(spark, str(tmp_path))
    job.run(make_table_df(spark, "tickets", rows))
    assert_same_rows(
        job.tickets().select("ticket_id", "ticket_date", "agent_id", "source_rows"),
        [
            ("A", ticket_date, 2, 5),
            ("A", date(16, 2, 3), 1, 1),
            ("B", None, 1, 2),
            *[(None, ticket_date, 1, 1)] * 2,
        ],
    )
    assert_same_rows(
        job.merged_away().select("ticket_id", "agent_id", "row_count"),
        [("A", 9, 2), ("A", None, 1), ("A", 2, 1), ("B", 1, 1)],
    )
    expected_corrections = [
        ("issue_type", "it request", "IT Request", 2),
        ("severity_level", "9", "2", 2),
    ]
    assert_same_rows(job.corrections(), expected_corrections)
