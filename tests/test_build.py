"""Tests for building, publishing and validating the models, and for the scheduled run that orchestrates them."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from tallydesk.queries import all_queries, jobs
from tallydesk.queries.inputs import TODAY
from tallydesk.sources.tables import load
from tallydesk.vocabulary import (
    ISSUE_TYPES,
    PRIORITY_LABELS,
    REQUEST_CATEGORIES,
    SEVERITY_LABELS,
)
from tests.compare import run_reference_sql
from tests.desk_data import append_feed_file, ticket


def test_tables_are_published_to_current_database_by_default(spark, worked_data):
    catalog_rows = jobs.publish_tables(spark, worked_data).collect()
    assert len(catalog_rows) == 51
    assert all(row.table_comment and row.column_comment for row in catalog_rows)
    assert spark.table("default.csat_by_category").count() == 4


def test_columns_with_null_or_extreme_values_are_not_treated_as_missing(
    spark, tmp_path
):
    for row in ({}, ticket(resolution_time_days_=2**31 - 2, agent_id=2**63 - 3)):
        append_feed_file(tmp_path / "tickets.parquet", "tickets", [row])
    assert all_queries()["scan_tickets"](spark, str(tmp_path)).count() == 2


def count_expected_outcomes(data_dir: str) -> Counter:
    def count_source_outcomes(
        source: str, rows: list[dict], key: str, check_row
    ) -> Counter:
        id_counts = Counter(row[key] for row in rows)
        row_flags = [
            {
                "null_id": row[key] is None,
                "repeated_id": id_counts[row[key]] > 1,
                **check_row(row),
                "kept": True,
            }
            for row in rows
        ]
        return Counter(
            (source, next(outcome for outcome, applies in flags.items() if applies))
            for flags in row_flags
        )

    def check_ticket(row: dict) -> dict:
        return {
            "bad_date": row["ticket_date"] is None or row["ticket_date"] > TODAY,
            "bad_rating": row["satisfaction_rate"] not in (None, 1, 2, 3, 4, 5),
            "negative_days": (row["resolution_days"] or 0) < 0,
            "bad_priority": (row["priority_level"], row["priority_label"])
            not in PRIORITY_LABELS.items(),
            "bad_severity": (row["severity_level"], row["severity_label"])
            not in SEVERITY_LABELS.items(),
            "bad_issue_type": row["issue_type"] not in ISSUE_TYPES,
            "bad_category": row["request_category"] not in REQUEST_CATEGORIES,
        }

    def check_agent(row: dict) -> dict:
        return {
            "bad_email": row["bad_email"] is not False,
            "bad_birth_date": row["bad_birth_date"],
        }

    ticket_outcomes = count_source_outcomes(
        "tickets",
        run_reference_sql("clean_tickets", data_dir),
        "ticket_id",
        check_ticket,
    )
    return ticket_outcomes + count_source_outcomes(
        "agents", run_reference_sql("agent_faults", data_dir), "agent_id", check_agent
    )


def test_validated_build_returns_no_outcomes_for_empty_input(spark, empty_data):
    assert jobs.validated_build(spark, empty_data).isEmpty()
