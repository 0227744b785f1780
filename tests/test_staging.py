"""Tests for field-level parsing in the staging layer. Malformed values and email addresses are synthetic."""

from datetime import date

import pytest

from tallydesk.operators.staging import clean_agents, clean_tickets
from tallydesk.operators.tallies import roll_up, tally, aggregate_staged_tickets
from tallydesk.session import session_settings
from tallydesk.sources.schemas import TICKETS
from tallydesk.sources.tables import load, read_table
from tests.compare import assert_same_rows
from tests.desk_data import agent, make_table_df, ticket


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def collect_staged_rows(spark, input_column, values, *output_columns):
    raw_df = make_table_df(
        spark, "tickets", [ticket(**{input_column: value}) for value in values]
    )
    return [
        tuple(row) for row in clean_tickets(raw_df).select(*output_columns).collect()
    ]


def test_date_parsing_requires_strict_month_day_year_format(any_mode):
    valid_dates = {
        "1/5/2016": date(2016, 1, 5),
        "01/05/2016": date(2016, 1, 5),
        "2/29/0004": date(4, 2, 29),
    }
    invalid_dates = [
        "2/29/2023",
        "13/1/2016",
        "0/1/2016",
        "1/5/16",
        "2016-01-05",
        " 1/5/2016",
        "1/5/2016\n",
        "",
        None,
    ]
    expected = [(day,) for day in valid_dates.values()] + [(None,)] * len(invalid_dates)
    assert (
        collect_staged_rows(
            any_mode, "date", [*valid_dates, *invalid_dates], "ticket_date"
        )
        == expected
    )


def test_parses_severity_into_level_and_label(any_mode):
    cases = {
        "3 - Mayor": (3, "Mayor"),
        " 2 -  Normal ": (2, "Normal"),
        "3 - High - call back": (3, "High"),
        "10 - High": (None, "High"),
        "\t1 - Low\t": (None, "Low\t"),
        "2 – Normal": (None, ""),
        "é - ü": (None, "ü"),
        "7": (7, ""),
        "": (None, ""),
        None: (None, None),
    }
    assert collect_staged_rows(
        any_mode, "severity", cases, "severity_level", "severity_label"
    ) == list(cases.values())


def test_numbers_with_too_many_digits_become_null(any_mode):
    days = collect_staged_rows(
        any_mode,
        "resolution_time_days_",
        [9999, -9999, 10000, -(2**31)],
        "resolution_days",
    )
    assert days == [(9999,), (-9999,), (None,), (None,)]
    assert collect_staged_rows(
        any_mode, "satisfaction_rate", [9, -9, 10], "satisfaction_rate"
    ) == [(9,), (-9,), (None,)]


def test_derives_agent_names_from_email(spark):
    cases = {
        "ANA-lu.o'neil@example.com": ("Ana-Lu", "O'Neil", "Ana-Lu O'Neil"),
        "a.b.c@example.com": ("A", "B", "A B"),
        "élodie.2ND_øst@x@y": ("Élodie", "2nd_Øst", "Élodie 2nd_Øst"),
        "solo@example.com": ("Solo", "", "Solo "),
        "": ("", "", " "),
        None: (None, None, None),
    }
    agents_df = clean_agents(
        make_table_df(spark, "agents", [agent(email=email) for email in cases])
    )
    assert agents_df.select("first_name", "last_name", "full_name").collect() == list(
        cases.values()
    )


def test_catalog_read_matches_file_read(spark, worked_data):
    file_df = load(spark, worked_data, "tickets")
    string_id_df = file_df.withColumn("agent_id", file_df.agent_id.cast("string"))
    string_id_df.selectExpr("1 AS extra", "*").createOrReplaceTempView("landed_tickets")
    catalog_df = read_table(spark, "landed_tickets", TICKETS.raw_schema)
    assert catalog_df.dtypes == file_df.dtypes
    assert_same_rows(catalog_df, file_df)


def test_aggregation_results_match_before_and_after_parsing(spark, awkward_data):
    raw_df = load(spark, awkward_data, "tickets")
    keys = (
        "month_start",
        "issue_type",
        "severity_level",
        "priority_label",
        "is_resolved",
    )
    assert_same_rows(
        roll_up(tally(raw_df, *keys), *keys),
        aggregate_staged_tickets(clean_tickets(raw_df), *keys),
    )
