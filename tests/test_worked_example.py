"""Tests against hand-calculated results for eight tickets that cover both sides of every threshold."""

from datetime import date

import pytest

from tallydesk.operators import reports
from tallydesk.operators.slicing import DashboardFilters, slice_mart
from tallydesk.plans.derive import DeskModels
from tallydesk.queries import dashboard
from tallydesk.sources.tables import RawSources
from tallydesk.vocabulary import Thresholds
from tests.compare import assert_same_rows
from tests.desk_data import EXAMPLE_AGENTS, EXAMPLE_TICKETS, ticket, write_data_folder

JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)


@pytest.fixture
def desk(spark, worked_data):
    return DeskModels(spark, RawSources.in_folder(worked_data))


@pytest.fixture
def desk_with(spark, tmp_path):
    def build_models(tickets):
        return DeskModels(
            spark,
            RawSources.in_folder(
                write_data_folder(tmp_path, tickets=tickets, agents=EXAMPLE_AGENTS)
            ),
        )

    return build_models


def test_dimensions_correct_spellings_and_add_tiers(desk):
    assert_same_rows(
        desk.severity_dimension(),
        [
            (0, "Unclasified", "Unclassified", "Unknown"),
            (1, "Minor", "Minor", "Low"),
            (2, "Normal", "Normal", "Medium"),
            (3, "Mayor", "Major", "High"),
            (4, "Urgent", "Urgent", "Critical"),
        ],
    )
    assert_same_rows(
        desk.priority_dimension(),
        [
            (0, "Unassiged", "Unassigned", "P4", "Unassigned"),
            (1, "Low", "Low", "P3", "Low"),
            (2, "Mid", "Medium", "P2", "Medium"),
            (3, "High", "High", "P1", "High"),
        ],
    )


def test_calendar_ends_at_last_closure_not_last_opening(desk):
    weeks = sorted(desk.week_calendar().collect())
    assert len(weeks) == 6
    assert weeks[0] == (date(2015, 12, 28), date(2015, 12, 1))
    assert weeks[-1] == (FEBRUARY, FEBRUARY)


def test_ticket_mix(desk):
    assert_same_rows(
        desk.ticket_mix().select("severity", "priority", "is_resolved", "ticket_count"),
        [
            ("Normal", "High", True, 3),
            ("Major", "Medium", True, 2),
            ("Urgent", "Low", True, 1),
            ("Unclassified", "Unassigned", True, 1),
            ("Minor", "Low", False, 1),
        ],
    )


def test_throughput_is_grouped_by_closure_week_and_zero_filled(desk):
    throughput_df = desk.agent_throughput()
    assert throughput_df.count() == 3 * 6
    assert_same_rows(
        throughput_df.filter("tickets_resolved > 0"),
        [
            (1, "Ana Ruiz", date(2015, 12, 28), 1),
            (1, "Ana Ruiz", date(2016, 1, 4), 2),
            (2, "Ben Okafor", date(2016, 1, 11), 1),
            (2, "Ben Okafor", FEBRUARY, 2),
        ],
    )


def test_tied_agents_share_a_rank(desk):
    assert_same_rows(
        reports.agent_ranking(desk.agent_throughput()),
        [
            (1, "Ana Ruiz", 3, 0.5, 1),
            (2, "Ben Okafor", 3, 0.5, 1),
            (3, "Mary-Jane Lee", 0, 0.0, 3),
        ],
    )


def test_percentiles_are_interpolated(desk):
    assert_same_rows(
        desk.resolution_time(),
        [
            ("IT Request", "Hardware", 4, 3.5, 5.0, 7.4),
            ("IT Error", "System", 2, 4.0, 5.5, 6.7),
            ("IT Error", "Login Access", 1, 0.0, 0.0, 0.0),
        ],
    )


def test_sla_is_met_at_three_days_and_breached_at_four(desk):
    assert_same_rows(
        desk.sla_compliance().drop("issue_type", "severity_tier", "severity_sort"),
        [
            (JANUARY, "Hardware", "Normal", 3, 2, 2, 0),
            (JANUARY, "Hardware", "Major", 3, 2, 0, 2),
            (JANUARY, "System", "Urgent", 3, 1, 0, 1),
            (FEBRUARY, "System", "Unclassified", 3, 1, 1, 0),
            (FEBRUARY, "Login Access", "Normal", 3, 1, 1, 0),
        ],
    )


def test_csat_includes_open_tickets_and_excludes_unrated(desk):
    assert_same_rows(
        desk.csat_by_category(),
        [
            ("Hardware", 4, 14, 3.5, 2, 1),
            ("System", 1, 1, 1.0, 0, 1),
            ("Software", 1, 4, 4.0, 1, 0),
            ("Login Access", 1, 5, 5.0, 1, 0),
        ],
    )


def test_headline_rates_are_ratios_of_sums(desk):
    expected = (8, 1, 0, 3, 4.0, 400 / 7, 600 / 7, 24 / 7, 400 / 7)
    assert_same_rows(
        reports.headline_kpis(
            desk.tables(), reports.agent_ranking(desk.agent_throughput())
        ),
        [expected],
    )


def test_monthly_trend_is_sorted_by_month_with_nulls_last(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, tickets=[ticket(date="soon"), *EXAMPLE_TICKETS]
    )
    assert dashboard.sla_monthly(spark, data_dir).collect() == [
        (JANUARY, 40.0),
        (FEBRUARY, 100.0),
        (None, 100.0),
    ]


@pytest.mark.parametrize(
    ("status", "shares"), [("open", [100.0]), ("all", [12.5, 12.5, 12.5, 25.0, 37.5])]
)
def test_status_filter_is_applied_before_computing_percentages(desk, status, shares):
    assert (
        sorted(
            row.pct_of_total
            for row in reports.mix_share(desk.ticket_mix(), status).collect()
        )
        == shares
    )


def test_thresholds_are_configurable(spark, worked_data):
    models = DeskModels(
        spark, RawSources.in_folder(worked_data), Thresholds(4, 6, 5, 3)
    )
    assert_same_rows(
        reports.sla_rate(models.sla_compliance(), "sla_target_days"),
        [(4, 7, 5, 2, 500 / 7)],
    )
    assert_same_rows(
        reports.first_week_rate(models.first_week_resolution()), [(7, 5, 500 / 7)]
    )
    assert_same_rows(
        models.csat_by_category().groupBy().sum("promoters", "detractors"), [(2, 3)]
    )


@pytest.mark.parametrize(
    ("controls", "resolved"),
    [
        (DashboardFilters(status="open", severity_tiers=[]), 7),
        (DashboardFilters(date_from=date(2016, 1, 2)), 2),
        (DashboardFilters(date_to=JANUARY, severity_tiers=["High", "High", None]), 2),
        (DashboardFilters(request_categories=["System", "hardware"]), 2),
        (DashboardFilters(date_from=FEBRUARY, date_to=JANUARY), 0),
    ],
)
def test_filters_apply_only_to_columns_present_in_mart(desk, controls, resolved):
    assert (
        reports.sla_rate(slice_mart(desk.sla_compliance(), controls))
        .first()
        .resolved_ticket_count
        == resolved
    )


def test_severity_level_with_two_labels_is_double_counted(desk_with):
    tickets = [
        row | {"severity": "3 - Major"} if row["id_ticket"] == "D" else row
        for row in EXAMPLE_TICKETS
    ]
    assert_same_rows(
        desk_with(tickets).ticket_mix().groupBy().sum("ticket_count"), [(10,)]
    )


def test_mean_rating_rounds_exact_halves_away_from_zero(desk_with):
    tickets = [
        ticket(request_category=category, satisfaction_rate=sign * rating)
        for category, sign in (("up", 1), ("down", -1))
        for rating in [1] * 199 + [2]
    ]
    avg_csat_df = (
        desk_with(tickets).csat_by_category().select("request_category", "avg_csat")
    )
    assert sorted(avg_csat_df.collect()) == [("down", -1.01), ("up", 1.01)]


@pytest.mark.parametrize("days", [None, -30])
def test_calendar_is_empty_without_closure_after_start_date(desk_with, days):
    models = desk_with([ticket(resolution_time_days_=days)])
    assert models.week_calendar().isEmpty()
    assert models.agent_throughput().isEmpty()


def test_calendar_supports_maximum_date_range(desk_with):
    models = desk_with(
        [ticket(date="1/1/0001"), ticket(date="12/31/9999", resolution_time_days_=9999)]
    )
    num_weeks = (date.max.toordinal() + 9999 - 1) // 7 + 1
    assert_same_rows(
        models.agent_throughput().selectExpr("count(*)", "sum(tickets_resolved)"),
        [(3 * num_weeks, 2)],
    )
