"""Tests for analyses and audits on small synthetic datasets, with hand-calculated results for boundaries and ties."""

from datetime import date, timedelta
from uuid import uuid4

import pytest

from tallydesk.queries import all_queries
from tallydesk.queries.inputs import TODAY
from tests.compare import assert_same_rows
from tests.desk_data import agent, make_change_record, ticket, write_data_folder

JANUARY = date(2016, 1, 1)
FEBRUARY = date(2016, 2, 1)
URGENT = "4 - Urgent"
UNCLASSIFIED = "0 - Unclasified"
UNASSIGNED = "0 - Unassiged"
ISSUE_TYPE_AND_CATEGORY = ("IT Request", "Hardware")
SLA_TARGETS = [
    {"policy": "tiered", "severity_level": 4, "target_days": 1},
    {"policy": "lenient", "severity_level": 2, "target_days": 4},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query_name: str, tickets: list[dict], options: dict | None = None, **tables
    ):
        data_dir = write_data_folder(tmp_path / uuid4().hex, tickets=tickets, **tables)
        return all_queries()[query_name](spark, data_dir, **(options or {}))

    return run_query


def make_tickets_with_resolution_days(*days: int | None, **overrides) -> list[dict]:
    """Return one ticket per resolution time. The opened date defaults to Monday, 4 January 2016."""
    return [ticket(resolution_time_days_=duration, **overrides) for duration in days]


def make_open_tickets_with_ages(*ages: int, **overrides) -> list[dict]:
    return [
        ticket(
            date=f"{TODAY - timedelta(age):%m/%d/%Y}",
            resolution_time_days_=None,
            **overrides,
        )
        for age in ages
    ]


def test_sla_by_policy(run):
    tickets = (
        make_tickets_with_resolution_days(1, 2, None, severity=URGENT)
        + make_tickets_with_resolution_days(-1, 3, 4, 5)
        + make_tickets_with_resolution_days(3, 4, severity=None, date=None)
    )
    assert_same_rows(
        run("sla_by_policy", tickets, sla_targets=SLA_TARGETS),
        [
            ("tiered", JANUARY, 4, 1, 2, 1, 50.0),
            ("tiered", JANUARY, 2, 3, 4, 2, 50.0),
            ("tiered", None, None, 3, 2, 1, 50.0),
            ("lenient", JANUARY, 4, 3, 2, 2, 100.0),
            ("lenient", JANUARY, 2, 4, 4, 3, 75.0),
            ("lenient", None, None, 3, 2, 1, 50.0),
        ],
    )


def test_sla_target_curve(run):
    tickets = make_tickets_with_resolution_days(
        -1, 2, 2, 3, None
    ) + make_tickets_with_resolution_days(9, request_category=None, severity=None)
    assert_same_rows(
        run("sla_target_curve", tickets, {"longest_target_days": 2}),
        [
            *[
                ("Hardware", 2, 0, 4, 1, 25.0),
                ("Hardware", 2, 1, 4, 1, 25.0),
                ("Hardware", 2, 2, 4, 3, 75.0),
            ],
            *[
                (None, None, 0, 1, 0, 0.0),
                (None, None, 1, 1, 0, 0.0),
                (None, None, 2, 1, 0, 0.0),
            ],
        ],
    )


def test_sla_by_queue_length(run):
    # The queue holds all four earlier tickets on the 7th, two of them on the 8th, and only the open one on the 9th.
    tickets = (
        make_tickets_with_resolution_days(3, 3, 4, None, -1)
        + make_tickets_with_resolution_days(0, date="1/7/2016")
        + make_tickets_with_resolution_days(0, date="1/8/2016")
        + make_tickets_with_resolution_days(4, date="1/9/2016")
    )
    other_tickets = (
        make_tickets_with_resolution_days(1, date="1/7/2016", agent_id=2)
        + make_tickets_with_resolution_days(9, agent_id=None)
        + make_tickets_with_resolution_days(9, date=None)
    )
    expected = [(0, 4, 3, 75.0), (4, 1, 1, 100.0), (2, 1, 1, 100.0), (1, 1, 0, 0.0)]
    assert_same_rows(run("sla_by_queue_length", tickets + other_tickets), expected)


def test_agent_sla_leaderboard(run):
    closures_by_agent = {**dict.fromkeys(range(1, 10), 3), 10: 2, 11: 2, 12: 1, 99: 9}
    tickets = [
        row
        for agent_id, count in closures_by_agent.items()
        for row in make_tickets_with_resolution_days(*[3] * count, agent_id=agent_id)
    ]
    tickets += make_tickets_with_resolution_days(
        4, None, agent_id=12
    ) + make_tickets_with_resolution_days(
        1, 2, agent_id=12, severity=URGENT, date="1/31/2016"
    )
    agents = [
        *map(agent, range(1, 13)),
        agent(12, "al.ng@example.com"),
        agent(12, None),
    ]
    assert_same_rows(
        run("agent_sla_leaderboard", tickets, agents=agents, sla_targets=SLA_TARGETS),
        [
            *[(JANUARY, agent_id, "Ana Ruiz", 3, 1) for agent_id in range(1, 10)],
            *[
                (JANUARY, 10, "Ana Ruiz", 2, 10),
                (JANUARY, 11, "Ana Ruiz", 2, 10),
                (FEBRUARY, 12, "Al Ng", 1, 1),
            ],
        ],
    )


def test_agent_csat_leaderboard(run):
    ratings_by_agent = {
        1: [5, 4],
        2: [5, 5, 4, 4],
        3: [1, 2, 0, None],
        4: [5, 6],
        99: [5, 5],
    }
    tickets = [
        ticket(agent_id=agent_id, satisfaction_rate=rating)
        for agent_id, ratings in ratings_by_agent.items()
        for rating in ratings
    ]
    tickets += [ticket(agent_id=4, date="12/31/2015"), ticket(agent_id=4, date=None)]
    agents = [*map(agent, [1, 1, 2, 4]), agent(3, None)]
    assert_same_rows(
        run("agent_csat_leaderboard", tickets, {"min_responses": 2}, agents=agents),
        [
            (2016, 1, "Ana Ruiz", 2, 4.5, 1),
            (2016, 2, "Ana Ruiz", 4, 4.5, 1),
            (2016, 3, None, 2, 1.5, 3),
        ],
    )


def test_agent_scorecard(run):
    tickets = (
        make_tickets_with_resolution_days(3, 4, 7)
        + make_tickets_with_resolution_days(8, satisfaction_rate=9, date=None)
        + make_tickets_with_resolution_days(None, satisfaction_rate=None)
    )
    tickets += make_tickets_with_resolution_days(
        None, agent_id=2
    ) + make_tickets_with_resolution_days(1, agent_id=99)
    assert_same_rows(
        run(
            "agent_scorecard",
            tickets,
            agents=[*map(agent, [1, 1, 2, None]), agent(3, None)],
        ),
        [
            (1, "Ana Ruiz", 5, 1, 5.5, 25.0, 75.0, 6.0),
            (2, "Ana Ruiz", 1, 1, None, None, None, 5.0),
            (3, None, 0, 0, None, None, None, None),
        ],
    )


def test_person_scorecard_merges_old_and_new_agent_ids(run):
    agent_changes = [
        make_change_record(1, agent(1), deleted=True),
        make_change_record(2, agent(7, " Ana.Ruiz@example.com")),
        make_change_record(3, agent(7, "ana.lee@example.com"), day=2),
        make_change_record(4, agent(7, None), day=3),
        make_change_record(5, agent(8, "new.hire@example.com")),
    ]
    ticket_changes = [
        make_change_record(
            1, ticket("C", agent_id=7, resolution_time_days_=4, satisfaction_rate=2)
        )
    ]
    ticket_changes.append(make_change_record(2, ticket("B"), deleted=True))
    assert_same_rows(
        run(
            "person_scorecard",
            [ticket("A"), ticket("B")],
            agents=[agent(1)],
            agent_syncs=agent_changes,
            ticket_syncs=ticket_changes,
        ),
        [
            (1, 2, "Ana Lee", 2, 0, 2.5, 50.0, 100.0, 3.5),
            (8, 1, "New Hire", 0, 0, None, None, None, None),
        ],
    )


def test_agent_workload_balance(run):
    tickets = (
        make_tickets_with_resolution_days(0, 6, 6, 7, -1, None)
        + make_tickets_with_resolution_days(6, 7, agent_id=2)
        + make_tickets_with_resolution_days(1, agent_id=99)
    )
    assert_same_rows(
        run("agent_workload_balance", tickets, agents=map(agent, [1, 1, 2, 3])),
        [
            (date(2015, 12, 28), 1, 1, 1, 0.0),
            (date(2016, 1, 4), 2, 4, 3, 0.25),
            (date(2016, 1, 11), 2, 2, 1, 0.0),
        ],
    )


def test_untriaged_volume(run):
    priority_severity_pairs = [
        (UNASSIGNED, UNCLASSIFIED),
        (UNASSIGNED, None),
        ("1 - Low", "0 - Minor"),
        (None, "1 - Unclasified"),
    ]
    tickets = [
        *(ticket(priority=p, severity=s) for p, s in priority_severity_pairs),
        ticket(date=None, request_category=None),
    ]
    assert_same_rows(
        run("untriaged_volume", tickets),
        [(JANUARY, "Hardware", 4, 2, 2, 3, 75.0), (None, None, 1, 0, 0, 0, 0.0)],
    )


def test_untriaged_drivers(run):
    null_fields = {"employee_id": None, "issue_type": None, "request_category": None}
    tickets = [
        ticket(priority=UNASSIGNED, **null_fields),
        ticket(date="1/10/2016", **null_fields),
    ]
    tickets += [
        ticket(agent_id=2, date="1/17/2016", **null_fields),
        ticket(agent_id=None, date=None, priority=None, **null_fields),
    ]
    options = {"min_tickets": 2}
    expected = [("agent_id", "1", 2, 1, 2.0), ("weekday", "7", 2, 0, 0.0)]
    assert_same_rows(run("untriaged_drivers", tickets, options), expected)
    assert_same_rows(
        run("untriaged_drivers", tickets[1:], options), [("weekday", "7", 2, 0, None)]
    )


def test_speed_vs_satisfaction(run):
    ticket_values = [
        (3, 5, "Hardware"),
        (4, 1, "Hardware"),
        (5, 3, None),
        (-1, 5, None),
        (1, 6, None),
        (None, 5, None),
    ]
    tickets = [
        ticket(resolution_time_days_=d, satisfaction_rate=r, request_category=c)
        for d, r, c in ticket_values
    ]
    assert_same_rows(
        run("speed_vs_satisfaction", tickets),
        [
            (False, "Hardware", 2, 5.0, 1.0, -1.0),
            (False, None, 1, None, 3.0, None),
            (True, None, 3, 5.0, 2.0, -0.5),
        ],
    )


def test_repeat_requests(run):
    # Each requester's first ticket closes on the 5th, and its rating equals their employee ID.
    follow_up_dates = {
        1: ["1/5/2016"],
        2: ["1/6/2016", "1/7/2016"],
        3: ["1/12/2016"],
        4: ["1/13/2016"],
        5: [],
    }
    tickets = [
        ticket(employee_id=employee_id, satisfaction_rate=employee_id)
        for employee_id in follow_up_dates
    ]
    tickets += [
        row
        for employee_id, dates in follow_up_dates.items()
        for opened_date in dates
        for row in make_tickets_with_resolution_days(
            None, employee_id=employee_id, date=opened_date
        )
    ]
    tickets += make_tickets_with_resolution_days(
        0,
        employee_id=5,
        date="1/6/2016",
        request_category="System",
        satisfaction_rate=None,
    )
    repeat_rows = [("Hardware", 2, 1, 1, 100.0), ("Hardware", 3, 1, 1, 100.0)]
    non_repeat_rows = [
        *[("Hardware", rating, 1, 0, 0.0) for rating in (1, 4, 5)],
        ("System", None, 1, 0, 0.0),
    ]
    assert_same_rows(
        run(
            "repeat_requests",
            tickets + make_tickets_with_resolution_days(1, employee_id=None),
        ),
        repeat_rows + non_repeat_rows,
    )


def test_kpi_cube(run):
    tickets = make_tickets_with_resolution_days(
        3, 4, 8
    ) + make_tickets_with_resolution_days(
        None, severity="7 - Odd", satisfaction_rate=None
    )
    cube = run("kpi_cube", tickets).collect()
    assert len(cube) == 8 * 2 + 8
    assert_same_rows(
        [row for row in cube if row.rolled_up in (0, 7, 15)],
        [
            (0, JANUARY, *ISSUE_TYPE_AND_CATEGORY, "Medium", 3, 3, 1, 2, 3, 15),
            (0, JANUARY, *ISSUE_TYPE_AND_CATEGORY, None, 1, 0, 0, 0, 0, 0),
            (7, JANUARY, None, None, None, 4, 3, 1, 2, 3, 15),
            (15, None, None, None, None, 4, 3, 1, 2, 3, 15),
        ],
    )


def test_resolution_time_rollup(run):
    cube = run(
        "resolution_time_rollup",
        make_tickets_with_resolution_days(0, 3, 4, None)
        + make_tickets_with_resolution_days(8, date=None),
    ).collect()
    assert len(cube) == 4 * 2 + 4
    assert_same_rows(
        [row for row in cube if row.rolled_up in (0, 4, 7)],
        [
            (0, JANUARY, *ISSUE_TYPE_AND_CATEGORY, 3, 3.0, 3.5, 3.9),
            (0, None, *ISSUE_TYPE_AND_CATEGORY, 1, 8.0, 8.0, 8.0),
            (4, None, *ISSUE_TYPE_AND_CATEGORY, 4, 3.5, 5.0, 7.4),
            (7, None, None, None, 4, 3.5, 5.0, 7.4),
        ],
    )


def test_open_backlog_weekly(run):
    tickets = (
        make_tickets_with_resolution_days(6, 14, None, -1)
        + make_tickets_with_resolution_days(1, date="1/17/2016", request_category=None)
        + make_tickets_with_resolution_days(1, date=None)
    )
    week1, week2, week3 = (date(2016, 1, day) for day in (4, 11, 18))
    assert_same_rows(
        run("open_backlog_weekly", tickets),
        [
            *[
                (week1, "Hardware", 3, 1, 2),
                (week2, "Hardware", 0, 0, 2),
                (week3, "Hardware", 0, 1, 1),
            ],
            *[(week1, None, 0, 0, 0), (week2, None, 1, 0, 1), (week3, None, 0, 1, 0)],
        ],
    )


def test_open_ticket_aging(run):
    tickets = make_open_tickets_with_ages(
        -1, 3, 4, 7, 8, 30, 31
    ) + make_tickets_with_resolution_days(
        None, 5, date=None, agent_id=None, severity=None
    )
    expected = [(1, 2, 7, 2, 2, 2, 1, 0, 31), (None, None, 1, 0, 0, 0, 0, 1, None)]
    assert_same_rows(run("open_ticket_aging", tickets), expected)


def test_resolution_survival(run):
    tickets = (
        make_tickets_with_resolution_days(1, 1, 3, 5, -1)
        + make_open_tickets_with_ages(1, 2, -1)
        + make_tickets_with_resolution_days(None, date=None)
        + make_open_tickets_with_ages(9, request_category=None)
    )
    assert_same_rows(
        run("resolution_survival", tickets),
        [
            ("Hardware", 1, 6, 2, 2 / 3),
            ("Hardware", 3, 2, 1, 1 / 3),
            ("Hardware", 5, 1, 1, 0.0),
        ],
    )


# Severity level 2 has two labels, so its two tickets are double-counted. The label "Normal" also appears under level 3.
RELABELLED_TICKETS = [
    ticket("A"),
    ticket(
        "B", severity="2 - Usual", resolution_time_days_=None, satisfaction_rate=None
    ),
    ticket("C", severity="3 - Normal", priority=None, agent_id=99),
]


def test_mix_rollup(run):
    assert_same_rows(
        run("mix_rollup", RELABELLED_TICKETS),
        [
            *[("severity", "Normal", 3, 60.0), ("severity", "Usual", 2, 40.0)],
            *[("priority", "High", 4, 80.0), ("priority", None, 1, 20.0)],
            *[("status", "resolved", 3, 60.0), ("status", "open", 2, 40.0)],
        ],
    )


def test_check_grain(run):
    assert_same_rows(
        run(
            "check_grain",
            [*RELABELLED_TICKETS, ticket(date=None)],
            agents=map(agent, [1, 1, 1, None, None]),
        ),
        [
            ("agent_throughput", "1|2016-01-04", 3),
            ("sla_compliance", "2016-01-01|IT Request|Hardware|Medium", 2),
            ("first_week_resolution", "2016-01-01|Hardware|Medium", 2),
        ],
    )


def test_check_numerator_bound(run):
    # Both spellings normalize to "Major", so those rows double-count every ticket. January is exactly at its bound.
    tickets = make_tickets_with_resolution_days(
        3, 4, severity="3 - Mayor"
    ) + make_tickets_with_resolution_days(3, severity="3 - Major", date=None)
    assert_same_rows(
        run("check_numerator_bound", tickets),
        [(None, *ISSUE_TYPE_AND_CATEGORY, "Major", 3, 2, 1)],
    )


def test_mart_reconciliation(run):
    assert_same_rows(
        run("mart_reconciliation", RELABELLED_TICKETS, agents=[agent(1)]),
        [
            ("ticket_mix", 5, 3, 2, False),
            ("agent_throughput", 1, 2, -1, False),
            ("resolution_time", 2, 2, 0, True),
            ("sla_compliance", 3, 2, 1, False),
            ("csat_by_category", 2, 2, 0, True),
            ("first_week_resolution", 3, 2, 1, False),
        ],
    )


def test_kpi_restatement(run):
    tickets = [ticket("A"), ticket("B", date="2/1/2016"), ticket("C", date="3/1/2016")]
    updated_tickets = [
        ticket("A", resolution_time_days_=4),
        ticket("B", date=None),
        tickets[2] | {"resolution_time_days_": 3},
    ]
    assert_same_rows(
        run(
            "kpi_restatement",
            tickets,
            ticket_syncs=[
                make_change_record(change_id, row)
                for change_id, row in enumerate(updated_tickets)
            ],
        ),
        [
            (JANUARY, *ISSUE_TYPE_AND_CATEGORY, "Normal", 2, "changed", 1, 1, 1, 0),
            (FEBRUARY, *ISSUE_TYPE_AND_CATEGORY, "Normal", 2, "removed", 1, 0, 1, 0),
            (None, *ISSUE_TYPE_AND_CATEGORY, "Normal", 2, "added", 0, 1, 0, 1),
        ],
    )
