"""Tests that validate fitted models against exact solutions or by their accuracy on held-out tickets."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from tallydesk.learning.adjusted_ratings import adjusted_csat
from tallydesk.learning.forecast import forecast_weekly_volume
from tallydesk.learning.segments import SegmentModel
from tallydesk.operators.staging import clean_tickets
from tallydesk.queries import learning
from tallydesk.queries.inputs import FORECAST_START, TRAINING_END
from tallydesk.session import create_literal_df
from tallydesk.vocabulary import ISSUE_TYPES, RATINGS, REQUEST_CATEGORIES
from tests.compare import assert_same_rows, run_reference_sql
from tests.desk_data import (
    RAW_LOADED_AT,
    generate_edge_case_tables,
    make_table_df,
    ticket,
    write_data_folder,
)

SCALE_FACTORS = ["sf0.001", "sf0.01"]
PREDICTION_QUERIES = [
    learning.predict_sla_breach,
    learning.predict_resolution_days,
    learning.suggest_missing_priority,
]


def split(data_dir: str) -> tuple[list[dict], list[dict]]:
    dated = [
        row
        for row in run_reference_sql("clean_tickets", data_dir)
        if row["ticket_date"]
    ]
    return [r for r in dated if r["ticket_date"] < TRAINING_END], [
        r for r in dated if r["ticket_date"] >= TRAINING_END
    ]


def has_duration(row) -> bool:
    return row["resolution_days"] is not None and row["resolution_days"] >= 0


def compute_baseline_errors(data_dir: str, label_fn, statistic) -> list[float]:
    """Return the test errors of a baseline that predicts a per-category statistic of the training labels."""
    train_rows, test_rows = split(data_dir)
    labels_by_category = defaultdict(list)
    for row in filter(has_duration, train_rows):
        for category in {row["request_category"], None}:
            labels_by_category[category].append(label_fn(row["resolution_days"]))
    predictions = {
        category: statistic(labels) for category, labels in labels_by_category.items()
    }
    return [
        predictions.get(row["request_category"], predictions[None])
        - label_fn(row["resolution_days"])
        for row in filter(has_duration, test_rows)
    ]


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_breach_probability_beats_category_rate_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    scored = filter(
        has_duration, learning.predict_sla_breach(spark, data_dir).collect()
    )
    brier_score = mean(
        (row.breach_probability - (row.resolution_days > 3)) ** 2 for row in scored
    )
    assert brier_score <= 0.95 * mean(
        error**2
        for error in compute_baseline_errors(data_dir, lambda days: int(days > 3), mean)
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_predicted_days_beat_category_median_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    scored = filter(
        has_duration, learning.predict_resolution_days(spark, data_dir).collect()
    )
    mae = mean(abs(row.predicted_days - row.resolution_days) for row in scored)
    assert mae < mean(map(abs, compute_baseline_errors(data_dir, int, median)))


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_suggested_priority_beats_majority_class_baseline(spark, data_root, size):
    data_dir = str(data_root / size)
    level_counts = Counter(row["priority_level"] for row in split(data_dir)[0])
    majority_level = max((1, 2, 3), key=level_counts.get)
    test_rows = (
        learning.suggest_missing_priority(spark, data_dir)
        .filter("priority_level > 0")
        .collect()
    )
    accuracy = mean(row.suggested_level == row.priority_level for row in test_rows)
    assert accuracy >= 0.05 + mean(
        row.priority_level == majority_level for row in test_rows
    )


def test_every_eligible_ticket_gets_a_valid_prediction(spark, awkward_data):
    test_rows = split(awkward_data)[1]
    duration_rows = [
        (row["ticket_id"], row["ticket_date"], row["resolution_days"])
        for row in test_rows
    ]
    untriaged = [
        row
        for row in run_reference_sql("clean_tickets", awkward_data)
        if not row["priority_level"]
    ]
    eligible = untriaged + [
        row for row in test_rows if row["priority_level"] in (1, 2, 3)
    ]
    expectations = [
        (duration_rows, lambda probability: 0 <= probability <= 1),
        (duration_rows, lambda days: 0 <= days < math.inf),
        (
            [(r["ticket_id"], r["ticket_date"], r["priority_level"]) for r in eligible],
            lambda level: level in (1, 2, 3),
        ),
    ]
    for query, (expected_tickets, is_valid) in zip(
        PREDICTION_QUERIES, expectations, strict=True
    ):
        scored = query(spark, awkward_data).collect()
        assert_same_rows([row[:3] for row in scored], expected_tickets)
        assert all(is_valid(row[3]) for row in scored)


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_predictions_have_no_target_leakage(spark, tmp_path, query):
    tickets = generate_edge_case_tables(seed=1)["tickets"]
    priority_swaps = (
        {"1 - Low": "3 - High", "3 - High": "1 - Low"}
        if query is learning.suggest_missing_priority
        else {}
    )

    def alter_outcome(row: dict) -> dict:
        outcome = {
            "resolution_time_days_": 77,
            "satisfaction_rate": 1,
            "_synced_at": RAW_LOADED_AT,
        }
        priority = {"priority": priority_swaps.get(row["priority"], row["priority"])}
        return row if str(row["date"]).endswith("2024") else row | outcome | priority

    results = [
        [
            (row[0], row[1], row[3])
            for row in query(
                spark, write_data_folder(tmp_path / name, tickets=rows)
            ).collect()
        ]
        for name, rows in (("real", tickets), ("altered", map(alter_outcome, tickets)))
    ]
    assert_same_rows(*results)


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_predictions_are_empty_without_training_data(spark, tmp_path, query):
    assert query(
        spark, write_data_folder(tmp_path, tickets=[ticket(date="6/1/2025")])
    ).isEmpty()


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_rating_regression_matches_least_squares_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [
        row
        for row in filter(has_duration, run_reference_sql("clean_tickets", data_dir))
        if row["satisfaction_rate"] in RATINGS
        and row["priority_level"] in range(4)
        and row["severity_level"] in range(5)
        and row["issue_type"] in ISSUE_TYPES
        and row["request_category"] in REQUEST_CATEGORIES
    ]
    terms = {
        "intercept": [1] * len(rows),
        **{
            name: [row[name] for row in rows]
            for name in ("resolution_days", "priority_level", "severity_level")
        },
        "breached": [row["resolution_days"] > 3 for row in rows],
        "it_error": [row["issue_type"] == "IT Error" for row in rows],
        "hardware": [row["request_category"] == "Hardware" for row in rows],
        "login_access": [row["request_category"] == "Login Access" for row in rows],
        "software": [row["request_category"] == "Software" for row in rows],
    }
    weights = np.linalg.lstsq(
        np.array(list(terms.values()), float).T,
        [row["satisfaction_rate"] for row in rows],
    )[0]
    expected = [
        (term, float(weight), len(rows))
        for term, weight in zip(terms, weights, strict=True)
    ]
    assert_same_rows(learning.satisfaction_drivers(spark, data_dir), expected)


@pytest.mark.parametrize(("data", "responses"), [("worked_data", 6), ("empty_data", 0)])
def test_rank_deficient_regression_returns_null_coefficients(
    spark, request, data, responses
):
    coefficients_df = learning.satisfaction_drivers(
        spark, request.getfixturevalue(data)
    )
    assert_same_rows(coefficients_df.drop("term"), [(None, responses)] * 9)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "worked_data"])
def test_adjusted_ratings_match_ridge_regression_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ratings = [
        (
            ("agent", row["agent_id"]),
            ("employee", row["employee_id"]),
            row["satisfaction_rate"],
        )
        for row in run_reference_sql("clean_tickets", data_dir)
        if None not in (row["agent_id"], row["employee_id"])
        and row["satisfaction_rate"] in RATINGS
    ]
    global_mean = mean(rating for *_, rating in ratings)
    person_index = {
        person: i
        for i, person in enumerate({person for row in ratings for person in row[:2]})
    }
    normal_matrix = 10 * np.eye(len(person_index))
    rhs = np.zeros(len(person_index))
    for *people, rating in ratings:
        indices = [person_index[person] for person in people]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - global_mean
    effects = np.linalg.solve(normal_matrix, rhs)

    adjusted = learning.agent_adjusted_csat(spark, data_dir).collect()
    assert {("agent", row.agent_id): row.responses for row in adjusted} == Counter(
        row[0] for row in ratings
    )
    assert sum(row.csat_points_sum for row in adjusted) == sum(
        rating for *_, rating in ratings
    )
    for row in adjusted:
        assert row.adjusted_csat == pytest.approx(
            global_mean + effects[person_index["agent", row.agent_id]], abs=1e-9
        )


def test_adjusted_ratings_handle_empty_and_zero_variance_input(spark):
    assert adjusted_csat(clean_tickets(make_table_df(spark, "tickets", []))).isEmpty()
    assert adjusted_csat(
        clean_tickets(make_table_df(spark, "tickets", [ticket()] * 2))
    ).collect() == [(1, 2, 10, 5.0)]


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    recent_counts = Counter(
        row["request_category"]
        for row in split(data_dir)[1]
        if FORECAST_START - timedelta(weeks=13) <= row["ticket_date"] < FORECAST_START
    )
    forecasts = learning.forecast_weekly_volume(spark, data_dir).collect()
    assert len(forecasts) == 52
    baseline_error = sum(
        abs(row.actual_tickets - recent_counts[row.request_category] / 13)
        for row in forecasts
    )
    assert (
        sum(abs(row.actual_tickets - row.forecast_tickets) for row in forecasts)
        <= 1.15 * baseline_error
    )


def test_forecast_captures_trend_and_seasonality_without_lookahead(spark, tmp_path):
    def get_week_start(offset: int) -> date:
        return FORECAST_START + timedelta(weeks=offset)

    def get_volume(offset: int) -> int:
        return round(
            (400 + offset)
            * (0.5 if get_week_start(offset).isocalendar().week == 48 else 1)
        )

    def make_ticket(day: date, category: str = "Hardware") -> dict:
        return ticket(
            date=f"{day.month}/{day.day}/{day.year:04d}", request_category=category
        )

    history = [
        make_ticket(get_week_start(offset))
        for offset in range(-200, 0)
        for _ in range(get_volume(offset))
    ]
    outliers = [
        make_ticket(date(1925, 1, 1)),
        *[make_ticket(get_week_start(0), "System")] * 500,
    ]
    data_dir = write_data_folder(tmp_path, tickets=history + outliers)
    forecasts = {
        row[:2]: row[2:]
        for row in learning.forecast_weekly_volume(spark, data_dir).collect()
    }
    for offset in range(13):
        assert forecasts["Hardware", get_week_start(offset)] == (
            0,
            pytest.approx(get_volume(offset), rel=0.07),
        )
        assert forecasts["System", get_week_start(offset)] == (
            500 if offset == 0 else 0,
            0.0,
        )


def test_forecast_uses_full_history_and_shrinks_trend_for_short_history(spark):
    def run_forecast(volumes: dict[int, int]) -> list[float]:
        rows = [
            ("System", FORECAST_START + timedelta(weeks=offset), volume)
            for offset, volume in volumes.items()
        ]
        counts_df = create_literal_df(
            spark, rows, "request_category string, ticket_date date, ticket_count long"
        )
        forecast_df = forecast_weekly_volume(
            counts_df, FORECAST_START, weeks=2, categories=["System"]
        )
        return [row.forecast_tickets for row in sorted(forecast_df.collect())]

    slopes = [
        np.diff(run_forecast({offset: 100 + offset for offset in range(-weeks, 0)}))[0]
        for weeks in (1, 8, 51, 53)
    ]
    assert slopes[0] == 0 < slopes[1] < 0.1
    assert slopes[2] == pytest.approx(slopes[3], abs=0.03) and slopes[2] > 0.7
    constant_volumes = dict.fromkeys(range(-300, 0), 100)
    assert run_forecast(constant_volumes)[0] == pytest.approx(100)
    assert (
        run_forecast(constant_volumes | dict.fromkeys(range(-300, -200), 50))[0] > 100.5
    )


def test_single_ticket_segment_shrinks_toward_global_mean(spark):
    counts_df = create_literal_df(
        spark,
        [("common", 99, 0), ("rare", 1, 100)],
        "kind string, ticket_count long, days long",
    )
    model = SegmentModel.fit(
        counts_df, ["kind"], {"mean": "sum(days * ticket_count) / sum(ticket_count)"}
    )
    tickets_df = create_literal_df(
        spark, [("rare",), ("unseen",), (None,)], "kind string"
    )
    assert_same_rows(
        model.estimate(tickets_df), [("rare", 10.0), ("unseen", 1.0), (None, 1.0)]
    )
