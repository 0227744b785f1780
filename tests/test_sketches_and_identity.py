"""Tests that check sketch estimates against their error bounds and agent identities against a brute-force search."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallydesk.analytics import sketches
from tallydesk.analytics.identity import identity_clusters
from tallydesk.queries import analyses
from tallydesk.queries.inputs import load_ticket_counts
from tests.compare import assert_same_rows, run_reference_sql
from tests.desk_data import agent, make_table_df, ticket, write_data_folder

DATASET_FIXTURES = ["sample_data", "awkward_data", "spread_data", "empty_data"]


@pytest.fixture(scope="module")
def spread_data(tmp_path_factory) -> str:
    """Write a dataset with thousands of distinct durations and requesters per month, far beyond sketch capacity."""
    rng = random.Random(5)
    tickets = [
        ticket(
            date=rng.choice(["12/1/0099", "1/1/2024", "12/1/2024", "1/1/2025"]),
            employee_id=rng.choice([7, rng.randrange(50_000), rng.randrange(50_000)]),
            resolution_time_days_=rng.choice(
                [3, rng.randint(-9999, 9999), rng.randint(0, 999)]
            ),
        )
        for _ in range(30_000)
    ]
    return write_data_folder(tmp_path_factory.mktemp("spread"), tickets=tickets)


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for row in run_reference_sql("clean_tickets", data_dir):
        if row["ticket_date"] and row["resolution_days"] is not None:
            iso_date = row["ticket_date"].isoformat()
            for period in (iso_date[:7], iso_date[:4], "all"):
                durations[row["request_category"], period].append(
                    row["resolution_days"]
                )

    estimates = analyses.approx_resolution_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(days)) for key, days in durations.items()],
    )
    for row in estimates:
        days = sorted(durations[row[:2]])
        assert row.p50_days <= row.p75_days <= row.p95_days
        for quantile, estimate in zip((0.5, 0.75, 0.95), row[3:], strict=True):
            assert bisect_left(days, estimate) / len(days) <= quantile + 0.005
            assert bisect_right(days, estimate) / len(days) >= quantile - 0.005


def test_duration_summary_size_is_bounded(spark, spread_data):
    summaries_df = sketches.duration_summaries(
        load_ticket_counts(spark, spread_data, sketches.SUMMARY_KEYS)
    )
    sizes = [size for (size,) in summaries_df.select(F.size("summary")).collect()]
    assert len(sizes) == 4
    assert max(sizes) <= 200


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_distinct_requester_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    requesters = defaultdict(list)
    for row in run_reference_sql("ticket_periods", data_dir):
        if row["month_start"] and row["employee_id"] is not None:
            requesters[row["month_start"], row["request_category"]].append(
                row["employee_id"]
            )

    estimates = analyses.approx_distinct_requesters(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(ids)) for key, ids in requesters.items()],
    )
    for month, category, _, monthly_estimate, yearly_estimate in estimates:
        trailing_year_ids = [
            ids
            for (other_month, other_category), ids in requesters.items()
            if other_category == category
            and 0
            <= (month.year - other_month.year) * 12 + month.month - other_month.month
            < 12
        ]
        assert monthly_estimate == pytest.approx(
            len(set(requesters[month, category])), rel=0.05, abs=2
        )
        assert yearly_estimate == pytest.approx(
            len(set().union(*trailing_year_ids)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("data", DATASET_FIXTURES)
def test_finds_all_frequent_requesters_with_bounded_overcount(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = Counter(
        row["employee_id"] for row in run_reference_sql("clean_tickets", data_dir)
    )
    del counts[None]
    total_tickets = counts.total()
    result_rows = analyses.approx_frequent_requesters(spark, data_dir).collect()
    estimates = dict(result_rows)
    assert len(estimates) == len(result_rows)
    assert {
        employee for employee, count in counts.items() if count * 500 >= total_tickets
    } <= set(estimates)
    for employee, estimate in estimates.items():
        assert estimate * 500 >= total_tickets
        assert 0 <= estimate - counts[employee] < total_tickets / 500 / 7


def test_frequent_requester_sketch_merge_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 3)
    requester_expr = "CASE WHEN id >= 300000 THEN NULL WHEN id % 500 = 0 THEN -1 ELSE id END AS employee_id"
    tickets_df = spark.range(600_000, numPartitions=16).selectExpr(requester_expr)
    ((employee, estimate),) = sketches.frequent_requesters(tickets_df).collect()
    assert employee == -1
    assert 600 <= estimate < 600 * 8 / 7


def test_identity_clusters_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    shuffled_ids = rng.sample(range(2000, 2500), 500)
    # Each list holds the agent IDs that share one synthetic email address.
    id_groups = [
        *[[agent_id, agent_id + 1] for agent_id in range(-500, 500)],
        *[shuffled_ids[i : i + 2] for i in range(500)],
        list(range(3000, 4000)),
        *[rng.sample(range(5000, 5400), 2) for _ in range(230)],
    ]
    cluster_by_id = {}
    for ids in id_groups:
        cluster = set(ids).union(*[cluster_by_id.get(agent_id, ()) for agent_id in ids])
        cluster_by_id.update(dict.fromkeys(cluster, cluster))

    rows = [
        agent(agent_id, f"name.{i}@example.com")
        for i, ids in enumerate(id_groups)
        for agent_id in ids
    ]
    expected = [
        (agent_id, min(cluster), len(cluster))
        for agent_id, cluster in cluster_by_id.items()
    ]
    assert_same_rows(identity_clusters(make_table_df(spark, "agents", rows)), expected)
