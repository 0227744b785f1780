"""Tests for applying an SLA policy to incrementally maintained marts."""

import pytest

from tallydesk.plans.incremental import AdditiveMarts
from tallydesk.sources.policies import read_policy
from tallydesk.vocabulary import DEFAULT_THRESHOLDS, Thresholds
from tests.compare import assert_same_rows
from tests.desk_data import make_change_record, make_table_df, ticket
from tests.stops import FAILURE_POINTS, stopped

TIERED = Thresholds(sla_days_by_severity={2: 5, 4: 1}, sla_policy="tiered")


def read_sla_targets_and_counts(job: AdditiveMarts):
    columns = (
        "month(month_start)",
        "severity_sort",
        "sla_target_days",
        "tickets_within_sla",
        "tickets_breached_sla",
    )
    return job.read("sla_compliance").selectExpr(*columns)


def test_policy_lookup_is_case_sensitive(spark):
    rows = [("tiered", 2, 5), ("tiered", 4, 1), ("tiered", 10, 9), ("Tiered", 1, 8)]
    targets_df = spark.createDataFrame(
        rows, "policy string, severity_level int, target_days int"
    )
    assert (
        read_policy(targets_df, "tiered")
        == TIERED
        == Thresholds.from_json(TIERED.to_json())
    )
    assert read_policy(targets_df, "TIERED") == DEFAULT_THRESHOLDS


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_policy_switch_restates_all_months_atomically_and_applies_to_later_runs(
    spark, tmp_path, moment
):
    def open_marts() -> AdditiveMarts:
        return AdditiveMarts(spark, str(tmp_path))

    urgent = ticket("D", severity="4 - Urgent", resolution_time_days_=2)
    rows = [
        ticket("A", resolution_time_days_=5),
        ticket("B", date="2/1/2016"),
        ticket("C", severity=None),
        urgent,
    ]
    open_marts().seed(tickets=make_table_df(spark, "tickets", rows))
    expected_flat = [
        (1, 2, 3, 0, 1),
        (2, 2, 3, 1, 0),
        (1, None, 3, 1, 0),
        (1, 4, 3, 1, 0),
    ]
    expected_tiered = [
        (1, 2, 5, 1, 0),
        (2, 2, 5, 1, 0),
        (1, None, 3, 1, 0),
        (1, 4, 1, 0, 1),
    ]
    with stopped(moment):
        open_marts().switch_to(TIERED)
    assert_same_rows(
        read_sla_targets_and_counts(open_marts()),
        expected_flat if moment == "before the commit" else expected_tiered,
    )

    open_marts().switch_to(TIERED)
    open_marts().apply(
        tickets=make_table_df(
            spark, "ticket_syncs", [make_change_record(1, urgent, deleted=True)]
        )
    )
    assert open_marts().thresholds.sla_policy == "tiered"
    assert_same_rows(read_sla_targets_and_counts(open_marts()), expected_tiered[:-1])
    assert open_marts().read("severity_dimension").filter("sort_key = 4").isEmpty()
