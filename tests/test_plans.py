"""Tests for the physical plan properties that determine whether a query scales to much larger inputs."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tallydesk.analytics.transitions import ticket_transitions, ticket_versions
from tallydesk.learning.adjusted_ratings import BucketedPairs, with_guess_image
from tallydesk.operators import joins
from tallydesk.operators.changes import get_latest_changes
from tallydesk.queries import all_queries, analyses, models, quality
from tallydesk.queries.sql import has_sql
from tallydesk.session import session_settings
from tallydesk.sources.tables import load
from tallydesk.storage.scratch import materialize
from tests.compare import assert_matches_sql
from tests.desk_data import ticket, write_data_folder
from tests.spies import frames_written, rows_shuffled


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return the final plan chosen by adaptive query execution."""
    frame.collect()
    return plan_of(frame).split("== Initial Plan ==")[0]


def get_scanned_columns(frame: DataFrame) -> list[list[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(frame))
    return sorted(re.findall(r"(\w+)#", columns) for columns in scans)


@pytest.mark.parametrize("name", all_queries())
def test_query_has_scalable_plans_and_matches_reference_sql(spark, awkward_data, name):
    with frames_written() as written_dfs:
        result_df = all_queries()[name](spark, awkward_data)
    if has_sql(name):
        assert_matches_sql(result_df, name, awkward_data)
    for plan in map(plan_of, [*written_dfs, result_df]):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def get_join_output_row_counts(plan) -> list[int]:
    """Return the output row count of each join in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return get_join_output_row_counts(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    child_counts = [
        count
        for i in range(plan.children().size())
        for count in get_join_output_row_counts(plan.children().apply(i))
    ]
    return (
        [plan.metrics().apply("numOutputRows").value(), *child_counts]
        if "Join" in name
        else child_counts
    )


@pytest.mark.parametrize(
    "mart", [models.ticket_mix, models.sla_compliance, models.first_week_resolution]
)
def test_nonstandard_labels_do_not_fan_out_joins_beyond_mart_row_count(
    spark, tmp_path, mart
):
    mislabeled = [
        ticket(**{column: f"2 - Label {i}"})
        for column in ("severity", "priority")
        for i in range(400)
    ]
    result_df = mart(spark, write_data_folder(tmp_path, tickets=mislabeled))
    assert result_df.toArrow().num_rows == max(
        get_join_output_row_counts(result_df._jdf.queryExecution().executedPlan())
    )


def test_solver_iteration_avoids_shuffling_pairs_and_splits_hot_keys(spark):
    columns = (
        "if(id % 3 = 0, 0, id % 50) AS agent_id",
        "if(id % 3 = 1, 0, id) AS employee_id",
        "1L AS responses",
    )
    pairs_df = materialize(spark.range(3000).selectExpr(*columns))
    by_agent, by_requester = (
        BucketedPairs(pairs_df, key, 3000) for key in ("agent_id", "employee_id")
    )
    state_df = materialize(
        pairs_df.groupBy("agent_id").agg(
            F.count("*").alias("responses"), lit(1.0).alias("guess")
        )
    )
    plan_lines = get_final_adaptive_plan(
        with_guess_image(state_df, by_agent, by_requester, 10.0)
    ).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "employee_id#" in line
    ]
    assert len(scan_indices) == 2
    for i in scan_indices:
        assert "Join" in next(
            line
            for line in reversed(plan_lines[:i])
            if re.search("Join|Exchange", line)
        )
    agent_partitions = (
        by_agent.join(state_df.select("agent_id"))
        .select("agent_id", spark_partition_id())
        .collect()
    )
    assert (
        len(
            {
                partition_id
                for agent_id, partition_id in agent_partitions
                if agent_id == 0
            }
        )
        > 1
    )


def test_solver_iteration_avoids_sorting_and_shuffles_one_sum_per_key_and_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr("tallydesk.session.runs_on_one_machine", lambda _: False)
    num_buckets = spark.sparkContext.defaultParallelism
    columns = ("id % 200 AS agent_id", "id div 200 AS employee_id", "1L AS responses")
    pairs_df = materialize(spark.range(40_000).selectExpr(*columns))
    state_df = materialize(
        pairs_df.groupBy("agent_id").agg(
            F.count("*").alias("responses"), lit(1.0).alias("guess")
        )
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(4 * num_buckets)}
    ):
        bucketed_pairs = [
            BucketedPairs(pairs_df, key, 40_000) for key in ("agent_id", "employee_id")
        ]
        result_df = with_guess_image(state_df, *bucketed_pairs, 10.0)
        assert rows_shuffled(result_df) <= 200 * (2 * num_buckets + 4)
    assert "Sort" not in plan_of(result_df)


def test_marts_prune_unused_columns(spark, worked_data):
    assert get_scanned_columns(models.csat_by_category(spark, worked_data)) == [
        ["request_category", "satisfaction_rate"]
    ]
    for columns in get_scanned_columns(
        models.first_week_resolution(spark, worked_data)
    ):
        assert columns == [
            "date",
            "request_category",
            "severity",
            "resolution_time_days_",
        ]


@pytest.mark.parametrize(
    "mart", [models.ticket_mix, models.sla_compliance, models.first_week_resolution]
)
def test_mart_and_dimensions_share_one_scan(spark, worked_data, mart):
    assert get_final_adaptive_plan(mart(spark, worked_data)).count("FileScan") == 1


@pytest.mark.parametrize(
    "join", [joins.join_summary, joins.rows_with_keys, joins.rows_without_keys]
)
def test_skew_join_optimization_applies_when_joining_an_aggregate(spark, join):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "uuid() AS payload"
    )
    summary_df = (
        spark.range(2000)
        .selectExpr("id % 1000 - 1 AS key")
        .groupBy("key")
        .count()
        .where("count > 0")
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_settings):
        assert "skew=true" not in get_final_adaptive_plan(
            skewed_df.join(summary_df, "key").selectExpr("max(payload)")
        )
        assert "skew=true" in get_final_adaptive_plan(
            join(skewed_df, summary_df, "key").selectExpr("max(payload)")
        )


def test_semi_join_prefilters_rows_before_shuffle(spark, worked_data):
    tickets_df, changes_df = (
        load(spark, worked_data, table) for table in ("tickets", "ticket_syncs")
    )
    plan = plan_of(joins.rows_with_keys(tickets_df, changes_df, "id_ticket"))
    assert plan.index("Exchange hashpartitioning(id_ticket") < plan.index(
        "BroadcastHashJoin"
    )


@pytest.mark.parametrize(
    "join",
    [
        joins.rows_with_keys,
        joins.rows_without_keys,
        partial(joins.join_summary, how="left"),
    ],
)
def test_lookup_join_scans_large_table_once(spark, worked_data, join):
    tickets_df, changes_df = (
        load(spark, worked_data, table) for table in ("tickets", "ticket_syncs")
    )
    assert (
        get_scanned_columns(
            join(tickets_df, changes_df.select("id_ticket"), "id_ticket")
        ).count(tickets_df.columns)
        == 1
    )


def test_dates_are_parsed_once_after_aggregation(spark, worked_data):
    recent_df = models.sla_compliance(spark, worked_data).where(
        "month_start > DATE '2016-01-01'"
    )
    plan = recent_df._jdf.queryExecution().optimizedPlan().toString()
    parsing_lines = [line for line in plan.splitlines() if "RLIKE" in line]
    assert parsing_lines
    assert all(
        "Aggregate [date#" in line and line.count("RLIKE") == 1
        for line in parsing_lines
    )


def test_null_filter_is_pushed_down_to_scan(spark, worked_data):
    assert "PushedFilters: [IsNull(id_ticket)]" in plan_of(
        quality.check_not_null(spark, worked_data)
    )


def test_dense_throughput_mart_is_exploded_after_last_shuffle(spark, worked_data):
    mart_df = models.agent_throughput(spark, worked_data)
    for df in (mart_df, mart_df.select("agent_id", "week_start")):
        plan = plan_of(df)
        assert plan.index("Generate explode") < plan.index("Exchange")


def test_window_group_limit_is_applied_before_shuffle(spark, worked_data):
    latest_df = get_latest_changes(
        load(spark, worked_data, "ticket_syncs"), "id_ticket"
    )
    for df in (latest_df, analyses.agent_csat_leaderboard(spark, worked_data)):
        assert re.search(r"WindowGroupLimit .* Partial", plan_of(df))


def test_transitions_split_hot_keys_when_input_is_partitioned_by_ticket_id(
    spark, worked_data
):
    versions_df = ticket_versions(load(spark, worked_data, "ticket_syncs"))
    joined_df = versions_df.join(
        versions_df.select("ticket_id"), "ticket_id", "left_semi"
    )
    assert re.search(
        r"hashpartitioning\(ticket_id#\d+, _synced_at#\d+, block#",
        plan_of(ticket_transitions(joined_df)),
    )
