"""Audits that compare the marts with their source tickets, or one build with the next."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallydesk.functions.columns import total, totals
from tallydesk.functions.frames import join_null_safe, union_by_name
from tallydesk.models import MARTS, TABLES
from tallydesk.operators.changes import get_latest_changes, build_weighted_deltas
from tallydesk.operators.dimensions import severity_dimension
from tallydesk.operators.joins import rows_with_keys
from tallydesk.operators.marts import SLA_KEYS, sla_compliance
from tallydesk.operators.tallies import sum_aggregates, roll_up, tally
from tallydesk.quality.checks import check_numerator_bound
from tallydesk.session import run_in_parallel
from tallydesk.sources.schemas import TICKETS
from tallydesk.storage.scratch import materialize

SLA_ROW_KEY = (
    "month_start",
    "issue_type",
    "request_category",
    "severity",
    "severity_sort",
)

# The staged measure that each mart's control column should sum to.
_STAGED_MEASURES = {
    "ticket_mix": "ticket_count",
    "agent_throughput": "resolved",
    "resolution_time": "resolved",
    "sla_compliance": "resolved",
    "csat_by_category": "responses",
    "first_week_resolution": "resolved",
}


def reconcile(marts: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Compare each mart's control total with the expected ticket count from `counts`, a tally at any grain.

    Multiple labels for one level or duplicate agents inflate a total. Unknown agents and unparseable dates
    reduce the throughput mart's total.
    """
    mart_totals = [
        marts[name].select(
            lit(name).alias("model"),
            total(TABLES[name].control_column).alias("mart_total"),
        )
        for name in MARTS
    ]
    staged_totals = counts.agg(
        *[total(measure).alias(name) for name, measure in _STAGED_MEASURES.items()]
    )
    return (
        union_by_name(
            [*mart_totals, staged_totals.unpivot([], None, "model", "staged_total")]
        )
        .groupBy("model")
        .agg(*totals("mart_total", "staged_total"))
        .selectExpr(
            "*",
            "mart_total - staged_total AS difference",
            "mart_total = staged_total AS balanced",
        )
    )


def find_overcounted_sla_rows(mart: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the SLA mart rows that report more tickets within the SLA than were resolved.

    `counts` is a tally grouped by SLA_KEYS, in which every ticket is counted exactly once.
    """
    keys = ["month_start", "issue_type", "request_category"]
    staged_counts = counts.groupBy(
        *keys, col("severity_level").alias("severity_sort")
    ).agg(F.sum("resolved").alias("staged_resolved"))
    joined_df = join_null_safe(mart, staged_counts, [*keys, "severity_sort"])
    violations = check_numerator_bound(
        joined_df, "tickets_within_sla", "staged_resolved"
    )
    return violations.select(*SLA_ROW_KEY, "tickets_within_sla", "staged_resolved")


def find_sla_restatements(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the SLA mart rows that a new build would add, remove or change, with their old and new counts."""
    combined_df = union_by_name(
        mart.selectExpr(
            *SLA_ROW_KEY,
            f"resolved_ticket_count AS {prefix}_resolved",
            f"tickets_within_sla AS {prefix}_within_sla",
        )
        for prefix, mart in (("old", old_mart), ("new", new_mart))
    )
    change_kind = (
        when(count("old_resolved") == 0, "added")
        .when(count("new_resolved") == 0, "removed")
        .otherwise("changed")
    )
    count_exprs = totals(
        "old_resolved", "new_resolved", "old_within_sla", "new_within_sla"
    )
    comparison_df = combined_df.groupBy(*SLA_ROW_KEY).agg(
        change_kind.alias("change_kind"), *count_exprs
    )
    return comparison_df.filter(
        "old_resolved != new_resolved OR old_within_sla != new_within_sla"
    )


def find_pending_restatements(
    raw_tickets: DataFrame, ticket_changes: DataFrame
) -> DataFrame:
    """Return the SLA restatements that applying the changes would cause, aggregating unchanged tickets only once."""
    keys = (*SLA_KEYS, "severity_label")

    def aggregate_tickets(df: DataFrame) -> DataFrame:
        return materialize(roll_up(tally(df, *keys), *keys))

    def aggregate_deltas() -> DataFrame:
        latest_changes = materialize(get_latest_changes(ticket_changes, TICKETS.key))
        return aggregate_tickets(
            build_weighted_deltas(
                rows_with_keys(raw_tickets, latest_changes, TICKETS.key), latest_changes
            )
        )

    old_counts, delta_counts = run_in_parallel(
        raw_tickets.sparkSession,
        [partial(aggregate_tickets, raw_tickets), aggregate_deltas],
    )
    new_counts = sum_aggregates([old_counts, delta_counts], *keys)
    return find_sla_restatements(
        *[
            sla_compliance(counts, severity_dimension(counts))
            for counts in (old_counts, new_counts)
        ]
    )
