"""Predictions for new tickets, using only features available when a ticket is opened.

The agent is excluded to avoid data leakage: the sheet stores only the latest assignee after a reassignment.

Each `fit_` function trains on staged tickets, and the matching prediction function scores any staged tickets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from tallydesk.functions.columns import first_match
from tallydesk.learning.segments import SegmentModel
from tallydesk.operators.tallies import aggregate_staged_tickets
from tallydesk.vocabulary import PRIORITY_LABELS, UNTRIAGED_LEVEL

ASSIGNED_PRIORITIES = tuple(
    level for level in PRIORITY_LABELS if level != UNTRIAGED_LEVEL
)

_DURATION_FEATURES = (
    "request_category",
    "issue_type",
    "priority_level",
    "severity_level",
)
_PRIORITY_FEATURES = ("request_category", "issue_type", "severity_level")


def fit_breach_model(train_df: DataFrame) -> SegmentModel:
    """Fit the SLA breach rate of resolved tickets per segment."""
    counts_df = aggregate_staged_tickets(
        train_df.filter("resolution_days >= 0"), *_DURATION_FEATURES
    )
    breach_rate_expr = "1 - sum(within_sla) / sum(ticket_count)"
    return SegmentModel.fit(
        counts_df, _DURATION_FEATURES, {"breach_probability": breach_rate_expr}
    )


def predict_breach(model: SegmentModel, tickets_df: DataFrame) -> DataFrame:
    """Add each ticket's SLA `breach_probability`, clipped to [0, 1]."""
    clipped_probability = expr("least(greatest(breach_probability, 0), 1)")
    return model.estimate(tickets_df).withColumn(
        "breach_probability", clipped_probability
    )


def fit_duration_model(train_df: DataFrame) -> SegmentModel:
    """Fit the median resolution days of resolved tickets per segment. The median minimizes absolute error."""
    counts_df = aggregate_staged_tickets(
        train_df.filter("resolution_days >= 0"), *_DURATION_FEATURES, "resolution_days"
    )
    median_expr = "percentile(resolution_days, 0.5, ticket_count)"
    return SegmentModel.fit(
        counts_df, _DURATION_FEATURES, {"predicted_days": median_expr}, prior_tickets=3
    )


def predict_duration(model: SegmentModel, tickets_df: DataFrame) -> DataFrame:
    """Add `predicted_days`, each ticket's predicted resolution time rounded to whole days."""
    return model.estimate(tickets_df).withColumn(
        "predicted_days", F.round("predicted_days")
    )


def fit_priority_model(train_df: DataFrame) -> SegmentModel:
    """Fit the distribution of assigned priorities per segment."""
    triaged_df = train_df.filter(col("priority_level").isin(*ASSIGNED_PRIORITIES))
    share_exprs = {
        f"share_{level}": f"sum(if(priority_level = {level}, ticket_count, 0)) / sum(ticket_count)"
        for level in ASSIGNED_PRIORITIES
    }
    counts_df = aggregate_staged_tickets(
        triaged_df, *_PRIORITY_FEATURES, "priority_level"
    )
    return SegmentModel.fit(counts_df, _PRIORITY_FEATURES, share_exprs)


def suggest_priority(model: SegmentModel, tickets_df: DataFrame) -> DataFrame:
    """Add `suggested_level`, each ticket's most likely priority. Ties resolve to the lower level."""
    max_share = greatest(*model.statistics)
    suggested_level = first_match(
        (col(f"share_{level}") == max_share, level) for level in ASSIGNED_PRIORITIES
    )
    return (
        model.estimate(tickets_df)
        .withColumn("suggested_level", suggested_level)
        .drop(*model.statistics)
    )
