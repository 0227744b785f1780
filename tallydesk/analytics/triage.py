"""Volume and sources of untriaged tickets, meaning those filed without a priority or a severity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, grouping, try_divide, weekday

from tallydesk.functions.columns import percent, total, totals
from tallydesk.storage.scratch import materialize
from tallydesk.vocabulary import UNTRIAGED_LEVEL

VOLUME_KEYS = ("month_start", "request_category", "priority_level", "severity_level")

_PERSON_DIMENSIONS = ("employee_id", "agent_id")
_TICKET_DIMENSIONS = ("issue_type", "request_category", "weekday")


def untriaged_volume(counts: DataFrame) -> DataFrame:
    """Count untriaged tickets per opening month and category, from counts aggregated by VOLUME_KEYS."""
    volumes = counts.groupBy("month_start", "request_category").agg(
        *totals("ticket_count"),
        total("ticket_count", _is_unset("priority_level")).alias("unassigned_priority"),
        total("ticket_count", _is_unset("severity_level")).alias(
            "unclassified_severity"
        ),
        total("ticket_count", _is_untriaged()).alias("untriaged"),
    )
    return volumes.withColumn("untriaged_pct", percent("untriaged", "ticket_count"))


def untriaged_lift(tickets: DataFrame, min_tickets: int = 30) -> DataFrame:
    """Compute `lift` per requester, agent, issue type, category and weekday with at least `min_tickets` staged tickets.

    Lift is the group's untriaged rate divided by the overall rate, so 2 means twice the baseline.
    """
    # Each grouping set duplicates the input rows, so the three low-cardinality dimensions share one set.
    counts = materialize(
        tickets.withColumns(
            {"weekday": weekday("ticket_date") + 1, "is_untriaged": _is_untriaged()}
        )
        .groupingSets(
            [*[[name] for name in _PERSON_DIMENSIONS], _TICKET_DIMENSIONS],
            *_PERSON_DIMENSIONS,
            *_TICKET_DIMENSIONS,
        )
        .agg(
            (grouping("weekday") == 0).alias("is_kind"),
            count("*").alias("ticket_count"),
            count_if("is_untriaged").alias("untriaged"),
        )
        .filter(col("is_kind") | (col("ticket_count") >= min_tickets))
    )
    baseline_rate = (
        counts.filter("is_kind")
        .selectExpr("sum(untriaged) / sum(ticket_count)")
        .scalar()
    )
    dimension_cols = [
        col(name).cast("string").alias(name)
        for name in (*_PERSON_DIMENSIONS, *_TICKET_DIMENSIONS)
    ]
    return (
        counts.unpivot(
            ["ticket_count", "untriaged"], dimension_cols, "factor", "factor_value"
        )
        .filter("factor_value IS NOT NULL")
        .groupBy("factor", "factor_value")
        .agg(*totals("ticket_count", "untriaged"))
        .filter(col("ticket_count") >= min_tickets)
        .withColumn(
            "lift", try_divide(col("untriaged") / col("ticket_count"), baseline_rate)
        )
    )


def _is_unset(level_col: str) -> Column:
    return col(level_col) == UNTRIAGED_LEVEL


def _is_untriaged() -> Column:
    return _is_unset("priority_level") | _is_unset("severity_level")
