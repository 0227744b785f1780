"""Ticket aggregates (tallies): the additive measures behind all KPIs, grouped by a set of keys.

Downstream steps read aggregates instead of ticket rows. Their size scales with key cardinality rather than ticket
count, and partial aggregation makes them insensitive to key skew. Marts are derived from aggregates, which can be
summed, so an update is applied by counting the old row with weight -1 and the new row with weight +1. Measures
that a query does not use are pruned from its plan and cost nothing.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallydesk.functions.columns import lookup, totals
from tallydesk.functions.frames import evaluate_once, union_by_name
from tallydesk.operators.staging import TICKET_COLUMNS
from tallydesk.vocabulary import DEFAULT_THRESHOLDS, Thresholds

WEIGHT_COLUMN = "_weight"

# SQL expressions for a single ticket's contribution to each measure.
_MEASURES = {
    "ticket_count": "1",
    "resolved": "if(resolution_days IS NOT NULL, 1, 0)",
    "within_sla": "if(resolution_days <= sla_target_days, 1, 0)",
    "within_7_days": "if(resolution_days <= {first_week_days}, 1, 0)",
    "responses": "if(satisfaction_rate IS NOT NULL, 1, 0)",
    "csat_points_sum": "coalesce(satisfaction_rate, 0)",
    "promoters": "if(satisfaction_rate >= {promoter_min_rating}, 1, 0)",
    "detractors": "if(satisfaction_rate <= {detractor_max_rating}, 1, 0)",
}

# Grouping keys available in addition to the staged columns.
_DERIVED_KEYS = {
    "month_start": "trunc(ticket_date, 'month')",
    "is_resolved": "resolution_days IS NOT NULL",
}

# Grouping keys that require string parsing, mapped to (raw column, parsing expression).
_PARSED_KEYS = {
    "ticket_date": ("date", TICKET_COLUMNS["ticket_date"]),
    "month_start": ("date", f"trunc({TICKET_COLUMNS['ticket_date']}, 'month')"),
    "priority_level": ("priority", TICKET_COLUMNS["priority_level"]),
    "priority_label": ("priority", TICKET_COLUMNS["priority_label"]),
    "severity_level": ("severity", TICKET_COLUMNS["severity_level"]),
    "severity_label": ("severity", TICKET_COLUMNS["severity_label"]),
}


def aggregate_staged_tickets(
    tickets_df: DataFrame, *keys: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate staged tickets by staged columns, `month_start` (the opening month) or `is_resolved`.

    Rows are weighted by `_weight` if that column is present, and otherwise count once. The result includes
    the `sla_target_days` that was applied, and is also grouped by it if the target varies by severity.
    """
    weight_suffix = f" * {WEIGHT_COLUMN}" if WEIGHT_COLUMN in tickets_df.columns else ""
    measures = [
        expr(f"sum({template.format(**vars(thresholds))}{weight_suffix}) AS {name}")
        for name, template in _MEASURES.items()
    ]
    group_columns = [
        expr(f"{_DERIVED_KEYS[key]} AS {key}") if key in _DERIVED_KEYS else key
        for key in keys
    ]
    default_target = lit(thresholds.sla_target_days).alias("sla_target_days")
    if not thresholds.sla_days_by_severity:
        return (
            tickets_df.withColumn("sla_target_days", default_target)
            .groupBy(*group_columns)
            .agg(default_target, *measures)
        )
    sla_target = coalesce(
        lookup("severity_level", thresholds.sla_days_by_severity), default_target
    )
    return (
        tickets_df.withColumn("sla_target_days", sla_target)
        .groupBy(*group_columns, "sla_target_days")
        .agg(*measures)
    )


def tally(
    raw_tickets_df: DataFrame, *keys: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate raw tickets like `aggregate_staged_tickets`, at a fraction of the cost of staging them first.

    Dates, priorities and severities have low cardinality, so rows are grouped by their raw strings and only the
    distinct combinations are parsed. The result may therefore have duplicate keys; `roll_up` merges them.
    """
    measure_inputs = ("satisfaction_rate", "resolution_days", "severity_level")
    numeric_columns = {name: expr(TICKET_COLUMNS[name]) for name in measure_inputs}
    aggregate_df = aggregate_staged_tickets(
        raw_tickets_df.withColumns(numeric_columns),
        *_get_raw_keys(keys),
        thresholds=thresholds,
    )
    return _parse_keys(aggregate_df, keys)


def get_observed_keys(raw_tickets_df: DataFrame, *keys: str) -> DataFrame:
    """Return the key columns of `tally` without the measures. Each key must be a raw column or be parsed from one."""
    return _parse_keys(raw_tickets_df.select(*_get_raw_keys(keys)).distinct(), keys)


def roll_up(aggregate_df: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate to exactly one row per combination of `keys` and SLA target."""
    return aggregate_df.groupBy(*keys, "sla_target_days").agg(*totals(*_MEASURES))


def sum_aggregates(aggregates: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Sum aggregates that share the same keys, dropping rows whose measures all net to zero."""
    return roll_up(union_by_name(aggregates), *keys).filter(
        " OR ".join(f"{name} != 0" for name in _MEASURES)
    )


def _get_raw_keys(keys: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            _PARSED_KEYS[key][0] if key in _PARSED_KEYS else key for key in keys
        )
    )


def _parse_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    parsed_keys = [key for key in keys if key in _PARSED_KEYS]
    if not parsed_keys:
        return df
    passthrough_columns = [
        name for name in df.columns if name not in _get_raw_keys(parsed_keys)
    ]
    return evaluate_once(
        df.selectExpr(
            *passthrough_columns,
            *[f"{_PARSED_KEYS[key][1]} AS {key}" for key in parsed_keys],
        ),
        *parsed_keys,
    )
