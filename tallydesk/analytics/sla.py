"""SLA what-if analyses: alternative policies, alternative targets, and the effect of agent queue length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from tallydesk.functions.columns import percent, total, totals
from tallydesk.functions.frames import evaluate_once
from tallydesk.vocabulary import SLA_TARGET_DAYS

POLICY_KEYS = ("month_start", "severity_level", "resolution_days")
CURVE_KEYS = ("request_category", "severity_level", "resolution_days")

# Sentinel for a null severity level in join keys. Valid levels are single digits.
_NULL_LEVEL = -1
_LEVELS = [_NULL_LEVEL, *range(10)]


def expand_sla_targets(
    targets: DataFrame, default_days: int = SLA_TARGET_DAYS
) -> DataFrame:
    """Return each policy's `target_days` for every possible `level`, filling missing targets with `default_days`."""
    explicit_targets = targets.filter("severity_level >= 0").selectExpr(
        "policy", "severity_level AS level", "target_days"
    )
    return (
        targets.select("policy")
        .distinct()
        .withColumn("level", explode(lit(_LEVELS)))
        .join(explicit_targets, ["policy", "level"], "left")
        .fillna({"target_days": default_days})
    )


def sla_by_policy(
    counts: DataFrame, targets: DataFrame, default_days: int = SLA_TARGET_DAYS
) -> DataFrame:
    """Compute compliance per candidate policy, opening month and severity, from counts aggregated by POLICY_KEYS."""
    is_within_sla = col("resolution_days") <= col("target_days")
    policy_counts = (
        counts.filter("resolved > 0")
        .withColumn("level", coalesce("severity_level", lit(_NULL_LEVEL)))
        .join(expand_sla_targets(targets, default_days), "level")
        .groupBy("policy", "month_start", "severity_level", "target_days")
        .agg(
            total("resolved").alias("resolved_ticket_count"),
            total("resolved", is_within_sla).alias("tickets_within_sla"),
        )
    )
    return _with_sla_pct(policy_counts)


def sla_target_curve(counts: DataFrame, max_target_days: int = 30) -> DataFrame:
    """Compute compliance for each target from 0 to `max_target_days`, from counts aggregated by CURVE_KEYS."""
    group_keys = ("request_category", "severity_level")
    # Clamping preserves compliance: durations above the maximum miss every target, and those <= 0 meet them all.
    clamped_days = expr(f"least(greatest(resolution_days, 0), {max_target_days + 1})")
    curve = (
        counts.filter("resolved > 0")
        .groupBy(*group_keys, clamped_days.alias("days"))
        .agg(*totals("resolved"))
        .withColumn("target_days", explode(sequence(lit(0), lit(max_target_days))))
        .groupBy(*group_keys, "target_days")
        .agg(
            total("resolved").alias("resolved_ticket_count"),
            total("resolved", col("days") <= col("target_days")).alias(
                "tickets_within_sla"
            ),
        )
    )
    return _with_sla_pct(curve)


def sla_by_queue_length(
    tickets: DataFrame, target_days: int = SLA_TARGET_DAYS
) -> DataFrame:
    """Compute compliance by the agent's queue length at the start of the opening day, in power-of-two buckets.

    To avoid a self-join, queue length is the running sum of the agent's openings minus closures over all
    previous days. Even the busiest account has only one row per day in its window partition.
    """
    valid_tickets = evaluate_once(
        tickets.select("agent_id", "ticket_date", "resolution_days"), "ticket_date"
    ).filter(
        "agent_id IS NOT NULL AND ticket_date IS NOT NULL AND coalesce(resolution_days, 0) >= 0"
    )
    open_event_sql = f"ticket_date, 1, int(resolution_days IS NOT NULL), int(resolution_days <= {target_days})"
    close_event_sql = "date_add(ticket_date, resolution_days), -1, 0, 0"
    daily_counts = (
        valid_tickets.selectExpr(
            "agent_id",
            f"stack(2, {open_event_sql}, {close_event_sql}) AS (day, growth, resolved, within_sla)",
        )
        .filter("day IS NOT NULL")
        .groupBy("agent_id", "day")
        .agg(*totals("growth", "resolved", "within_sla"))
    )
    prior_days_window = (
        Window.partitionBy("agent_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    queue_bucket = expr("if(queue > 0, shiftleft(1L, length(bin(queue)) - 1), 0L)")
    bucket_counts = (
        daily_counts.withColumn("queue", F.sum("growth").over(prior_days_window))
        .filter("resolved > 0")
        .groupBy(queue_bucket.alias("queue_from"))
        .agg(
            total("resolved").alias("resolved_ticket_count"),
            total("within_sla").alias("tickets_within_sla"),
        )
    )
    return _with_sla_pct(bucket_counts)


def _with_sla_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "sla_pct", percent("tickets_within_sla", "resolved_ticket_count")
    )
