"""Detection of daily ticket volume spikes per issue type and category, such as those caused by an outage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    get,
    lit,
    sort_array,
    struct,
    unix_date,
    weekday,
)

from tallydesk.functions.columns import total
from tallydesk.operators.joins import rows_with_keys
from tallydesk.storage.scratch import materialize

SPIKE_KEYS = ("ticket_date", "issue_type", "request_category")

# Must be odd, so that the median is one of the observed counts.
_BASELINE_WEEKS = 7


def volume_spikes(
    counts: DataFrame,
    tickets: DataFrame,
    today: date,
    factor: float = 2,
    margin: int = 6,
) -> DataFrame:
    """Find days before `today` when volume for an issue type and category reached `factor` * baseline + `margin`.

    `counts` is the staged `tickets` aggregated by SPIKE_KEYS. The baseline is the median for the same weekday over the
    previous seven weeks, so the first seven weeks of data are never flagged. Many `requesters` suggest an outage, and
    few suggest a runaway script. The distinct count is exact and shuffles only the tickets that belong to a spike.
    """
    daily_counts = materialize(
        counts.filter(col("ticket_date") < today)
        .groupBy(*SPIKE_KEYS)
        .agg(
            total("ticket_count").alias("ticket_count"),
            total("resolved").alias("resolved_ticket_count"),
            total("within_sla").alias("tickets_within_sla"),
        )
    )
    has_baseline = (
        datediff("ticket_date", daily_counts.agg(F.min("ticket_date")).scalar())
        >= 7 * _BASELINE_WEEKS
    )
    is_spike = col("ticket_count") >= factor * col("usual_count") + margin
    join_key = struct(*SPIKE_KEYS).alias("cell")
    spikes = materialize(
        daily_counts.select(
            "*", join_key, _baseline_count().alias("usual_count")
        ).filter(has_baseline & is_spike)
    )
    requester_counts = (
        rows_with_keys(tickets.select(join_key, "employee_id"), spikes, "cell")
        .groupBy("cell")
        .agg(count_distinct("employee_id").alias("requesters"))
    )
    return spikes.join(requester_counts, "cell").select(
        *SPIKE_KEYS,
        "ticket_count",
        "usual_count",
        "requesters",
        "resolved_ticket_count",
        "tickets_within_sla"
    )


def _baseline_count() -> Column:
    """Return the median ticket count for the same weekday over the baseline weeks.

    Days without tickets have no row. They would sort last in descending order, so a missing median is 0.
    """
    baseline_window = (
        Window.partitionBy("issue_type", "request_category", weekday("ticket_date"))
        .orderBy(unix_date("ticket_date"))
        .rangeBetween(-7 * _BASELINE_WEEKS, -7)
    )
    sorted_counts = sort_array(
        collect_list("ticket_count").over(baseline_window), asc=False
    )
    return coalesce(get(sorted_counts, _BASELINE_WEEKS // 2), lit(0))
