"""Reader for named SLA policies in the SLA targets table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallydesk.vocabulary import DEFAULT_THRESHOLDS, Thresholds


def read_policy(
    sla_targets_df: DataFrame, policy: str, base: Thresholds = DEFAULT_THRESHOLDS
) -> Thresholds:
    """Return `base` with the SLA targets of `policy`. Unlisted severity levels fall back to `base.sla_target_days`."""
    # Staged severity levels are single digits, so at most ten rows are collected.
    policy_df = sla_targets_df.filter(
        (col("policy") == policy) & col("severity_level").between(0, 9)
    ).dropna()
    targets = policy_df.groupBy("severity_level").agg(F.min("target_days")).collect()
    return replace(base, sla_days_by_severity=dict(sorted(targets)), sla_policy=policy)
