"""Dashboard metrics, each aggregated from a mart computed on demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallydesk.operators import reports
from tallydesk.operators.slicing import compute_kpis_per_setting
from tallydesk.queries.inputs import load_desk_models
from tallydesk.sources.tables import load
from tallydesk.storage.scratch import checkpoint_df


def sla_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly SLA compliance rate of resolved tickets, ordered by month with nulls last."""
    trend = _compute_sla_rate(spark, data_dir, "month_start").select(
        "month_start", "sla_pct"
    )
    return trend.orderBy(asc_nulls_last("month_start"))


def sla_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time SLA compliance rate and the counts of compliant and breached tickets."""
    return _compute_sla_rate(spark, data_dir)


def sla_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SLA compliance per request category to show which categories drive breaches."""
    return _compute_sla_rate(spark, data_dir, "month_start", "request_category").drop(
        "tickets_breached_sla"
    )


def sla_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SLA compliance per severity tier to show whether high-severity tickets are resolved faster."""
    return _compute_sla_rate(spark, data_dir, "month_start", "severity_tier").drop(
        "tickets_breached_sla"
    )


def first_week_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of resolved tickets closed within seven days, by month opened."""
    return _compute_first_week_rate(spark, data_dir, "month_start").select(
        "month_start", "first_week_pct"
    )


def first_week_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time share of resolved tickets closed within seven days."""
    return _compute_first_week_rate(spark, data_dir)


def first_week_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly first-week resolution rate per request category."""
    return _compute_first_week_rate(spark, data_dir, "month_start", "request_category")


def first_week_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly first-week resolution rate per severity tier."""
    group_cols = ("month_start", "severity_tier")
    return _compute_first_week_rate(spark, data_dir, *group_cols).select(
        *group_cols, "first_week_pct"
    )


def csat_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response count, mean rating and promoter share across all categories."""
    return reports.csat_overall(load_desk_models(spark, data_dir).csat_by_category())


def csat_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promoter and detractor shares per request category."""
    return reports.csat_split(load_desk_models(spark, data_dir).csat_by_category())


def mix_share(
    spark: SparkSession, data_dir: str, status: str = "resolved"
) -> DataFrame:
    """Compute ticket shares by severity and priority for the given status."""
    return reports.mix_share(
        checkpoint_df(load_desk_models(spark, data_dir).ticket_mix()), status
    )


def mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket shares separately by severity, priority and status."""
    return reports.mix_rollup(
        checkpoint_df(load_desk_models(spark, data_dir).ticket_mix())
    )


def mix_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the severity-by-priority matrix for all, open and resolved tickets."""
    return reports.mix_heatmap(load_desk_models(spark, data_dir).ticket_mix())


def agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agents by tickets resolved and include their weekly average."""
    return reports.agent_ranking(load_desk_models(spark, data_dir).agent_throughput())


def slice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each saved dashboard filter setting."""
    return compute_kpis_per_setting(
        load(spark, data_dir, "dashboard_filters"),
        load_desk_models(spark, data_dir).additive_tables(),
    )


def _compute_sla_rate(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return reports.sla_rate(load_desk_models(spark, data_dir).sla_compliance(), *by)


def _compute_first_week_rate(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return reports.first_week_rate(
        load_desk_models(spark, data_dir).first_week_resolution(), *by
    )
