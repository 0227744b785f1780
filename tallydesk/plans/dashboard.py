"""Refresh the dashboard datasets. Only published marts are read, never raw or staged rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallydesk.functions.frames import union_by_name
from tallydesk.models import MARTS
from tallydesk.operators import reports
from tallydesk.plans.warehouse import Warehouse

HEADLINE_TABLE = "dashboard_headline"
WORKLOAD_MARTS = ("ticket_mix", "agent_throughput")

_HEATMAP_SHARES = "dashboard_heatmap_shares"
_AGENT_WEEKS = "dashboard_agent_weeks"

# Monthly trends can be shown overall or broken down by one dimension.
_BREAKDOWN_COLUMNS = {
    "overall": (),
    "category": ("request_category",),
    "severity": ("severity_tier",),
}


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Atomically overwrite the datasets of the six dashboard views and return the headline KPIs."""
    with warehouse.store.transaction() as transaction:
        return transaction.replace_all(
            build_dashboard_datasets(warehouse.models(MARTS))
        )[HEADLINE_TABLE]


def refresh_workload_charts(warehouse: Warehouse) -> DataFrame:
    """Overwrite only the heatmap shares and the weekly agent series, and return their union labelled by `chart`."""
    marts = warehouse.models(WORKLOAD_MARTS)
    with warehouse.store.transaction() as transaction:
        datasets = transaction.replace_all(
            _build_workload_charts(
                marts, reports.agent_ranking(marts["agent_throughput"])
            )
        )
    charts_df = _union_with_labels(
        {"heatmap": datasets[_HEATMAP_SHARES], "agent_weeks": datasets[_AGENT_WEEKS]},
        "chart",
    )
    keys = (
        "chart",
        "status",
        "severity_tier",
        "priority_code",
        "agent_id",
        "agent_name",
        "week_start",
    )
    return charts_df.select(
        *keys, "ticket_count", "pct_of_total", "rank", "avg_per_week"
    )


def build_dashboard_datasets(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the datasets for the dashboard views and the headline KPIs, keyed by table name."""
    ranking_df = reports.agent_ranking(marts["agent_throughput"])
    return {
        "dashboard_heatmap": reports.mix_heatmap(marts["ticket_mix"]),
        "dashboard_ranking": ranking_df,
        **_build_workload_charts(marts, ranking_df),
        "dashboard_resolution_times": marts["resolution_time"],
        "dashboard_sla": _build_monthly_trends(
            reports.sla_rate, marts["sla_compliance"]
        ),
        "dashboard_satisfaction": _union_with_labels(
            {
                "overall": reports.csat_overall(marts["csat_by_category"]),
                "category": reports.csat_split(marts["csat_by_category"]),
            }
        ),
        "dashboard_first_week": _build_monthly_trends(
            reports.first_week_rate, marts["first_week_resolution"]
        ),
        HEADLINE_TABLE: reports.headline_kpis(marts, ranking_df),
    }


def _build_workload_charts(
    marts: Mapping[str, DataFrame], ranking_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        _HEATMAP_SHARES: reports.mix_heatmap_shares(marts["ticket_mix"]),
        _AGENT_WEEKS: reports.agent_weeks(marts["agent_throughput"], ranking_df),
    }


def _build_monthly_trends(
    compute_rate: Callable[..., DataFrame], mart_df: DataFrame
) -> DataFrame:
    return _union_with_labels(
        {
            breakdown: compute_rate(mart_df, "month_start", *columns)
            for breakdown, columns in _BREAKDOWN_COLUMNS.items()
        }
    )


def _union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str = "breakout"
) -> DataFrame:
    return union_by_name(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
