"""Derive the models from the two raw tables.

A single model is cheapest to compute from an aggregate grouped by only its own keys. A full build instead
shares two finer-grained aggregates across six tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallydesk.functions.frames import evaluate_once
from tallydesk.models import TABLES, VIEWS
from tallydesk.operators import dimensions, marts, staging, throughput, weeks
from tallydesk.operators.tallies import get_observed_keys, roll_up, tally
from tallydesk.session import run_in_parallel
from tallydesk.sources.tables import RawSources
from tallydesk.storage.scratch import materialize
from tallydesk.vocabulary import DEFAULT_THRESHOLDS, Thresholds

SHARED_AGGREGATES = {
    "mix_tally": (*marts.MIX_KEYS, "severity_label", "priority_label"),
    "service_tally": (*marts.SLA_KEYS, "severity_label"),
}


def additive_tables(
    mix_tally: DataFrame, service_tally: DataFrame
) -> dict[str, DataFrame]:
    """Build both dimensions and the four additive marts from the SHARED_AGGREGATES."""
    severity_df = dimensions.severity_dimension(mix_tally)
    priority_df = dimensions.priority_dimension(mix_tally)
    return {
        "severity_dimension": severity_df,
        "priority_dimension": priority_df,
        "ticket_mix": marts.ticket_mix(mix_tally, severity_df, priority_df),
        "sla_compliance": marts.sla_compliance(service_tally, severity_df),
        "csat_by_category": marts.csat_by_category(service_tally),
        "first_week_resolution": marts.first_week_resolution(
            service_tally, severity_df
        ),
    }


@dataclass(frozen=True)
class DeskModels:
    """Builds models from a support desk's raw tickets and agents. Each model method returns a lazy DataFrame.

    See `tallydesk.models` for the model descriptions.
    """

    spark: SparkSession
    sources: RawSources
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    @cached_property
    def raw_tickets(self) -> DataFrame:
        """The raw tickets. Files are listed once, so all models see the same files even while a loader adds more."""
        return self.sources.read_tickets(self.spark)

    def tally(self, *keys: str) -> DataFrame:
        """Aggregate the tickets by `keys`, using this desk's thresholds."""
        return tally(self.raw_tickets, *keys, thresholds=self.thresholds)

    def clean_tickets(self) -> DataFrame:
        return staging.clean_tickets(self.raw_tickets)

    def clean_agents(self) -> DataFrame:
        return staging.clean_agents(self.sources.read_agents(self.spark))

    def week_calendar(self) -> DataFrame:
        return weeks.week_calendar(weeks.get_daily_max_resolution(self.raw_tickets))

    def severity_dimension(self) -> DataFrame:
        return dimensions.severity_dimension(
            get_observed_keys(self.raw_tickets, *dimensions.SEVERITY_KEYS)
        )

    def priority_dimension(self) -> DataFrame:
        return dimensions.priority_dimension(
            get_observed_keys(self.raw_tickets, *dimensions.PRIORITY_KEYS)
        )

    def ticket_mix(self) -> DataFrame:
        aggregate_df = self._counted_once(
            SHARED_AGGREGATES["mix_tally"], "ticket_count"
        )
        return marts.ticket_mix(
            aggregate_df,
            dimensions.severity_dimension(aggregate_df),
            dimensions.priority_dimension(aggregate_df),
        )

    def agent_throughput(self) -> DataFrame:
        weekly_closures_df = throughput.count_weekly_closures(self.clean_tickets())
        return throughput.agent_throughput(
            weekly_closures_df, self.clean_agents(), self.week_calendar()
        )

    def resolution_time(self) -> DataFrame:
        return marts.resolution_time(self.tally(*marts.DURATION_KEYS))

    def sla_compliance(self) -> DataFrame:
        aggregate_df = self._counted_once(
            (*marts.SLA_KEYS, "severity_label"), "resolved", "within_sla"
        )
        return marts.sla_compliance(
            aggregate_df, dimensions.severity_dimension(aggregate_df)
        )

    def csat_by_category(self) -> DataFrame:
        return marts.csat_by_category(self.tally(*marts.CSAT_KEYS))

    def first_week_resolution(self) -> DataFrame:
        aggregate_df = self._counted_once(
            (*marts.FIRST_WEEK_KEYS, "severity_label"), "resolved", "within_7_days"
        )
        return marts.first_week_resolution(
            aggregate_df, dimensions.severity_dimension(aggregate_df)
        )

    def model(self, name: str) -> DataFrame:
        """Return one of the eleven models by name."""
        if name not in VIEWS and name not in TABLES:
            raise KeyError(f"there is no model {name!r}")
        return getattr(self, name)()

    def views(self) -> dict[str, DataFrame]:
        """Return the staging views and the calendar, keyed by name."""
        return {name: self.model(name) for name in VIEWS}

    def shared_tally(self, name: str) -> DataFrame:
        """Eagerly materialize one of the SHARED_AGGREGATES."""
        keys = SHARED_AGGREGATES[name]
        return materialize(roll_up(self.tally(*keys), *keys))

    def additive_tables(self) -> dict[str, DataFrame]:
        """Return both dimensions and the four additive marts by name, eagerly materializing their shared aggregates."""
        return additive_tables(
            *run_in_parallel(
                self.spark,
                [partial(self.shared_tally, name) for name in SHARED_AGGREGATES],
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all dimensions and marts, keyed by name."""
        other_marts = {
            "agent_throughput": self.agent_throughput(),
            "resolution_time": self.resolution_time(),
        }
        return other_marts | self.additive_tables()

    def _counted_once(self, keys: Sequence[str], *measures: str) -> DataFrame:
        """Build an aggregate that feeds both a mart and its dimensions from a single scan.

        Spark reuses a shuffle only between identical plans, so the measures are protected from column pruning.
        """
        return evaluate_once(
            self.tally(*keys).select(*keys, "sla_target_days", *measures), *measures
        )
