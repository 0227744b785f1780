"""Update marts incrementally from the change feeds, without reprocessing the full history.

Each job persists the aggregates behind its marts. A run aggregates only the rows removed from or added to the
raw tables, applies those deltas to the stored aggregates, and derives the marts from the result.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, lit, struct

from tallydesk.functions.columns import totals
from tallydesk.functions.frames import union_by_name
from tallydesk.operators import marts
from tallydesk.operators.dimensions import SEVERITY_KEYS
from tallydesk.operators.joins import join_summary, rows_with_keys
from tallydesk.operators.staging import clean_agents, with_staged_tickets
from tallydesk.operators.tallies import sum_aggregates, tally
from tallydesk.operators.throughput import (
    CLOSURE_KEYS,
    agent_throughput,
    count_weekly_closures,
)
from tallydesk.operators.weeks import CALENDAR_KEYS, week_calendar
from tallydesk.plans.derive import SHARED_AGGREGATES, additive_tables
from tallydesk.plans.sync import SheetSync
from tallydesk.session import estimated_bytes, run_in_parallel, get_task_count
from tallydesk.sources.schemas import AGENTS, SHEETS, TICKETS
from tallydesk.storage.store import Transaction
from tallydesk.vocabulary import DEFAULT_THRESHOLDS, Thresholds

_MONTHLY_MARTS = ("sla_compliance", "first_week_resolution")
_MONTH_PARTITION_EXPR = "coalesce(string(month_start), 'undated')"
_YEAR_PARTITION_EXPR = "string(year(week_start))"
_THRESHOLDS_KEY = "thresholds"

# The first and last Monday of a calendar, in days since the Unix epoch. Empty if the calendar has no rows.
WeekRange = list[int]


class AdditiveMarts(SheetSync):
    """Maintains both dimensions, `ticket_mix`, `csat_by_category`, `sla_compliance` and `first_week_resolution`.

    The last two are partitioned by month, and a run rewrites only the affected partitions. The first run persists
    its `thresholds` (or the defaults), and later runs use the active ones. The stored aggregates are valid only
    for those thresholds, so different ones are rejected unless applied through `switch_to`.
    """

    needed_cells = TICKETS.cells.keys() - {"agent_id", "employee_id"}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        thresholds: Thresholds | None = None,
        **options,
    ):
        super().__init__(spark, location, [TICKETS], **options)
        self._initial = (thresholds or DEFAULT_THRESHOLDS).to_json()
        if thresholds not in (None, self.thresholds):
            raise ValueError(
                f"{location} was counted against other thresholds: {self.thresholds}"
            )

    @property
    def thresholds(self) -> Thresholds:
        """The active thresholds."""
        return Thresholds.from_json(
            self.store.notes.get(_THRESHOLDS_KEY, self._initial)
        )

    def switch_to(self, thresholds: Thresholds) -> None:
        """Put other thresholds, such as an SLA policy, into force for all months, past ones included.

        The current tickets are counted again. The restated marts and the thresholds are committed together, so
        readers never see a mix of two policies. Switching to those in force does nothing.
        """
        self._require_seeded()
        if thresholds.to_json() == self.thresholds.to_json():
            return
        with self.store.transaction(
            **{_THRESHOLDS_KEY: thresholds.to_json()}
        ) as transaction:
            for name in SHARED_AGGREGATES:
                transaction.clear(name, transaction.schema(name))
            self.derive(transaction, {TICKETS.name: self.read(TICKETS.name)})

    def derive(self, transaction: Transaction, deltas: Mapping[str, DataFrame]) -> None:
        thresholds = Thresholds.from_json(
            transaction.notes.setdefault(_THRESHOLDS_KEY, self._initial)
        )
        aggregates = transaction.replace_all(
            {
                name: apply_aggregate_deltas(
                    transaction, name, deltas[TICKETS.name], keys, thresholds
                )
                for name, keys in SHARED_AGGREGATES.items()
            }
        )
        tables = additive_tables(**aggregates)
        monthly_marts = {name: tables.pop(name) for name in _MONTHLY_MARTS}
        run_in_parallel(
            transaction.spark,
            [
                partial(transaction.replace_all, tables),
                partial(self._replace_months, transaction, monthly_marts),
            ],
        )

    def _replace_months(
        self, transaction: Transaction, monthly_marts: Mapping[str, DataFrame]
    ) -> None:
        partition_expr = expr(_MONTH_PARTITION_EXPR)
        # Safe to collect: four-digit years bound the number of months.
        affected_months = [
            row[0]
            for row in self._affected_rows(transaction)
            .select(partition_expr)
            .distinct()
            .collect()
        ]

        def overwrite_partitions(name: str) -> None:
            mart_df = (
                monthly_marts[name]
                .filter(partition_expr.isin(affected_months))
                .repartition(get_task_count(transaction.spark), partition_expr)
            )
            transaction.replace_partitions(
                name, mart_df, partition_expr, affected_months
            )

        run_in_parallel(
            transaction.spark,
            [partial(overwrite_partitions, name) for name in monthly_marts],
        )

    def _affected_rows(self, transaction: Transaction) -> DataFrame:
        """Return aggregate rows whose resolved counts, SLA target or severity level's set of labels changed."""
        updated_df = transaction.read("service_tally")
        if "service_tally" not in self.store:
            return updated_df
        measures = ("resolved", "within_sla", "within_7_days")
        signed_df = union_by_name(
            df.withColumn("sign", lit(sign))
            for df, sign in ((updated_df, 1), (self.store.read("service_tally"), -1))
        )
        changed_counts_df = (
            signed_df.groupBy(*marts.SLA_KEYS, "sla_target_days")
            .agg(*[expr(f"sum(sign * {measure}) AS {measure}") for measure in measures])
            .filter(" OR ".join(f"{measure} != 0" for measure in measures))
        )
        changed_labels_df = (
            signed_df.groupBy(*SEVERITY_KEYS)
            .agg(expr("min(sign) = max(sign) AS one_sided"))
            .filter("one_sided")
        )
        return union_by_name(
            [
                changed_counts_df,
                updated_df.filter("resolved > 0").join(
                    changed_labels_df, "severity_level", "left_semi"
                ),
            ]
        )


class ResolutionTimeMart(SheetSync):
    """Maintains `resolution_time` from ticket counts per duration, since percentiles are not additive."""

    needed_cells = ("issue_type", "request_category", "resolution_time_days_")

    def __init__(self, spark: SparkSession, location: str, **options):
        super().__init__(spark, location, [TICKETS], **options)

    def derive(self, transaction: Transaction, deltas: Mapping[str, DataFrame]) -> None:
        durations_df = apply_aggregate_deltas(
            transaction, "duration_tally", deltas[TICKETS.name], marts.DURATION_KEYS
        )
        stored_df = transaction.replace("duration_tally", durations_df)
        transaction.replace("resolution_time", marts.resolution_time(stored_df))


class ThroughputMart(SheetSync):
    """Maintains `agent_throughput` from the ticket and agent change feeds, using merge-on-read.

    The dense agent-week grid has about as many rows as the ticket table, so a run only appends: rows for new weeks,
    patch rows for changed agents, and corrections to individual counts. `read` merges them. Weeks that leave the
    calendar are deleted from their year partitions. The grid is rebuilt (compacted) only when the patch and
    corrections reach `lay_out_at_share` of its size. Closures are also retained for unknown agents, so that a
    late-arriving agent record picks up its past closures.
    """

    needed_cells = ("agent_id", "date", "resolution_time_days_", "email")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lay_out_at_share: float = 1.0,
        **options,
    ):
        super().__init__(spark, location, SHEETS, **options)
        self._lay_out_at_share = lay_out_at_share

    def read(self, name: str) -> DataFrame:
        """Read a table's current state. For `agent_throughput`, apply the patch and corrections to the grid."""
        if name != "agent_throughput":
            return super().read(name)
        read_table = self.store.read
        latest_changes_df = (
            read_table("changed_agents")
            .groupBy("agent_id")
            .agg(F.max("run").alias("changed_in"))
        )
        versioned_df = join_summary(
            read_table("grid").union(read_table("grid_patch")),
            latest_changes_df,
            "agent_id",
            "left",
        )
        join_key = struct(*CLOSURE_KEYS).alias("cell")
        current_df = versioned_df.filter("run >= coalesce(changed_in, run)").select(
            "*", join_key
        )
        corrections_df = (
            read_table("corrections")
            .groupBy(join_key)
            .agg(F.sum("tickets_resolved").alias("correction"))
        )
        return join_summary(current_df, corrections_df, "cell", "left").selectExpr(
            "agent_id",
            "agent_name",
            "week_start",
            "tickets_resolved + coalesce(correction, 0) AS tickets_resolved",
        )

    def derive(self, transaction: Transaction, deltas: Mapping[str, DataFrame]) -> None:
        ticket_deltas_df = deltas[TICKETS.name]
        is_initial_load = "grid" not in transaction
        closure_deltas_df = count_weekly_closures(
            with_staged_tickets(ticket_deltas_df)
        ).filter("tickets_resolved != 0")
        week_range, _ = run_in_parallel(
            transaction.spark,
            [
                partial(self._update_calendar, transaction, ticket_deltas_df),
                partial(
                    transaction.append,
                    "closures" if is_initial_load else "corrections",
                    closure_deltas_df,
                ),
            ],
        )
        if is_initial_load:
            self._lay_out(transaction)
        elif self._is_cluttered(transaction):
            grouped_closures = union_by_name(
                map(transaction.read, ("closures", "corrections"))
            ).groupBy(*CLOSURE_KEYS)
            transaction.replace(
                "closures",
                grouped_closures.agg(*totals("tickets_resolved")).filter(
                    "tickets_resolved != 0"
                ),
            )
            self._lay_out(transaction)
        else:
            self._extend(
                transaction,
                transaction.notes["calendar"],
                week_range,
                deltas[AGENTS.name],
            )
        transaction.notes["calendar"] = week_range

    def _update_calendar(
        self, transaction: Transaction, ticket_deltas_df: DataFrame
    ) -> WeekRange:
        aggregate_df = apply_aggregate_deltas(
            transaction, "calendar_tally", ticket_deltas_df, CALENDAR_KEYS
        )
        calendar_df = transaction.replace(
            "week_calendar",
            week_calendar(transaction.replace("calendar_tally", aggregate_df)),
        )
        bounds = calendar_df.selectExpr(
            "unix_date(min(week_start))", "unix_date(max(week_start))"
        ).first()
        return [day for day in bounds if day is not None]

    def _is_cluttered(self, transaction: Transaction) -> bool:
        grid_size, *delta_sizes = (
            estimated_bytes(transaction.read(table))
            for table in ("grid", "grid_patch", "corrections")
        )
        return sum(delta_sizes) >= self._lay_out_at_share * grid_size

    def _lay_out(self, transaction: Transaction) -> None:
        grid_df = self._cells(
            transaction,
            transaction.read("closures"),
            self._agents(transaction),
            lit(True),
        )
        for table in ("grid", "grid_patch"):
            transaction.clear(table, grid_df.schema)
        transaction.append_partitions("grid", grid_df, expr(_YEAR_PARTITION_EXPR))
        transaction.clear("corrections", transaction.schema("closures"))
        transaction.clear("changed_agents", grid_df.select("agent_id", "run").schema)

    def _extend(
        self,
        transaction: Transaction,
        previous_range: WeekRange,
        current_range: WeekRange,
        agent_deltas_df: DataFrame,
    ) -> None:
        """Apply calendar and agent changes without rebuilding the grid.

        Like the grid, appended rows hold the closure counts as of the last rebuild, so corrections apply to both.
        """
        if not _contains_range(current_range, previous_range):
            self._cut_weeks(transaction, _is_week_in_range(current_range))
        closures_df = transaction.read("closures")
        agents_df = self._agents(transaction)
        writes = []
        if not _contains_range(previous_range, current_range):
            new_weeks_df = self._cells(
                transaction, closures_df, agents_df, ~_is_week_in_range(previous_range)
            )
            writes.append(
                partial(
                    transaction.append_partitions,
                    "grid",
                    new_weeks_df,
                    expr(_YEAR_PARTITION_EXPR),
                )
            )
        if len(agent_deltas_df.inputFiles()):
            changed_agents_df = agent_deltas_df.select("agent_id", "run").distinct()
            patch_inputs = [
                rows_with_keys(df, agent_deltas_df, "agent_id")
                for df in (closures_df, agents_df)
            ]
            patch_df = self._cells(
                transaction, *patch_inputs, _is_week_in_range(previous_range)
            )
            writes.append(partial(transaction.append, "grid_patch", patch_df))
            writes.append(
                partial(transaction.append, "changed_agents", changed_agents_df)
            )
        run_in_parallel(transaction.spark, writes)

    def _cut_weeks(self, transaction: Transaction, is_retained: Column) -> None:
        # Safe to collect: four-digit years bound the number of partitions.
        affected_years_df = (
            self.store.read("week_calendar")
            .filter(~is_retained)
            .selectExpr(_YEAR_PARTITION_EXPR)
            .distinct()
        )
        years = [year for (year,) in affected_years_df.collect()]
        transaction.replace_partitions(
            "grid",
            transaction.read("grid", years).filter(is_retained),
            expr(_YEAR_PARTITION_EXPR),
            years,
        )
        if transaction.parts("grid_patch"):
            transaction.replace(
                "grid_patch", transaction.read("grid_patch").filter(is_retained)
            )

    def _cells(
        self,
        transaction: Transaction,
        closures_df: DataFrame,
        agents_df: DataFrame,
        week_filter: Column,
    ) -> DataFrame:
        """Build dense agent-week rows for the calendar weeks matching `week_filter`, tagged with this run's version."""
        grid_df = agent_throughput(
            closures_df.filter(week_filter),
            agents_df,
            transaction.read("week_calendar").filter(week_filter),
        )
        return grid_df.filter(week_filter).withColumn(
            "run", lit(transaction.version).cast("bigint")
        )

    def _agents(self, transaction: Transaction) -> DataFrame:
        return clean_agents(self.tables[AGENTS.name].read(transaction))


def apply_aggregate_deltas(
    transaction: Transaction,
    table: str,
    ticket_deltas_df: DataFrame,
    keys: Sequence[str],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate the weighted raw tickets in `ticket_deltas_df` and return the sum with the stored aggregate, if any."""
    existing_aggregates = [transaction.read(table)] if table in transaction else []
    return sum_aggregates(
        [*existing_aggregates, tally(ticket_deltas_df, *keys, thresholds=thresholds)],
        *keys,
    )


def _contains_range(outer: WeekRange, inner: WeekRange) -> bool:
    return not inner or (bool(outer) and outer[0] <= inner[0] and inner[1] <= outer[1])


def _is_week_in_range(week_range: WeekRange) -> Column:
    return (
        col("week_start").between(
            *[date_from_unix_date(lit(day)) for day in week_range]
        )
        if week_range
        else lit(False)
    )
