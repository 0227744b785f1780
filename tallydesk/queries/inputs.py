"""Input loaders and default dates for the built-in queries."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.operators.staging import clean_agents, clean_tickets
from tallydesk.operators.tallies import tally
from tallydesk.plans.derive import DeskModels
from tallydesk.quality.rules import Rule, read_rules
from tallydesk.sources.exports import unpack_exports
from tallydesk.sources.feeds import FeedReplay
from tallydesk.sources.schemas import TABLE_SCHEMAS, Sheet
from tallydesk.sources.tables import RawSources, load, get_table_path
from tallydesk.storage.scratch import new_scratch_path

# Use fixed dates instead of the system clock to keep results deterministic.
TODAY = date(2026, 1, 1)
NOW = datetime(2026, 1, 1, 12)
TRAINING_END = date(2025, 1, 1)
FORECAST_START = date(2025, 9, 29)
ERASURE_TIME = datetime(2026, 2, 1)


def load_desk_models(spark: SparkSession, data_dir: str) -> DeskModels:
    """Return the models derived from the raw tickets and agents in `data_dir`."""
    return DeskModels(spark, RawSources.in_folder(data_dir))


def load_staged_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw tickets and apply the staging transformations."""
    return clean_tickets(load(spark, data_dir, "tickets"))


def load_staged_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw agents and apply the staging transformations."""
    return clean_agents(load(spark, data_dir, "agents"))


def load_ticket_counts(
    spark: SparkSession, data_dir: str, group_cols: tuple[str, ...]
) -> DataFrame:
    """Load tickets and count them by `group_cols`."""
    return tally(load(spark, data_dir, "tickets"), *group_cols)


def quality_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the data quality rules defined in `data_dir`."""
    return read_rules(load(spark, data_dir, "quality_rules"))


def load_archived_exports(
    spark: SparkSession, data_dir: str, sheets: Sequence[Sheet]
) -> DataFrame:
    """Load the archived exports of `sheets`, one row per file."""
    return load(spark, data_dir, "sheet_exports").filter(
        col("sheet").isin([sheet.name for sheet in sheets])
    )


def create_export_folder(
    spark: SparkSession, data_dir: str, sheets: Sequence[Sheet]
) -> str:
    """Unpack the archived exports of `sheets` into a new landing directory and return its path."""
    export_dir = new_scratch_path(spark, "exports")
    unpack_exports(load_archived_exports(spark, data_dir, sheets), export_dir)
    return export_dir


def create_replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int
) -> FeedReplay:
    """Create a feed that replays an input table as a stream."""
    return FeedReplay(
        spark, get_table_path(data_dir, table), TABLE_SCHEMAS[table], num_batches
    )
