"""Readers for input tables.

A location is a Parquet path if it contains a slash or ends in .parquet; otherwise it is a catalog table name.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, sort_array
from pyspark.sql.types import StructField, StructType

from tallydesk.functions.frames import union_by_name
from tallydesk.sources.schemas import (
    AGENTS,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    TABLE_SCHEMAS,
    TEXT,
    TICKETS,
)
from tallydesk.storage.files import Folder

# Two sentinel SQL literals per raw column type, chosen to be unlikely in real data.
_SENTINEL_DEFAULTS = {
    TEXT: ("'\U0010fffd0'", "'\U0010fffd1'"),
    INT: ("2147483646", "2147483645"),
    LONG: ("9223372036854775806L", "9223372036854775805L"),
    TIMESTAMP_NTZ: (
        "TIMESTAMP_NTZ '9999-12-31 23:59:58'",
        "TIMESTAMP_NTZ '9999-12-31 23:59:57'",
    ),
}
_MAX_REPORTED_FILES = 10


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the table at `location` with exactly the declared columns and types."""
    if _is_path(location):
        return spark.read.schema(schema).parquet(location).selectExpr(*schema.names)
    return spark.table(location).selectExpr(*_build_cast_exprs(schema))


def build_table_sql(spark: SparkSession, location: str, schema: StructType) -> str:
    """Build a SELECT statement equivalent to `read_table`, for use in a persistent view."""
    if _is_path(location):
        location = "parquet.`{}`".format(
            resolve_location(spark, location).replace("`", "``")
        )
    return f"SELECT {', '.join(_build_cast_exprs(schema))} FROM {location}"


def resolve_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path for `location`. Catalog table names are returned unchanged."""
    return Folder(spark, location).location if _is_path(location) else location


def read_verified_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a table after checking that every file has all declared columns, as missing ones would be read as null."""
    stored_df = (
        spark.read.parquet(location) if _is_path(location) else spark.table(location)
    )
    if _is_path(location) and len(stored_df.inputFiles()) > 1:
        _verify_file_columns(spark, location, schema)
    actual_columns = {name.lower() for name in stored_df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{location} lacks the columns {', '.join(missing_columns)}"
        )
    return read_table(spark, location, schema)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table `name` from `data_dir` with its declared schema."""
    return read_table(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class RawSources:
    """The locations of the two raw tables that every model derives from."""

    tickets: str
    agents: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "RawSources":
        """Return the raw table locations in `data_dir`."""
        return cls(
            get_table_path(data_dir, TICKETS.name),
            get_table_path(data_dir, AGENTS.name),
        )

    def verify(self, spark: SparkSession) -> None:
        """Raise MissingColumnsError if either table lacks a declared column."""
        read_verified_table(spark, self.tickets, TICKETS.raw_schema)
        read_verified_table(spark, self.agents, AGENTS.raw_schema)

    def read_tickets(self, spark: SparkSession) -> DataFrame:
        """Read the raw tickets table with its declared schema."""
        return read_table(spark, self.tickets, TICKETS.raw_schema)

    def read_agents(self, spark: SparkSession) -> DataFrame:
        """Read the raw agents table with its declared schema."""
        return read_table(spark, self.agents, AGENTS.raw_schema)


def _verify_file_columns(
    spark: SparkSession, location: str, schema: StructType
) -> None:
    """Raise if any file is missing a column. A column counts as missing if it takes on both sentinel defaults."""
    candidates_df = _find_defaulted_columns(spark, location, schema, 0)
    if candidates_df.agg(count("*")).first()[0] == 0:
        return
    missing_df = candidates_df.intersect(
        _find_defaulted_columns(spark, location, schema, 1)
    )
    files_df = missing_df.groupBy("file").agg(sort_array(collect_list("column")))
    errors = [
        f"{file} lacks the columns {', '.join(names)}"
        for file, names in files_df.orderBy("file").take(_MAX_REPORTED_FILES)
    ]
    if errors:
        raise MissingColumnsError(
            f"incomplete files in {location}: {files_df.count()}; {'; '.join(errors)}"
        )


def _find_defaulted_columns(
    spark: SparkSession, location: str, schema: StructType, sentinel_index: int
) -> DataFrame:
    """Return the (file, column) pairs whose value equals the column's sentinel default.

    Parquet statistics prune non-matching files for all types except timestamps.
    """

    def find_sentinels(fields: list[StructField]) -> DataFrame:
        defaults = {
            field.name: _SENTINEL_DEFAULTS[field.dataType][sentinel_index]
            for field in fields
        }
        read_fields = [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": defaults[f.name]}
            )
            for f in fields
        ]
        df = spark.read.schema(StructType(read_fields)).parquet(location)
        match_exprs = ", ".join(
            f"if({name} = {value}, '{name}', NULL)" for name, value in defaults.items()
        )
        matched_df = df.filter(
            " OR ".join(f"{name} = {value}" for name, value in defaults.items())
        )
        return matched_df.selectExpr(
            "_metadata.file_path AS file", f"explode(array({match_exprs})) AS column"
        ).dropna()

    field_groups = [
        [field for field in schema if (field.dataType == TIMESTAMP_NTZ) == is_timestamp]
        for is_timestamp in (False, True)
    ]
    return union_by_name(find_sentinels(fields) for fields in field_groups if fields)


def _is_path(location: str) -> bool:
    return "/" in location or location.endswith(".parquet")


def _build_cast_exprs(schema: StructType) -> list[str]:
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
