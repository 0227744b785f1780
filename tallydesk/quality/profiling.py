"""Column profiling for any table or view."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, lit

from tallydesk.functions.columns import totals
from tallydesk.functions.frames import union_by_name
from tallydesk.session import bounded_tasks, create_literal_df
from tallydesk.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the exact `row_count`, `null_count` and `distinct_count`, in a single scan.

    Each value is unpivoted into a narrow row with one field per data type. This shuffles far less than one distinct
    count per column would, since Spark pads each of those to the full width of the table. The profile is computed
    eagerly, with each task holding a bounded share of the distinct values.
    """
    data_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    value_columns = [f"slot_{index}" for index in range(len(data_types))]

    def build_struct_expr(position: int, name: str, column_type: str) -> str:
        values = [
            f"`{name}`" if data_type == column_type else f"CAST(NULL AS {data_type})"
            for data_type in data_types
        ]
        fields = [
            f"{value} AS {value_column}"
            for value, value_column in zip(values, value_columns, strict=True)
        ]
        return f"struct({position} AS position, {', '.join(fields)})"

    struct_exprs = ", ".join(
        build_struct_expr(position, *column)
        for position, column in enumerate(df.dtypes)
    )
    is_null = " AND ".join(f"{value_column} IS NULL" for value_column in value_columns)
    value_counts = (
        df.selectExpr(f"inline(array({struct_exprs}))")
        .groupBy("position", *value_columns)
        .agg(count("*").alias("row_count"))
        .selectExpr(
            "position",
            "row_count",
            f"if({is_null}, row_count, 0) AS null_count",
            f"if({is_null}, 0, 1) AS distinct_count",
        )
    )
    column_positions = create_literal_df(
        df.sparkSession,
        [(position,) for position in range(len(df.columns))],
        "position int",
    )
    count_columns = ("row_count", "null_count", "distinct_count")
    profile_df = (
        union_by_name([value_counts, column_positions])
        .groupBy("position")
        .agg(*totals(*count_columns))
    )
    with bounded_tasks(df):
        return materialize(
            profile_df.select(
                get(lit(df.columns), "position").alias("column_name"), *count_columns
            )
        )
