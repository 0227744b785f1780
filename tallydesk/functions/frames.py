"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(dfs)
    return union_df.selectExpr(*[f"max({name}) AS {name}" for name in union_df.columns])


def nullify_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set the given columns to null, preserving their types. All-null columns take almost no storage."""
    return df.withColumns(
        {name: lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from `left_df`."""
    key_aliases = {key: f"right_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_by`.

    Spark applies the limit inside every task before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(column) for column in order_by])
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive derived columns, so that later filters do not recompute them.

    Catalyst pushes a filter below the projection that defines its column by inlining the expression. It
    cannot push one below a generator, and a single-row generator leaves the data unchanged.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    struct_fields = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({struct_fields})))")
