"""General-purpose column helpers: sums, ratios, lookups and conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero."""
    numerator_col = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator_col * 100.0, denominator)


def total(measure: Column | str, where: Column | None = None) -> Column:
    """Sum `measure`, optionally filtered by `where`. Return 0 instead of null if no rows match."""
    measure_col = col(measure) if isinstance(measure, str) else measure
    return coalesce(
        F.sum(measure_col if where is None else when(where, measure_col)), lit(0)
    )


def totals(*measures: str) -> list[Column]:
    """Return the `total` of each measure, aliased to the measure's name."""
    return [expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures]


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching (condition, value) pair, or null if none matches."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, when(condition, value)
    )


def lookup(column: str, mapping: Mapping) -> Column:
    """Look up the column's value in a small constant `mapping`. Missing keys yield null."""
    entries = ", ".join(
        sql_literal(item) for entry in mapping.items() for item in entry
    )
    return expr(f"try_element_at(map({entries}), {column})")


def sql_literal(value: str | int | bool) -> str:
    """Format `value` as a SQL literal."""
    if isinstance(value, str):
        return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    return str(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)
