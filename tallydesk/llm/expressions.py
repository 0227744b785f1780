"""Helpers for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Implemented as an aggregate over an empty array.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array under an associative operation.

    Each pass doubles the range that each total covers. Appending to an array instead would take quadratic time.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(totals[i - stride], total)
            ),
        )

    return bind(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )
