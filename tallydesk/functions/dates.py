"""Date arithmetic that is independent of the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_add, lit, trunc


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before `date_col`."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of the month."""
    return trunc(date_col, "month")


def closure_date() -> Column:
    """Return the closure date of a staged ticket, or null if it is open or has no ticket date."""
    return date_add("ticket_date", "resolution_days")


def mondays(start: str, end: str) -> str:
    """Return SQL for the array of Mondays from `start` (a Monday) through `end`, or null if the range is empty."""
    return (
        f"CASE WHEN {start} <= {end} THEN sequence({start}, {end}, INTERVAL 7 DAYS) END"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp_ntz literal. A plain literal would be shifted by the session's time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` (both timestamp_ntz), truncated toward zero."""
    return (end - start).cast("bigint")
