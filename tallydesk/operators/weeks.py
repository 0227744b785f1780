"""The week calendar: a date spine used to fill gaps in weekly series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallydesk.functions.dates import mondays
from tallydesk.operators.staging import TICKET_COLUMNS, ViewDefinition

CALENDAR_KEYS = ("ticket_date", "resolution_days")

WEEK_CALENDAR = ViewDefinition(
    (
        {
            "first_week": "trunc(min(ticket_date), 'week')",
            "last_week": "trunc(max(date_add(ticket_date, resolution_days)), 'week')",
        },
        {"week_start": f"explode({mondays('first_week', 'last_week')})"},
        {"week_start": "week_start", "month_start": "trunc(week_start, 'month')"},
    )
)


def week_calendar(tickets_df: DataFrame) -> DataFrame:
    """Return every Monday from the week of the earliest opening date to the week of the latest closure.

    Accepts staged tickets, the output of `get_daily_max_resolution` or an aggregate by CALENDAR_KEYS. The result
    is empty if no ticket was closed. Years have four digits, so a calendar never exceeds 524,000 rows.
    """
    return WEEK_CALENDAR.apply(tickets_df)


def get_daily_max_resolution(raw_tickets_df: DataFrame) -> DataFrame:
    """Return the maximum `resolution_days` per `ticket_date`, which is all the calendar needs.

    Aggregating first means each distinct date string is parsed only once.
    """
    max_resolution_days = expr(
        f"max({TICKET_COLUMNS['resolution_days']}) AS resolution_days"
    )
    daily_df = raw_tickets_df.groupBy("date").agg(max_resolution_days)
    return daily_df.selectExpr(
        f"{TICKET_COLUMNS['ticket_date']} AS ticket_date", "resolution_days"
    )
