"""Staging layer: cast and rename raw columns. Rows are not filtered or deduplicated."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tallydesk.functions import cells
from tallydesk.sources.schemas import TICKETS
from tallydesk.vocabulary import LEVEL_SEPARATOR, PRIORITY_LABELS, SEVERITY_LABELS


@dataclass(frozen=True)
class ViewDefinition:
    """A chain of projections, each mapping column names to SQL, usable on a DataFrame or as a stored view."""

    steps: tuple[dict[str, str], ...]

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the projections to `df` in order."""
        return reduce(
            lambda acc, step: acc.selectExpr(*_build_select_list(step)), self.steps, df
        )

    def as_sql(self, source_query: str) -> str:
        """Render the view as a single nested SELECT over `source_query`."""
        query = source_query
        for step in self.steps:
            query = f"SELECT {', '.join(_build_select_list(step))} FROM ({query})"
        return query


def _build_select_list(projection: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in projection.items()]


TICKET_COLUMNS = {
    "ticket_id": "id_ticket",
    "agent_id": "agent_id",
    "employee_id": "employee_id",
    "ticket_date": cells.parse_month_day_year("date"),
    "issue_type": "issue_type",
    "request_category": "request_category",
    "priority_level": cells.parse_level("priority", PRIORITY_LABELS),
    "priority_label": cells.parse_label("priority", PRIORITY_LABELS),
    "severity_level": cells.parse_level("severity", SEVERITY_LABELS),
    "severity_label": cells.parse_label("severity", SEVERITY_LABELS),
    "satisfaction_rate": cells.parse_bounded_number("satisfaction_rate", 1),
    "resolution_days": cells.parse_bounded_number("resolution_time_days_", 4),
    "source_load_timestamp": "_synced_at",
}

_EMAIL_LOCAL_PART = cells.first_split_part("email", "@")
_FIRST_NAME = cells.first_split_part(_EMAIL_LOCAL_PART, ".")
_LAST_NAME = cells.second_split_part(_EMAIL_LOCAL_PART, ".")

AGENT_COLUMNS = {
    "agent_id": "agent_id",
    "first_name": cells.title_case(_FIRST_NAME),
    "last_name": cells.title_case(_LAST_NAME),
    "full_name": cells.title_case(f"concat({_FIRST_NAME}, ' ', {_LAST_NAME})"),
    "email": "email",
    "year_of_birth": cells.parse_bounded_number("year_of_birth", 4),
    "month_of_birth": cells.parse_bounded_number("month_of_birth", 2),
    "day_of_birth": cells.parse_bounded_number("day_of_birth", 2),
    "source_load_timestamp": "_synced_at",
}

CLEAN_TICKETS = ViewDefinition((TICKET_COLUMNS,))
CLEAN_AGENTS = ViewDefinition((AGENT_COLUMNS,))


def clean_tickets(raw_tickets_df: DataFrame) -> DataFrame:
    """Parse the opening date, and split priority and severity into level and label.

    Unparseable dates and levels, and numbers with too many digits, become null. A null `resolution_days`
    means that the ticket is open.
    """
    return CLEAN_TICKETS.apply(raw_tickets_df)


def clean_agents(raw_agents_df: DataFrame) -> DataFrame:
    """Derive each agent's name from an email address of the form first.last@domain."""
    return CLEAN_AGENTS.apply(raw_agents_df)


def with_staged_tickets(df: DataFrame) -> DataFrame:
    """Select the `clean_tickets` columns, followed by all other columns of the raw tickets or ticket changes."""
    passthrough_columns = [name for name in df.columns if name not in TICKET_COLUMNS]
    return df.selectExpr(*_build_select_list(TICKET_COLUMNS), *passthrough_columns)


def to_raw_tickets(tickets_df: DataFrame) -> DataFrame:
    """Convert staged tickets back to the raw sheet format, preserving any extra columns.

    Priority and severity become null if either their level or their label is missing.
    """
    raw_expressions = {
        "id_ticket": "ticket_id",
        "date": "concat(month(ticket_date), '/', day(ticket_date), '/', lpad(year(ticket_date), 4, '0'))",
        "priority": f"concat(priority_level, '{LEVEL_SEPARATOR}', priority_label)",
        "severity": f"concat(severity_level, '{LEVEL_SEPARATOR}', severity_label)",
        "resolution_time_days_": "resolution_days",
        "_synced_at": "source_load_timestamp",
    }
    projection = {
        name: raw_expressions.get(name, name) for name in TICKETS.raw_schema.names
    }
    return tickets_df.selectExpr(
        *_build_select_list(projection),
        *[name for name in tickets_df.columns if name not in TICKET_COLUMNS],
    )
