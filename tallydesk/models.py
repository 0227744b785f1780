"""The eleven published models: their names, grains and the descriptions that SQL users see."""

from dataclasses import dataclass

VIEWS = {
    "clean_tickets": "The raw tickets, typed and parsed. One row per raw row, faulty ones included.",
    "clean_agents": "The raw agents, with names derived from their emails. One row per raw row.",
    "week_calendar": "One row per Monday from the week of the first opening to that of the last closure.",
}


@dataclass(frozen=True)
class TableDefinition:
    """Metadata for a dimension or mart. Given valid input, the `grain` columns uniquely identify a row.

    A mart has a `control_column`, whose sum can be reconciled with the staged tickets.
    """

    description: str
    grain: tuple[str, ...]
    columns: dict[str, str]
    control_column: str | None = None


_MONTH_COLUMN_DOCS = {
    "month_start": "First day of the month in which the tickets were opened; null if unreadable."
}
_ISSUE_TYPE_COLUMN_DOCS = {
    "issue_type": "Kind of ticket as filed: IT Request or IT Error."
}
_CATEGORY_COLUMN_DOCS = {
    "request_category": "Area of work as filed: System, Hardware, Login Access or Software."
}
_SEVERITY_COLUMN_DOCS = {
    "severity": "Severity label, with its spelling corrected.",
    "severity_tier": "Business tier of the severity level, from Unknown to Critical.",
    "severity_sort": "Severity level, for ordering. Higher is graver.",
}
_LABEL_COLUMN_DOCS = {
    "raw_label": "The label as the ticket sheet spells it.",
    "display_label": "The label to show, with known misspellings corrected.",
}

TABLES = {
    "severity_dimension": TableDefinition(
        description="Severity levels with display labels and tiers. One row per observed level and label.",
        grain=("sort_key", "raw_label"),
        columns={
            "sort_key": _SEVERITY_COLUMN_DOCS["severity_sort"],
            **_LABEL_COLUMN_DOCS,
            "business_tier": _SEVERITY_COLUMN_DOCS["severity_tier"],
        },
    ),
    "priority_dimension": TableDefinition(
        description="Priority levels with labels, P-codes and tiers. One row per observed level and label.",
        grain=("sort_key", "raw_label"),
        columns={
            "sort_key": "Priority level, for ordering. Higher is more pressing.",
            **_LABEL_COLUMN_DOCS,
            "p_code": "P1 for the highest priority, down to P4 for none.",
            "business_tier": "Business tier of the priority level, from Unassigned to High.",
        },
    ),
    "ticket_mix": TableDefinition(
        description="The risk profile of the workload. One row per severity, priority and status.",
        grain=("severity", "priority", "is_resolved"),
        columns={
            **_SEVERITY_COLUMN_DOCS,
            "priority": "Priority label, with its spelling corrected.",
            "priority_code": "P1 for the highest priority, down to P4 for none.",
            "priority_tier": "Business tier of the priority level, from Unassigned to High.",
            "priority_sort": "Priority level, for ordering. Higher is more pressing.",
            "is_resolved": "True for closed tickets, false for open ones.",
            "ticket_count": "Number of tickets. Can be summed.",
        },
        control_column="ticket_count",
    ),
    "agent_throughput": TableDefinition(
        description="Closures over time. One row per agent and calendar week, idle weeks included.",
        grain=("agent_id", "week_start"),
        columns={
            "agent_id": "The agent's number in the agent sheet.",
            "agent_name": "The agent's name, derived from the email address.",
            "week_start": "Monday of the week in which the tickets were closed.",
            "tickets_resolved": "Tickets that the agent closed in the week, 0 if none. Can be summed.",
        },
        control_column="tickets_resolved",
    ),
    "resolution_time": TableDefinition(
        description=(
            "Calendar days to resolve a ticket. One row per issue type and category; "
            "percentiles of several rows cannot be combined."
        ),
        grain=("issue_type", "request_category"),
        columns={
            **_ISSUE_TYPE_COLUMN_DOCS,
            **_CATEGORY_COLUMN_DOCS,
            "tickets_resolved": "Number of resolved tickets behind the percentiles.",
            "median_resolution_days": "Half of the tickets took at most this many days.",
            "p75_resolution_days": "Three quarters of the tickets took at most this many days.",
            "p95_resolution_days": "All but the slowest 5% of the tickets took at most this many days.",
        },
        control_column="tickets_resolved",
    ),
    "sla_compliance": TableDefinition(
        description=(
            "Resolved tickets within and beyond the SLA. "
            "One row per opening month, issue type, category and severity."
        ),
        grain=("month_start", "issue_type", "request_category", "severity_tier"),
        columns={
            **_MONTH_COLUMN_DOCS,
            **_ISSUE_TYPE_COLUMN_DOCS,
            **_CATEGORY_COLUMN_DOCS,
            **_SEVERITY_COLUMN_DOCS,
            "sla_target_days": "The most calendar days that still meet the SLA.",
            "resolved_ticket_count": "Resolved tickets. Its sum is the denominator of the SLA rate.",
            "tickets_within_sla": "Tickets that met the target. Its sum is the numerator of the SLA rate.",
            "tickets_breached_sla": "Tickets that took longer than the target. Can be summed.",
        },
        control_column="resolved_ticket_count",
    ),
    "csat_by_category": TableDefinition(
        description="Satisfaction ratings over all time. One row per request category.",
        grain=("request_category",),
        columns={
            **_CATEGORY_COLUMN_DOCS,
            "responses": "Rated tickets, open or resolved. Can be summed.",
            "csat_points_sum": "Sum of the ratings. Divide its sum by that of responses for a wider mean.",
            "avg_csat": "Mean rating of this row, to two decimals. Not to be averaged again.",
            "promoters": "Responses with a high rating, by default 4 or more. Can be summed.",
            "detractors": "Responses with a low rating, by default 2 or less. Can be summed.",
        },
        control_column="responses",
    ),
    "first_week_resolution": TableDefinition(
        description="Tickets resolved within seven days. One row per opening month, category and severity.",
        grain=("month_start", "request_category", "severity_tier"),
        columns={
            **_MONTH_COLUMN_DOCS,
            **_CATEGORY_COLUMN_DOCS,
            **_SEVERITY_COLUMN_DOCS,
            "total_resolved": "Resolved tickets. Its sum is the denominator of the first-week rate.",
            "resolved_within_7_days": "Tickets that took a week at most. Its sum is the rate's numerator.",
        },
        control_column="total_resolved",
    ),
}

MARTS = tuple(name for name, table in TABLES.items() if table.control_column)
