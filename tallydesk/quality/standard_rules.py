"""Default data quality rules for the eleven models, used when a job is given no custom rules."""

from collections.abc import Iterable, Iterator

from tallydesk import vocabulary
from tallydesk.models import TABLES
from tallydesk.quality.rules import Rule


def _texts(values: Iterable) -> tuple[str, ...]:
    return tuple(str(value) for value in values)


def _get_display_labels(
    labels: dict[int, str], corrections: dict[str, str]
) -> tuple[str, ...]:
    return tuple(corrections.get(label, label) for label in labels.values())


# A column has the same meaning in every mart, so the same accepted values apply wherever it appears.
_ACCEPTED_VALUES = {
    "issue_type": vocabulary.ISSUE_TYPES,
    "request_category": vocabulary.REQUEST_CATEGORIES,
    "severity": _get_display_labels(
        vocabulary.SEVERITY_LABELS, vocabulary.SEVERITY_LABEL_CORRECTIONS
    ),
    "severity_tier": _texts(vocabulary.SEVERITY_TIERS.values()),
    "priority": _get_display_labels(
        vocabulary.PRIORITY_LABELS, vocabulary.PRIORITY_LABEL_CORRECTIONS
    ),
    "priority_code": _texts(sorted(vocabulary.PRIORITY_CODES.values())),
    "priority_tier": _texts(vocabulary.PRIORITY_TIERS.values()),
    "is_resolved": ("true", "false"),
}

_PERCENTILE_COLUMNS = (
    "median_resolution_days",
    "p75_resolution_days",
    "p95_resolution_days",
)

_DENOMINATORS = {
    "tickets_within_sla": "resolved_ticket_count",
    "tickets_breached_sla": "resolved_ticket_count",
    "promoters": "responses",
    "detractors": "responses",
    "resolved_within_7_days": "total_resolved",
}

_NON_NEGATIVE_COLUMNS = {
    "ticket_count",
    "tickets_resolved",
    "csat_points_sum",
    *_PERCENTILE_COLUMNS,
    *_DENOMINATORS,
    *_DENOMINATORS.values(),
}

# All other dimension and mart columns must be non-null.
_NULLABLE_COLUMNS = {
    "ticket_mix": ("severity_tier", "priority_code", "priority_tier"),
    "resolution_time": _PERCENTILE_COLUMNS,
}

_AGENT_REFERENCE = ("clean_agents", "agent_id")

# (model, kind, columns, arguments) for the rules not covered by the conventions above.
_MODEL_SPECIFIC_RULES = (
    ("clean_tickets", "unique", ("ticket_id",), ()),
    ("clean_tickets", "not_null", ("ticket_id",), ()),
    ("clean_tickets", "relationship", ("agent_id",), _AGENT_REFERENCE),
    ("clean_tickets", "not_in_future", ("ticket_date",), ()),
    (
        "clean_tickets",
        "accepted_values",
        ("satisfaction_rate",),
        _texts(vocabulary.RATINGS),
    ),
    ("clean_tickets", "non_negative", ("resolution_days",), ()),
    (
        "clean_tickets",
        "level_label_pairs",
        ("priority_level", "priority_label"),
        vocabulary.format_level_labels(vocabulary.PRIORITY_LABELS),
    ),
    (
        "clean_tickets",
        "level_label_pairs",
        ("severity_level", "severity_label"),
        vocabulary.format_level_labels(vocabulary.SEVERITY_LABELS),
    ),
    ("clean_agents", "unique", ("agent_id",), ()),
    ("clean_agents", "not_null", ("agent_id",), ()),
    ("clean_agents", "email_format", ("email",), (vocabulary.EMAIL_DOMAIN,)),
    (
        "clean_agents",
        "birth_date",
        ("year_of_birth", "month_of_birth", "day_of_birth"),
        (),
    ),
    ("week_calendar", "unique", ("week_start",), ()),
    ("week_calendar", "not_null", ("week_start",), ()),
    ("week_calendar", "not_null", ("month_start",), ()),
    ("severity_dimension", "unique", ("sort_key",), ()),
    ("severity_dimension", "unique", ("raw_label",), ()),
    (
        "severity_dimension",
        "accepted_values",
        ("business_tier",),
        _ACCEPTED_VALUES["severity_tier"],
    ),
    ("priority_dimension", "unique", ("sort_key",), ()),
    ("priority_dimension", "unique", ("raw_label",), ()),
    (
        "priority_dimension",
        "accepted_values",
        ("p_code",),
        _ACCEPTED_VALUES["priority_code"],
    ),
    (
        "priority_dimension",
        "accepted_values",
        ("business_tier",),
        _ACCEPTED_VALUES["priority_tier"],
    ),
    ("agent_throughput", "relationship", ("agent_id",), _AGENT_REFERENCE),
)


def build_standard_rules(
    thresholds: vocabulary.Thresholds = vocabulary.DEFAULT_THRESHOLDS,
) -> list[Rule]:
    """Return the 111 standard rules for models built with `thresholds`. Unknown agents warn; other violations fail."""
    sla_targets = sorted(
        {thresholds.sla_target_days, *thresholds.sla_days_by_severity.values()}
    )
    rule_specs = [
        *_MODEL_SPECIFIC_RULES,
        *_generate_convention_rules(
            _ACCEPTED_VALUES | {"sla_target_days": _texts(sla_targets)}
        ),
    ]
    return [
        Rule(rule_id, model, kind, columns, arguments, warn_only=kind == "relationship")
        for rule_id, (model, kind, columns, arguments) in enumerate(rule_specs, start=1)
    ]


def _generate_convention_rules(
    accepted_values: dict[str, tuple[str, ...]],
) -> Iterator[tuple]:
    for name, table in TABLES.items():
        if table.control_column:
            yield name, "grain" if len(table.grain) > 1 else "unique", table.grain, ()
        for column in table.columns:
            if column not in _NULLABLE_COLUMNS.get(name, ()):
                yield name, "not_null", (column,), ()
            if column in accepted_values:
                yield name, "accepted_values", (column,), accepted_values[column]
            if column in _NON_NEGATIVE_COLUMNS:
                yield name, "non_negative", (column,), ()
            if column in _DENOMINATORS:
                yield name, "numerator_bound", (column, _DENOMINATORS[column]), ()
