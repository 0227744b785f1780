"""Row-level validation, so that invalid rows can be quarantined before they reach a mart."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallydesk import vocabulary
from tallydesk.functions.columns import first_match
from tallydesk.operators.joins import join_summary
from tallydesk.operators.staging import AGENT_COLUMNS, with_staged_tickets
from tallydesk.quality import checks
from tallydesk.sources.schemas import AGENTS, TICKETS
from tallydesk.storage.scratch import materialize

VALID_OUTCOME = "kept"


def with_failed_checks(tickets: DataFrame, today: date | None = None) -> DataFrame:
    """Add `failed_checks` to staged tickets: a comma-separated list of the checks each row fails.

    The checks are stateless, so this also works on a stream. Nulls pass every check except the id check.
    """
    violations = {
        "null_id": isnull("ticket_id"),
        "future_date": checks.is_in_future("ticket_date", today),
        "bad_rating": checks.is_unaccepted("satisfaction_rate", vocabulary.RATINGS),
        "negative_days": checks.is_negative("resolution_days"),
        "bad_priority": _is_invalid_priority(),
        "bad_severity": _is_invalid_severity(),
    }
    failed_checks = [when(condition, name) for name, condition in violations.items()]
    return tickets.withColumn("failed_checks", concat_ws(",", *failed_checks))


def validate_tickets(raw_tickets: DataFrame, today: date | None = None) -> DataFrame:
    """Add an `outcome` to raw tickets: the first check that the staged row fails, or 'kept'.

    This is stricter than `with_failed_checks`. Columns that the marts group by must not be null, and all
    rows with a duplicate id are invalid, since there is no way to tell which is correct.
    """
    violations = {
        "bad_date": _treat_null_as_violation(checks.is_in_future("ticket_date", today)),
        "bad_rating": checks.is_unaccepted("satisfaction_rate", vocabulary.RATINGS),
        "negative_days": checks.is_negative("resolution_days"),
        "bad_priority": _treat_null_as_violation(_is_invalid_priority()),
        "bad_severity": _treat_null_as_violation(_is_invalid_severity()),
        "bad_issue_type": _treat_null_as_violation(
            checks.is_unaccepted("issue_type", vocabulary.ISSUE_TYPES)
        ),
        "bad_category": _treat_null_as_violation(
            checks.is_unaccepted("request_category", vocabulary.REQUEST_CATEGORIES)
        ),
    }
    return _validate_rows(
        with_staged_tickets(_with_raw_row(raw_tickets)), TICKETS.key, violations
    )


def validate_agents(
    raw_agents: DataFrame, domain: str = vocabulary.EMAIL_DOMAIN
) -> DataFrame:
    """Add an `outcome` to raw agents: the first check that the staged row fails, or 'kept'."""
    birth_date_columns = ("year_of_birth", "month_of_birth", "day_of_birth")
    violations = {
        "bad_email": _treat_null_as_violation(
            checks.is_malformed_email("email", domain)
        ),
        "bad_birth_date": checks.is_impossible_date(*birth_date_columns),
    }
    staged_df = _with_raw_row(raw_agents).withColumns(
        {column: expr(AGENT_COLUMNS[column]) for column in birth_date_columns}
    )
    return _validate_rows(staged_df, AGENTS.key, violations)


def _validate_rows(
    staged_df: DataFrame, key: str, violations: dict[str, Column]
) -> DataFrame:
    duplicate_keys = materialize(checks.check_unique(staged_df, key))
    all_violations = {
        "null_id": isnull(key),
        "repeated_id": isnotnull("n_records"),
        **violations,
    }
    outcome = first_match(
        (condition, name) for name, condition in all_violations.items()
    ).otherwise(VALID_OUTCOME)
    return join_summary(staged_df, duplicate_keys, key, "left").select(
        "raw_row.*", outcome.alias("outcome")
    )


def _with_raw_row(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("raw_row", struct(*raw_df.columns))


def _is_invalid_priority() -> Column:
    return checks.is_unknown_pair(
        "priority_level", "priority_label", vocabulary.PRIORITY_LABELS.items()
    )


def _is_invalid_severity() -> Column:
    return checks.is_unknown_pair(
        "severity_level", "severity_label", vocabulary.SEVERITY_LABELS.items()
    )


def _treat_null_as_violation(violation: Column) -> Column:
    return coalesce(violation, lit(True))
