"""Linear regression of ratings on resolution time and SLA breaches, controlling for ticket attributes."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from tallydesk import vocabulary
from tallydesk.functions.columns import all_of
from tallydesk.session import create_literal_df

_STANDARD_VALUES = {
    "issue_type": vocabulary.ISSUE_TYPES,
    "request_category": vocabulary.REQUEST_CATEGORIES,
    "priority_level": vocabulary.PRIORITY_LABELS,
    "severity_level": vocabulary.SEVERITY_LABELS,
    "satisfaction_rate": vocabulary.RATINGS,
}

REGRESSION_KEYS = (*_STANDARD_VALUES, "resolution_days")

# The baseline for the indicator variables is an IT Request in the System category that met the SLA.
_TERMS = {
    "intercept": "1",
    "resolution_days": "resolution_days",
    "priority_level": "priority_level",
    "severity_level": "severity_level",
    "breached": "int(resolution_days > sla_target_days)",
    "it_error": "int(issue_type = 'IT Error')",
    "hardware": "int(request_category = 'Hardware')",
    "login_access": "int(request_category = 'Login Access')",
    "software": "int(request_category = 'Software')",
}


def rating_regression(counts_df: DataFrame) -> DataFrame:
    """Compute the least-squares `coefficient` of each `term` from ticket counts grouped by REGRESSION_KEYS.

    Only tickets with standard values are included. Spark sums the normal equations in exact integers, so
    a singular system is detected without a tolerance; in that case all coefficients are null.
    """
    has_standard_values = all_of(
        col(column).isin(*values) for column, values in _STANDARD_VALUES.items()
    )
    terms_expr = f"array({', '.join(_TERMS.values())})"
    product_sums = [
        expr(f"sum(CAST(responses AS decimal(19, 0)) * (value * {other_term}))")
        for other_term in (*_TERMS.values(), "satisfaction_rate")
    ]
    rows = (
        counts_df.filter(has_standard_values & (col("resolution_days") >= 0))
        .selectExpr("*", f"posexplode({terms_expr}) AS (term, value)")
        .groupBy("term")
        .agg(array(product_sums).alias("sums"))
        .collect()
    )
    equations = [[Fraction(value) for value in row.sums] for row in sorted(rows)]
    response_count = int(equations[0][0]) if equations else 0
    coefficients = _solve_gauss_jordan(equations) or [None] * len(_TERMS)
    result_rows = [
        (term, coefficient, response_count)
        for term, coefficient in zip(_TERMS, coefficients, strict=True)
    ]
    return create_literal_df(
        counts_df.sparkSession,
        result_rows,
        "term string, coefficient double, responses bigint",
    )


def _solve_gauss_jordan(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve the normal equations by Gauss-Jordan elimination. Return None if they are singular (a pivot is zero)."""
    rows = list(equations)
    for pivot in range(len(rows)):
        if rows[pivot][pivot] == 0:
            return None
        pivot_row = [value / rows[pivot][pivot] for value in rows[pivot]]
        rows = [
            [
                value - row[pivot] * pivot_entry
                for value, pivot_entry in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows[pivot] = pivot_row
    return [float(row[-1]) for row in rows]
