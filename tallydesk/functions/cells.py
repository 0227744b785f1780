"""Parsers for manually edited sheet cells. Unparseable input yields null instead of an error.

They produce SQL strings rather than Column objects, so that one definition serves both the DataFrame
operators and the views stored in the catalog.
"""

from collections.abc import Iterable, Mapping

from tallydesk.functions.columns import sql_literal
from tallydesk.vocabulary import LEVEL_SEPARATOR, format_level_labels

_MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_WORD_CHARACTER = r"\p{L}\p{N}"
_DIGITS = ", ".join(f"'{digit}', {digit}" for digit in range(10))


def parse_month_day_year(cell: str) -> str:
    """Return SQL that parses `cell` as a strict month/day/year date.

    The date parts are rearranged into ISO order and cast, which is faster than a date formatter and does not
    depend on the session's parser policy.
    """
    iso_date_expr = f"concat(substring_index({cell}, '/', -1), '-', replace(substring_index({cell}, '/', 2), '/', '-'))"
    return f"CASE WHEN {cell} RLIKE r'{_MONTH_DAY_YEAR_PATTERN}' THEN try_cast({iso_date_expr} AS DATE) END"


def parse_level(cell: str, labels: Mapping[int, str]) -> str:
    """Return SQL for the single-digit level of a "level - label" cell. `labels` maps levels to standard labels."""
    parse_expr = f"try_element_at(map({_DIGITS}), trim({first_split_part(cell, LEVEL_SEPARATOR)}))"
    return _lookup_or_parse(cell, labels, labels.keys(), parse_expr)


def parse_label(cell: str, labels: Mapping[int, str]) -> str:
    """Return SQL for the label of a "level - label" cell, empty if missing. `labels` maps levels to standard labels."""
    return _lookup_or_parse(
        cell,
        labels,
        labels.values(),
        f"trim({second_split_part(cell, LEVEL_SEPARATOR)})",
    )


def parse_bounded_number(cell: str, max_digits: int) -> str:
    """Return SQL for the number in `cell`, or null if it has more than `max_digits` digits."""
    max_value = 10**max_digits - 1
    return f"CASE WHEN {cell} >= -{max_value} AND {cell} <= {max_value} THEN {cell} END"


def title_case(text: str) -> str:
    """Return SQL that capitalizes each alphanumeric token in `text`, so that 'ANA-lu' becomes 'Ana-Lu'."""
    tokens_expr = (
        f"regexp_extract_all({text}, r'[{_WORD_CHARACTER}]+|[^{_WORD_CHARACTER}]+', 0)"
    )
    capitalize_expr = "concat(upper(left(run, 1)), lower(substring(run, 2)))"
    return f"array_join(transform({tokens_expr}, run -> if(run RLIKE r'^[{_WORD_CHARACTER}]', {capitalize_expr}, run)), '')"


def first_split_part(text: str, separator: str) -> str:
    """Return SQL for the part of `text` before the first separator, or the whole string if there is none."""
    return f"substring_index({text}, '{separator}', 1)"


def second_split_part(text: str, separator: str) -> str:
    """Return SQL for the second delimited part of `text`. Unlike split_part, this avoids compiling a regex per row."""
    remainder_expr = f"substring({text}, length({first_split_part(text, separator)}) + {len(separator) + 1})"
    return first_split_part(remainder_expr, separator)


def _lookup_or_parse(
    cell: str, labels: Mapping[int, str], results: Iterable, parse_expr: str
) -> str:
    """Look up standard values, falling back to `parse_expr`. Nearly all cells match, and a lookup is much faster."""
    lookup_pairs = zip(format_level_labels(labels), results, strict=True)
    when_clauses = " ".join(
        f"WHEN {sql_literal(text)} THEN {sql_literal(result)}"
        for text, result in lookup_pairs
    )
    return f"CASE {cell} {when_clauses} ELSE {parse_expr} END"
