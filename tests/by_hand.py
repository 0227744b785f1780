"""Pure Python reference implementation of the data quality rules, evaluated row by row."""

import re
from datetime import date


def _is_valid_date(*parts) -> bool:
    try:
        date(*parts)
    except ValueError:
        return False
    return True


def _cast_to_string(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
