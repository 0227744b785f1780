"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The statements favor clarity and correctness over performance, and the tests validate the Spark queries against them.
Each file is named after its result; a `${name}` placeholder expands to another file's SQL as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for `name`."""
    return name in _SQL_FILES


def get_expected_sql(name: str) -> str:
    """Return the reference SQL for `name` as one statement, with placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_expected_sql(match[1])})", template
    )
