"""Expected query results, defined by independent reference implementations in DuckDB SQL.

The files in ``sql/`` prioritize readability over speed. A ``${name}`` placeholder expands to another file
as a subquery, and ``${name input=other}`` expands to that file with ``other`` substituted for
``input``. A name with no matching file refers to an input table.
"""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"
PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)((?: \w+=\w+)*)}")


def has_expected_sql(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str, **overrides: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        table = match[1]
        if table in overrides:
            return f"({expected_sql(overrides[table])})"
        inline_overrides = dict(pair.split("=") for pair in match[2].split())
        return (
            f"({expected_sql(table, **overrides, **inline_overrides)})"
            if has_expected_sql(table)
            else table
        )

    return PLACEHOLDER_PATTERN.sub(
        expand_placeholder, (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )
