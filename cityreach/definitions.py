"""Reference SQL queries used to validate job output.

The ``.sql`` files are stored next to the jobs. They run on DuckDB, over views named after the input tables, and
favour clarity and correctness over performance. A ``${name}`` placeholder includes another file as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the query in ``<name>.sql``, recursively expanding its placeholders into subqueries."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
