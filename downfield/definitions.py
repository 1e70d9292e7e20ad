"""Reference SQL queries that define the expected output of each job, in DuckDB's dialect.

The queries live in the `sql` directory of each job package and read the source tables by name. They
are not optimized for scale and serve as an independent oracle for testing the jobs.
`{{name}}` in a query is replaced with the contents of `name.sql`.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("downfield.plans", "downfield.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Load the named query and recursively expand its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: sql_definition(match[1]), sql)
