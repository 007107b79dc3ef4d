"""DuckDB SQL reference implementations of the named queries with their default parameters.

The statements favour readability over performance and serve as an independent test oracle.
A `${name}` placeholder expands to another statement from this directory or from `parts`.
"""

from importlib.resources import files
from string import Template


def get_statement(name: str) -> str:
    """Return the fully expanded SQL statement for a named query."""
    file = files(__name__) / f"{name}.sql"
    return expand_references(
        (file if file.is_file() else files(__name__) / "parts" / file.name).read_text()
    )


def expand_references(sql: str) -> str:
    """Recursively replace each `${name}` placeholder in `sql` with the statement it references."""
    template = Template(sql)
    return template.substitute(
        {name: get_statement(name) for name in template.get_identifiers()}
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
