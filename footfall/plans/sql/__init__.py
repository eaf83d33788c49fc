"""Independent DuckDB SQL reference implementations of the named queries, one file per query.

The SQL is used to test the queries and favours readability over speed. Within a file, ``{name}``
includes another file, and ``{name of table}`` also sets the included file's ``{source}``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{([a-z][a-z_]+)(?: of (\w+))?\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL reference implementation."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def render_sql(name: str, source: str | None = None) -> str:
    """Render a query's SQL with includes expanded. It expects views named after dataset tables."""
    sql_dir = (
        files(__name__) if name in list_sql_queries() else files(__name__) / "shared"
    )
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    if source:
        template = template.replace("{source}", source)
    return _INCLUDE_PATTERN.sub(lambda match: render_sql(*match.groups()), template)
