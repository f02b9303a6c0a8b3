"""Reference DuckDB SQL that defines the expected query results.

Each statement is stored in the ``sql`` folder of the package that implements it. A query with an exact
expected result has a file of the same name. For estimates and models, the SQL covers only the exact part.
The statements favour readability over performance, read input tables by name, and serve as test oracles for
the Spark jobs. A ``${name}`` placeholder references another statement.
"""

import functools
from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no exact expected result."""
    return render_sql(query.__name__) if query.__name__ in _load_templates() else None


def render_sql(name: str) -> str:
    """Render the named SQL template, recursively inlining referenced statements as subqueries."""
    template = _load_templates()[name]
    return template.safe_substitute(
        {
            dependency: f"(\n{render_sql(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


@functools.cache
def _load_templates() -> dict[str, Template]:
    sql_dirs = [
        package / "sql"
        for package in files(__package__).iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }
