"""Load the reference SQL (DuckDB dialect) that defines each query's expected result.

The statements live in each package's `sql` directory and are written for clarity, not for scale. The tests
compare every Spark query against its reference SQL.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _definition_file(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{query.__name__}.sql"


def has_definition(query: Callable) -> bool:
    """Return whether `query` has reference SQL. Samples, estimates and models cannot be expressed in SQL."""
    return "." in query.__module__ and _definition_file(query).is_file()


def definition_sql(query: Callable) -> str:
    """Return the reference SQL for `query`, which reads from views named after the telemetry tables."""
    return _definition_file(query).read_text(encoding="utf-8")
