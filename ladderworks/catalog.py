"""Registry of named queries and their reference SQL.

A query is a function that takes a SparkSession and a data directory. It may have a `<name>.sql` file next to
its module: an equivalent DuckDB statement that the tests compare results against. A statement can start with
`-- uses: a, b` to include the shared steps `a.sql` and `b.sql` from `operators/` as CTEs.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERIES: dict[str, Query] = {}
_SHARED_SQL_DIR = Path(__file__).parent / "operators"


def query(function: Query) -> Query:
    """Register a function in the query catalog under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for package in ("ladderworks.plans", "ladderworks.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def get_query_sql(function: Query) -> str | None:
    """Return a query's self-contained DuckDB statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{step_sql})"
        for name, step_sql in _resolve_shared_steps(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_shared_steps(sql: str) -> dict[str, str]:
    """Recursively resolve the shared steps a statement uses and return them in dependency order."""
    steps = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in dependencies.split(", "):
            step_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            steps |= _resolve_shared_steps(step_sql) | {name: step_sql}
    return steps
