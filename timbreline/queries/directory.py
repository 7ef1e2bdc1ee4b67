"""Registry of built-in queries, with reference DuckDB SQL for most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from timbreline.queries import (
    builds,
    corpus,
    estimates,
    pages,
    recordings,
    sampling,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("timbreline.queries") / "sql"

# A ${name} placeholder in a statement expands to the contents of name.sql.
_INCLUDE_PATTERN = re.compile(r"\$\{([a-z_/]+)\}")


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            builds,
            recordings,
            sampling,
            pages,
            trends,
            corpus,
            estimates,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL that defines its exact result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_sql(statement: str) -> str:
    """Recursively expand the ``${name}`` includes in a SQL statement."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{expected_sql(match[1])}", statement)


def expected_sql(name: str) -> str:
    """Return a query's reference SQL as one DuckDB statement over views named after the snapshot tables."""
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
