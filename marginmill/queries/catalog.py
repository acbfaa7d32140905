"""Look up predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from marginmill import queries

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the query packages, keyed by name."""
    registry = {}
    for package in _list_query_packages():
        module = importlib.import_module(package)
        functions = inspect.getmembers(module, inspect.isfunction)
        registry |= {
            name: query
            for name, query in functions
            if query.__module__ == package and name[0] != "_"
        }
    return dict(sorted(registry.items()))


def cross_check_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, if any. It reads from views named after the input tables.

    A ``.sql`` file declares its dependencies in a ``-- uses:`` line; they are included as common table expressions.
    """
    sql_files = {
        entry.name.removesuffix(".sql"): entry
        for package in _list_query_packages()
        for entry in resources.files(package).iterdir()
        if entry.name.endswith(".sql")
    }
    if name not in sql_files:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(statement):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, statement)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _list_query_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    ]
