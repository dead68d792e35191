"""Discovery of jobs and their SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

WATER_PACKAGES = ("plans", "streaming")

_PACKAGE = Path(__file__).parent
_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)}}")


def jobs(
    packages: Sequence[str] = WATER_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in the given subpackages, keyed by name.

    A job is a public function in a ``jobs`` module whose first two parameters are ``spark`` and ``source``.
    """
    jobs_by_name = {}
    walkers = (
        pkgutil.walk_packages([str(_PACKAGE / package)], f"{__package__}.{package}.")
        for package in packages
    )
    module_names = [module.name for walker in walkers for module in walker]
    for module in (
        importlib.import_module(name) for name in module_names if name.endswith(".jobs")
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "source"]:
                jobs_by_name[name] = function
    return jobs_by_name


def list_sql_files() -> dict[str, Path]:
    """Return the ``.sql`` files that define expected job output as DuckDB queries over the raw tables."""
    return {path.stem: path for path in sorted(_PACKAGE.rglob("*.sql"))}


def build_sql_query(name: str) -> str:
    """Build a single query from a SQL definition, resolving its ``{{name}}`` references as CTEs."""
    sql_files = list_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in _REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = _REFERENCE_PATTERN.sub(r"\1", sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
