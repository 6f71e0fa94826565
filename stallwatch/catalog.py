"""Discovery of named queries: public functions whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = (
    "stallwatch.plans",
    "stallwatch.streaming",
    "stallwatch.analysis",
    "stallwatch.models",
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
