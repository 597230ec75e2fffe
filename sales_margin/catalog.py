"""Discovery of named queries: public functions that take ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

NamedQuery = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "streaming", "models")
# Shared input helpers that match the query signature but are not queries.
_EXCLUDED_HELPERS = ("enriched_sales", "paid_sales")


def discover_queries() -> dict[str, NamedQuery]:
    """Return all named queries, keyed by function name and ordered by defining module."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"sales_margin.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_named_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def _is_named_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    has_query_signature = list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
    return has_query_signature and member.__name__ not in _EXCLUDED_HELPERS
