"""Predefined queries over a warehouse directory.

Every public function in these modules takes ``(spark, folder)`` and returns a DataFrame. Plans never
modify the warehouse: those that update a table work on a scratch copy. Where a plan can be expressed
in SQL, the equivalent DuckDB query is defined next to it as ``<NAME>_SQL`` and the tests compare the results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "files",
    "ranking",
    "credits",
    "ratings",
    "tagging",
    "answers",
    "catalog",
    "tags",
    "search",
    "vectors",
    "learning",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    plans = {}
    for module_name in _MODULES:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for plan_name, plan in vars(module).items():
            if (
                inspect.isfunction(plan)
                and plan.__module__ == module.__name__
                and not plan_name.startswith("_")
            ):
                plans[plan_name] = plan
    return plans
