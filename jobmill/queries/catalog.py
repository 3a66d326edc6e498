"""Look up the built-in queries and their DuckDB reference SQL by name."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobmill.queries import (
    cleaning_steps,
    dashboard,
    database_steps,
    employers,
    feed,
    loading,
    modeling,
    quality,
    salaries,
    salary_steps,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    quality,
    salaries,
    dashboard,
    employers,
    feed,
    modeling,
    cleaning_steps,
    database_steps,
    salary_steps,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
