"""Discover the library's queries and the reference SQL that defines their expected results.

A query is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries`` module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ["cleaning", "star", "plans", "reports", "journeys", "models", "streaming"]


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"shoptrail.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Callable) -> str | None:
    """Return the equivalent DuckDB SQL over the input tables, or None for estimates and models."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
