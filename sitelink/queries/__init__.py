"""Entry points for running each job on a dataset: a directory with one Parquet table per name in `sitelink.schemas`.

Each query takes (spark, data_dir) and returns a DataFrame. Any output is written to a new directory under
spark.checkpoint.dir; to choose the location, call the job in `sitelink.plans` or `sitelink.streaming`.
Each group has a matching `*_sql` module with the DuckDB reference queries used by the tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

GROUPS = (
    "builds",
    "crawl",
    "register",
    "checks",
    "links",
    "reports",
    "learned",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{group}") for group in GROUPS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
