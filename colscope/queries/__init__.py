"""Predefined queries over a retail chain's tables. Each takes a SparkSession and a data directory.

Queries choose the tables and columns and delegate to the generic operators and jobs. Those that write
output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

TOPICS = (
    "profiles",
    "numbers",
    "values",
    "gaps",
    "fences",
    "intake",
    "monitoring",
    "streams",
    "estimates",
    "learned",
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_equivalent_sql(name: str) -> bool:
    """Return whether the named query has a SQL equivalent. Approximate and model-based queries do not."""
    return files(__name__).joinpath("sql", f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. It expects views named after the tables."""
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
