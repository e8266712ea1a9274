"""Helpers for running independent Spark jobs concurrently on the cluster."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CONCURRENT_JOBS = 6

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run the tasks in threads that inherit the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def for_each_table(
    tables: Mapping[str, DataFrame],
    operator: Callable[[DataFrame], DataFrame],
    label: str = "table_name",
) -> DataFrame:
    """Apply an operator to each table and union the results, with the table name in the ``label`` column."""
    if not tables:
        raise ValueError("expected at least one table")
    spark = next(iter(tables.values())).sparkSession
    results = run_in_parallel(spark, *(partial(operator, df) for df in tables.values()))
    return union_all(
        result.select(lit(name).alias(label), "*")
        for name, result in zip(tables, results)
    )
