"""Session settings for performance tuning. They affect query plans, never results."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS_KEY = "spark.colscope.sliceRows"
BROADCAST_ROWS_KEY = "spark.colscope.broadcastRows"

# The JVM does not JIT-compile methods over 8,000 bytes. This option makes Spark split the generated code
# for projections above that limit, such as those with one expression per column of a wide table.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Per (session, option): the original value, followed by the override from each active context.
_option_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_options_lock = threading.Lock()


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of distinct values from one group that a single task may sort."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "250000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting per-group statistics."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit.

    Contexts in different threads may overlap. An option stays set until the last context using it exits.
    """
    applied_options = []
    try:
        with _options_lock:
            for name, value in options.items():
                stack = _option_stacks.get((spark, name)) or [
                    spark.conf.get(name, None)
                ]
                spark.conf.set(name, value)
                _option_stacks[spark, name] = [*stack, value]
                applied_options.append((name, value))
        yield
    finally:
        with _options_lock:
            for name, value in applied_options:
                _restore_option(spark, name, value)


def _restore_option(spark: SparkSession, name: str, value: str) -> None:
    stack = _option_stacks.pop((spark, name))
    del stack[-1 - stack[::-1].index(value)]
    if len(stack) > 1:
        _option_stacks[spark, name] = stack
    if stack[-1] is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, stack[-1])


def with_short_methods(job: Callable) -> Callable:
    """Decorate a function that takes a DataFrame so its Spark jobs run with ``CODEGEN_METHOD_LIMIT_CONF``."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs):
        with session_options(df.sparkSession, CODEGEN_METHOD_LIMIT_CONF):
            return job(df, *args, **kwargs)

    return wrapper
