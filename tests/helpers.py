"""Test helpers for comparing results, ignoring row order and floating-point error."""

import math
from collections.abc import Callable, Iterable
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from colscope.plans.settings import BROADCAST_ROWS_KEY, SLICE_ROWS_KEY, session_options
from colscope.sources.tables import create_small_df

# Low thresholds that force large-table plans (sliced groups and shuffle joins) on small tables.
LARGE_TABLE_CONF = {SLICE_ROWS_KEY: "40", BROADCAST_ROWS_KEY: "3"}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_dicts(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def _is_rounded(value: float) -> bool:
    return value == round(value, 4)


def values_match(actual, expected) -> bool:
    """Compare values, tolerating floating-point error and a last-digit difference of one from rounding ties."""
    if not (isinstance(actual, float) and isinstance(expected, (float, int))):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    tolerance = 1.01e-4 if _is_rounded(actual) and _is_rounded(expected) else 1e-9
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)


def assert_has(row: dict, **expected) -> None:
    """Assert that the given fields of a row have the expected values."""
    mismatches = {
        name: (row[name], value)
        for name, value in expected.items()
        if not values_match(row[name], value)
    }
    assert not mismatches, f"(actual, expected): {mismatches} in {row}"


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""

    def sort_key(row: dict) -> tuple:
        non_floats = [
            (name, repr(value))
            for name, value in sorted(row.items())
            if not isinstance(value, float)
        ]
        return non_floats, [
            f"{value:.6g}"
            for _, value in sorted(row.items())
            if isinstance(value, float)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert_has(actual_row, **expected_row)


def assert_near_quantile(
    values: list[float], estimates: dict[float, float], slack: float = 0.002
) -> None:
    """Assert that each quantile estimate has a relative rank error of at most ``slack``."""
    for probability, estimate in estimates.items():
        assert (
            sum(value < estimate for value in values)
            <= (probability + slack) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (probability - slack) * len(values) - 1
        )


def run_duckdb_sql(sql: str, data_dir: Path) -> list[dict]:
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a small DataFrame with several partitions, to exercise the merging of partial results."""
    return create_small_df(spark, list(rows), schema).repartition(partitions)


def df_from_columns(spark: SparkSession, columns: dict[str, Iterable]) -> DataFrame:
    """Create a DataFrame from a ``"name type": values`` mapping, padding shorter columns with nulls."""
    return table(spark, ", ".join(columns), zip_longest(*columns.values()))


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, last shuffle first."""

    def collect_counts(node) -> list[int]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if name == "Exchange"
            else []
        )
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the file bytes Spark reads during ``action``. Vectored reads are not counted, so they are disabled."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    with session_options(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return get_total_bytes_read() - bytes_before
