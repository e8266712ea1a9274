"""Build or write a report for one table, or profile a directory of tables into a resumable store."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from colscope.functions.columns import ColumnNames, cols, resolve_fields
from colscope.functions.labels import severity
from colscope.functions.numbers import rounded_percentage
from colscope.operators.profile import DEFAULT_MAX_COLUMNS, brief_profile, profile
from colscope.plans.parallel import run_in_parallel
from colscope.plans.staging import stage
from colscope.sources.store import output_table, publish_all
from colscope.sources.tables import read_path, read_table, table_names

CATALOG_COLUMNS = (
    "row_count",
    "missing_count",
    "distinct_count",
    "top_count",
    "min_value",
    "mean",
    "max_value",
)


class Report(NamedTuple):
    """A table's full profile, missing-value overview and column diagnosis, each with a ``table_name`` column."""

    profile: DataFrame
    overview: DataFrame
    diagnosis: DataFrame

    def summary(self) -> DataFrame:
        """Join each column's diagnosis with the overview, whose missing percentage becomes ``table_missing_pct``."""
        totals_df = self.overview.drop("column_count").withColumnRenamed(
            "missing_pct", "table_missing_pct"
        )
        return self.diagnosis.join(broadcast(totals_df), "table_name").orderBy(
            "position"
        )


def report(
    df: DataFrame,
    name: str = "DataFrame",
    columns: ColumnNames | None = None,
    *,
    order_by: str | None = None,
    max_columns: int = DEFAULT_MAX_COLUMNS,
    allow_wide: bool = False,
) -> Report:
    """Build a report for any DataFrame in a single scan. The overview and diagnosis are derived from the profile.

    Raises ``ValueError`` if more than ``max_columns`` columns are selected and ``allow_wide`` is not set.
    """
    column_count = len(resolve_fields(df, columns))
    if column_count > max_columns and not allow_wide:
        raise ValueError(
            f"{name} has {column_count} columns; more than {max_columns} need allow_wide"
        )
    table_name = lit(name).alias("table_name")
    profile_df = stage(
        profile(df, columns, order_by=order_by, allow_wide=True, read_once=True).select(
            table_name, "*"
        )
    ).table
    cell_count, missing_cells = (
        coalesce(F.sum(count_col), lit(0))
        for count_col in ("row_count", "missing_count")
    )
    overview_df = profile_df.agg(
        table_name,
        (F.max("row_count") if column_count else lit(df.count()).cast("long")).alias(
            "row_count"
        ),
        lit(column_count).alias("column_count"),
        cell_count.alias("cell_count"),
        missing_cells.alias("missing_cells"),
        rounded_percentage(missing_cells, cell_count).alias("missing_pct"),
    )
    severity_col = severity(col("missing_pct")).alias("severity")
    diagnosis_df = profile_df.select(
        "table_name",
        "column_name",
        "position",
        "variable_type",
        "missing_pct",
        severity_col,
    )
    return Report(profile_df, overview_df, diagnosis_df)


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type."""
    for actual_field, expected_field in zip(
        resolve_fields(df, expected.names), expected
    ):
        if actual_field.dataType != expected_field.dataType:
            raise TypeError(
                f"expected the column {expected_field.simpleString()}, found {actual_field.simpleString()}"
            )


def write_report(
    spark: SparkSession,
    input_path: str,
    table_name: str,
    output_dir: str,
    *,
    expected: StructType | None = None,
    order_by: str | None = None,
    file_format: str = "parquet",
    max_columns: int = DEFAULT_MAX_COLUMNS,
    allow_wide: bool = False,
) -> DataFrame:
    """Write a stored table's ``report`` as ``profile``, ``overview`` and ``diagnosis``, and return its summary.

    If an ``expected`` schema is given, validate its column names and types and report on those columns in that order.
    """
    df = read_path(spark, input_path, file_format)
    columns: ColumnNames = df.columns
    if expected is not None:
        check_schema(df, expected)
        columns = expected.names
        df = df.select(
            *cols(columns), *cols([name for name in df.columns if name not in columns])
        )
    table_report = report(
        df,
        table_name,
        columns,
        order_by=order_by,
        max_columns=max_columns,
        allow_wide=allow_wide,
    )
    return Report(**publish_all(output_dir, **table_report._asdict())).summary()


def profile_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: Iterable[str] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Profile all tables in a directory, or only ``tables``, into the ``profiles`` store and return its contents.

    Each profile is written as one atomic commit labeled with the table name, so the commits also track
    progress. Tables that are already profiled are skipped unless ``refresh`` is set, which overwrites
    only their rows.
    """
    store = output_table(spark, output_dir, "profiles")
    completed = set() if refresh else store.labels()
    names = table_names(spark, data_dir) if tables is None else dict.fromkeys(tables)

    def write_profile(name: str) -> None:
        df = read_table(spark, data_dir, name)
        position = (
            array_position(lit(df.columns), col("column_name"))
            .cast("int")
            .alias("position")
        )
        profile_df = brief_profile(df, with_quartiles=False)
        store.append(
            profile_df.select(
                lit(name).alias("table_name"), "column_name", position, *CATALOG_COLUMNS
            ),
            name,
        )

    run_in_parallel(
        spark,
        *(partial(write_profile, name) for name in names if name not in completed),
    )
    return store.read()
