"""Running profiles built on Spark's stateful streaming aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, lit

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_finite,
    as_timestamp_ntz,
    as_number,
    col,
    cols,
    resolve_fields,
    require_columns,
    require_group_columns,
)
from colscope.functions.moments import shape_columns, summary_aggs
from colscope.functions.numbers import is_finite, round_columns
from colscope.operators.missing import count_missing, diagnose, graded
from colscope.operators.sketches import approx_fences
from colscope.streaming.copies import deduplicate_stream
from colscope.streaming.job import StreamJob
from colscope.streaming.tables import stream_table


def _create_upsert_job(
    updates: DataFrame,
    output_dir: str,
    name: str,
    keys: ColumnNames,
    large_state: bool = False,
) -> StreamJob:
    require_group_columns(keys)
    table = stream_table(updates.sparkSession, output_dir, name, keys)
    return StreamJob(updates, "update", table, table.upsert, large_state)


def running_diagnosis(
    df: DataFrame, output_dir: str, columns: ColumnNames | None = None
) -> StreamJob:
    """Publish each column's missingness severity and variable type after every micro-batch. The state is one row."""
    table = stream_table(df.sparkSession, output_dir, "diagnosis")
    return StreamJob(
        diagnose(df, columns).where(F.col("row_count") > 0),
        "complete",
        table,
        table.replace,
    )


def running_moments(
    df: DataFrame, key: str, column: str, by: ColumnNames, output_dir: str
) -> StreamJob:
    """Deduplicate by ``key``, then upsert each changed group's row count and the moments of its finite values."""
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    require_columns(df, [key, *by])
    group_stats = (
        deduplicate_stream(
            df.select(col(key), *cols(by), as_finite(field).alias("_value")), key
        )
        .groupBy(*cols(by))
        .agg(count(lit(1)).alias("row_count"), *summary_aggs("_value"))
        .withColumns(shape_columns())
        .withColumns(round_columns("skewness", "kurtosis"))
        .drop("m2", "m3", "m4", "value_range", "stddev")
    )
    return _create_upsert_job(group_stats, output_dir, "moments", by, large_state=True)


def running_daily_profile(
    df: DataFrame, column: str, time_column: str, by: ColumnNames, output_dir: str
) -> StreamJob:
    """Upsert a profile per group and event-time day. Late rows always update their day, with no lateness limit."""
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    (time_field,) = resolve_fields(df, [time_column], ColumnKind.TEMPORAL)
    finite_value = as_finite(field)
    daily_stats = df.groupBy(
        *cols(by), as_timestamp_ntz(time_field).cast("date").alias("day")
    ).agg(
        count(lit(1)).alias("row_count"),
        count_missing(field).alias("missing_count"),
        count_if(~is_finite(as_number(field))).alias("infinite_count"),
        F.min(finite_value).alias("min_value"),
        avg(finite_value).alias("mean"),
        F.max(finite_value).alias("max_value"),
    )
    stat_columns = (
        "row_count",
        "missing_count",
        "infinite_count",
        "severity",
        "min_value",
        "mean",
        "max_value",
    )
    return _create_upsert_job(
        graded(daily_stats).select(*cols(by), "day", *stat_columns),
        output_dir,
        "daily_profile",
        [*by, "day"],
    )


def running_quartiles(
    df: DataFrame, column: str, by: ColumnNames, output_dir: str
) -> StreamJob:
    """Upsert each changed group's approximate quartiles and outlier fences. The state is a small sketch per group."""
    return _create_upsert_job(
        approx_fences(df, column, by), output_dir, "quartiles", by
    )
