"""Incrementally updated profiles. Each load is identified by name and applied only once."""

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    col,
    cols,
    resolve_fields,
    finite_sql,
    require_columns,
)
from colscope.functions.moments import cumulative_summaries, shape_columns, summary_aggs
from colscope.functions.numbers import round_columns
from colscope.functions.times import period_start
from colscope.operators.columnwise import aggregate_columns
from colscope.operators.profile import brief_profile
from colscope.sources.store import StoredTable, output_table

DAILY_PROFILE_SCHEMA = """
    day date, column_name string, row_count bigint, missing_count bigint, distinct_count bigint, median double
"""
LOAD_SUMMARIES_SCHEMA = """
    load_start date, column_name string,
    summary struct<value_count bigint, min_value double, max_value double, mean double, m2 double, m3 double, m4 double>
"""


def split_by_quarter(
    df: DataFrame, arrival_column: str
) -> Iterator[tuple[dt.date, DataFrame]]:
    """Split a DataFrame by calendar quarter of arrival, yielding each quarter's start date and rows."""
    (field,) = resolve_fields(df, [arrival_column], ColumnKind.TEMPORAL)
    arrival_date = as_timestamp_ntz(field).cast("date")
    quarters = (
        df.where(arrival_date.isNotNull())
        .select(period_start(arrival_date, "quarter"))
        .distinct()
        .collect()
    )
    for (start_date,) in sorted(quarters):
        yield start_date, df.where(
            (arrival_date >= lit(start_date))
            & (arrival_date < add_months(lit(start_date), 3))
        )


@dataclass(frozen=True)
class DailyProfile:
    """An exact profile of ``columns`` per day of ``time`` that handles late-arriving and duplicate rows.

    Exact medians need all of a day's values, so the profiled columns of every load are stored, sorted by day.
    Each load reads back only the affected days. Rows with the same ``key`` are assumed to be exact duplicates.
    """

    spark: SparkSession
    output_dir: str
    key: str
    time: str
    columns: ColumnNames

    @property
    def table(self) -> StoredTable:
        """The stored profile, with one row per ``day`` and ``column_name``."""
        return output_table(
            self.spark, self.output_dir, "daily_profile", ["day", "column_name"]
        )

    def read(self) -> DataFrame:
        """Read the current profile, covering all completed loads."""
        return self.table.read(schema=DAILY_PROFILE_SCHEMA)

    def add_load(self, load_df: DataFrame, load_name: str) -> None:
        """Recompute and upsert the profile for the days affected by a load. Completed loads are skipped."""
        if load_name in self.table.labels():
            return
        (time_field,) = resolve_fields(load_df, [self.time], ColumnKind.TEMPORAL)
        require_columns(load_df, self.columns)
        day = F.col("_day")
        projected_df = load_df.select(
            as_timestamp_ntz(time_field).cast("date").alias("_day"),
            col(self.key).alias("_key"),
            *cols(self.columns)
        )
        history_table = output_table(self.spark, self.output_dir, "rows")
        projected_df = history_table.append(
            projected_df.sortWithinPartitions(day), load_name
        )

        affected_days = [
            date for (date,) in projected_df.select(day).distinct().collect()
        ]
        is_affected = day.isin([date for date in affected_days if date is not None])
        affected_df = history_table.read(schema=projected_df.schema).where(
            is_affected | day.isNull() if None in affected_days else is_affected
        )
        profile_df = brief_profile(affected_df.distinct(), self.columns, ["_day"])
        count_columns = ("row_count", "missing_count", "distinct_count")
        self.table.upsert(
            profile_df.select(
                day.alias("day"), "column_name", *count_columns, "median"
            ),
            load_name,
        )


@dataclass(frozen=True)
class RunningMoments:
    """Cumulative moments of a table's finite values, computed from one stored summary per load and column."""

    spark: SparkSession
    output_dir: str
    columns: ColumnNames

    @property
    def summaries(self) -> StoredTable:
        """The stored summaries, whose size is independent of the input row count."""
        return output_table(self.spark, self.output_dir, "load_summaries")

    def add_load(self, load_df: DataFrame, start_date: dt.date) -> None:
        """Summarize the load starting on ``start_date``, unless it was already processed. No other load is read."""
        if start_date.isoformat() in self.summaries.labels():
            return
        fields = resolve_fields(load_df, self.columns, ColumnKind.NUMERIC)
        stats_df = aggregate_columns(
            load_df,
            fields,
            summary=lambda field: struct(*summary_aggs(finite_sql(field))),
        )
        summaries_df = stats_df.where(F.col("row_count") > 0).select(
            lit(start_date).alias("load_start"), "column_name", "summary"
        )
        self.summaries.append(summaries_df, start_date.isoformat())

    def history(self) -> DataFrame:
        """Return each column's cumulative statistics up to and including each load."""
        sorted_loads = sort_array(collect_list(struct("load_start", "summary"))).alias(
            "loads"
        )
        cumulative_by_load = arrays_zip(
            "loads.load_start", cumulative_summaries("loads.summary")
        )
        return (
            self.summaries.read(schema=LOAD_SUMMARIES_SCHEMA)
            .groupBy("column_name")
            .agg(sorted_loads)
            .select(
                "column_name", inline(cumulative_by_load).alias("load_start", "summary")
            )
            .select("load_start", "column_name", "summary.*")
            .withColumns(shape_columns())
            .withColumns(round_columns("skewness", "kurtosis"))
            .drop("m2", "m3", "m4", "value_range", "stddev")
        )
