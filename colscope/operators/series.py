"""Time series profiling: sampling intervals, gaps and runs of missing values.

Both operators use ``running_totals``, so a series of any length is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    alias_group_columns,
    as_timestamp_ntz,
    resolve_fields,
    group_aliases,
    is_missing,
    require_group_columns,
)
from colscope.functions.times import seconds_between
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import running_totals
from colscope.plans.staging import stage


def _timestamped_rows(
    df: DataFrame, time: str, by: ColumnNames, *columns: Column
) -> DataFrame:
    (field,) = resolve_fields(df, [time], ColumnKind.TEMPORAL)
    require_group_columns(by)
    rows = df.select(
        *alias_group_columns(df, by), as_timestamp_ntz(field).alias("moment"), *columns
    )
    return rows.where(col("moment").isNotNull())


def time_coverage(df: DataFrame, time: str, by: ColumnNames) -> DataFrame:
    """Return each series' time range, usual and longest step in seconds, and gap count, over distinct timestamps.

    The usual step is the most frequent interval, with ties going to the shortest. A gap is any longer interval.
    """
    keys, step = group_aliases(by), col("step")
    timestamps = stage(_timestamped_rows(df, time, by).distinct(), columnar=True)
    step_counts = stage(
        running_totals(timestamps.table, timestamps.size, keys, "moment")
        .groupBy(*keys, seconds_between(col("previous"), col("moment")).alias("step"))
        .agg(
            count(lit(1)).alias("times"),
            F.min("moment").alias("min_time"),
            F.max("moment").alias("max_time"),
        )
    )
    step_mode = min_by(step, struct(-col("times"), step)).alias("usual")
    modes_df = step_counts.table.where(step.isNotNull()).groupBy(*keys).agg(step_mode)
    coverage = (
        join_group_stats(step_counts.table, modes_df, keys, at_most=step_counts.size)
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("time_count"),
            F.min("min_time").alias("min_time"),
            F.max("max_time").alias("max_time"),
            F.max("usual").cast("double").alias("usual_step_s"),
            F.max(step).cast("double").alias("longest_step_s"),
            F.sum(when(step > col("usual"), col("times")).otherwise(0)).alias(
                "gap_count"
            ),
        )
    )
    return coverage.withColumnsRenamed(dict(zip(keys, by)))


def missing_runs(df: DataFrame, column: str, time: str, by: ColumnNames) -> DataFrame:
    """Find each series' outages: maximal runs of consecutive timestamps at which every value is missing.

    Uses a gaps-and-islands grouping: the number of preceding timestamps with a value is constant within a run,
    so it serves as the run ID. A run is ``ongoing`` if no later timestamp has a value.
    """
    (field,) = resolve_fields(df, [column])
    keys = group_aliases(by)
    rows = _timestamped_rows(
        df, time, by, (~is_missing(field)).cast("long").alias("saved")
    )
    timestamps = stage(
        rows.groupBy(*keys, "moment").agg(F.max("saved").alias("saved")), columnar=True
    )
    runs = (
        running_totals(timestamps.table, timestamps.size, keys, "moment", ["saved"])
        .where(col("saved") == 0)
        .groupBy(*keys, "saved_before")
        .agg(
            F.min("moment").alias("run_start"),
            F.max("moment").alias("run_end"),
            count(lit(1)).alias("run_length"),
            (col("saved_before") == F.max("saved_total")).alias("ongoing"),
        )
    )
    return runs.drop("saved_before").withColumnsRenamed(dict(zip(keys, by)))
