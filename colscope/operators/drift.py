"""Data drift metrics, computed month over month or against a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    resolve_fields,
)
from colscope.functions.numbers import is_finite, percentage
from colscope.functions.times import period_start
from colscope.operators.cells import cells, column_name, add_placeholder_rows
from colscope.operators.profile import brief_profile
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import running_totals
from colscope.plans.staging import Staged, stage

PERIODS = ("base", "current")


def monthly_drift(
    df: DataFrame, time_column: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute each numeric column's monthly missingness, median and IQR, with month-over-month changes.

    ``median_shift`` is the change in the median divided by the previous month's interquartile range.
    """
    names = [field.name for field in resolve_fields(df, columns, ColumnKind.NUMERIC)]
    (time_field,) = resolve_fields(df, [time_column], ColumnKind.TEMPORAL)
    with_month = df.withColumn(
        "_month", period_start(as_timestamp_ntz(time_field), "month")
    )
    monthly_stats = brief_profile(with_month, names, ["_month"]).select(
        col("_month").alias("month"),
        "column_name",
        "row_count",
        percentage(col("missing_count"), col("row_count")).alias("missing_pct"),
        "median",
        (col("q3") - col("q1")).alias("iqr"),
    )
    window = Window.partitionBy("column_name").orderBy("month")

    def lag_one_month(name: str) -> Column:
        return when(
            lag("month").over(window) == add_months("month", -1), lag(name).over(window)
        )

    return monthly_stats.withColumns(
        {
            "missing_pct_change": col("missing_pct") - lag_one_month("missing_pct"),
            "median_shift": try_divide(
                col("median") - lag_one_month("median"), lag_one_month("iqr")
            ),
        }
    )


def _count_by_period(
    df: DataFrame,
    fields: Sequence[StructField],
    in_baseline: Column,
    slot: str,
    condition: Column,
) -> Staged:
    """Count each value's occurrences in the baseline (``base``) and in all other rows (``current``)."""
    cells_df = cells(
        df, fields, in_baseline.eqNullSafe(True).alias("in_baseline")
    ).where(condition)
    base = count_if("in_baseline")
    current = count_if(~col("in_baseline"))
    return stage(
        cells_df.groupBy("column_no", slot).agg(
            base.alias("base"), current.alias("current")
        )
    )


def category_drift(
    df: DataFrame, in_baseline: Column, columns: ColumnNames | None = None
) -> DataFrame:
    """Compare category frequencies and shares between baseline and other rows, flagging new and removed categories.

    ``column_distance`` is the total variation distance between the column's two distributions.
    """
    fields = resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    counts = _count_by_period(
        df, fields, in_baseline, "text", col("text").isNotNull()
    ).table
    totals = counts.groupBy("column_no").agg(
        *(F.sum(period).alias(f"{period}_total") for period in PERIODS)
    )
    shares = join_group_stats(
        counts, totals, ["column_no"], at_most=len(fields)
    ).withColumns(
        {
            f"{period}_share": coalesce(try_divide(period, f"{period}_total"), lit(0.0))
            for period in PERIODS
        }
    )
    distance = F.sum(F.abs(col("base_share") - col("current_share"))) / 2
    distances = shares.groupBy("column_no").agg(distance.alias("column_distance"))
    status = (
        when(col("base") == 0, "new")
        .when(col("current") == 0, "gone")
        .otherwise("kept")
    )
    return join_group_stats(
        shares, distances, ["column_no"], at_most=len(fields)
    ).select(
        column_name(fields),
        col("text").alias("value"),
        *(col(period).alias(f"{period}_freq") for period in PERIODS),
        status.alias("status"),
        "base_share",
        "current_share",
        "column_distance",
    )


def distribution_distance(
    df: DataFrame, in_baseline: Column, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic for finite values in baseline versus other rows."""
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    counts = _count_by_period(df, fields, in_baseline, "value", is_finite(col("value")))
    cumulative_counts = running_totals(
        counts.table, counts.size, ["column_no"], "value", PERIODS
    )
    base_cdf, current_cdf = (
        try_divide(col(f"{period}_before") + col(period), f"{period}_total")
        for period in PERIODS
    )
    distances = (
        add_placeholder_rows(cumulative_counts, fields)
        .groupBy("column_no")
        .agg(
            *(
                coalesce(F.max(f"{period}_total"), lit(0)).alias(f"{period}_count")
                for period in PERIODS
            ),
            F.max(F.abs(base_cdf - current_cdf)).alias("distance"),
        )
    )
    return distances.select(
        column_name(fields), "base_count", "current_count", "distance"
    )
