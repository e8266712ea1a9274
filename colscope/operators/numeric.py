"""Exact summaries of numeric columns: central tendency, dispersion, shape and outliers, overall or by group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, floor, least, lit, try_divide, when
from pyspark.sql.types import IntegralType

from colscope.functions.columns import ColumnKind, ColumnNames, col, resolve_fields
from colscope.functions.labels import shape_labels, variable_type
from colscope.functions.moments import shape_columns, weighted_summary_aggs
from colscope.functions.numbers import (
    FENCE_TOLERANCE,
    finite,
    outlier_side,
    round_columns,
    rounded_percentage,
)
from colscope.operators.cells import all_whole
from colscope.operators.frequencies import (
    Frequencies,
    compute_frequencies,
    unaggregated_frequencies,
)
from colscope.operators.quantiles import with_quartiles_and_fences

SUMMARY_COLUMNS = (
    "mean",
    "median",
    "stddev",
    "min_value",
    "q1",
    "q3",
    "max_value",
    "iqr",
    "low_fence",
    "high_fence",
    "outlier_pct",
    "skewness",
    "kurtosis",
)
NUMERIC_PROFILE_COLUMNS = (
    "variable_type",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
    "value_range",
    "iqr",
    "variance",
    "stddev",
    "low_fence",
    "high_fence",
    "outlier_pct",
    "skewness",
    "skew_label",
    "kurtosis",
    "kurtosis_label",
)
_ORDER_STATISTICS = ("q1", "median", "q3", "iqr", "low_fence", "high_fence")
_MOMENT_STATISTICS = (
    "min_value",
    "mean",
    "max_value",
    "value_range",
    "variance",
    "stddev",
    "skewness",
    "kurtosis",
)


def _outlier_counts(side: Column) -> list[Column]:
    return [
        F.sum(when(side == tail, F.col("freq")).otherwise(0)).alias(f"{tail}_outliers")
        for tail in ("low", "high")
    ]


def compute_statistics(
    freq: Frequencies, tolerance: float = FENCE_TOLERANCE
) -> DataFrame:
    """Compute all numeric statistics for each group, without rounding.

    Quartiles are computed first. A second pass computes moments about the median and counts the values
    outside the fences. A group with no numeric values keeps its row, with ``value_count`` 0. The table should be
    staged or cheap to compute.
    """
    value = F.col("value")
    side = outlier_side(value, tolerance=tolerance)
    inlier_value = when(side.isNull(), value)
    values_df = with_quartiles_and_fences(freq).withColumn(
        "centre", coalesce(finite(F.col("median")), lit(0.0))
    )
    stats = values_df.groupBy(*freq.keys).agg(
        *weighted_summary_aggs("value", "freq", "centre"),
        *(F.max(name).alias(name) for name in _ORDER_STATISTICS),
        *_outlier_counts(side),
        F.min(inlier_value).alias("low_whisker"),
        F.max(inlier_value).alias("high_whisker"),
        all_whole().alias("all_whole"),
    )
    outlier_count = F.col("low_outliers") + F.col("high_outliers")
    outlier_pct = try_divide(100.0 * outlier_count, F.col("value_count"))
    return stats.withColumns(
        {**shape_columns(), "outlier_count": outlier_count, "outlier_pct": outlier_pct}
    )


def formatted_statistics(freq: Frequencies) -> DataFrame:
    """Run ``compute_statistics`` with zero fence tolerance, add shape labels, then round for display."""
    rounded_columns = round_columns(*_ORDER_STATISTICS, *_MOMENT_STATISTICS)
    return (
        compute_statistics(freq, tolerance=0.0)
        .withColumns(shape_labels())
        .withColumns({**rounded_columns, "outlier_pct": bround("outlier_pct", 2)})
    )


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Return one row of fourteen exact, rounded statistics for a numeric column. Infinite values are included."""
    freq = compute_frequencies(
        df, resolve_fields(df, [column], ColumnKind.NUMERIC)
    ).staged()
    return formatted_statistics(freq).select(
        F.col("value_count").alias("present_count"), *SUMMARY_COLUMNS
    )


def numeric_profile(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Compute the numeric part of the profile, excluding modes, for all numeric columns at once.

    None of these statistics need distinct values, so values are not shuffled. The columns are scanned a few times
    instead; persist the input if it is expensive to compute.
    """
    freq = unaggregated_frequencies(df, resolve_fields(df, columns, ColumnKind.NUMERIC))
    type_label = variable_type(
        lit(ColumnKind.NUMERIC.value), F.col("all_whole"), lit(False)
    )
    stats = formatted_statistics(freq).withColumn("variable_type", type_label)
    return freq.named(
        stats, F.col("value_count").alias("present_count"), *NUMERIC_PROFILE_COLUMNS
    )


def grouped_summary(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Summarize a column's finite values by group. Only skewness and kurtosis are rounded."""
    freq = (
        compute_frequencies(df, resolve_fields(df, [column], ColumnKind.NUMERIC), by)
        .finite()
        .staged()
    )
    stats = compute_statistics(freq).withColumns(round_columns("skewness", "kurtosis"))
    return freq.named(stats, "value_count", *SUMMARY_COLUMNS).drop("column_name")


def outlier_summary(
    df: DataFrame, columns: ColumnNames | None = None, by: ColumnNames = ()
) -> DataFrame:
    """Compute each column's fences from its finite values and count low and high outliers, including infinities."""
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.NUMERIC), by
    ).staged()
    raw_value = F.col("number")
    values_df = with_quartiles_and_fences(
        freq.with_table(freq.table.withColumn("number", F.col("value"))).finite()
    )
    counts = values_df.groupBy(*freq.keys).agg(
        F.sum(when(raw_value.isNotNull(), F.col("freq")).otherwise(0)).alias(
            "value_count"
        ),
        *(F.max(name).alias(name) for name in ("low_fence", "high_fence")),
        *_outlier_counts(outlier_side(raw_value)),
    )
    outlier_pct = rounded_percentage(
        F.col("low_outliers") + F.col("high_outliers"), F.col("value_count")
    )
    stat_columns = (
        "value_count",
        "low_fence",
        "high_fence",
        "low_outliers",
        "high_outliers",
    )
    return freq.named(counts, *stat_columns, outlier_pct.alias("outlier_pct"))


def box_plots(df: DataFrame, column: str, by: ColumnNames = ()) -> DataFrame:
    """Compute box plot statistics for each group that has finite values. Whiskers are observed values."""
    freq = (
        compute_frequencies(df, resolve_fields(df, [column], ColumnKind.NUMERIC), by)
        .finite()
        .staged()
    )
    stats = compute_statistics(freq).where(F.col("value_count") > 0)
    stat_columns = (
        "value_count",
        "low_whisker",
        "q1",
        "median",
        "q3",
        "high_whisker",
        "low_outliers",
        "high_outliers",
    )
    return freq.named(stats, *stat_columns).drop("column_name")


def weighted_summary(
    df: DataFrame, column: str, weight: str, by: ColumnNames = ()
) -> DataFrame:
    """Summarize finite values using ``weight`` as a frequency weight, without replicating rows.

    Weights must be integers. Rows without a positive weight are excluded.
    """
    if not isinstance(resolve_fields(df, [weight])[0].dataType, IntegralType):
        raise TypeError(f"the weight {weight!r} must be an integer column")
    weighted_df = df.where(col(weight) > 0)
    freq = (
        compute_frequencies(
            weighted_df,
            resolve_fields(df, [column], ColumnKind.NUMERIC),
            by,
            weight=weight,
        )
        .finite()
        .staged()
    )
    return freq.named(
        compute_statistics(freq).where(F.col("value_count") > 0),
        F.col("value_count").alias("unit_count"),
        "mean",
        "stddev",
        "q1",
        "median",
        "q3",
        F.col("outlier_count").alias("outlier_units"),
    ).drop("column_name")


def histograms(
    df: DataFrame,
    columns: ColumnNames | None = None,
    bins: int = 20,
    by: ColumnNames = (),
) -> DataFrame:
    """Count finite values in equal-width bins between the whiskers, so that outliers do not distort the bin range.

    Low outliers go to bin -1 and high outliers to bin ``bins``. Empty bins are omitted.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    freq = (
        compute_frequencies(df, resolve_fields(df, columns, ColumnKind.NUMERIC), by)
        .finite()
        .staged()
    )
    bounds = compute_statistics(freq).select(*freq.keys, "low_whisker", "high_whisker")
    value = F.col("value")
    low = F.col("low_whisker")
    high = F.col("high_whisker")
    inlier_bin = coalesce(floor(try_divide(bins * (value - low), high - low)), lit(0))
    bin_index = (
        when(value < low, -1)
        .when(value > high, bins)
        .otherwise(least(inlier_bin, lit(bins - 1)))
    )
    counts = (
        freq.where(value.isNotNull())
        .beside(bounds)
        .groupBy(*freq.keys, bin_index.cast("int").alias("bin"))
        .agg(
            F.sum("freq").alias("freq"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return freq.named(counts, "bin", "freq", "min_value", "max_value")
