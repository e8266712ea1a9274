"""Skewness and kurtosis per column or group, and transforms that reduce skewness."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expm1,
    get,
    lit,
    log,
    log1p,
    posexplode,
    row_number,
    sqrt,
    try_divide,
    when,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    alias_group_columns,
    as_finite,
    resolve_fields,
    group_aliases,
    require_group_columns,
    restore_group_columns,
)
from colscope.functions.labels import shape_labels, skew_label
from colscope.functions.moments import (
    bounded_mean,
    shape_columns,
    summary_aggs,
    weighted_summary_aggs,
)
from colscope.functions.numbers import (
    nan_to_null,
    finite,
    is_finite,
    round_columns,
    round_statistic,
)
from colscope.operators.cells import (
    cells,
    column_name,
    lookup_by_column,
    add_placeholder_rows,
)
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.plans.joins import join_group_stats

TRANSFORMS = {"none": lambda value: value, "sqrt": sqrt, "log1p": log1p}

# Search range for the Box-Cox power, and the number of grid points evaluated per pass.
POWER_RANGE, POWERS_PER_PASS = (-3.0, 3.0), 21


def moment_profile(
    df: DataFrame, columns: ColumnNames | None = None, finite_only: bool = False
) -> DataFrame:
    """Return the min, max, mean, dispersion and labelled shape of each numeric column, rounded as in its profile.

    Infinities count as values: the min, max and mean may be infinite, and dispersion and shape are then null.
    ``finite_only`` excludes them. These statistics need no sort, so a single pass shuffles one row per task.
    """
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    stat_columns = ("min_value", "max_value", "mean", *shape_columns())
    all_finite = is_finite(col("min_value")) & is_finite(col("max_value"))
    mean = when(all_finite, col("mean")).otherwise(
        nan_to_null(col("min_value") + col("max_value"))
    )
    moments = {name: when(all_finite, col(name)) for name in ("m2", "m3", "m4")}
    return (
        add_placeholder_rows(cells(df, fields), fields)
        .withColumn("value", finite(col("value")) if finite_only else col("value"))
        .groupBy("column_no")
        .agg(*summary_aggs("value"))
        .withColumns({"mean": mean, **moments})
        .withColumns(shape_columns())
        .withColumns(shape_labels())
        .withColumns(round_columns(*stat_columns))
        .select(
            column_name(fields),
            "value_count",
            *stat_columns,
            "skew_label",
            "kurtosis_label",
        )
    )


def shape_by_group(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Return the mean, dispersion and labelled shape of each group's finite values.

    The first pass computes each group's mean and the second computes central moments, so values near a
    billion are summarised as precisely as values near zero. Neither pass sorts or builds a frequency table.
    """
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    require_group_columns(by)
    keys = group_aliases(by)
    values_df = df.select(*alias_group_columns(df, by), as_finite(field).alias("value"))
    group_means = values_df.groupBy(*keys).agg(bounded_mean("value").alias("centre"))
    return (
        join_group_stats(values_df, group_means, keys)
        .groupBy(*keys)
        .agg(*weighted_summary_aggs("value", "1", "centre"))
        .withColumns(shape_columns())
        .withColumns(shape_labels())
        .withColumns(round_columns("skewness", "kurtosis"))
        .select(
            *restore_group_columns(by),
            "value_count",
            "mean",
            "value_range",
            "variance",
            "skewness",
            "skew_label",
            "kurtosis",
            "kurtosis_label",
        )
    )


def skew_transforms(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Compare the shape of each column's finite, non-negative values under the identity, sqrt and log1p transforms.

    ``best`` marks the transform with the lowest absolute skewness, with ties going to the simplest.
    """
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    valid_value = when(col("value") >= 0, finite(col("value")))
    transformed = array(*(transform(valid_value) for transform in TRANSFORMS.values()))
    shape_stats = (
        add_placeholder_rows(cells(df, fields), fields)
        .select("column_no", posexplode(transformed).alias("scale", "value"))
        .groupBy("column_no", "scale")
        .agg(*summary_aggs("value"))
        .withColumns(shape_columns())
    )
    skewness_window = Window.partitionBy("column_no").orderBy(
        F.abs("skewness").asc_nulls_last(), "scale"
    )
    return shape_stats.select(
        column_name(fields),
        get(lit(list(TRANSFORMS)), col("scale")).alias("transform"),
        "value_count",
        round_statistic(col("skewness")).alias("skewness"),
        round_statistic(col("kurtosis")).alias("kurtosis"),
        skew_label(col("skewness")).alias("skew_label"),
        (row_number().over(skewness_window) == 1).alias("best"),
    )


def symmetrizing_power(
    df: DataFrame, columns: ColumnNames | None = None, precision: float = 0.001
) -> DataFrame:
    """Find the Box-Cox power that minimises the absolute skewness of each column's finite, positive values.

    Skewness increases with the power, so each pass runs a grid search on all columns at once and narrows to the
    interval where the sign changes. The power is null for a column with fewer than three distinct values.
    """
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    freq = compute_frequencies(df, fields).finite()
    freq = freq.with_table(freq.table.withColumn("log_value", log("value"))).staged()
    is_positive = col("log_value").isNotNull()
    value_count = F.sum(when(is_positive, col("freq")).otherwise(0))
    totals = freq.table.groupBy("column_no").agg(
        value_count.alias("value_count"),
        (count_if(is_positive) >= 3).alias("searchable"),
        try_divide(F.sum(col("log_value") * col("freq")), value_count).alias(
            "mean_log"
        ),
    )
    summary = sorted(totals.collect())
    mean_log = lookup_by_column([row.mean_log for row in summary], "double")
    log_freq = freq.table.where(
        is_positive & lookup_by_column([row.searchable for row in summary], "boolean")
    )
    log_freq = freq.with_table(
        log_freq.withColumn("log_value", col("log_value") - mean_log)
    )

    brackets = np.tile(POWER_RANGE, (len(fields), 1))
    while np.diff(brackets).max(initial=0.0) > precision:
        grid = np.linspace(brackets[:, 0], brackets[:, 1], POWERS_PER_PASS, axis=1)
        last_negative = np.full(len(fields), -1)
        left_skewed = _skewness_at(log_freq, grid).where(col("skewness") < 0)
        for column_no, trial in sorted(
            left_skewed.select("column_no", "trial").collect()
        ):
            last_negative[column_no - 1] = trial
        bracket_indices = np.clip(
            last_negative[:, None] + [0, 1], 0, POWERS_PER_PASS - 1
        )
        brackets = np.take_along_axis(grid, bracket_indices, axis=1)

    def get_trial_value(trial: int, name: str) -> Column:
        return F.max(when(col("trial") == trial, col(name)))

    comparison_powers = np.column_stack([np.ones(len(fields)), brackets.mean(axis=1)])
    power_stats = (
        _skewness_at(log_freq, comparison_powers)
        .groupBy("column_no")
        .agg(
            round_statistic(get_trial_value(0, "skewness")).alias("skewness_before"),
            get_trial_value(1, "power").alias("power"),
            round_statistic(get_trial_value(1, "skewness")).alias("skewness_after"),
        )
    )
    stats = join_group_stats(totals, power_stats, ["column_no"], at_most=len(fields))
    return freq.named(
        stats, "value_count", "skewness_before", "power", "skewness_after"
    )


def _skewness_at(log_freq: Frequencies, powers: np.ndarray) -> DataFrame:
    """Compute each column's Box-Cox skewness for every power in its row of ``powers``, indexed by ``trial``.

    The log values are mean-centred, which preserves skewness and keeps the transformed values near 0.
    """
    trial_powers = lookup_by_column(powers.tolist(), "array<double>")
    power = col("power")
    log_value = col("log_value")
    transformed = coalesce(try_divide(expm1(power * log_value), power), log_value)
    return (
        log_freq.table.select("*", posexplode(trial_powers).alias("trial", "power"))
        .withColumn("value", transformed)
        .groupBy("column_no", "trial")
        .agg(F.max(power).alias("power"), *weighted_summary_aggs("value", "freq", "0"))
        .select(
            "column_no", "trial", "power", shape_columns()["skewness"].alias("skewness")
        )
    )
