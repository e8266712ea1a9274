"""Rolling outlier detection: each day's fences come from the exact quartiles of a trailing window."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    resolve_fields,
)
from colscope.functions.numbers import outlier_side
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.quantiles import quantile_index_range, quartiles, rank_values
from colscope.plans.joins import null_safe_join
from colscope.plans.ordered import log_scale_position
from colscope.plans.staging import stage

# Minimum number of buckets per log-scale unit in the initial ranking of trailing windows.
MIN_BANDS = 16


def trailing_outliers(
    df: DataFrame, column: str, time: str, by: ColumnNames = (), days: int = 28
) -> DataFrame:
    """Count each day's outliers against exact fences from the preceding ``days`` calendar days.

    Returns one row per group and ``day`` with finite values. The fences and ``outlier_count`` are null when the
    window is empty.
    """
    if days < 1:
        raise ValueError("the window must cover at least one day")
    (time_field,) = resolve_fields(df, [time], ColumnKind.TEMPORAL)
    dated_df = df.withColumn("_day", as_timestamp_ntz(time_field).cast("date")).where(
        col("_day").isNotNull()
    )
    daily_freq = compute_frequencies(
        dated_df, resolve_fields(df, [column], ColumnKind.NUMERIC), [*by, "_day"]
    ).finite()
    daily_freq = daily_freq.where(col("value").isNotNull()).staged()

    fences = quartiles(_trailing_windows(daily_freq, days)).withColumnRenamed(
        "value_count", "window_count"
    )
    is_outlier = outlier_side(col("value")).isNotNull()
    counts = (
        daily_freq.beside(
            fences.select(*daily_freq.keys, "window_count", "low_fence", "high_fence")
        )
        .groupBy(*daily_freq.keys)
        .agg(
            F.sum("freq").alias("value_count"),
            coalesce(F.max("window_count"), lit(0)).alias("window_count"),
            *(F.max(name).alias(name) for name in ("low_fence", "high_fence")),
            F.sum(when(is_outlier, col("freq")).when(col("window_count") > 0, 0)).alias(
                "outlier_count"
            ),
        )
    )
    stat_columns = (
        "value_count",
        "window_count",
        "low_fence",
        "high_fence",
        "outlier_count",
    )
    return (
        daily_freq.named(counts, *stat_columns)
        .drop("column_name")
        .withColumnRenamed("_day", "day")
    )


def _trailing_windows(daily_freq: Frequencies, days: int) -> Frequencies:
    """Build a compact frequency table per day that yields the exact fences of that day's trailing window.

    Exploding every value into each of its windows would multiply the data by ``days``, so only coarse bucket
    counts are exploded. These identify the few buckets that contain a window's quartiles, which are expanded to
    their values; every other bucket is represented by its minimum. Finer buckets mean more counts and fewer
    values to replicate, and the two costs balance near the square root of the number of values per day.
    """
    keys = daily_freq.keys
    day_key = daily_freq.keys[len(daily_freq.by) - 1]
    lag = explode(sequence(lit(1), lit(days)))
    values_per_day = daily_freq.size // max(
        daily_freq.table.select(*keys).distinct().count(), 1
    )
    buckets_per_unit = max(MIN_BANDS, math.isqrt(values_per_day) // 3)
    bucketed_df = daily_freq.table.withColumn(
        "band", floor(log_scale_position(col("value")) * buckets_per_unit)
    )
    bucket_aggs = [F.min("value").alias("value"), F.sum("freq").alias("freq")]
    buckets = (
        bucketed_df.groupBy(*keys, "band")
        .agg(*bucket_aggs)
        .withColumn("lag", lag)
        .withColumn(day_key, date_add(day_key, "lag"))
        .groupBy(*keys, "band")
        .agg(*bucket_aggs)
    )
    buckets = rank_values(
        Frequencies(buckets, daily_freq.fields, daily_freq.by), carried=["band"]
    )
    contains_quartile = lit(1).between(*quantile_index_range(4)) | lit(3).between(
        *quantile_index_range(4)
    )
    buckets = stage(
        buckets.select(
            *keys, "band", "value", "freq", contains_quartile.alias("decisive")
        )
    ).table

    lookup_keys = (
        buckets.where("decisive")
        .select(*keys, "band", col(day_key).alias("window_day"), lag.alias("lag"))
        .withColumn(day_key, date_sub(day_key, "lag"))
    )
    expanded_df = null_safe_join(
        bucketed_df, lookup_keys, [*keys, "band"], "inner"
    ).withColumn(day_key, col("window_day"))
    columns = [*keys, "value", "freq"]
    table = expanded_df.select(*columns).unionByName(
        buckets.where("NOT decisive").select(*columns)
    )
    return Frequencies(table, daily_freq.fields, daily_freq.by)
