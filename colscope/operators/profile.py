"""Column profiling: the full profile, and cheaper variants that compute a subset of its statistics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, try_divide, when
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    cols,
    resolve_fields,
    kind_of,
    require_columns,
)
from colscope.functions.labels import variable_type
from colscope.functions.numbers import finite, rounded_percentage
from colscope.functions.text import has_ordinal_keyword
from colscope.functions.times import format_duration
from colscope.operators.cells import (
    column_kind,
    lookup_by_column,
    format_column_timestamp,
)
from colscope.operators.columnwise import aggregate_columns
from colscope.operators.frequencies import Frequencies, base_counts, compute_frequencies
from colscope.operators.long_text import restore_top_values
from colscope.operators.modes import (
    MinMaxAggregate,
    compute_modes,
    summarize_frequencies,
)
from colscope.operators.numeric import formatted_statistics
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import null_safe_join, split_hot_keys
from colscope.plans.parallel import run_in_parallel, union_all

# By default, profiling more columns than this requires allow_wide=True.
DEFAULT_MAX_COLUMNS = 20

COUNT_COLUMNS = (
    "position",
    "storage_type",
    "row_count",
    "present_count",
    "missing_count",
    "missing_pct",
    "distinct_count",
)
PROFILE_COLUMNS = (
    *COUNT_COLUMNS,
    "variable_type",
    "min_value",
    "q1",
    "median",
    "mean",
    "q3",
    "max_value",
    "mode_label",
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
    "top_value",
    "top_count",
    "top_pct",
    "min_time",
    "max_time",
    "time_span",
)

log = logging.getLogger(__name__)


def profile(
    df: DataFrame,
    columns: ColumnNames | None = None,
    *,
    by: ColumnNames = (),
    order_by: str | None = None,
    max_columns: int = DEFAULT_MAX_COLUMNS,
    allow_wide: bool = False,
    top_for_numbers: bool = False,
    read_once: bool = False,
) -> DataFrame:
    """Profile each column: type, missingness, central tendency, dispersion, shape, outliers, modes and time span.

    Returns one row per column, in schema order, and per group if ``by`` is given. All statistics are
    exact; those that do not apply are null, and nested columns get only counts. All columns share one
    scan of the input. Without groups, long strings are counted by their hashes and re-read if they turn out
    to be a top value; ``read_once`` shuffles the full strings instead.

    Ties between modes are broken by first occurrence in ``order_by``, then by smallest value. With more
    than ``max_columns`` columns and no ``allow_wide``, nothing is read and the profile is empty.
    ``top_for_numbers`` gives numeric columns the ``top_*`` fields that categorical and temporal columns always have.
    """
    fields = [
        field
        for field in resolve_fields(df, columns)
        if columns is not None or field.name not in by
    ]
    if len(fields) > max_columns and not allow_wide:
        log.warning(
            "not profiling %d columns: the limit is %d without allow_wide",
            len(fields),
            max_columns,
        )
        fields = []

    hash_long_text = not (read_once or by) and ColumnKind.CATEGORICAL in map(
        kind_of, fields
    )
    freq = compute_frequencies(df, fields, by, order_by, tokens=hash_long_text).staged()

    def compute_mode_stats() -> DataFrame:
        timestamp = col("moment")
        mode_stats = compute_modes(
            freq,
            ordinal=_ordinal_keyword_aggregate(),
            earliest=(F.min, timestamp),
            latest=(F.max, timestamp),
        )
        return (
            restore_top_values(mode_stats, freq, df, order_by)
            if hash_long_text
            else mode_stats
        )

    numeric_freq = freq.where(col("value").isNotNull())
    mode_stats, numeric_stats = run_in_parallel(
        df.sparkSession, compute_mode_stats, lambda: formatted_statistics(numeric_freq)
    )
    stats = null_safe_join(
        mode_stats, numeric_stats if by else broadcast(numeric_stats), freq.keys
    )

    kind = column_kind(fields)
    is_numeric = kind == ColumnKind.NUMERIC.value
    is_nested = kind == ColumnKind.NESTED.value
    has_top = ~is_nested if top_for_numbers else ~is_nested & ~is_numeric
    stats = stats.withColumns(
        {
            **_schema_columns(df, freq),
            "variable_type": variable_type(kind, col("all_whole"), col("ordinal")),
            "mode_label": when(is_numeric, col("mode_label")).when(
                has_top, col("top_value")
            ),
            "top_value": when(has_top, col("top_value")),
            "top_count": when(has_top, col("top_count")),
            "top_pct": when(has_top, _top_pct()),
            **_time_range_columns(fields),
        }
    )
    sorted_df = freq.named(stats, *PROFILE_COLUMNS).orderBy(*cols(by), "position")
    # The limit lets Spark use a top-K sort, avoiding the sampling and shuffle of a global sort.
    return sorted_df if by else sorted_df.limit(len(fields))


def _ordinal_keyword_aggregate() -> MinMaxAggregate:
    return F.max, has_ordinal_keyword("text")


def _schema_columns(df: DataFrame, freq: Frequencies) -> dict[str, Column]:
    """Return schema metadata and derived columns for ``base_counts``. Nested columns get a null ``distinct_count``."""
    positions = {name: position for position, name in enumerate(df.columns, 1)}
    is_comparable = lookup_by_column(
        [kind_of(field) is not ColumnKind.NESTED for field in freq.fields], "boolean"
    )
    return {
        "position": lookup_by_column(
            [positions[field.name] for field in freq.fields], "int"
        ),
        "storage_type": lookup_by_column(
            [field.dataType.simpleString() for field in freq.fields]
        ),
        "missing_pct": rounded_percentage(col("missing_count"), col("row_count")),
        "distinct_count": when(is_comparable, col("distinct_count")),
    }


def _time_range_columns(fields: Sequence[StructField]) -> dict[str, Column]:
    earliest = col("earliest")
    latest = col("latest")
    return {
        "min_time": format_column_timestamp(earliest, fields),
        "max_time": format_column_timestamp(latest, fields),
        "time_span": format_duration(earliest, latest),
    }


def _top_pct() -> Column:
    return rounded_percentage(col("top_count"), col("present_count"))


def column_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return each column's storage type, base counts and whether it uniquely identifies every row (``is_key``)."""
    freq = compute_frequencies(df, resolve_fields(df, columns), tokens=True)
    counts = (
        freq.table.groupBy(*freq.keys)
        .agg(*base_counts())
        .withColumns(_schema_columns(df, freq))
    )
    is_key = (col("row_count") > 0) & col("distinct_count").eqNullSafe(col("row_count"))
    return freq.named(counts, *COUNT_COLUMNS, is_key.alias("is_key"))


def categorical_profile(
    df: DataFrame,
    columns: ColumnNames | None = None,
    by: ColumnNames = (),
    order_by: str | None = None,
    *,
    small_groups: bool = False,
) -> DataFrame:
    """Return each categorical column's type, counts and most frequent value. Full strings are compared exactly.

    ``small_groups`` hints that most groups have only a few rows; it changes the plan but not the result. Partial
    aggregation would barely reduce such data, so rows are shuffled by group, once instead of three times.
    Hot keys are detected by scanning the group columns, and their rows stay distributed across tasks.
    """
    fields = resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    if by and small_groups:
        require_columns(df, by)
        hot_df, remaining_df = split_hot_keys(df, by)
        freq = compute_frequencies(
            remaining_df, fields, by, order_by, whole_groups=True
        )
        hot_freq = compute_frequencies(hot_df, fields, by, order_by)
        stats = union_all(
            summarize_frequencies(subset, ordinal=_ordinal_keyword_aggregate())
            for subset in (freq, hot_freq)
        )
    elif by:
        freq = compute_frequencies(df, fields, by, order_by)
        stats = summarize_frequencies(freq, ordinal=_ordinal_keyword_aggregate())
    else:
        freq = compute_frequencies(df, fields, order_by=order_by, tokens=True).staged()
        stats = restore_top_values(
            compute_modes(freq, ordinal=_ordinal_keyword_aggregate()),
            freq,
            df,
            order_by,
        )
    return freq.named(
        stats,
        "present_count",
        "missing_count",
        "distinct_count",
        variable_type(
            lit(ColumnKind.CATEGORICAL.value), lit(False), col("ordinal")
        ).alias("variable_type"),
        "top_value",
        "top_count",
        "mode_count",
        _top_pct().alias("top_pct"),
    )


def temporal_profile(
    df: DataFrame, columns: ColumnNames | None = None, by: ColumnNames = ()
) -> DataFrame:
    """Return the range, time span and most frequent timestamp (the earliest if tied) of each temporal column."""
    freq = compute_frequencies(df, resolve_fields(df, columns, ColumnKind.TEMPORAL), by)
    timestamp = col("moment")
    return freq.named(
        summarize_frequencies(
            freq,
            struct(F.min(timestamp).alias("top_time")),
            min_time=(F.min, timestamp),
            max_time=(F.max, timestamp),
        ),
        "present_count",
        "distinct_count",
        "min_time",
        "max_time",
        format_duration(col("min_time"), col("max_time")).alias("time_span"),
        "top_time",
        "top_count",
        _top_pct().alias("top_pct"),
    )


def temporal_extent(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return each temporal column's earliest and latest timestamps and the duration between them, as strings."""
    fields = resolve_fields(df, columns, ColumnKind.TEMPORAL)
    bounds = aggregate_columns(
        df,
        fields,
        earliest=lambda field: F.min(as_timestamp_ntz(field)),
        latest=lambda field: F.max(as_timestamp_ntz(field)),
    )
    return bounds.select(
        "column_name",
        *(expr.alias(name) for name, expr in _time_range_columns(fields).items()),
    )


def basic_statistics(freq: Frequencies, with_quartiles: bool = True) -> DataFrame:
    """Compute each group's base counts, and the min, max, mean and optionally quartiles of its finite values."""
    freq = freq.staged() if with_quartiles else freq
    finite_value = finite(col("value"))
    value_count = F.sum(when(finite_value.isNotNull(), col("freq")).otherwise(0))
    stats = freq.table.groupBy(*freq.keys).agg(
        *base_counts(),
        value_count.alias("value_count"),
        F.min(finite_value).alias("min_value"),
        try_divide(F.sum(finite_value * col("freq")), value_count).alias("mean"),
        F.max(finite_value).alias("max_value"),
    )
    if not with_quartiles:
        return stats
    return null_safe_join(
        stats,
        quartiles(freq.finite()).select(*freq.keys, "q1", "median", "q3"),
        freq.keys,
    )


def brief_profile(
    df: DataFrame,
    columns: ColumnNames | None = None,
    by: ColumnNames = (),
    with_quartiles: bool = True,
) -> DataFrame:
    """Compute unrounded statistics per column and group, suitable for storage and comparison.

    Includes the base counts, and the min, max, mean and quartiles of the finite values. Without
    quartiles the result is evaluated lazily in a single pass over the input.
    """
    freq = compute_frequencies(df, resolve_fields(df, columns), by, tokens=True)
    stats = basic_statistics(freq, with_quartiles)
    return freq.named(stats, *(name for name in stats.columns if name not in freq.keys))
