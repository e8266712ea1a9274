"""Profile-based cleaning: drop uninformative columns, impute missing values, and cap or quarantine outliers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    lit,
    max_by,
    stddev_samp,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_finite,
    as_number,
    col,
    cols,
    resolve_fields,
    is_missing,
    kind_of,
    require_columns,
)
from colscope.functions.labels import HIGH_MISSING_PCT
from colscope.functions.numbers import is_finite, outlier_side
from colscope.operators.cells import lookup_by_column
from colscope.operators.columnwise import aggregate_columns
from colscope.operators.imputation import apply_fills, compute_fill_values
from colscope.operators.missing import count_missing, graded
from colscope.operators.outliers import (
    Fences,
    collect_fences,
    outlier_side_and_fence,
    fence_literals,
)
from colscope.operators.quantiles import quartile_summary
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage
from colscope.sources.store import output_table, publish, publish_all


def prune_columns(df: DataFrame, output_dir: str) -> DataFrame:
    """Drop columns that are constant or have too many missing values, and write the result as ``pruned``.

    Returns each column's ``action`` and, if it is kept, its ``new_position``. Parquet cannot store a table
    without columns, so if all are dropped, nothing is written and any table from a previous run is removed.
    """

    def is_non_constant(field: StructField) -> Column:
        value = (
            to_json(struct(col(field.name)))
            if kind_of(field) is ColumnKind.NESTED
            else col(field.name)
        )
        non_missing_value = when(~is_missing(field), value)
        return F.min(non_missing_value) < F.max(non_missing_value)

    has_high_missing_pct = F.col("missing_pct") >= HIGH_MISSING_PCT
    action = (
        when(has_high_missing_pct, "drop_missing")
        .when(F.col("varies"), "keep")
        .otherwise("drop_constant")
    )
    counts_df = graded(
        aggregate_columns(
            df, resolve_fields(df), missing_count=count_missing, varies=is_non_constant
        )
    )
    actions_df = stage(counts_df.withColumn("action", action)).table

    names_to_keep = {
        row.column_name for row in actions_df.where(F.col("action") == "keep").collect()
    }
    retained_columns = [name for name in df.columns if name in names_to_keep]
    if retained_columns:
        publish(df.select(*cols(retained_columns)), output_dir, "pruned")
    else:
        output_table(df.sparkSession, output_dir, "pruned").withdraw()
    positions = {name: position for position, name in enumerate(retained_columns, 1)}
    new_position = lookup_by_column([positions.get(name) for name in df.columns], "int")
    return actions_df.select(
        "column_name", "missing_pct", "action", new_position.alias("new_position")
    )


def impute(
    df: DataFrame, key: str, columns: ColumnNames, by: ColumnNames, output_dir: str
) -> DataFrame:
    """Impute missing values with the group median (numeric) or mode (categorical), falling back to the overall one.

    Rows are deduplicated by ``key``. Writes ``group_fills`` and ``overall_fills``, which
    ``apply_fills`` can reuse on new data, and the ``filled`` table, which is returned.
    """
    require_columns(df, [key, *columns, *by])
    deduplicated_df = stage(df.dropDuplicates([key]), columnar=True).table
    group_fills_df, overall_fills_df = compute_fill_values(
        deduplicated_df, columns, by, order_by=key
    )
    fill_tables = publish_all(
        output_dir, group_fills=group_fills_df, overall_fills=overall_fills_df
    )
    return publish(
        apply_fills(
            deduplicated_df, fill_tables["group_fills"], fill_tables["overall_fills"]
        ),
        output_dir,
        "filled",
    )


def apply_caps(df: DataFrame, columns: ColumnNames, fences: Fences) -> DataFrame:
    """Clip finite outliers to the nearest fence. The columns are cast to double."""

    def cap_column(field: StructField) -> Column:
        value = col(field.name).cast("double")
        return coalesce(
            when(is_finite(value), outlier_side_and_fence(field, fences)[1]), value
        )

    return df.withColumns(
        {
            field.name: cap_column(field)
            for field in resolve_fields(df, columns, ColumnKind.NUMERIC)
        }
    )


def cap_outliers(df: DataFrame, columns: ColumnNames, output_dir: str) -> DataFrame:
    """Write the ``fences`` and ``capped`` tables, and return each column's statistics before and after capping."""
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    fences = collect_fences(
        publish(quartile_summary(df, columns), output_dir, "fences")
    )
    capped_df = publish(apply_caps(df, columns, fences), output_dir, "capped")

    def aggregate_finite(
        agg_func: Callable[[Column], Column], field: StructField
    ) -> Column:
        return agg_func(as_finite(field))

    def count_capped(side: str, field: StructField) -> Column:
        return count_if(
            is_finite(as_number(field))
            & (outlier_side_and_fence(field, fences)[0] == side)
        )

    mean = partial(aggregate_finite, avg)
    stddev = partial(aggregate_finite, stddev_samp)
    stats_before_df = aggregate_columns(
        df,
        fields,
        value_count=partial(aggregate_finite, count),
        low_fence=lambda field: fence_literals(field, fences)[0],
        high_fence=lambda field: fence_literals(field, fences)[1],
        capped_low=partial(count_capped, "low"),
        capped_high=partial(count_capped, "high"),
        mean_before=mean,
        stddev_before=stddev,
    )
    stats_after_df = aggregate_columns(
        capped_df,
        resolve_fields(capped_df, columns),
        mean_after=mean,
        stddev_after=stddev,
    )
    return stats_before_df.join(stats_after_df, "column_name").select(
        "column_name",
        "value_count",
        "low_fence",
        "high_fence",
        "capped_low",
        "capped_high",
        "mean_before",
        "mean_after",
        "stddev_before",
        "stddev_after",
    )


def quarantine_outliers(
    df: DataFrame,
    column: str,
    by: ColumnNames,
    time_column: str,
    arrival_column: str,
    output_dir: str,
) -> DataFrame:
    """Split time series into ``clean`` and ``quarantine`` tables, using per-series Tukey fences.

    Rows are deduplicated by series and ``time_column``, keeping the latest ``arrival_column`` and breaking ties
    by the largest value. Quarantined rows have a ``reason`` of missing or outlier. Returns per-series row
    counts, which sum to the input row count, and the minimum and maximum clean values.
    """
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    require_columns(df, [*by, time_column, arrival_column])
    value = as_number(field)
    latest_df = df.groupBy(*cols(by), col(time_column)).agg(
        max_by(struct(*cols(df.columns)), struct(col(arrival_column), value)).alias(
            "_row"
        ),
        (count(lit(1)) - 1).alias("_superseded"),
    )
    deduplicated_df = stage(
        latest_df.select("_row.*", "_superseded"), columnar=True
    ).table

    fences_df = quartile_summary(deduplicated_df, [column], by)
    fences_df = fences_df.select(
        *cols(by), struct("low_fence", "high_fence").alias("_fences")
    )
    side = outlier_side(value, F.col("_fences.low_fence"), F.col("_fences.high_fence"))
    reason_expr = when(value.isNull(), "missing").when(
        ~is_finite(value) | side.isNotNull(), "outlier"
    )
    flagged_df = join_group_stats(deduplicated_df, fences_df, by).withColumn(
        "_reason", reason_expr
    )
    reason = F.col("_reason")
    publish_all(
        output_dir,
        clean=flagged_df.where(reason.isNull()).select(*cols(df.columns)),
        quarantine=flagged_df.where(reason.isNotNull()).select(
            *cols(df.columns), reason.alias("reason")
        ),
    )
    clean_value = when(reason.isNull(), value)
    return flagged_df.groupBy(*cols(by)).agg(
        F.sum("_superseded").alias("superseded_rows"),
        count_if(reason == "missing").alias("missing_rows"),
        count_if(reason == "outlier").alias("outlier_rows"),
        count(clean_value).alias("clean_rows"),
        F.min(clean_value).alias("clean_min"),
        F.max(clean_value).alias("clean_max"),
    )
