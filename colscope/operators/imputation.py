"""Missing value imputation, using the median for numeric columns and the mode for categorical columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when
from pyspark.sql.types import StringType, StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_number,
    col,
    cols,
    resolve_fields,
    is_missing,
    kind_of,
    require_group_columns,
    restore_group_columns,
)
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.modes import summarize_frequencies
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import run_in_parallel


def compute_fill_values(
    df: DataFrame, columns: ColumnNames, by: ColumnNames, order_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the per-group fill values and a single row of table-wide fill values.

    Medians use finite values only, and ties between modes go to the first value by ``order_by``. Rows
    with a null group column are excluded from the per-group result. The input is scanned once.
    """
    fields = resolve_fields(df, columns)
    require_group_columns(by)
    if unsupported := [
        f.simpleString()
        for f in fields
        if kind_of(f) is not ColumnKind.NUMERIC and f.dataType != StringType()
    ]:
        raise TypeError(f"only numbers and text can be filled, got {unsupported}")
    freq = compute_frequencies(df, fields, by, order_by).finite().staged()
    per_group, overall = run_in_parallel(
        df.sparkSession,
        lambda: _fill_values_by_group(freq.in_groups()),
        lambda: _fill_values_by_group(freq.overall()),
    )
    return per_group, overall


def _fill_values_by_group(freq: Frequencies) -> DataFrame:
    """Return one row per group, with each field's median or mode in a column of the same name."""
    freq = freq.staged()
    medians = quartiles(freq).select(*freq.keys, "median")
    modes = summarize_frequencies(freq.where(F.col("value").isNull())).select(
        *freq.keys, "top_value"
    )

    def build_fill_expr(column_no: int, field: StructField) -> Column:
        statistic = F.col(
            "median" if kind_of(field) is ColumnKind.NUMERIC else "top_value"
        )
        return F.max(when(F.col("column_no") == column_no, statistic)).alias(field.name)

    group_columns = restore_group_columns(freq.by)
    stats = medians.unionByName(modes, allowMissingColumns=True)
    return stats.groupBy(*group_columns).agg(
        *(build_fill_expr(i, field) for i, field in enumerate(freq.fields, 1))
    )


def apply_fills(
    df: DataFrame, group_fills: DataFrame, overall_fills: DataFrame
) -> DataFrame:
    """Impute missing values using the output of ``compute_fill_values``, and flag them in ``<column>_filled``.

    Numeric columns are cast to double because medians can be fractional. Non-missing values are preserved.
    """
    fields = resolve_fields(df, overall_fills.columns)
    by = [name for name in group_fills.columns if name not in overall_fills.columns]
    overall_row = overall_fills.first()
    fill_lookup = group_fills.select(
        *cols(by), struct(*cols(overall_fills.columns)).alias("_fills")
    )

    updates = {}
    for field in fields:
        original = (
            as_number(field)
            if kind_of(field) is ColumnKind.NUMERIC
            else col(field.name)
        )
        filled = coalesce(
            original, F.col("_fills")[field.name], lit(overall_row[field.name])
        )
        updates[field.name] = filled
        updates[f"{field.name}_filled"] = is_missing(field) & filled.isNotNull()
    return join_group_stats(df, fill_lookup, by).withColumns(updates).drop("_fills")
