"""Row-level outlier detection using Tukey's fences.

Fences are computed from finite values only. Infinities fall outside any fence, and missing values are never outliers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_number,
    cols,
    resolve_fields,
    require_columns,
)
from colscope.functions.labels import severity
from colscope.functions.numbers import outlier_side, rounded_percentage
from colscope.operators.missing import count_missing_in_pattern, missing_pattern
from colscope.operators.quantiles import quartile_summary

Fences = Mapping[str, tuple[float, float]]


def collect_fences(summary: DataFrame) -> Fences:
    """Collect the fences from an ungrouped ``quartile_summary``, which has one row per column."""
    rows = summary.select("column_name", "low_fence", "high_fence").collect()
    return {row.column_name: (row.low_fence, row.high_fence) for row in rows}


def fence_literals(field: StructField, fences: Fences) -> list[Column]:
    """Return a column's low and high fences as literals, or nulls if it has none."""
    return [lit(fence).cast("double") for fence in fences.get(field.name, (None, None))]


def outlier_side_and_fence(field: StructField, fences: Fences) -> tuple[Column, Column]:
    """Return expressions for a value's outlier side and the fence on that side. Both are null for non-outliers."""
    low, high = fence_literals(field, fences)
    side = outlier_side(as_number(field), low, high)
    return side, when(side == "low", low).when(side == "high", high)


def outlier_rows(
    df: DataFrame, keep_columns: ColumnNames, columns: ColumnNames | None = None
) -> DataFrame:
    """Return one row per outlier, with ``keep_columns``, ``column_name``, ``value``, ``side`` and ``fence``."""
    require_columns(df, keep_columns)
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    fences = collect_fences(quartile_summary(df, columns))
    fence_checks = [outlier_side_and_fence(field, fences) for field in fields]
    check_results = array(
        *(
            struct(lit(field.name), as_number(field), *check)
            for field, check in zip(fields, fence_checks)
        )
    ).cast("array<struct<column_name:string,value:double,side:string,fence:double>>")
    first_outlier_side = coalesce(*(side for side, _ in fence_checks), lit(None))
    return (
        df.where(first_outlier_side.isNotNull())
        .select(*cols(keep_columns), explode(check_results).alias("_finding"))
        .where(col("_finding.side").isNotNull())
        .select(*cols(keep_columns), "_finding.*")
    )


def row_quality(
    df: DataFrame, keep_columns: ColumnNames, columns: ColumnNames | None = None
) -> DataFrame:
    """Rate each row's missingness severity across all columns, and list which of ``columns`` hold outliers."""
    require_columns(df, keep_columns)
    fields = resolve_fields(df, columns, ColumnKind.NUMERIC)
    fences = collect_fences(quartile_summary(df, columns))
    outlier_names = [
        when(outlier_side_and_fence(field, fences)[0].isNotNull(), lit(field.name))
        for field in fields
    ]
    quality_df = df.select(
        *cols(keep_columns),
        count_missing_in_pattern(missing_pattern(resolve_fields(df))).alias(
            "missing_cells"
        ),
        array_compact(array(*outlier_names).cast("array<string>")).alias(
            "outlier_columns"
        ),
    )
    severity_label = severity(
        rounded_percentage(col("missing_cells"), lit(len(df.columns)))
    )
    return quality_df.select(
        *cols(keep_columns),
        "missing_cells",
        severity_label.alias("severity"),
        "outlier_columns",
    )
