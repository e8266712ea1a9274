"""Missing value analysis: counts, severity, per-group breakdowns and co-occurrence.

No frequency table is needed. Counts come from a single aggregation with a few expressions per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    length,
    lit,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField

from colscope.functions.columns import (
    ColumnNames,
    col,
    resolve_fields,
    nan_to_null_sql,
    require_columns,
)
from colscope.functions.labels import is_more_severe, severity, variable_type
from colscope.functions.numbers import percentage, rounded_percentage
from colscope.functions.text import (
    NUMBER_PLACEHOLDER,
    TEXT_PLACEHOLDERS,
    has_ordinal_keyword,
    normalize_text,
)
from colscope.operators.cells import (
    all_whole,
    cells,
    column_kind,
    column_name,
    is_present,
    lookup_by_column,
    add_placeholder_rows,
)
from colscope.operators.columnwise import aggregate_columns
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage


def count_missing(field: StructField) -> Column:
    """Return an aggregate that counts a column's missing values."""
    return expr(f"count(*) - count({nan_to_null_sql(field)})")


def graded(counts: DataFrame) -> DataFrame:
    """Add ``missing_pct`` and ``severity``, derived from ``missing_count`` and ``row_count``."""
    missing_pct = rounded_percentage(F.col("missing_count"), F.col("row_count"))
    return counts.withColumn("missing_pct", missing_pct).withColumn(
        "severity", severity(F.col("missing_pct"))
    )


def missing_values(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return each column's missing count and percentage, sorted by descending percentage, then column order."""
    counts = graded(
        aggregate_columns(df, resolve_fields(df, columns), missing_count=count_missing)
    )
    entry = struct(
        (-F.col("missing_pct")).alias("order"),
        "column_no",
        "column_name",
        "missing_count",
        "missing_pct",
    )
    ranking = counts.agg(sort_array(collect_list(entry)).alias("columns"))
    return ranking.select(posexplode("columns")).select(
        "col.column_name",
        "col.missing_count",
        "col.missing_pct",
        (F.col("pos") + 1).alias("sort_rank"),
    )


def missing_overview(df: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's dimensions and percentage of missing cells."""
    fields = resolve_fields(df)
    counts = array(*map(count_missing, fields)).cast("array<bigint>")
    totals = df.agg(F.count(lit(1)).alias("row_count"), counts.alias("counts")).select(
        "row_count",
        lit(len(fields)).alias("column_count"),
        (F.col("row_count") * len(fields)).alias("cell_count"),
        aggregate(
            "counts", lit(0).cast("long"), lambda total, count: total + count
        ).alias("missing_cells"),
    )
    return totals.withColumn(
        "missing_pct", rounded_percentage(F.col("missing_cells"), F.col("cell_count"))
    )


def _aggregate_cells(
    df: DataFrame, fields: Sequence[StructField], *aggregates: Column
) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and additional ``aggregates`` over the slots for each column."""
    cells_df = cells(df, fields, lit(1).alias("freq"))
    cells_df = cells_df if df.isStreaming else add_placeholder_rows(cells_df, fields)
    missing_count = (F.sum("freq") - count_if(is_present())).alias("missing_count")
    return cells_df.groupBy("column_no").agg(
        F.sum("freq").alias("row_count"), missing_count, *aggregates
    )


def diagnose(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return each column's variable type and missingness severity. Also supports streaming DataFrames."""
    fields = resolve_fields(df, columns)
    is_ordinal = bool_or(has_ordinal_keyword("text")).alias("ordinal")
    counts = _aggregate_cells(df, fields, all_whole().alias("all_whole"), is_ordinal)
    type_label = variable_type(
        column_kind(fields), F.col("all_whole"), F.col("ordinal")
    )
    return graded(counts).select(
        column_name(fields),
        "row_count",
        "missing_count",
        "missing_pct",
        "severity",
        type_label.alias("variable_type"),
    )


def grade_missingness_by_group(
    df: DataFrame, by: ColumnNames, columns: ColumnNames | None = None
) -> DataFrame:
    """Grade each column's missingness per group. ``worse`` flags groups that exceed the table-wide severity."""
    fields = resolve_fields(df, columns)
    counts = stage(aggregate_columns(df, fields, by, missing_count=count_missing)).table
    totals = counts.groupBy("column_no").agg(
        *(F.sum(name).alias(name) for name in ("row_count", "missing_count"))
    )
    overall = graded(totals).select(
        "column_no", F.col("severity").alias("table_severity")
    )
    joined = join_group_stats(
        graded(counts), overall, ["column_no"], at_most=len(fields)
    )
    return joined.withColumn(
        "worse", is_more_severe(F.col("severity"), F.col("table_severity"))
    ).drop("column_no")


def disguised_missing(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Count sentinel values per column, and report the severity before and after treating them as missing."""
    fields = resolve_fields(df, columns)
    is_text = lookup_by_column(
        [isinstance(field.dataType, StringType) for field in fields], "boolean"
    )
    is_sentinel = (F.col("value") == NUMBER_PLACEHOLDER) | (
        normalize_text(F.col("text")).isin(*TEXT_PLACEHOLDERS) & is_text
    )
    missing_count = F.col("missing_count")
    row_count = F.col("row_count")
    return _aggregate_cells(
        df, fields, count_if(is_sentinel).alias("disguised_count")
    ).select(
        column_name(fields),
        "row_count",
        "missing_count",
        "disguised_count",
        severity(rounded_percentage(missing_count, row_count)).alias("severity_before"),
        severity(
            rounded_percentage(missing_count + F.col("disguised_count"), row_count)
        ).alias("severity_after"),
    )


def missing_pattern(fields: Sequence[StructField]) -> Column:
    """Build a bit string with one character per field: ``1`` if the value is missing, otherwise ``0``."""
    return concat(
        *(expr(f"if({nan_to_null_sql(field)} IS NULL, '1', '0')") for field in fields)
    )


def count_missing_in_pattern(pattern: Column) -> Column:
    """Count the missing values in a ``missing_pattern``."""
    return length(replace(pattern, lit("0")))


def missing_patterns(
    df: DataFrame, key: str, columns: ColumnNames | None = None
) -> DataFrame:
    """Count the rows for each combination of missing columns. ``first_<key>`` identifies an example row."""
    require_columns(df, [key])
    counts = df.groupBy(
        missing_pattern(resolve_fields(df, columns)).alias("pattern")
    ).agg(F.count(lit(1)).alias("row_count"), F.min(col(key)).alias("example"))
    patterns = stage(counts)
    return patterns.table.select(
        "pattern",
        count_missing_in_pattern(F.col("pattern")).alias("missing_columns"),
        "row_count",
        percentage(F.col("row_count"), lit(patterns.measure(F.sum("row_count")))).alias(
            "row_pct"
        ),
        F.col("example").alias(f"first_{key}"),
    )


def missing_pairs(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Measure the co-occurrence of missing values for each pair of partially missing columns.

    ``overlap`` is the Jaccard index: rows missing both columns divided by rows missing either. ``lift`` is about 1
    for independent missingness. Rows are first aggregated into distinct patterns, and each pattern is added to one
    row of a co-occurrence matrix per missing column, so only that matrix is exploded into pairs.
    """
    fields = resolve_fields(df, columns)
    names = lit([field.name for field in fields]).cast("array<string>")
    patterns = stage(df.groupBy(missing_pattern(fields).alias("pattern")).count())
    weights = transform(
        split("pattern", ""),
        lambda flag: when(flag == "1", F.col("count")).otherwise(0),
    )
    matrix_row = array(
        *(F.sum(get("weights", index)) for index in range(len(fields)))
    ).cast("array<bigint>")
    matrix = (
        patterns.table.select(weights.alias("weights"))
        .select("weights", posexplode("weights").alias("a", "weight"))
        .where(F.col("weight") > 0)
        .groupBy("a")
        .agg(matrix_row.alias("line"))
        .withColumn("missing_a", get("line", F.col("a")))
    )
    total_rows = lit(patterns.measure(F.sum("count"))).cast("long")
    matrix = stage(matrix.where(F.col("missing_a") < total_rows)).table

    pairs = matrix.select(
        "a", "missing_a", posexplode("line").alias("b", "missing_both")
    ).where("a < b")
    column_totals = matrix.select(
        F.col("a").alias("b"), F.col("missing_a").alias("missing_b")
    )
    missing_a, missing_b, missing_both = (
        F.col(f"missing_{side}").cast("double") for side in ("a", "b", "both")
    )
    return join_group_stats(
        pairs, column_totals, ["b"], "inner", at_most=len(fields)
    ).select(
        get(names, F.col("a")).alias("column_a"),
        get(names, F.col("b")).alias("column_b"),
        "missing_a",
        "missing_b",
        "missing_both",
        (missing_both / (missing_a + missing_b - missing_both)).alias("overlap"),
        (missing_both * total_rows / (missing_a * missing_b)).alias("lift"),
    )
