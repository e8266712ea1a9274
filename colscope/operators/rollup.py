"""Exact quartiles and distinct counts at every level of a hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, sequence, when

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    resolve_fields,
    group_aliases,
    require_group_columns,
    restore_group_columns,
)
from colscope.operators.cells import SLOT_TYPES, add_placeholder_rows
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.profile import basic_statistics
from colscope.plans.joins import null_safe_join
from colscope.plans.staging import stage


def rollup_summary(
    df: DataFrame, column: str, distinct_column: str, hierarchy: ColumnNames
) -> DataFrame:
    """Compute the quartiles and mean of ``column`` and the distinct count of ``distinct_column`` at each level.

    ``hierarchy`` is ordered from coarsest to finest. ``level`` is the finest column that a row is grouped by, or
    ``all``. Frequencies are computed once at the finest grain and then rolled up.
    """
    require_group_columns(hierarchy)
    fields = [
        *resolve_fields(df, [column], ColumnKind.NUMERIC),
        *resolve_fields(df, [distinct_column]),
    ]
    base_freq = compute_frequencies(df, fields, hierarchy).staged()
    *group_keys, level_key = group_aliases([*hierarchy, "level"])
    subtotals = (
        base_freq.table.withColumn(
            level_key, explode(sequence(lit(0), lit(len(group_keys) - 1)))
        )
        .withColumns(
            {
                key: when(col(level_key) > index, col(key))
                for index, key in enumerate(group_keys)
            }
        )
        .groupBy(*base_freq.keys, level_key, *SLOT_TYPES)
        .agg(F.sum("freq").alias("freq"))
    )
    subtotals = stage(
        add_placeholder_rows(subtotals, fields).fillna({level_key: 0}), columnar=True
    )
    table = (
        base_freq.table.drop("first_seen")
        .withColumn(level_key, lit(len(group_keys)))
        .unionByName(subtotals.table)
    )
    rollup_freq = Frequencies(
        table, fields, [*hierarchy, "level"], lambda: base_freq.size + subtotals.size
    )

    summary = basic_statistics(rollup_freq.where(col("column_no") == 1)).drop(
        "distinct_count"
    )
    counts = basic_statistics(
        rollup_freq.where(col("column_no") == 2), with_quartiles=False
    )
    return null_safe_join(
        summary,
        counts.select(*group_keys, level_key, "distinct_count"),
        [*group_keys, level_key],
    ).select(
        get(lit(["all", *hierarchy]), col(level_key)).alias("level"),
        *restore_group_columns(hierarchy),
        "row_count",
        "distinct_count",
        "value_count",
        "q1",
        "median",
        "q3",
        "mean",
    )
