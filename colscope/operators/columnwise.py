"""Statistics that need only a few aggregates per column, computed without unpivoting the input."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, element_at, explode, lit, sequence
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnNames,
    alias_group_columns,
    restore_group_columns,
)
from colscope.operators.cells import column_name

FieldAggregate = Callable[[StructField], Column]


def aggregate_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    by: ColumnNames = (),
    **agg_fns: FieldAggregate
) -> DataFrame:
    """Aggregate all fields in a single pass and return one row per group and field.

    Each function in ``agg_fns`` builds an aggregate expression for a field. The result contains the group
    columns, a 1-based ``column_no``, ``column_name``, ``row_count`` and one column per aggregate.
    """
    if not fields:
        placeholder_df = df.withColumn("_none", lit(0.0))
        return aggregate_columns(
            placeholder_df, [placeholder_df.schema["_none"]], by, **agg_fns
        ).where(lit(False))
    arrays = [
        array(*map(agg_fn, fields)).alias(name) for name, agg_fn in agg_fns.items()
    ]
    wide_df = df.groupBy(*alias_group_columns(df, by)).agg(
        count(lit(1)).alias("row_count"), *arrays
    )
    return wide_df.withColumn(
        "column_no", explode(sequence(lit(1), lit(len(fields))))
    ).select(
        *restore_group_columns(by),
        "column_no",
        column_name(fields),
        "row_count",
        *(element_at(name, col("column_no")).alias(name) for name in agg_fns),
    )
