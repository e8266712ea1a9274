"""Key uniqueness and referential integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, count_if, lit, when

from colscope.functions.columns import ColumnNames, col, cols, require_columns


def _aggregate_counts(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the aggregates as a single row, replacing null results with 0."""
    return df.agg(
        *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items())
    )


def audit_duplicates(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return a one-row summary of exact duplicates and key conflicts (different rows with the same key).

    Rows are grouped by all columns before they are grouped by key, so the other columns spread out skewed keys.
    """
    require_columns(df, key)
    distinct_rows = df.groupBy(*cols(df.columns)).agg(count(lit(1)).alias("_copies"))
    key_counts = distinct_rows.groupBy(*cols(key)).agg(
        F.sum("_copies").alias("_rows"), count(lit(1)).alias("_variants")
    )
    return _aggregate_counts(
        key_counts,
        row_count=F.sum("_rows"),
        distinct_rows=F.sum("_variants"),
        distinct_keys=count(lit(1)),
        repeated_keys=count_if(F.col("_rows") > 1),
        conflicting_keys=count_if(F.col("_variants") > 1),
        max_rows_per_key=F.max("_rows"),
    )


def key_coverage(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row join key summary: null keys, orphans, matches, top key frequency and unreferenced parent keys.

    Both sides are counted per key in a single aggregation, without running the join.
    """
    require_columns(child, [child_key])
    require_columns(parent, [parent_key])
    child_keys = child.select(
        col(child_key).alias("key"), lit(1).alias("rows"), lit(False).alias("in_parent")
    )
    parent_keys = parent.select(
        col(parent_key).alias("key"), lit(0).alias("rows"), lit(True).alias("in_parent")
    )
    key_counts = (
        child_keys.unionByName(parent_keys.where(F.col("key").isNotNull()))
        .groupBy("key")
        .agg(F.sum("rows").alias("rows"), bool_or("in_parent").alias("in_parent"))
    )
    child_count = F.col("rows")
    in_parent = F.col("in_parent")
    has_key = F.col("key").isNotNull()
    return _aggregate_counts(
        key_counts,
        row_count=F.sum(child_count),
        null_rows=F.sum(when(~has_key, child_count)),
        orphan_rows=F.sum(when(has_key & ~in_parent, child_count)),
        matched_rows=F.sum(when(in_parent, child_count)),
        distinct_keys=count_if(has_key & (child_count > 0)),
        orphan_keys=count_if(has_key & ~in_parent),
        top_count=F.max(when(has_key, child_count)),
        unused_parent_keys=count_if(child_count == 0),
    )
