"""Approximate profiles from small mergeable sketches, for a first look at very large tables.

Raw values are never shuffled here: each task emits only a bounded-size sketch per column or group.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    alias_group_columns,
    as_finite,
    as_text,
    col,
    cols,
    resolve_fields,
    group_aliases,
    is_missing,
    kind_of,
    require_columns,
    require_group_columns,
)
from colscope.functions.numbers import fence_columns, outlier_side
from colscope.operators.cells import column_name, add_placeholder_rows
from colscope.operators.columnwise import FieldAggregate, aggregate_columns
from colscope.operators.missing import count_missing
from colscope.plans.joins import join_group_stats

# Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
REGISTER_BITS = 14
# KLL sketch size for column quartiles. The rank error is within 0.15% with 99% confidence.
RANK_SKETCH_SIZE = 2000
# The rank error of a group's quartile estimate is at most its value count divided by this.
RANK_ACCURACY = 1000
# The count error of a frequent-items sketch with k counters is at most this factor times n / k.
DISTINCT_COUNT_ERROR = 3.5
# Number of shards in the first stage of merging the per-task sketches.
SHARDS = 512

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def distinct_sketch(field: StructField) -> Column:
    """Build a HyperLogLog sketch aggregate over a column's non-missing values."""
    value = col(field.name)
    hash_input = (
        to_json(struct(value)) if kind_of(field) is ColumnKind.NESTED else value
    )
    return hll_sketch_agg(when(~is_missing(field), xxhash64(hash_input)), REGISTER_BITS)


def _sketch_columns(
    df: DataFrame, fields: Sequence[StructField], **aggs: FieldAggregate
) -> DataFrame:
    """Compute partial aggregates per column and shard of partitions, to be merged by ``column_no``.

    Without sharding, a single task would have to merge the sketches from every partition.
    """
    sharded = df.withColumn("_shard", spark_partition_id() % SHARDS)
    return aggregate_columns(
        sharded, fields, ["_shard"], missing_count=count_missing, **aggs
    )


def _quartile_columns() -> list[Column]:
    return [get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)]


def approx_profile(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Profile columns in one pass. Distinct counts and quartiles are approximate; the other statistics are exact."""

    def numeric_agg(
        aggregate: Callable[[Column], Column], data_type: str
    ) -> FieldAggregate:
        typed_null = lit(None).cast(data_type)
        return lambda field: (
            aggregate(as_finite(field))
            if kind_of(field) is ColumnKind.NUMERIC
            else typed_null
        )

    fields = resolve_fields(df, columns)
    shards = _sketch_columns(
        df,
        fields,
        distinct=distinct_sketch,
        ranks=numeric_agg(
            lambda value: kll_sketch_agg_double(value, RANK_SKETCH_SIZE), "binary"
        ),
        value_count=numeric_agg(count, "bigint"),
        total=numeric_agg(F.sum, "double"),
        min_value=numeric_agg(F.min, "double"),
        max_value=numeric_agg(F.max, "double"),
    )
    merged = (
        add_placeholder_rows(shards, fields)
        .groupBy("column_no")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("row_count", "missing_count", "value_count")
            ),
            F.sum("total").alias("total"),
            coalesce(hll_sketch_estimate(hll_union_agg("distinct")), lit(0)).alias(
                "distinct_estimate"
            ),
            call_function(
                "kll_merge_agg_double", F.col("ranks"), lit(RANK_SKETCH_SIZE)
            ).alias("ranks"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    kll_sketch = when(F.col("value_count") > 0, F.col("ranks"))
    return merged.withColumn(
        "quartiles",
        kll_sketch_get_quantile_double(kll_sketch, lit([*QUARTILES.values()])),
    ).select(
        column_name(fields),
        "row_count",
        "missing_count",
        "distinct_estimate",
        "min_value",
        *_quartile_columns(),
        "max_value",
        try_divide("total", "value_count").alias("mean"),
    )


def _finite_values(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    values_df = df.select(*alias_group_columns(df, by), as_finite(field).alias("value"))
    return values_df.where(F.col("value").isNotNull())


def _estimate_fences(values_df: DataFrame, keys: ColumnNames) -> DataFrame:
    value = F.col("value")
    group_stats = values_df.groupBy(*keys).agg(
        count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        percentile_approx(value, [*QUARTILES.values()], RANK_ACCURACY).alias(
            "quartiles"
        ),
        F.max(value).alias("max_value"),
    )
    summary = group_stats.select(
        *keys, "value_count", "min_value", *_quartile_columns(), "max_value"
    )
    return summary.withColumns(fence_columns()).drop("iqr")


def approx_fences(df: DataFrame, column: str, by: ColumnNames = ()) -> DataFrame:
    """Return each group's exact count, min and max, and approximate quartiles and fences. Supports streaming."""
    keys = group_aliases(by)
    return _estimate_fences(_finite_values(df, column, by), keys).withColumnsRenamed(
        dict(zip(keys, by))
    )


def approx_outlier_summary(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Return each group's approximate fences and the exact count of finite values strictly outside them."""
    require_group_columns(by)
    keys = group_aliases(by)
    values_df = _finite_values(df, column, by)
    stat_columns = ("value_count", "q1", "q3", "low_fence", "high_fence")
    outlier_count = count(outlier_side(F.col("value"), tolerance=0.0)).alias(
        "outlier_count"
    )
    return (
        join_group_stats(
            values_df,
            _estimate_fences(values_df, keys).select(*keys, *stat_columns),
            keys,
        )
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in stat_columns), outlier_count)
        .withColumnsRenamed(dict(zip(keys, by)))
    )


def frequent_values(
    df: DataFrame,
    columns: ColumnNames | None = None,
    share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find heavy hitters with a sketch: values that make up at least ``share`` of a column's non-missing cells.

    ``freq_estimate`` is off by at most ``error`` times the cell count. There are no false negatives, and no
    value more than ``2 * error`` below ``share`` is reported.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError("expected 0 < 2 * error < share <= 1")
    # Reserve one extra slot, because the sketch counts null as an item.
    top_k = math.ceil(1 / (share - 2 * error)) + 1
    num_counters = lit(max(math.ceil(DISTINCT_COUNT_ERROR / error), top_k))

    def build_top_k_sketch(field: StructField) -> Column:
        return call_function("approx_top_k_accumulate", as_text(field), num_counters)

    fields = resolve_fields(df, columns)
    merged = call_function("approx_top_k_combine", F.col("items"), num_counters)
    summaries = (
        _sketch_columns(df, fields, items=build_top_k_sketch)
        .groupBy("column_no")
        .agg(
            (F.sum("row_count") - F.sum("missing_count")).alias("present_count"),
            call_function("approx_top_k_estimate", merged, lit(top_k)).alias("leaders"),
        )
    )
    return (
        summaries.select(
            column_name(fields),
            "present_count",
            inline("leaders").alias("value", "freq_estimate"),
        )
        .where(
            F.col("value").isNotNull()
            & (F.col("freq_estimate") >= (share - error) * F.col("present_count"))
        )
        .select("column_name", "value", "present_count", "freq_estimate")
    )


def distinct_summaries(df: DataFrame, column: str, by: ColumnNames) -> DataFrame:
    """Return ``row_count`` and a mergeable distinct-count ``sketch`` for each group with non-missing values."""
    (field,) = resolve_fields(df, [column])
    require_columns(df, by)
    grouped = df.where(~is_missing(field)).groupBy(*cols(by))
    return grouped.agg(
        count(lit(1)).alias("row_count"), distinct_sketch(field).alias("sketch")
    )


def roll_up_distinct(summaries: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Estimate distinct counts for every combination of dimensions from ``distinct_summaries`` alone.

    ``dimensions`` maps each group column to a label. ``level`` concatenates the labels of a row's grouping
    set, or is ``all`` for the grand total.
    """
    labels = [
        when(grouping(col(name)) == 0, lit(label)) for name, label in dimensions.items()
    ]
    totals = summaries.cube(*cols(dimensions)).agg(
        concat_ws("_", *labels).alias("level"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    level = when(F.col("level") == "", "all").otherwise(F.col("level"))
    return totals.select(
        level.alias("level"), *cols(dimensions), "row_count", "distinct_estimate"
    )
