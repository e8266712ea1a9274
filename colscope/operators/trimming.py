"""Iterative outlier removal, which exposes outliers masked by more extreme ones.

A group's remaining values always form a contiguous range. Trimming therefore only has to find that range, using
a frequency table that is computed once.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructType

from colscope.functions.columns import ColumnKind, ColumnNames, resolve_fields
from colscope.functions.numbers import (
    IQR_MULTIPLIER,
    FENCE_TOLERANCE,
    is_finite,
    outlier_side,
)
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.quantiles import quartiles_of_ranked, rank_values
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import union_all
from colscope.plans.settings import get_max_slice_rows
from colscope.plans.staging import stage

# The range of a group's remaining values, and their fences.
BOUND_COLUMNS = ("min_value", "max_value", "low_fence", "high_fence")
# For up to this many groups, each pass collects its statistics to the driver and pushes predicates down to Parquet.
MAX_PROBED_GROUPS = 32


def trim_outliers(df: DataFrame, column: str, by: ColumnNames = ()) -> DataFrame:
    """Remove outliers from each group's finite values and recompute its fences, until no outliers remain.

    ``rounds`` counts the iterations that removed values; the fences and the mean describe the retained values.
    A group with few enough distinct values is processed in a single task. Larger groups need one distributed
    pass per iteration.
    """
    value, weight = col("value"), col("freq")
    freq = (
        compute_frequencies(df, resolve_fields(df, [column], ColumnKind.NUMERIC), by)
        .where(is_finite(value))
        .staged()
    )
    large_groups = stage(
        freq.table.groupBy(*freq.keys)
        .count()
        .where(col("count") > get_max_slice_rows(df.sparkSession))
    )

    def filter_groups(how: str) -> Frequencies:
        return freq.with_table(
            join_group_stats(
                freq.table,
                large_groups.table,
                freq.keys,
                how,
                at_most=large_groups.size,
            )
        )

    final_bounds = _trim_in_single_task(filter_groups("left_anti"))
    if large_groups.size:
        final_bounds = final_bounds.unionByName(
            _trim_distributed(filter_groups("left_semi"), large_groups.size)
        )

    retained_weight = when(_is_within_bounds(), weight)
    stats = (
        freq.beside(final_bounds)
        .groupBy(*freq.keys)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("rounds", "low_fence", "high_fence")
            ),
            F.sum(retained_weight).alias("kept_count"),
            (F.sum(weight) - F.sum(retained_weight)).alias("removed_count"),
            (F.sum(retained_weight * value) / F.sum(retained_weight)).alias("mean"),
        )
    )
    stat_columns = (
        "rounds",
        "kept_count",
        "removed_count",
        "low_fence",
        "high_fence",
        "mean",
    )
    return freq.named(stats, *stat_columns).drop("column_name")


def _is_within_bounds() -> Column:
    value = col("value")
    return (
        value.between(col("min_value"), col("max_value")) & outlier_side(value).isNull()
    )


def _trim_distributed(freq: Frequencies, num_active_groups: int) -> DataFrame:
    """Compute each group's final ``BOUND_COLUMNS`` and ``rounds`` in distributed passes.

    Values are ranked once and staged in sorted order. A pass needs only the rows at the next quartile ranks and
    those adjacent to the fences, so the Parquet reader can skip all other pages. A group drops out of the loop as
    soon as it has no outliers.
    """
    keys = freq.keys
    value = col("value")
    freq_before = col("freq_before")
    ranked_df = rank_values(freq).withColumns(
        {"group": xxhash64(*keys), "freq_through": freq_before + col("freq")}
    )
    ranked_df = stage(
        ranked_df.fillna({"previous": -np.inf}).sortWithinPartitions("group", "value"),
        columnar=True,
    ).table
    has_outliers = coalesce(
        outlier_side(col("min_value")), outlier_side(col("max_value"))
    ).isNotNull()
    low = greatest(col("low_fence") - FENCE_TOLERANCE, "min_value").alias("low")
    high = least(col("high_fence") + FENCE_TOLERANCE, "max_value").alias("high")

    def materialize(stats: DataFrame) -> DataFrame:
        if num_active_groups <= MAX_PROBED_GROUPS:
            return stats.sparkSession.createDataFrame(stats.toArrow(), stats.schema)
        # A checkpoint would inherit the plan's size estimate, whose number of digits multiplies with every pass.
        return stage(stats, columnar=True).table

    def count_groups(stats: DataFrame) -> int:
        return (
            len(stats.select().collect())
            if num_active_groups <= MAX_PROBED_GROUPS
            else stats.count()
        )

    pass_results = [
        materialize(quartiles_of_ranked(ranked_df, keys).select(*keys, *BOUND_COLUMNS))
    ]
    while num_active_groups := count_groups(pass_results[-1].where(has_outliers)):
        boundary_rows = _probe(
            ranked_df,
            pass_results[-1].where(has_outliers).select(*keys, low, high),
            keys,
            num_active_groups,
            _boundary_predicates,
        )
        start = F.min(when(value >= col("low"), freq_before))
        stop = F.min(
            when(value > col("high"), freq_before).otherwise(col("freq_total"))
        )
        rank_spans = materialize(
            boundary_rows.groupBy(*keys).agg(
                start.alias("start"), (stop - start).alias("kept")
            )
        )
        quartile_rows = _probe(
            ranked_df, rank_spans, keys, num_active_groups, _quartile_predicates
        )
        quartile_rows = quartile_rows.withColumns(
            {"freq_before": freq_before - col("start"), "freq_total": col("kept")}
        )
        pass_results.append(
            materialize(
                quartiles_of_ranked(
                    quartile_rows.where("0 <= freq_before AND freq_before < kept"), keys
                )
            )
        )
    return union_all(
        bounds.where(~has_outliers).select(
            *keys, *BOUND_COLUMNS, lit(rounds).alias("rounds")
        )
        for rounds, bounds in enumerate(pass_results)
    )


def _probe(
    ranked_df: DataFrame,
    stats: DataFrame,
    keys: ColumnNames,
    num_groups: int,
    build_predicates: Callable[[Row], Iterable[str]],
) -> DataFrame:
    """Join ranked rows to their group's statistics, pre-filtering with ``build_predicates`` if there are few groups."""
    if num_groups <= MAX_PROBED_GROUPS:
        stats_rows = stats.withColumn("group", xxhash64(*keys)).drop(*keys).collect()
        ranked_df = ranked_df.where(
            " OR ".join(
                f"`group` = {row.group} AND ({' OR '.join(build_predicates(row))})"
                for row in stats_rows
            )
        )
    return join_group_stats(ranked_df, stats, keys, "inner", at_most=num_groups)


def _boundary_predicates(bounds: Row) -> list[str]:
    low, high = (f"double('{bound!r}')" for bound in (bounds.low, bounds.high))
    return [
        f"previous < {low} AND {low} <= value",
        f"previous <= {high} AND {high} < value",
    ]


def _quartile_predicates(span: Row) -> list[str]:
    ranks = (span.start + (span.kept - 1) * quartile // 4 for quartile in range(5))
    return [f"freq_before <= {rank + 1} AND {rank} < freq_through" for rank in ranks]


def _trim_in_single_task(freq: Frequencies) -> DataFrame:
    """Compute the same result as ``_trim_distributed``, for groups known to fit in a single task."""
    keys = freq.keys
    schema = StructType([freq.table.schema[key] for key in keys]).add(
        "rounds", IntegerType()
    )
    for name in BOUND_COLUMNS:
        schema.add(name, DoubleType())

    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        weights = group["freq"].to_numpy()
        rounds = 0
        while True:
            cumulative_weights = np.cumsum(weights)
            ranks = (cumulative_weights[-1] - 1) * np.array([0.25, 0.75])
            lower, upper = values[
                np.searchsorted(
                    cumulative_weights, [np.floor(ranks), np.ceil(ranks)], side="right"
                )
            ]
            q1, q3 = lower + (upper - lower) * (ranks % 1)
            low_fence = q1 - IQR_MULTIPLIER * (q3 - q1)
            high_fence = q3 + IQR_MULTIPLIER * (q3 - q1)
            is_outlier = (values < low_fence - FENCE_TOLERANCE) | (
                values > high_fence + FENCE_TOLERANCE
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            rounds = rounds + 1
        stats = (np.int32(rounds), values[0], values[-1], low_fence, high_fence)
        return pa.table(
            [*(group[key][:1] for key in keys), *([stat] for stat in stats)],
            names=schema.names,
        )

    return (
        freq.table.select(*keys, "value", "freq")
        .groupBy(*keys)
        .applyInArrow(trim_group, schema)
    )
