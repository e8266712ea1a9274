"""Order-dependent operations within groups, designed to handle large or skewed groups.

A window partitioned by the group keys would send each group to a single task. Instead, large groups are
range-partitioned into slices, and oversized slices are split again. Each slice gets its starting offsets
from the totals of the preceding slices, so the final window only needs to cover one slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    least,
    lit,
    log,
    pmod,
    row_number,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from colscope.functions.columns import ColumnNames, cols
from colscope.functions.times import EPOCH, seconds_between
from colscope.plans.joins import join_group_stats
from colscope.plans.settings import get_max_slice_rows
from colscope.plans.staging import Staged, stage

# Over-partitioning factor relative to uniformly distributed values, and the cap on the target bucket count.
OVERCUT, MOST_PARTS = 64, 65_536
# Maximum bucket width on the log scale, about 3% of the magnitude of the bucket's values.
MAX_BUCKET_WIDTH = 1 / 32
# Strict upper bound on abs(log(x)) for any positive finite double.
LOG_BOUND = 746.0


def running_totals(
    df: DataFrame,
    max_rows: int,
    keys: ColumnNames,
    order_col: str,
    weights: ColumnNames = (),
    predicate: Column | None = None,
) -> DataFrame:
    """Add the previous ordering value and running totals to each row, per group.

    Adds ``previous``, the preceding value of ``order_col``, and for each weight column ``<weight>_before``
    and ``<weight>_total``: its sums over the preceding rows and over the whole group.

    ``df`` has at most ``max_rows`` rows and is read several times, so it should be staged. ``order_col`` must be
    a non-null number or timestamp without time zone. Ties are never split, so aggregate them first.

    ``predicate`` filters the result on the weights and their sums. It is also used to prune ranges before
    sorting, so it must hold for the aggregate of any contiguous range that contains a matching row.
    """
    slices = _Slices(
        keys, order_col, weights, predicate, get_max_slice_rows(df.sparkSession)
    )
    sliced_df = slices.one_per_group(df)
    if max_rows > slices.limit:
        sliced_df = slices.cut_to_fit(sliced_df)
    return slices.accumulate(sliced_df).select(*df.columns, *slices.context)


@dataclass(frozen=True)
class _Slices:
    """Partitioning and accumulation steps for ``running_totals``.

    Until the final step, each row carries the starting state of its slice: ``_slice`` (the slice's
    row offset within the group) and the ``context`` columns.
    """

    keys: ColumnNames
    order: str
    weights: ColumnNames
    wanted: Column | None
    limit: int

    @property
    def context(self) -> list[str]:
        return [
            "previous",
            *(
                f"{weight}_{suffix}"
                for weight in self.weights
                for suffix in ("before", "total")
            ),
        ]

    def one_per_group(self, df: DataFrame) -> DataFrame:
        """Initialize one slice per group, with zero offsets and null totals."""
        return df.withColumns(
            {
                "_slice": lit(0).cast("long"),
                "previous": lit(None).cast(df.schema[self.order].dataType),
                **{f"{weight}_before": lit(0).cast("long") for weight in self.weights},
                **{
                    f"{weight}_total": lit(None).cast("long") for weight in self.weights
                },
            }
        )

    def accumulate(self, df: DataFrame) -> DataFrame:
        """Compute the context of each row or bucket from its slice's context, then apply the optional filter."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(self.order)
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        updates = {"previous": coalesce(lag(self.order).over(slice_window), "previous")}
        for weight in self.weights:
            before_col = f"{weight}_before"
            total_col = f"{weight}_total"
            updates[before_col] = col(before_col) + coalesce(
                F.sum(weight).over(preceding_window), lit(0)
            )
            updates[total_col] = coalesce(total_col, F.sum(weight).over(full_window))
        df = df.withColumns(updates)
        return df if self.wanted is None else df.where(self.wanted)

    def cut_to_fit(self, df: DataFrame) -> DataFrame:
        """Split slices until each fits in one task. Each iteration costs one aggregation and one join."""
        is_timestamp = isinstance(df.schema[self.order].dataType, TimestampNTZType)
        order_value = (
            seconds_between(expr(EPOCH), col(self.order))
            if is_timestamp
            else col(self.order)
        )
        df = df.withColumn("_at", log_scale_position(order_value.cast("double")))
        large_groups = stage(
            df.groupBy(*self.keys).agg(*self._extent()).where(self._too_large())
        )
        if oversized_count := large_groups.size:
            df = join_group_stats(
                df, large_groups.table, self.keys, at_most=oversized_count
            )
        while oversized_count:
            df = df.withColumn("_part", self._part_number()).drop(
                "_rows", "_low", "_high"
            )
            buckets = stage(self._describe_parts(df))
            df = self._adopt_parts(df, buckets)
            oversized_count = buckets.measure(count_if(self._too_large()))
        return df

    @staticmethod
    def _extent() -> list[Column]:
        return [
            count(lit(1)).alias("_rows"),
            F.min("_at").alias("_low"),
            F.max("_at").alias("_high"),
        ]

    def _too_large(self) -> Column:
        return (col("_rows") > self.limit) & (col("_low") < col("_high"))

    def _part_number(self) -> Column:
        """Return the row's equal-width bucket index within its slice, or null if no split is needed."""
        bucket_count = least(OVERCUT * col("_rows") / self.limit, lit(MOST_PARTS))
        width = least(
            (col("_high") - col("_low")) / bucket_count, lit(MAX_BUCKET_WIDTH)
        )
        return when(
            self._too_large(), floor(try_divide(col("_at") - col("_low"), width))
        )

    def _describe_parts(self, df: DataFrame) -> DataFrame:
        """Return each matching bucket's row count and bounds, with its new slice offset and context in ``_new``."""
        buckets = (
            df.where(col("_part").isNotNull())
            .groupBy(*self.keys, "_slice", "_part")
            .agg(
                *self._extent(),
                *(F.sum(weight).alias(weight) for weight in self.weights),
                *(F.max(name).alias(name) for name in (self.order, *self.context)),
            )
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys, "_slice").orderBy(self.order)
        )
        buckets = self.accumulate(
            buckets.withColumn("_start", col("_slice") + running_count - col("_rows"))
        )
        new_slice = struct(col("_start").alias("_slice"), *self.context).alias("_new")
        return buckets.select(
            *self.keys, "_slice", "_part", "_rows", "_low", "_high", new_slice
        )

    def _adopt_parts(self, df: DataFrame, buckets: Staged) -> DataFrame:
        """Promote each matching bucket to a slice and drop the rows of pruned buckets."""
        return (
            join_group_stats(
                df, buckets.table, [*self.keys, "_slice", "_part"], at_most=buckets.size
            )
            .where(col("_part").isNull() | col("_new").isNotNull())
            .withColumns(
                {
                    name: coalesce(f"_new.{name}", name)
                    for name in ("_slice", *self.context)
                }
            )
            .drop("_part", "_new")
        )


def log_scale_position(value: Column) -> Column:
    """Map a value to a bounded, non-decreasing signed log scale, for bucketing long-tailed data.

    At most a few thousand distinct doubles share a position, so splitting always terminates.
    """
    magnitude = least(log(F.abs(value)), lit(LOG_BOUND))
    return signum(value) * (magnitude + LOG_BOUND)


def top_n_per_group(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group under a total ordering, numbered from 1 in ``rank_col``.

    For small ``n``, Spark's window group limit keeps only each task's top rows before the shuffle.
    For larger ``n``, the groups are salted to the same effect.
    """
    conf = df.sparkSession.conf

    def take_top_n(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.where(col(rank_col) <= n)

    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*order_by), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_n(df, *cols(keys), salt)
    return take_top_n(df, *cols(keys))
