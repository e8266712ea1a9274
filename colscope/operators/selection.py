"""Exact quartiles of ungrouped columns, using iterative histogram-based selection.

The first pass counts values in narrow log-scale buckets. Each later pass splits only the few ranges that contain
a target rank into thousands of buckets, until every such range is a single value. Only bucket aggregates are
shuffled, and the data is never sorted. Millions of values take two passes, and a trillion about four.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, lit

from colscope.operators.cells import lookup_by_column
from colscope.operators.frequencies import Frequencies
from colscope.plans.ordered import MAX_BUCKET_WIDTH, log_scale_position
from colscope.plans.settings import get_max_slice_rows

# Total bucket budget per pass, and the minimum number of buckets per range.
PARTS_PER_PASS, FEWEST_PARTS = 2**18, 16
# Above this many columns, the initial buckets widen proportionally to keep the total bucket count bounded.
NARROW_BAND_COLUMNS = 64


class _ValueRange(NamedTuple):
    """An inclusive range between two observed values. ``before`` counts the observations below the range."""

    low: float
    high: float
    before: int


def select_quartiles(freq: Frequencies) -> dict[int, tuple]:
    """Return the value count and five-number summary of each column with numeric values, keyed by ``column_no``."""
    values_df = freq.table.where(col("value").isNotNull())
    column_nos = range(1, len(freq.fields) + 1)
    width = MAX_BUCKET_WIDTH * max(1, len(column_nos) / NARROW_BAND_COLUMNS)
    initial_buckets = _count_buckets(
        values_df.withColumns(
            {"range": lit(0), "part": floor(log_scale_position(col("value")) / width)}
        )
    )
    counts = {
        column: int(buckets.ends[-1])
        for (column, _), buckets in initial_buckets.items()
    }
    rank_ranges = {
        column: {
            rank: initial_buckets[column, 0].holding(rank, 0)
            for quartile in range(5)
            for rank in _bounding_ranks(count, quartile)
        }
        for column, count in counts.items()
    }
    while any(
        unresolved := [
            sorted({r for r in rank_ranges.get(column, {}).values() if r.low < r.high})
            for column in column_nos
        ]
    ):
        buckets = _count_buckets(_assign_buckets(values_df, unresolved))
        for column, ranges in rank_ranges.items():
            for rank, value_range in ranges.items():
                if value_range.low < value_range.high:
                    ranges[rank] = buckets[
                        column, unresolved[column - 1].index(value_range)
                    ].holding(rank, value_range.before)
    return {
        column: (count, *_five_number_summary(count, rank_ranges[column]))
        for column, count in counts.items()
    }


def _bounding_ranks(count: int, quartile: int) -> tuple[int, int]:
    lower_rank, remainder = divmod((count - 1) * quartile, 4)
    return lower_rank, lower_rank + ceil(remainder / 4)


def _five_number_summary(
    count: int, rank_ranges: dict[int, _ValueRange]
) -> list[float | None]:
    """Interpolate from the nearer endpoint and propagate infinities, matching ``functions.numbers.interpolate``."""
    summary = []
    for quartile in range(5):
        low, high = (rank_ranges[rank].low for rank in _bounding_ranks(count, quartile))
        gap = high - low
        fraction = (count - 1) * quartile % 4 / 4
        if low == high or gap == np.inf:
            value = low if low == high else low * (1 - fraction) + high * fraction
        else:
            value = (
                low + gap * fraction if fraction < 0.5 else high - gap * (1 - fraction)
            )
        summary.append(None if np.isnan(value) else value + 0.0)
    return summary


def _assign_buckets(values_df: DataFrame, ranges: list[list[_ValueRange]]) -> DataFrame:
    """Add each value's index into its column's sorted ranges (``range``) and its bucket in that range (``part``).

    Values outside every range get a null bucket. A filter would be pushed down and would re-evaluate the range
    lookup for every reference to it.
    """
    num_buckets = max(
        min(
            PARTS_PER_PASS // sum(map(len, ranges)),
            get_max_slice_rows(values_df.sparkSession),
        ),
        FEWEST_PARTS,
    )
    lows, highs = (
        lookup_by_column(
            [[r[bound] for r in column_ranges] for column_ranges in ranges],
            "array<double>",
        )
        for bound in (0, 1)
    )
    range_index_sql = " + ".join(
        f"if(value > get(highs, {index}), 1, 0)"
        for index in range(max(map(len, ranges)))
    )
    return (
        values_df.where(lookup_by_column(list(map(bool, ranges)), "boolean"))
        .withColumns({"lows": lows, "highs": highs})
        .withColumn("range", expr(range_index_sql))
        .withColumns({"low": get("lows", "range"), "high": get("highs", "range")})
        .withColumn(
            "part",
            expr(
                f"if(value >= low, floor((value - low) / (high - low) * {num_buckets}), NULL)"
            ),
        )
    )


class _Buckets(NamedTuple):
    """The minimum, maximum and cumulative count of each non-empty bucket in one range, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray

    def holding(self, rank: int, offset: int) -> _ValueRange:
        """Return the range of the bucket containing ``rank``, or a single value if the rank is its first or last."""
        index = np.searchsorted(self.ends, rank - offset, side="right")
        first_rank = offset + (int(self.ends[index - 1]) if index else 0)
        last_rank = offset + int(self.ends[index]) - 1
        low = float(self.lows[index])
        high = float(self.highs[index])
        return _ValueRange(
            high if rank == last_rank else low,
            low if rank == first_rank else high,
            first_rank,
        )


def _count_buckets(bucketed_df: DataFrame) -> dict[tuple[int, int], _Buckets]:
    aggs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("freq").alias("freq"),
    )
    histogram = bucketed_df.groupBy("column_no", "range", "part").agg(*aggs).toArrow()
    return {
        (int(column), int(range_index)): _Buckets(
            group.low.to_numpy(), group.high.to_numpy(), group.freq.to_numpy().cumsum()
        )
        for (column, range_index), group in histogram.drop_null()
        .sort_by("part")
        .to_pandas()
        .groupby(["column_no", "range"])
    }
