"""Null-safe joins on group keys."""

import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    count,
    desc,
    lit,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from colscope.functions.columns import ColumnNames, col, cols
from colscope.plans.settings import get_max_broadcast_rows, get_max_slice_rows
from colscope.plans.staging import stage

# At most this many keys can each account for 0.1% of the rows.
MAX_HOT_KEYS = 1000
# The sampling rate is set so that a key at the hot-key threshold is expected to appear this many times.
HOT_KEY_SAMPLE_HITS = 100
# Row counts don't bound variable-width data. Above this row count it is measured, and broadcast only up to this many bytes.
FEW_TEXTS, BROADCAST_TEXT_BYTES = 1000, 2**26
# Maximum number of keys in a pushed-down IN list, and the maximum size in bytes of each listed key.
LISTED_KEYS, LISTED_KEY_BYTES = 1000, 256

_VARIABLE_WIDTH = re.compile("string|binary|array|map|variant")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_key{index}" for index, key in enumerate(keys)}
    condition = [col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: ColumnNames,
    how: str = "left",
    at_most: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join each row to its group's statistics; ``stats`` has one row per group.

    ``stats`` is broadcast only when it is known to be small, either from the caller's row bound ``at_most`` or by
    staging and measuring it. Otherwise a sort-merge join is used, except for hot keys, whose few statistics are
    broadcast to avoid shuffling their rows. Streaming rows cannot be counted in advance, so for a stream the
    groups with the largest ``weight`` in ``stats`` are treated as hot.
    """
    stats, can_broadcast = _check_broadcastable(stats, at_most)
    if can_broadcast:
        return null_safe_join(df, broadcast(stats), keys, how)

    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    if weight is None:
        key_counts = _estimate_hot_keys(df.select(key_hash.alias("key_hash")))
    else:
        key_counts = stats.select(
            key_hash.alias("key_hash"), col(weight).alias("count")
        )
    hot_hashes = [
        row.key_hash for row in key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return null_safe_join(df, stats.hint("merge"), keys, how)
    is_hot = key_hash.isin(hot_hashes)
    hot_df = null_safe_join(df.where(is_hot), broadcast(stats.where(is_hot)), keys, how)
    return hot_df.unionByName(
        null_safe_join(df.where(~is_hot), stats.hint("merge"), keys, how)
    )


def split_hot_keys(df: DataFrame, keys: ColumnNames) -> tuple[DataFrame, DataFrame]:
    """Split rows into hot groups, estimated to be too large for one task, and the rest. No group is in both.

    Scans the keys once. If no group is hot, Spark prunes the first DataFrame from any plan that uses it.
    """
    key_hash = xxhash64(*cols(keys))
    key_counts = _estimate_hot_keys(df.select(key_hash.alias("key_hash")))
    is_hot = key_hash.isin(
        [row.key_hash for row in key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)]
    )
    return df.where(is_hot), df.where(~is_hot)


def split_by_size(
    spark: SparkSession, sizes: dict[int, int]
) -> tuple[list[int], list[int]]:
    """Split a table's subset IDs into the smallest subsets that together fit the broadcast limit, and the rest."""
    ids_by_size = sorted(sizes, key=sizes.get)
    limit = get_max_broadcast_rows(spark)
    num_broadcastable = sum(
        total <= limit for total in accumulate(map(sizes.get, ids_by_size))
    )
    return ids_by_size[:num_broadcastable], ids_by_size[num_broadcastable:]


def _check_broadcastable(
    stats: DataFrame, at_most: int | None
) -> tuple[DataFrame, bool]:
    """Return ``stats``, staged if it had to be measured, and whether it is small enough to broadcast."""
    limit = get_max_broadcast_rows(stats.sparkSession)
    variable_width_cols = [
        field.name
        for field in stats.schema
        if _VARIABLE_WIDTH.search(field.dataType.simpleString())
    ]
    if at_most is not None and at_most <= (
        min(limit, FEW_TEXTS) if variable_width_cols else limit
    ):
        return stats, True
    staged = stage(stats).table
    row_bytes = sum(
        (
            coalesce(octet_length(col(name).cast("string")), lit(0))
            for name in variable_width_cols
        ),
        lit(0),
    )
    row_count, text_bytes = staged.agg(count(lit(1)), F.sum(row_bytes)).first()
    return staged, row_count <= limit and (text_bytes or 0) <= BROADCAST_TEXT_BYTES


def _estimate_hot_keys(hashes: DataFrame) -> DataFrame:
    """Estimate which keys exceed the per-task row limit. Sampling affects only load balancing, not correctness."""
    limit = get_max_slice_rows(hashes.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / limit)
    return (
        hashes.sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .where(F.col("count") > fraction * limit)
    )


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the rows whose ``keys`` occur in the staged table ``lookup_df``.

    Integer and string keys are also pushed down to the scan, as an IN list if there are few and as a range filter
    otherwise. For a Parquet table sorted by those keys, only the matching pages are read.
    """
    lookup_df = lookup_df.select(*cols(keys))
    pushdown_keys = [
        key
        for key in keys
        if isinstance(df.schema[key].dataType, (IntegralType, StringType))
    ]
    pushdown_df = lookup_df.select(
        *(when(~_is_unlisted(df, key), col(key)).alias(key) for key in pushdown_keys)
    )
    key_rows = pushdown_df.take(LISTED_KEYS + 1)
    use_in_list = len(key_rows) <= LISTED_KEYS
    for key in pushdown_keys:
        if use_in_list:
            values = {row[key] for row in key_rows}
            predicate = col(key).isin(values - {None})
            has_unlisted = None in values
        else:
            *bounds, has_unlisted = pushdown_df.agg(
                F.min(col(key)), F.max(col(key)), bool_or(col(key).isNull())
            ).first()
            predicate = col(key).between(*bounds)
        df = df.where(predicate | _is_unlisted(df, key) if has_unlisted else predicate)
    return join_group_stats(
        df, lookup_df, keys, "left_semi", at_most=len(key_rows) if use_in_list else None
    )


def _is_unlisted(df: DataFrame, key: str) -> Column:
    if isinstance(df.schema[key].dataType, StringType):
        return col(key).isNull() | (octet_length(col(key)) > LISTED_KEY_BYTES)
    return col(key).isNull()
