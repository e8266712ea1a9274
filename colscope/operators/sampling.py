"""Deterministic stratified sampling for manual data exploration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, xxhash64

from colscope.functions.columns import (
    ColumnNames,
    col,
    cols,
    require_columns,
    require_group_columns,
)
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import top_n_per_group
from colscope.plans.staging import Staged, stage

# On the first attempt, the expected number of candidate keys per group is twice the sample size plus this margin.
SPARE_KEYS = 50


def stratified_sample(
    df: DataFrame, key: str, by: ColumnNames, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each group without replacement, or all rows of a smaller group.

    Rows are deduplicated by ``key``. Each key gets a score between 0 and 1 from a seeded hash, and the lowest
    scores are selected, so row order does not matter. Only keys that score within a threshold are ranked;
    if any group ends up with too few, the threshold is doubled and sampling is retried.

    Adds the group's ``population_count`` and the ``sampling_weight``: the number of rows each sampled row represents.
    """
    require_columns(df, [key, *by])
    require_group_columns(by)
    if sample_size < 1:
        raise ValueError("a sample needs at least one row per group")
    population = F.col("population_count")
    sample_count = least(population, lit(sample_size))
    keys_df = stage(df.select(*cols(by), col(key)).distinct(), columnar=True).table
    group_counts = stage(
        keys_df.groupBy(*cols(by)).agg(count(lit(1)).alias("population_count"))
    )
    keys_df = join_group_stats(
        keys_df, group_counts.table, by, at_most=group_counts.size
    )
    score = xxhash64(lit(seed), col(key)) / 2.0**64 + 0.5

    def sample_keys(threshold: int) -> Staged:
        return stage(
            top_n_per_group(
                keys_df.where(score * population <= threshold),
                by,
                [score, col(key)],
                sample_size,
                "_rank",
            )
        )

    threshold, target_count = (
        2 * sample_size + SPARE_KEYS,
        group_counts.measure(F.sum(sample_count)) or 0,
    )
    while (sampled := sample_keys(threshold)).size < target_count:
        threshold *= 2
    weights = sampled.table.select(
        col(key), population, (population / sample_count).alias("sampling_weight")
    )
    return join_group_stats(
        df, weights, [key], "inner", at_most=sampled.size
    ).dropDuplicates([key])
