"""Detect multivariate anomalies: rows that are unusual even if none of their values is an outlier."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    get,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    transform,
    try_divide,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    cols,
    resolve_fields,
    is_missing,
    kind_of,
    require_columns,
)
from colscope.functions.numbers import IQR_MULTIPLIER, array_sum
from colscope.learning.encoding import fit_scales, split_fields
from colscope.learning.levels import (
    LevelEffects,
    count_cooccurrences,
    explode_cooccurrences,
    with_levels,
)
from colscope.learning.matrix import BlockFunction, FeatureMatrix, feature_array
from colscope.operators.outliers import collect_fences, outlier_side_and_fence
from colscope.operators.quantiles import quartile_summary
from colscope.plans.joins import join_group_stats, split_by_size
from colscope.plans.parallel import run_in_parallel
from colscope.plans.settings import with_short_methods
from colscope.plans.staging import Staged, stage

# Variance added to every feature so that a single rare missing value cannot dominate a score.
NOISE_FLOOR = 0.05
# Minimum smoothing pseudocount, in rows. Applies even when one column fully determines another.
MIN_UNCERTAINTY = 0.001


@with_short_methods
def anomaly_scores(
    df: DataFrame, keep: ColumnNames, columns: ColumnNames, nominal: ColumnNames = ()
) -> DataFrame:
    """Score how anomalous each row's combination of numeric, categorical and missing values is.

    ``score`` is the sum of two terms, scaled to a mean of 1. The first is the squared Mahalanobis distance over the
    numeric features, each column's missing indicator, and their expected values given the row's categorical levels.
    Numeric features are clipped to their fences first, so a high score reflects a combination rather than one extreme
    value. The second is the surprisal of the row's levels, individually and in pairs, based on the counts of all
    levels. String columns and the ``nominal`` columns are treated as categorical.

    ``main_column`` is the largest contributor to the score, ``is_unusual`` flags scores above the upper fence of the
    score distribution, and ``inside_fences`` flags rows that univariate outlier checks would not detect.
    """
    require_columns(df, keep)
    fields, (quantitative_fields, categorical_fields) = resolve_fields(
        df, columns
    ), split_fields(df, columns, nominal)
    if not fields:
        raise ValueError("expected at least one column to score")
    numeric_fields = [
        field for field in quantitative_fields if kind_of(field) is ColumnKind.NUMERIC
    ]
    scales, fences = run_in_parallel(
        df.sparkSession,
        lambda: fit_scales(df, quantitative_fields, reach=IQR_MULTIPLIER),
        lambda: collect_fences(
            quartile_summary(df, [field.name for field in numeric_fields])
        ),
    )
    missing_indicators = array(*map(is_missing, fields)).cast("array<double>")
    first_outlier_side = coalesce(
        *(outlier_side_and_fence(field, fences)[0] for field in numeric_fields),
        lit(None),
    )
    features_df = with_levels(df, categorical_fields).select(
        struct(*cols(keep), first_outlier_side.isNull().alias("inside_fences")).alias(
            "_kept"
        ),
        "_levels",
        concat(feature_array(scales, as_predictors=True), missing_indicators).alias(
            "_features"
        ),
    )
    features_df = stage(
        features_df.withColumn("_row", monotonically_increasing_id()), columnar=True
    ).table

    feature_to_column = [
        *(fields.index(scale.field) for scale in scales),
        *range(len(fields)),
    ]
    categorical_indices = [fields.index(field) for field in categorical_fields]
    distances_df, surprisal_df = run_in_parallel(
        df.sparkSession,
        lambda: _with_distances(features_df, feature_to_column, categorical_indices),
        lambda: _score_level_surprisal(features_df, categorical_indices),
    )
    contributions = transform(
        "_shares",
        lambda contribution, index: contribution
        + coalesce(col("_surprises")[index], lit(0)),
    )
    main_column_index = (array_position("_shares", array_max("_shares")) - 1).cast(
        "int"
    )
    staged_scores = stage(
        distances_df.join(surprisal_df.hint("merge"), "_row", "left")
        .withColumn("_shares", contributions)
        .select(
            "_kept.*",
            array_sum(col("_shares")).alias("score"),
            main_column_index.alias("main_column"),
        )
    )
    scaled_df = staged_scores.table.select(
        *cols(keep),
        (col("score") / (staged_scores.measure(avg("score")) or 1.0)).alias("score"),
        get(lit([field.name for field in fields]), "main_column").alias("main_column"),
        "inside_fences",
    )
    side, _ = outlier_side_and_fence(
        scaled_df.schema["score"],
        collect_fences(quartile_summary(scaled_df, ["score"])),
    )
    return scaled_df.withColumn("is_unusual", side.eqNullSafe("high"))


def _with_distances(
    features_df: DataFrame, feature_to_column: list[int], categorical_indices: list[int]
) -> DataFrame:
    """Add ``_shares``, each column's contribution to the row's squared Mahalanobis distance.

    ``feature_to_column`` holds the index of each feature's source column.
    """
    effects = LevelEffects.learn(features_df, col("_features"))
    matrix = effects.matrix(features_df, len(feature_to_column))
    feature_to_column = [
        *feature_to_column,
        *(categorical_indices[source] for source, _, _ in effects.relations),
    ]
    return matrix.table.select(
        "_row",
        "_kept",
        matrix.map_blocks(_fit_distance_contributions(matrix, feature_to_column)).alias(
            "_shares"
        ),
    )


def _fit_distance_contributions(
    matrix: FeatureMatrix, feature_to_column: list[int]
) -> BlockFunction:
    """Estimate the covariance and return a function that decomposes a block's squared distances by column."""
    means, covariance = matrix.covariance()
    precision = np.linalg.inv(covariance + NOISE_FLOOR * np.eye(len(means)))
    aggregation_matrix = np.eye(max(feature_to_column) + 1)[feature_to_column]

    def compute_contributions(block: np.ndarray) -> np.ndarray:
        deviations = np.nan_to_num(block - means)
        return (deviations * (deviations @ precision)) @ aggregation_matrix

    return compute_contributions


def _score_level_surprisal(
    features_df: DataFrame, categorical_indices: list[int]
) -> DataFrame:
    """Return ``_row`` and ``_surprises``, a map from each categorical column's index to its surprisal."""
    # The last context is constant across rows, so it yields the marginal count of each level.
    contexts = concat("_levels", array(lit(0)))
    rare_df = stage(
        _find_rare_cooccurrences(
            count_cooccurrences(features_df, contexts, len(categorical_indices)),
            len(categorical_indices),
        ),
        columnar=True,
    ).table
    map_entries = (
        f"{column_index}, sum(if(target = {target}, surprise, NULL))"
        for target, column_index in enumerate(categorical_indices)
    )
    surprisal_by_column = (
        expr(f"map({', '.join(map_entries)})")
        .cast("map<int,double>")
        .alias("_surprises")
    )
    return (
        _join_surprisal(
            explode_cooccurrences(features_df, contexts, "_row"),
            rare_df,
            len(categorical_indices),
        )
        .groupBy("_row")
        .agg(surprisal_by_column)
    )


def _join_surprisal(
    cooccurrences_df: DataFrame, rare_df: DataFrame, num_categorical: int
) -> DataFrame:
    """Return the per-row co-occurrences that appear in ``rare_df``, with their ``surprise``.

    Most column pairs have few rare co-occurrences and use a broadcast join. Only the remaining pairs are shuffled.
    """
    join_keys = ["level", "context", "target", "source"]
    pair_id = col("source") * num_categorical + col("target")
    pair_sizes = dict(rare_df.groupBy(pair_id).count().collect())
    broadcast_pairs, shuffle_pairs = split_by_size(
        cooccurrences_df.sparkSession, pair_sizes
    )
    broadcast_size = sum(map(pair_sizes.get, broadcast_pairs))
    joined_df = join_group_stats(
        cooccurrences_df.where(pair_id.isin(broadcast_pairs)),
        rare_df.where(pair_id.isin(broadcast_pairs)),
        join_keys,
        "inner",
        at_most=broadcast_size,
    )
    if shuffle_pairs:
        shuffled_df = join_group_stats(
            cooccurrences_df.where(pair_id.isin(shuffle_pairs)),
            rare_df.where(pair_id.isin(shuffle_pairs)),
            join_keys,
            "inner",
            weight="count",
        )
        joined_df = joined_df.unionByName(shuffled_df)
    return joined_df


def _find_rare_cooccurrences(counts: Staged, marginal_source: int) -> DataFrame:
    """Return co-occurrences that are rarer than expected, with ``surprise`` = 2 * log(expected / observed frequency).

    On its own, a level is compared with its column's typical level frequency. Within a context, it is compared with
    its marginal frequency. The conditional frequency is a leave-one-out estimate, smoothed toward the marginal by the
    pseudocount ``doubt``. This is small if rows with the same context mostly share a level, and infinite if they
    agree only by chance.
    """
    count = col("count")
    marginal_freq = col("share")
    context_size = col("rows")
    is_marginal = col("source") == marginal_source
    pair_keys = ["target", "source"]
    contexts_df = counts.table.groupBy(*pair_keys, "context").agg(
        F.sum(count).alias("rows"),
        F.sum(count * (count - 1.0)).alias("agreements"),
        exp(F.sum(count * log(count)) / F.sum(count)).alias("typical"),
    )
    # Drop single-row contexts: agreement rates and leave-one-out estimates need at least two rows.
    contexts_df = stage(contexts_df.where(context_size > 1), columnar=True).table
    agreement_df = contexts_df.groupBy(*pair_keys).agg(
        try_divide(
            F.sum("agreements"), F.sum(context_size * (context_size - 1.0))
        ).alias("rate")
    )
    chance_agreement_df = agreement_df.where(is_marginal).select(
        "target", col("rate").alias("chance")
    )
    pseudocounts_df = agreement_df.join(chance_agreement_df, "target").where(
        "rate > chance"
    )
    pseudocounts_df = pseudocounts_df.select(
        *pair_keys,
        expr(f"greatest((1 - rate) / (rate - chance), {MIN_UNCERTAINTY}) AS doubt"),
    )

    cooccurrences_df = join_group_stats(
        counts.table,
        contexts_df,
        [*pair_keys, "context"],
        "inner",
        at_most=counts.size,
        weight="rows",
    )
    marginals_df = cooccurrences_df.where(is_marginal).select(
        "level", (count / context_size).alias("share")
    )
    associated_df = join_group_stats(
        cooccurrences_df,
        pseudocounts_df,
        pair_keys,
        "inner",
        at_most=marginal_source**2,
    )
    associated_df = join_group_stats(
        associated_df, marginals_df, ["level"], at_most=counts.size, weight="share"
    )
    conditional_rarity = (
        marginal_freq
        * (context_size - 1 + col("doubt"))
        / (count - 1 + col("doubt") * marginal_freq)
    )
    rarity_df = associated_df.withColumn("rarity", conditional_rarity).unionByName(
        cooccurrences_df.where(is_marginal).withColumn(
            "rarity", col("typical") / count
        ),
        allowMissingColumns=True,
    )
    return rarity_df.where("rarity > 1.01").select(
        *counts.table.columns, (2 * log("rarity")).alias("surprise")
    )
