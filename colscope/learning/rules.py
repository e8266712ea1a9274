"""Rule-based prediction of missing categorical values from the rest of the row.

Each of a row's contexts yields a candidate: the most frequent level in that context. Contexts are the row's other
levels and the binned projection of its numeric features onto the target column's linear discriminant. The candidate
with the highest confidence is selected. A context source is used only if it outperforms the overall mode in
leave-one-out evaluation.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import as_text
from colscope.learning.levels import (
    EVIDENCE_THRESHOLD,
    aggregate_by_level,
    count_cooccurrences,
    explode_cooccurrences,
)
from colscope.learning.matrix import FeatureMatrix
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import run_in_parallel
from colscope.plans.staging import Staged, stage

# Bin widths for the discriminant projection, in standard deviations. Small datasets need wide bins.
STEP_WIDTHS = np.array([1 / 2, 1 / 8, 1 / 64])
# Ridge regularization added to each feature's variance when fitting the discriminant.
RIDGE = 0.01

# The most selective key comes first, because Spark sorts fastest on the leading key.
CONTEXT_KEYS = ["context", "target", "source"]


def predict_levels(matrix: FeatureMatrix, fields: Sequence[StructField]) -> DataFrame:
    """Predict missing levels from a staged matrix with no missing feature values.

    The matrix's table must have ``_row`` and the ``_levels`` of ``fields``. Returns ``_row`` and ``_fills``, which maps
    each field index to ``text``, the most frequent spelling of an observed level, and ``is_mode``, which is true if
    the prediction fell back to the overall mode.
    """
    bins = array().cast("array<double>")
    if matrix.width:
        discriminants = _fit_discriminants(matrix, len(fields))
        bins = matrix.map_blocks(
            lambda block: np.floor(np.kron(block @ discriminants, 1 / STEP_WIDTHS))
        )
    # The last context is constant across rows, so it predicts the overall mode.
    contexts = concat("_levels", bins.cast("array<bigint>"), array(lit(0)))
    mode_source = len(fields) * (1 + len(STEP_WIDTHS) * bool(matrix.width))
    contexts_df = stage(
        matrix.table.select("_row", "_levels", contexts.alias("_contexts"))
    ).table

    bin_target = expr(f"(source - {len(fields)}) div {len(STEP_WIDTHS)}")
    is_relevant = ~col("source").between(len(fields), mode_source - 1) | (
        bin_target == col("target")
    )
    rules_df = _select_predictive_rules(
        count_cooccurrences(contexts_df, col("_contexts"), len(fields), is_relevant),
        mode_source,
    )
    missing_df = (
        explode_cooccurrences(contexts_df, col("_contexts"), "_row")
        .where(col("level").isNull() & is_relevant)
        .drop("level")
    )
    is_mode = col("source") == mode_source
    best_level = F.max(struct(~is_mode, "certainty", "level"))["level"]
    predictions = join_group_stats(
        missing_df, rules_df, CONTEXT_KEYS, "inner", weight="rows"
    ).groupBy("_row", "target")
    predictions = stage(
        predictions.agg(best_level.alias("level"), bool_and(is_mode).alias("is_mode"))
    ).table
    fill_entry = struct("target", struct("text", "is_mode"))
    decoded_df = join_group_stats(
        predictions,
        _most_frequent_spellings(matrix.table, fields, predictions),
        ["level"],
        weight="rows",
    )
    return decoded_df.groupBy("_row").agg(
        map_from_entries(collect_list(fill_entry)).alias("_fills")
    )


def _fit_discriminants(matrix: FeatureMatrix, source_count: int) -> np.ndarray:
    """Return one column per categorical field: Fisher's first discriminant, scaled for unit-variance projections."""
    width = matrix.width

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((source_count, width + 1, width + 1))
        for batch in batches:
            counts = batch["count"].to_numpy()
            sources = batch["source"].to_numpy()
            sums = np.column_stack(
                [batch["total"].flatten().to_numpy().reshape(-1, width), counts]
            )
            for source in np.unique(sources):
                mask = sources == source
                products[source] += sums[mask].T @ (sums[mask] / counts[mask, None])
        yield pa.record_batch(
            {"index": np.flatnonzero(products), "value": products[products != 0]}
        )

    # Exclude single-row levels: their mean is just that row, so they would only add noise.
    level_stats_df = aggregate_by_level(matrix.table, col("_features"))
    level_stats_df = level_stats_df.select(
        "source", get("count", 0).alias("count"), "total"
    ).where("count > 1")
    sums = (
        level_stats_df.mapInArrow(compute_partial_scatter, "index bigint, value double")
        .groupBy("index")
        .agg(F.sum("value").alias("value"))
    )
    sums, (_, covariance) = run_in_parallel(
        matrix.table.sparkSession, sums.toArrow, matrix.covariance
    )

    products = np.bincount(
        sums["index"].to_numpy(),
        sums["value"].to_numpy(),
        source_count * (width + 1) ** 2,
    )
    products = products.reshape(source_count, width + 1, width + 1)
    totals = products[:, :-1, -1:]
    counts = products[:, -1:, -1:]
    between_scatter = products[:, :-1, :-1] - totals * totals.swapaxes(
        1, 2
    ) / np.maximum(counts, 1)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance + RIDGE * np.eye(width)))
    axes = np.linalg.eigh(whitening @ between_scatter @ whitening.T).eigenvectors[
        :, :, -1
    ]
    return whitening.T @ (axes * np.where(axes.sum(axis=1, keepdims=True) < 0, -1, 1)).T


def _select_predictive_rules(counts: Staged, mode_source: int) -> DataFrame:
    """Return each context's most frequent ``level`` and its ``certainty``, for sources that outperform the mode.

    Evaluation is leave-one-out: a row is a hit if its level is still the most frequent in its context without that
    row. The mode baseline is evaluated on the same rows and is always kept as a fallback.
    """
    count = col("count")
    top_count = col("top.count")
    top_level = F.max(struct(count, "level")).alias("top")
    top_levels_df = stage(
        counts.table.groupBy(*CONTEXT_KEYS).agg(top_level, F.sum(count).alias("rows"))
    ).table
    modes_df = top_levels_df.where(col("source") == mode_source).select(
        "target", col("top.level").alias("mode")
    )
    eligible_df = join_group_stats(
        counts.table,
        top_levels_df.where("rows > 1"),
        CONTEXT_KEYS,
        "inner",
        counts.size,
        weight="rows",
    )
    context_stats_df = (
        join_group_stats(eligible_df, modes_df, ["target"], at_most=mode_source)
        .groupBy(*CONTEXT_KEYS)
        .agg(
            F.max(top_count).alias("first"),
            F.max(when(col("level") != col("top.level"), count).otherwise(0)).alias(
                "second"
            ),
            F.max(when(col("level") == col("mode"), count).otherwise(0)).alias(
                "mode_hits"
            ),
        )
    )
    hits = F.sum(expr("if(first - 1 > second, first, 0)"))
    mode_hits = F.sum("mode_hits")
    significance_df = context_stats_df.groupBy("target", "source").agg(
        (hits - mode_hits > EVIDENCE_THRESHOLD * sqrt((hits + mode_hits) / 2)).alias(
            "is_useful"
        )
    )
    return (
        join_group_stats(
            top_levels_df,
            significance_df,
            ["target", "source"],
            at_most=(mode_source + 1) ** 2,
        )
        .where((col("source") == mode_source) | col("is_useful"))
        .select(
            *CONTEXT_KEYS,
            "top.level",
            "rows",
            ((top_count - 0.5) / (col("rows") + 2)).alias("certainty"),
        )
    )


def _most_frequent_spellings(
    df: DataFrame, fields: Sequence[StructField], predictions_df: DataFrame
) -> DataFrame:
    """Return the most frequent ``text`` of each predicted ``level``."""
    values_df = df.select(
        inline(arrays_zip("_levels", array(*map(as_text, fields)))).alias(
            "level", "text"
        )
    )
    spellings_df = join_group_stats(
        values_df, predictions_df.select("level").distinct(), ["level"], "left_semi"
    )
    return (
        spellings_df.groupBy("level", "text")
        .count()
        .groupBy("level")
        .agg(
            F.min(struct(-col("count"), "text"))["text"].alias("text"),
            F.sum("count").alias("rows"),
        )
    )
