"""Infer the order of an ordinal column's levels from related numeric answers instead of a fixed vocabulary."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_finite,
    resolve_fields,
)
from colscope.functions.numbers import array_sum, round_float_noise
from colscope.functions.text import (
    NUMBER_PLACEHOLDER,
    normalize_nfc,
    placeholder_to_null,
)
from colscope.operators.cells import cells, column_name, lookup_by_column
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import running_totals
from colscope.plans.staging import Staged, stage


def order_levels(
    df: DataFrame, columns: ColumnNames, related: ColumnNames
) -> DataFrame:
    """Rank each column's levels from lowest to highest. Levels with tied scores share a rank.

    One pass computes the mean of each ``related`` answer per level. The levels of an ordinal scale lie along one
    principal axis in that space, which is fitted per column, so unrelated answers get no weight and reverse-coded
    ones a negative weight. The axis is oriented towards higher answers overall.

    ``score`` is a level's projection onto the axis, in standard deviations of the answers. ``fit`` is the fraction of
    between-level variance that the axis explains; it stays well below 1 for an unordered column with three or more
    levels. Case, leading and trailing spaces and Unicode form are ignored, and placeholders are treated as missing.
    """
    fields = resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    question_fields = resolve_fields(df, related, ColumnKind.NUMERIC)
    if not fields or not question_fields:
        raise ValueError("expected at least one column to order and one related answer")
    levels = _level_offsets(df, fields, question_fields)
    axes, explained_variance_ratios = _principal_axes(
        levels.table, len(fields), len(question_fields)
    )

    weighted_offsets = zip_with(
        "answers.offset",
        lookup_by_column(axes, "array<double>"),
        lambda offset, weight: offset * weight,
    )
    scored_df = levels.table.withColumn(
        "score", round_float_noise(array_sum(weighted_offsets))
    )
    score_counts_df = scored_df.groupBy("column_no", "score").agg(
        F.count(lit(1)).alias("levels")
    )
    ranks_df = running_totals(
        score_counts_df, levels.size, ["column_no"], "score", ["levels"]
    )
    return join_group_stats(
        scored_df, ranks_df, ["column_no", "score"], at_most=levels.size
    ).select(
        column_name(fields),
        (col("levels_before") + 1).cast("int").alias("level_no"),
        "level",
        "freq",
        "score",
        lookup_by_column(explained_variance_ratios, "double").alias("fit"),
    )


def _level_offsets(
    df: DataFrame, fields: Sequence[StructField], question_fields: Sequence[StructField]
) -> Staged:
    """Compute the mean answer's z-score (``offset``) and the fraction of answers (``share``) per level and question."""
    answer = col("answer")
    count = col("count")
    mean = col("mean")
    level_stats_df = stage(
        cells(df, fields, array(*map(as_finite, question_fields)).alias("answers"))
        .withColumn("level", placeholder_to_null(col("text")))
        .where(col("level").isNotNull())
        .withColumn("level", normalize_nfc(col("level")))
        .select("column_no", "level", posexplode("answers").alias("question", "answer"))
        .withColumn("answer", when(answer != NUMBER_PLACEHOLDER, answer))
        .groupBy("column_no", "level", "question")
        .agg(
            F.count(lit(1)).alias("freq"),
            F.count(answer).alias("count"),
            avg(answer).alias("mean"),
            var_pop(answer).alias("variance"),
        )
    ).table
    overall_stats_df = level_stats_df.groupBy("column_no", "question").agg(
        F.sum(count).alias("total"),
        try_divide(F.sum(count * mean), F.sum(count)).alias("centre"),
        try_divide(F.sum(count * (col("variance") + mean * mean)), F.sum(count)).alias(
            "mean_square"
        ),
    )
    stddev = sqrt(
        greatest(round_float_noise(col("mean_square") - col("centre") ** 2), lit(0.0))
    )
    entry = struct(
        "question",
        coalesce(try_divide(mean - col("centre"), stddev), lit(0.0)).alias("offset"),
        coalesce(try_divide(count, "total"), lit(0.0)).alias("share"),
    )
    return stage(
        join_group_stats(
            level_stats_df,
            overall_stats_df,
            ["column_no", "question"],
            at_most=len(fields) * len(question_fields),
        )
        .groupBy("column_no", "level", "freq")
        .agg(sort_array(collect_list(entry)).alias("answers"))
    )


def _principal_axes(
    levels_df: DataFrame, column_count: int, question_count: int
) -> tuple[list[list[float]], list[float]]:
    """Return the first principal axis of each column's level offsets and its explained variance ratio."""
    products_df = (
        levels_df.select("column_no", "answers", explode("answers").alias("a"))
        .select("column_no", "a", explode("answers").alias("b"))
        .groupBy("column_no", "a.question", "b.question")
        .agg(expr("sum(sqrt(a.share * b.share) * a.offset * b.offset)"))
    )
    scatter = np.zeros((column_count, question_count, question_count))
    for column_no, a, b, product in products_df.collect():
        scatter[column_no - 1, a, b] = product
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    axes = eigenvectors[:, :, -1]
    axes = np.where(axes.sum(axis=1, keepdims=True) >= 0, axes, -axes)
    return (
        axes.tolist(),
        (
            eigenvalues[:, -1] / eigenvalues.sum(axis=1).clip(np.finfo(float).tiny)
        ).tolist(),
    )
