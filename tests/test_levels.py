"""Tests that check categorical level aggregates, co-occurrences and effects against brute-force results."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat

from colscope.learning.anomalies import anomaly_scores
from colscope.learning.levels import (
    LevelEffects,
    aggregate_by_level,
    count_cooccurrences,
)
from colscope.plans.settings import BROADCAST_ROWS_KEY, session_options
from tests.helpers import collect_by_key, collect_dicts, table


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(9)
    low_cardinality = rng.integers(3, size=600)
    high_cardinality = rng.integers(40, size=600)
    features = np.column_stack(
        [
            low_cardinality,
            high_cardinality / 10,
            low_cardinality - high_cardinality / 10,
        ]
    ) + rng.normal(0, 0.1, (600, 3))
    features[::7, 0], features[::11, 2], features[high_cardinality == 5, 1] = (
        np.nan,
        np.inf,
        np.nan,
    )
    levels = [
        [a, 100 + b if b else None]
        for a, b in zip(low_cardinality.tolist(), high_cardinality.tolist())
    ]
    return table(
        spark,
        "_levels array<bigint>, _features array<double>",
        zip(levels, features.tolist()),
    )


def test_aggregate_by_level_merges_sums_across_arrow_batches(spark, rows):
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        aggregates = collect_by_key(
            aggregate_by_level(rows, col("_features")), "source", "level"
        )
    input_rows = collect_dicts(rows)
    assert len(aggregates) == 3 + 39
    for (source, level), actual in aggregates.items():
        features = np.array(
            [row["_features"] for row in input_rows if row["_levels"][source] == level]
        )
        zero_filled = np.where(np.isfinite(features), features, 0)
        for name, terms in {
            "count": np.isfinite(features),
            "total": zero_filled,
            "squares": zero_filled**2,
        }.items():
            assert actual[name] == pytest.approx(terms.sum(axis=0))


def test_cooccurrences_are_symmetric_but_stored_once(rows):
    counts_df = count_cooccurrences(rows, col("_levels"), 2).table
    pair_counts = Counter(
        tuple(row["_levels"])
        for row in collect_dicts(rows)
        if None not in row["_levels"]
    )
    expected = [
        entry
        for (a, b), count in pair_counts.items()
        for entry in ((0, 1, a, b, count), (1, 0, b, a, count))
    ]
    assert sorted(
        counts_df.select("target", "source", "level", "context", "count").collect()
    ) == sorted(expected)
    assert sum(
        pq.read_metadata(path).num_rows for path in counts_df.inputFiles()
    ) == len(pair_counts)


@pytest.mark.parametrize("limit", ["1000", "10", "0"])
def test_level_effects_from_lookup_match_join(spark, rows, limit):
    effects = LevelEffects.learn(rows, col("_features"))
    assert {source for source, _, _ in effects.relations} == {0, 1}
    expected = concat("_features", effects.without_own(col("_features"))).alias(
        "expected"
    )
    rows = effects.beside(rows).select(*rows.columns, expected)
    with session_options(spark, {BROADCAST_ROWS_KEY: limit}):
        matrix = effects.matrix(rows, 3)
    vector_pairs = np.array(
        matrix.table.select(matrix.map_blocks(np.copy), "expected").collect()
    )
    assert len(vector_pairs) == 600
    np.testing.assert_allclose(vector_pairs[:, 0], vector_pairs[:, 1])


def test_anomaly_scores_do_not_depend_on_broadcast_threshold(spark):
    df = spark.range(600).selectExpr(
        "id", "string(id % 3) AS a", "string(id % 500 % 3) AS b"
    )
    df = df.selectExpr("*", "string(int(sqrt(id))) AS c")
    expected = dict(
        anomaly_scores(df, ["id"], list("abc")).select("id", "score").collect()
    )
    with session_options(spark, {BROADCAST_ROWS_KEY: "20"}):
        actual = dict(
            anomaly_scores(df, ["id"], list("abc")).select("id", "score").collect()
        )
    assert actual == pytest.approx(expected)
