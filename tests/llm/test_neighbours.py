"""Test the forest-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from colscope.llm.neighbours import build_index, nearest_neighbours
from colscope.llm.neighbours.forest import Forest
from tests.helpers import collect_dicts, table
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def neighbour_lists(results) -> dict[int, list[int]]:
    neighbours = {}
    for row in sorted(results, key=lambda row: row["rank"]):
        neighbours.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


def compute_recall(
    results: list[dict], vectors: np.ndarray, query_ids: range, k: int = 5
) -> float:
    """Check every cosine similarity score and return recall@k. IDs are row indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        row["score"]
        == pytest.approx(
            unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]], abs=1e-14
        )
        for row in results
    )
    neighbours, hits = neighbour_lists(results), 0
    assert {query: len(set(ids)) for query, ids in neighbours.items()} == dict.fromkeys(
        query_ids, k
    )
    for query in query_ids:
        order = np.argsort(
            -(unit_vectors * unit_vectors[query]).sum(axis=1), kind="stable"
        )
        hits += len(set(order[order != query][:k]) & set(neighbours[query]))
    return hits / k / len(query_ids)


def test_traversal_starts_at_assigned_leaves_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(800, 6))
    forest = Forest.fit(vectors, trees=3, depth=4, seed=0)
    assigned_leaves = forest.leaves_of(vectors)
    order = list(forest.nearest_leaves(vectors[0]))
    assert np.bincount(assigned_leaves.ravel()).tolist() == [50] * 48
    assert order[:3] == assigned_leaves[0].tolist() and sorted(order) == list(range(48))


def test_recall_generalises_beyond_trial_queries_with_many_duplicate_vectors(
    spark, large_table_plans
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.6, (3000, 16)
    )
    vectors[::3] = vectors[0]
    df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        build_index(df),
        df.where("vec_id % 5 = 0"),
        trial_queries=150,
        block_values=3200,
    )
    results = collect_dicts(result_df)
    assert compute_recall(results, vectors, range(0, 3000, 5)) >= 0.9
    assert neighbour_lists(results)[0] == [3, 6, 9, 12, 15] and neighbour_lists(
        results
    )[2985] == [0, 3, 6, 9, 12]


@pytest.mark.parametrize("count", [1, 3])
def test_duplicate_vectors_match_lowest_ids_excluding_self(spark, count):
    df = table(
        spark, SCHEMA, [(vec_id, [1.0, float(vec_id % 2)]) for vec_id in range(20)]
    )
    neighbours = neighbour_lists(
        collect_dicts(nearest_neighbours(build_index(df), df, count))
    )
    assert neighbours == {
        query: [other for other in range(query % 2, 20, 2) if other != query][:count]
        for query in range(20)
    }


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    df = with_clashing_columns(
        table(
            spark,
            SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        )
    )
    neighbours = neighbour_lists(collect_dicts(nearest_neighbours(build_index(df), df)))
    assert {query: set(ids) for query, ids in neighbours.items()} == {
        vec_id: {1, 2, 3, 4} - {vec_id} for vec_id in (1, 2, 3, 4)
    }
    assert neighbours[2] == [3, 1, 4] and neighbours[1][-1] == 4


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = table(spark, SCHEMA, rows)
    assert collect_dicts(nearest_neighbours(build_index(vectors), vectors)) == []
