"""Test that sources meet their target sizes in fixed-size blocks, interleaved evenly across the training schedule."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from colscope.llm.mixing import mix_sources, assign_cyclic_weights
from tests.helpers import (
    assert_same_rows,
    final_plan,
    collect_by_key,
    collect_dicts,
    table,
)
from tests.llm.corpus import with_clashing_columns

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def expected_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, iteratively capping sources at `max_epochs` and redistributing the excess."""
    targets, pending = {}, set(sizes)
    while pending:
        rate = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in pending
        )
        capped = {
            name for name in pending if rate * weights[name] > max_epochs * sizes[name]
        }
        targets |= {
            name: min(rate * weights[name], max_epochs * sizes[name])
            for name in capped or pending
        }
        pending -= set(targets)
    return targets


def test_targets_blocks_and_order_with_skewed_sources(spark, large_table_plans):
    rng = Random(0)
    weights = {"hot": 1.0, "b": 5.0, "c": 2.0, None: 2.0}
    block_size = 64
    rows = [
        (i, rng.choices(list(weights), [6, 1, 2, 3])[0], rng.randrange(90))
        for i in range(1500)
    ]
    source_by_id, size_by_id = (
        {row[0]: row[field] for row in rows} for field in (1, 2)
    )
    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in weights
    }
    targets = expected_targets(sizes, weights, 1.5, 2)
    mixture = mix_sources(
        table(spark, SIZES, rows),
        table(spark, WEIGHTS, weights.items()),
        1.5,
        2,
        block_size,
    )

    documents = collect_by_key(mixture.documents, "doc_id")
    segments = collect_dicts(mixture.schedule.orderBy("slot", "position"))
    for name, target in targets.items():
        source_rows = [row for row in documents.values() if row["source"] == name]
        assert all(
            row["target"] == pytest.approx(target) and row["source_size"] == sizes[name]
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=0.5
        )

    slots, consumed = defaultdict(list), Counter()
    for segment in segments:
        assert segment["position"] == sum(
            previous["length"] for previous in slots[segment["slot"]]
        )
        assert (
            segment["start"]
            == consumed[segment["doc_id"], segment["epoch"]]
            <= size_by_id[segment["doc_id"]] - segment["length"]
        )
        slots[segment["slot"]].append(segment)
        consumed[segment["doc_id"], segment["epoch"]] += segment["length"]
    assert all(
        row["taken"] == consumed[doc_id, 0] + consumed[doc_id, 1]
        for doc_id, row in documents.items()
    )
    assert sum(
        sum(segment["length"] for segment in slot) != block_size
        for slot in slots.values()
    ) <= len(weights)
    for name in weights:
        source_mask = np.array(
            [
                {source_by_id[segment["doc_id"]] for segment in slot} == {name}
                for slot in slots.values()
            ]
        )
        assert (
            np.abs(
                source_mask.cumsum()
                - source_mask.mean() * np.arange(1, len(source_mask) + 1)
            ).max()
            < 5
        )
    upsampled = [
        segment for segment in segments if source_by_id[segment["doc_id"]] == "b"
    ]
    epochs = [
        [segment["doc_id"] for segment in upsampled if segment["epoch"] == epoch]
        for epoch in (0, 1)
    ]
    assert sorted(epochs[0]) != epochs[0] and epochs[0][:20] != epochs[1][:20]


def test_handles_edge_case_rows_and_weights_deterministically(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (2, "a", None),
        (3, "a", -4),
        (4, "empty", 0),
        (5, "unlisted", 7),
    ]
    rows += [
        (6, "zero", 3),
        (None, "a", 99),
        (7, "big", 3_000_000),
        *((i, "big", 5) for i in range(8, 40)),
    ]
    weights = table(
        spark,
        WEIGHTS,
        [("a", 1), ("a", 1), ("empty", 1), ("zero", 0), ("big", 1), ("gone", 9)],
    )
    mixed_df = mix_sources(
        with_clashing_columns(table(spark, SIZES, rows)), weights, 0.5
    ).documents
    taken = {
        doc_id: row["taken"]
        for doc_id, row in collect_by_key(mixed_df, "doc_id").items()
    }
    assert [taken[doc_id] for doc_id in range(1, 7)] == [10, 0, 0, 0, 0, 0]
    assert len(taken) == 39 and sum(taken.values()) == 3_000_180 / 2
    assert_same_rows(
        collect_dicts(
            mix_sources(table(spark, SIZES, rows[::-1], 1), weights, 0.5).documents
        ),
        collect_dicts(mixed_df),
    )
    assert not any(
        operator in final_plan(mixed_df)
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, "source string", [("b",), (None,), ("🙂",), ("Z",), ("～",), ("b",)]
    )
    assert dict(assign_cyclic_weights(docs, [5, 2, 1]).collect()) == {
        "Z": 5,
        "b": 2,
        "～": 1,
        "🙂": 5,
        None: 2,
    }


def test_weights_and_targets_when_sources_exceed_single_task_sort_limit(
    spark, large_table_plans
):
    rng = Random(1)
    sizes = {f"site{i:03}": rng.randrange(1, 500) for i in range(150)}
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sizes)}
    df = table(
        spark,
        SIZES,
        [(i, *item) for i, item in enumerate(rng.sample([*sizes.items()], 150))],
    )
    mixed = collect_by_key(
        mix_sources(df, assign_cyclic_weights(df, [5, 2, 1]), 1.5, 2).documents,
        "source",
    )
    targets = expected_targets(sizes, weights, 1.5, 2)
    assert {name: row["target"] for name, row in mixed.items()} == pytest.approx(
        targets
    )
    assert {name: row["taken"] for name, row in mixed.items()} == pytest.approx(
        targets, abs=0.5
    )


def test_empty_input_returns_no_rows(spark):
    mixture = mix_sources(table(spark, SIZES, []), table(spark, WEIGHTS, []))
    assert collect_dicts(mixture.documents) == collect_dicts(mixture.schedule) == []
