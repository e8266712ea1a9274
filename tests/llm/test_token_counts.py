"""Test that histogram statistics match those computed directly from per-document token counts."""

from random import Random

import numpy as np
import pytest

from colscope.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.helpers import assert_has, collect_by_key, collect_dicts
from tests.llm.corpus import documents


def test_totals_quantiles_and_truncation_match_raw_lengths(
    spark, codec, large_table_plans
):
    rng = Random(0)
    rows = [(i % 90, "word, " * rng.randrange(70)) for i in range(196)]
    rows += [
        (None, None),
        (1, ""),
        (2, "very long " * 50_000),
        (2, "very long " * 50_000),
    ]
    lengths = np.array(
        [
            len(codec.tokenizer.encode(text or "", add_special_tokens=False))
            for _, text in rows
        ]
    )
    histogram = length_histogram(documents(spark, rows), codec)

    actual = collect_by_key(histogram, "n_tokens")
    assert set(actual) == set(lengths)
    for length, row in actual.items():
        assert_has(
            row,
            documents=(lengths == length).sum(),
            cumulative_share=(lengths <= length).mean(),
            documents_at_least=(lengths >= length).sum(),
            tokens_at_least=lengths[lengths >= length].sum(),
            truncated_tokens=lengths.clip(max=length).sum(),
            total_documents=len(lengths),
            total_tokens=lengths.sum(),
        )
    limits = [0, 1, 64, 65, 100_000, 10**10]
    probabilities = [0, 0.07, 0.5, 0.99, 0.995, 1]
    assert [tuple(row) for row in truncated_totals(histogram, limits).collect()] == [
        (
            limit,
            (lengths > limit).sum(),
            lengths.clip(max=limit).sum(),
            (lengths - limit).clip(min=0).sum(),
        )
        for limit in limits
    ]
    assert dict(length_quantiles(histogram, probabilities).collect()) == {
        p: np.sort(lengths)[max(round(p * len(lengths)) - 1, 0)] for p in probabilities
    }


def test_empty_corpus_has_empty_histogram(spark, codec):
    histogram = length_histogram(documents(spark, []), codec)
    assert collect_dicts(histogram) == []
    assert truncated_totals(histogram, [8]).collect() == [(8, 0, 0, 0)]
    assert length_quantiles(histogram, [0.5]).collect() == [(0.5, None)]
    with pytest.raises(ValueError):
        truncated_totals(histogram, [-1])
    with pytest.raises(ValueError):
        length_quantiles(histogram, [2])
