"""Test the forward algorithm against brute-force segmentation, and language identification on synthetic languages."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from colscope.llm.language import Vocabulary, fit_languages, identify_languages
from colscope.llm.language.lattice import Lattice, build_lattices
from tests.helpers import collect_dicts, table
from tests.llm.corpus import documents, with_clashing_columns

VOCABULARY = Vocabulary(
    [b" a", b"ab", b"aba", b"bab", b" abab", b"ka", b"ki", b" to", "é".encode()]
)
WORDS = [b"a", b"ababab", b"", "kaébab".encode(), b"zz"]
SYLLABLES = {"aa": ["ab", "ba", "é", "to"], "kk": ["ka", "ki", "ku", "to"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(text[len(piece) :])
    ]


def random_sentence(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    [(_, lattice)], counts = build_lattices(VOCABULARY, WORDS, 1000), np.arange(
        1, len(WORDS) + 1
    )
    likelihoods, expected_counts = [], Counter()
    for word, count in zip(WORDS, counts):
        paths = segmentations(b" " + word)
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        likelihoods.append(weights.sum(axis=0))
        for path, weight in zip(paths, weights[:, 0]):
            for piece in path:
                expected_counts[piece] += count * weight / likelihoods[-1][0]

    log_probs = np.log(probabilities)[lattice.pieces]
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    actual = np.bincount(
        lattice.pieces,
        lattice.expected_uses(log_probs[:, 0], counts)[0],
        len(VOCABULARY),
    )
    assert actual == pytest.approx(
        [expected_counts[piece] for piece in range(len(VOCABULARY))]
    )


@pytest.mark.parametrize("searched_bytes", [7, 1000])
def test_chunking_long_word_preserves_scores(monkeypatch, searched_bytes):
    monkeypatch.setattr("colscope.llm.language.lattice.SEARCHED_BYTES", searched_bytes)
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY))))
    word = b"".join(
        Random(0).choices([b"a", b"b", b"ab", b"ka", "é".encode(), b"ab" * 50], k=300)
    )

    def aggregate_stats(lattices: list[Lattice]) -> np.ndarray:
        sums = np.zeros(len(VOCABULARY) + 1)
        for chunk in lattices:
            np.add.at(
                sums,
                chunk.pieces,
                chunk.expected_uses(log_probs[chunk.pieces], np.ones(1))[0],
            )
            sums[-1] += chunk.log_likelihoods(log_probs[chunk.pieces]).sum()
        return sums

    chunks = [lattice for _, lattice in build_lattices(VOCABULARY, [word], 500)]
    assert len(chunks) >= len(word) // 1000 > 1
    assert aggregate_stats(chunks) == pytest.approx(
        aggregate_stats([Lattice(VOCABULARY, [b" " + word])]), rel=1e-9
    )
    assert VOCABULARY.stretches(b"ab" * 1000) == [b"ab" * 1000]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rng = Random(0)
    rows = [
        (doc_id, random_sentence(rng, language, 20), language)
        for doc_id, language in enumerate(["aa", "kk"] * 40)
    ]
    rows += [(None, None, "aa"), (90, "ka ki", None), rows[0]]
    model = fit_languages(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows)),
        VOCABULARY,
        documents_per_language=25,
    )
    assert np.exp(model.piece_logs).sum(axis=0) == pytest.approx(1)

    bilingual_text = (
        random_sentence(rng, "aa", 20_000) + "\n" + random_sentence(rng, "kk", 60_000)
    )
    texts = {
        1: " abé\tba ",
        2: bilingual_text,
        3: "ka" * 3000,
        4: None,
        5: "",
        6: "12 + 3 = 🙂",
        7: "to",
        None: "kiku",
    }
    predictions = identify_languages(
        documents(spark, [*texts.items(), (1, texts[1])]), model
    ).collect()
    assert Counter(
        (row.doc_id, row.lang_pred) for row in predictions if row.doc_id != 7
    ) == {
        (1, "aa"): 2,
        (2, "kk"): 1,
        (3, "kk"): 1,
        (4, "und"): 1,
        (5, "und"): 1,
        (6, "und"): 1,
        (None, "kk"): 1,
    }
    scores = {row.doc_id: row.score for row in predictions}
    assert (
        scores[4] == scores[5] == scores[6] == 0
        and 0.5 <= scores[7] < 0.9
        and math.isclose(scores[2], 1)
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, None, "b"), (2, "", "a")], "a")]
)
def test_empty_training_data_gives_undetermined_or_tied_predictions(
    spark, rows, expected
):
    model = fit_languages(table(spark, LABELLED_SCHEMA, rows), VOCABULARY)
    assert (
        identify_languages(documents(spark, [(1, "ab")]), model).first().lang_pred
        == expected
    )
    assert collect_dicts(identify_languages(documents(spark, []), model)) == []
