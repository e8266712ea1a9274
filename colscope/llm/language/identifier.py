"""Fit per-language probabilities of subword pieces and use them to score full texts.

All languages share one fixed vocabulary. A text's likelihood under a language is the product of its piece
probabilities, summed over all segmentations. Pieces never cross word boundaries, so the likelihood factorises over
words, and each task caches its word scores.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    regexp_extract_all,
    xxhash64,
)

from colscope.llm.common.batches import Batches, make_batch, pieces
from colscope.llm.common.inputs import (
    WORD_PATTERN,
    deterministic_uniform,
    configure_small_batches,
    utf8_bytes,
)
from colscope.llm.common.words import WordBatch
from colscope.llm.language.lattice import Vocabulary, build_lattices
from colscope.plans.ordered import top_n_per_group
from colscope.plans.staging import stage

UNDETERMINED = "und"

# The model has one parameter per (piece, language) pair, so this limits the size of the model sent to tasks.
MAX_LANGUAGES = 500
# Interpolation weight of the background distribution pooled over all languages. This smoothing prevents a single
# piece, such as a run of symbols seen in only one language, from outweighing the surrounding words.
BACKGROUND_WEIGHT = 0.1
# Fitting fails if it has not converged after this many iterations.
MAX_ITERATIONS = 200
# Size limits for a lattice (bytes x languages) and for each task's word score cache (words x languages).
LATTICE_CELLS, REMEMBERED_CELLS = 2**17, 2**22


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a matrix of piece log probabilities with one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    piece_logs: np.ndarray


class _Scorer:
    """Scores texts using a fixed-size, direct-mapped cache of word scores. Slot collisions evict the older entry."""

    def __init__(self, model: LanguageModel):
        self.model = model
        n_slots = REMEMBERED_CELLS // (len(model.languages) + 1)
        self._hashes = np.zeros(n_slots, np.uint64)
        self._logs = np.zeros((n_slots, len(model.languages)), np.float32)

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        """Return the posterior probability of each language for each text. Every text must contain a word."""
        words = WordBatch(texts)
        slots = (words.hashes % np.uint64(len(self._hashes))).astype(np.int64)
        word_log_probs = self._logs.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        if len(misses):
            _, unique_indices, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            word_log_probs[misses] = self._forward(words, misses[unique_indices])[
                inverse
            ]
            self._hashes[slots[misses]] = words.hashes[misses]
            inserted = misses[self._hashes[slots[misses]] == words.hashes[misses]]
            self._logs[slots[inserted]] = word_log_probs[inserted]
        log_joint = self.model.log_priors + np.add.reduceat(
            word_log_probs, words.bounds[:-1], dtype=np.float64
        )
        unnormalised = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalised / unnormalised.sum(axis=1, keepdims=True)

    def _forward(self, words: WordBatch, indices: np.ndarray) -> np.ndarray:
        spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        word_bytes = [words.data[start:end] for start, end in spans]
        log_probs = np.zeros((len(indices), len(self.model.languages)))
        for word_ids, lattice in build_lattices(
            self.model.vocabulary, word_bytes, LATTICE_CELLS // log_probs.shape[1]
        ):
            np.add.at(
                log_probs,
                word_ids,
                lattice.log_likelihoods(
                    self.model.piece_logs.take(lattice.pieces, axis=0)
                ),
            )
        return log_probs


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the most likely language ``lang_pred`` and its posterior probability ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Each input row produces one output row, even if its id is null or
    duplicated. Predictions use the full ``text``, and other columns are ignored. Empty input produces empty output.
    """

    def predict_partition(batches: Batches) -> Batches:
        labels = pa.array([*model.languages, UNDETERMINED], pa.string())
        scorer = _Scorer(model)
        for batch in pieces(batches):
            predictions = np.full(len(batch), len(model.languages))
            scores = np.zeros(len(batch))
            valid_indices = np.flatnonzero(
                batch["has_letter"].to_numpy(zero_copy_only=False)
            )
            if model.languages and len(valid_indices):
                posteriors = scorer.posteriors(
                    batch["text"].take(valid_indices).to_pylist()
                )
                predictions[valid_indices], scores[valid_indices] = posteriors.argmax(
                    axis=1
                ), posteriors.max(axis=1)
            yield make_batch(
                doc_id=batch["doc_id"], lang_pred=labels.take(predictions), score=scores
            )

    has_letter = coalesce(col("text").cast("string").rlike(r"\p{L}"), lit(False)).alias(
        "has_letter"
    )
    df = configure_small_batches(docs).select(
        col("doc_id").cast("long"), utf8_bytes("text"), has_letter
    )
    return df.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def fit_languages(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 1000,
    tolerance: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` using expectation maximisation (EM).

    Samples at most ``documents_per_language`` full texts per language by ``doc_id``, and stops once the relative
    improvement in log likelihood is at most ``tolerance``. Priors are estimated from all labelled rows.
    Rows with a null ``lang`` are ignored; if no rows remain, the model has no languages.
    """
    train_df = configure_small_batches(train_df)
    train_df = train_df.select("doc_id", "text", col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    doc_counts = dict(sorted(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"expected at most {MAX_LANGUAGES} languages")
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    piece_logs = np.full((len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)))
    if doc_counts:
        words_df = stage(
            _word_counts(train_df, doc_counts, documents_per_language, seed),
            columnar=True,
        ).table
        piece_logs = _maximise_likelihood(words_df, vocabulary, piece_logs, tolerance)
    return LanguageModel(vocabulary, list(doc_counts), log_priors, piece_logs)


def _word_counts(
    train_df: DataFrame, doc_counts: dict[str, int], max_docs: int, seed: int
) -> DataFrame:
    """Count each ``word`` in a sample stratified by ``language``, which is encoded as an integer index."""
    rand = deterministic_uniform(col("doc_id"), seed)
    df = train_df.withColumn(
        "language", array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    )
    filtered_df = df.where(
        rand * get(lit(list(doc_counts.values())), "language") < max_docs
    )
    sample_df = top_n_per_group(
        filtered_df, ["language"], [rand, xxhash64("text")], max_docs, "rank"
    ).repartition("doc_id")
    word = explode(regexp_extract_all(col("text").cast("string"), lit(WORD_PATTERN), 0))
    counts_df = (
        sample_df.select("language", word.alias("word"))
        .groupBy("language", "word")
        .count()
    )
    return counts_df.select("language", utf8_bytes("word"), "count")


def _maximise_likelihood(
    words_df: DataFrame,
    vocabulary: Vocabulary,
    piece_logs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run EM to convergence. Tasks compute expected counts; the driver only collects totals per piece and language."""
    prev_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        partials_df = words_df.mapInArrow(
            partial(_expected_counts, vocabulary, piece_logs), "cell long, total double"
        )
        totals = (
            partials_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        sums = np.bincount(
            totals["cell"].to_numpy(), totals["total"].to_numpy(), piece_logs.size + 1
        )
        counts = sums[:-1].reshape(piece_logs.shape)
        log_likelihood = sums[-1]
        piece_probs = counts / np.maximum(counts.sum(axis=0), 1)
        background_probs = (counts.sum(axis=1) + 1) / (counts.sum() + len(counts))
        smoothed_probs = (
            1 - BACKGROUND_WEIGHT
        ) * piece_probs + BACKGROUND_WEIGHT * background_probs[:, None]
        piece_logs = np.log(smoothed_probs / smoothed_probs.sum(axis=0))
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            return piece_logs
        prev_log_likelihood = log_likelihood
    raise RuntimeError(
        f"the piece probabilities did not settle in {MAX_ITERATIONS} passes"
    )


def _expected_counts(
    vocabulary: Vocabulary, piece_logs: np.ndarray, batches: Batches
) -> Batches:
    """Yield one partition's E-step sums: a cell per (piece, language) pair and a final cell for the log likelihood."""
    sums = np.zeros(piece_logs.size + 1)
    for batch in pieces(batches, "word", LATTICE_CELLS):
        counts = batch["count"].to_numpy()
        languages = batch["language"].to_numpy()
        for word_ids, lattice in build_lattices(
            vocabulary, batch["word"].to_pylist(), LATTICE_CELLS
        ):
            flat_indices = (
                lattice.pieces * piece_logs.shape[1]
                + languages[word_ids][lattice.edge_words]
            )
            expected_counts, word_log_probs = lattice.expected_uses(
                piece_logs.ravel()[flat_indices], counts[word_ids]
            )
            np.add.at(sums, flat_indices, expected_counts)
            sums[-1] += word_log_probs @ counts[word_ids]
    yield make_batch(cell=np.flatnonzero(sums), total=sums[sums != 0])
