"""Partition suffixes by variable-length prefix into groups that fit in memory (Mansour et al., 2011).

A prefix is frequent if the suffixes starting with it total more words than a task should hold. Frequent prefixes
form the top of the suffix tree. Each suffix is assigned to the subtree under its shortest infrequent prefix. That
is usually one word, but can be a whole passage or more for text shared by very many documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from colscope.llm.common.batches import (
    Batches,
    make_batch,
    pieces,
    positions_within_runs,
)
from colscope.llm.common.words import GOLDEN, WordBatch, mix64
from colscope.plans.staging import stage

NO_DOCUMENT = np.iinfo(np.int64).max

# Prefix weights are estimated from a sample, sized so that a prefix at the frequency threshold contributes about
# this many words. This only affects group sizes.
SAMPLED_WORDS = 2**15
# The prefix index is sent to every task. If it would exceed this many entries, the group size is increased instead.
MAX_FREQUENT_PREFIXES = 2**22
# Most suffixes reach an infrequent prefix within this many bytes.
HEAD_BYTES = 32


def _prefix_hashes(words: WordBatch) -> np.ndarray:
    """Return the hash of the prefix ending at each word of each suffix."""
    terms = mix64(
        words.hashes
        + positions_within_runs(words.counts).astype(np.uint64) * np.uint64(GOLDEN)
    )
    sums = np.cumsum(terms)
    return sums - np.repeat((sums - terms)[words.bounds[:-1]], words.counts)


def _lookup_prefixes(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted ``prefixes``, or ``len(prefixes)`` if it is not found."""
    indices = np.searchsorted(prefixes, hashes)
    return (
        np.where(prefixes.take(indices, mode="clip") == hashes, indices, len(prefixes))
        if len(prefixes)
        else indices
    )


def _leading_words(prefixes: np.ndarray, suffixes: pa.Array) -> WordBatch:
    """Tokenize enough of each suffix to find its shortest infrequent prefix.

    Uses the first ``HEAD_BYTES`` bytes if that prefix ends before their last word, and the whole suffix otherwise.
    """
    heads = pc.binary_slice(suffixes, 0, HEAD_BYTES)
    words = WordBatch(heads.to_numpy(zero_copy_only=False))
    is_frequent = _lookup_prefixes(prefixes, _prefix_hashes(words)) < len(prefixes)
    use_head = (
        np.add.reduceat(is_frequent, words.bounds[:-1], dtype=np.int64)
        < words.counts - 1
    )
    return WordBatch(
        pc.if_else(use_head, heads, suffixes).to_numpy(zero_copy_only=False)
    )


@dataclass(frozen=True)
class FrequentPrefixIndex:
    """Sorted hashes of the frequent prefixes, and the smallest document id for each.

    ``first_docs`` ends with a ``NO_DOCUMENT`` sentinel for lookup misses.
    """

    prefixes: np.ndarray
    first_docs: np.ndarray

    def route(self, batches: Batches) -> Batches:
        """Assign each suffix a ``subtree`` key and find its longest frequent prefix seen in an earlier document.

        ``length`` is that prefix's word count and ``source_id`` its first document. A suffix that is itself a
        frequent prefix needs no further matching, so its text is cleared and it gets a unique subtree key.
        """
        for batch in pieces(batches):
            words = _leading_words(self.prefixes, batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            offsets = words.bounds[:-1]
            hashes = _prefix_hashes(words)
            nodes = _lookup_prefixes(self.prefixes, hashes)
            depths = np.add.reduceat(
                nodes < len(self.prefixes), offsets, dtype=np.int64
            )
            lengths = np.add.reduceat(
                self.first_docs[nodes] < doc_ids[words.owners], offsets, dtype=np.int64
            )
            needs_matching = depths < words.counts
            unique_keys = mix64(
                mix64(doc_ids.view(np.uint64))
                + batch["start"].to_numpy().view(np.uint64)
            )
            yield make_batch(
                subtree=np.where(
                    needs_matching,
                    hashes.take(offsets + depths, mode="clip"),
                    unique_keys,
                ).view(np.int64),
                doc_id=batch["doc_id"],
                start=batch["start"],
                length=lengths,
                source_id=self.first_docs[nodes[offsets + np.maximum(lengths, 1) - 1]],
                text=pc.if_else(needs_matching, batch["text"], b""),
            )


def build_prefix_index(suffixes: DataFrame, group_words: int) -> FrequentPrefixIndex:
    """Index the prefixes whose suffixes are estimated to total more than ``group_words`` words."""
    fraction = min(1.0, SAMPLED_WORDS / group_words)
    frequent_df = stage(
        suffixes.sample(fraction, seed=0)
        .mapInArrow(_emit_prefix_weights, "prefix long, words long")
        .groupBy("prefix")
        .agg(
            (F.sum("words") / fraction).alias("words"), count(lit(1)).alias("suffixes")
        )
        .where((col("words") > group_words) & (col("suffixes") > 1))
    ).table
    while (n_prefixes := frequent_df.count()) > MAX_FREQUENT_PREFIXES:
        group_words *= 2
        frequent_df = frequent_df.where(col("words") > group_words)
    first_docs = np.full(n_prefixes + 1, NO_DOCUMENT)
    if not n_prefixes:
        return FrequentPrefixIndex(np.empty(0, np.uint64), first_docs)
    prefixes = np.sort(
        frequent_df.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )
    partition_min_ids = suffixes.mapInArrow(
        partial(_first_doc_per_prefix, prefixes), "node long, doc_id long"
    )
    min_ids = (
        partition_min_ids.groupBy("node").agg(F.min("doc_id").alias("doc_id")).toArrow()
    )
    first_docs[min_ids["node"].to_numpy()] = min_ids["doc_id"].to_numpy()
    return FrequentPrefixIndex(prefixes, first_docs)


def _emit_prefix_weights(batches: Batches) -> Batches:
    for batch in pieces(batches):
        words = WordBatch(batch["text"].to_pylist())
        yield make_batch(
            prefix=_prefix_hashes(words).view(np.int64),
            words=words.counts[words.owners],
        )


def _first_doc_per_prefix(prefixes: np.ndarray, batches: Batches) -> Batches:
    first_docs = np.full(len(prefixes) + 1, NO_DOCUMENT)
    for batch in pieces(batches):
        words = _leading_words(prefixes, batch["text"])
        np.minimum.at(
            first_docs,
            _lookup_prefixes(prefixes, _prefix_hashes(words)),
            batch["doc_id"].to_numpy()[words.owners],
        )
    nodes = np.flatnonzero(first_docs[:-1] != NO_DOCUMENT)
    yield make_batch(node=nodes, doc_id=first_docs[nodes])
