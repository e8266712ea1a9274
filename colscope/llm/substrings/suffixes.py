"""Select the suffixes that can start a long maximal repeat, so that only those are shuffled to the suffix trees.

Using every suffix would shuffle ``window`` times the corpus size, so two fingerprint filters prune most of them
first. False positives do not affect the result: they just become unmatched leaves.

1. Identical windows have the same anchor, or minimizer: the smallest fingerprint among their word n-grams. Adjacent
   windows usually share it, so there are few anchors. Only runs of windows whose anchor occurs in at least two
   documents are kept.
2. A maximal repeat starts where its occurrences are preceded by different words. Only such windows start a suffix.

Each suffix ends with the last window before the next suffix starts. Whether a window starts a suffix depends only on
its words, so all occurrences of a repeat are split at the same positions and no match is lost.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from colscope.llm.common.batches import Batches, make_batch, binary_array, longs, pieces
from colscope.llm.common.words import WordBatch, mix64, rolling_hashes
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage

PASSAGE_SCHEMA = "doc_id long, start long, text binary"

# An anchor is a quarter of the window length: long enough to be rare, short enough to be shared by many windows.
ANCHOR_DIVISOR = 4
# About 1 in N repeated windows starts a suffix regardless, which keeps the suffixes of very long repeats short.
FORCED_START_INTERVAL = 2048


def candidate_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Return a staged table of suffixes: ``doc_id``, word offset ``start`` and ``text`` with space-terminated words."""
    passages = stage(_candidate_passages(texts, window), columnar=True).table
    windows = passages.mapInArrow(
        partial(_hash_windows, window),
        "fingerprint long, before long, doc_id long, start long, offset int",
    )
    start_fingerprints = (
        windows.groupBy("fingerprint")
        .agg(
            count(lit(1)).alias("uses"),
            (F.min("before") != F.max("before")).alias("is_maximal"),
        )
        .where(
            col("is_maximal")
            | (col("uses") > 1) & (col("fingerprint") % FORCED_START_INTERVAL == 0)
        )
        .select("fingerprint", "uses")
    )
    split_offsets = (
        join_group_stats(
            windows.drop("before"),
            start_fingerprints,
            ["fingerprint"],
            "left_semi",
            weight="uses",
        )
        .groupBy("doc_id", "start")
        .agg(sort_array(collect_list("offset")).alias("offsets"))
    )
    suffixes = join_group_stats(passages, split_offsets, ["doc_id", "start"], "inner")
    return stage(
        suffixes.mapInArrow(partial(_extract_suffixes, window), PASSAGE_SCHEMA),
        columnar=True,
    ).table


def _candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the maximal passages in which every window's anchor also occurs in another document."""
    runs = texts.mapInArrow(
        partial(_anchor_runs, window),
        "anchor long, doc_id long, first int, windows int",
    )
    runs = stage(runs, columnar=True).table
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            count(lit(1)).alias("uses"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .where("is_shared")
        .select("anchor", "uses")
    )
    # Merge adjacent runs by dropping the boundaries where one stops and the next starts.
    starts = collect_list("first")
    stops = collect_list(col("first") + col("windows"))
    candidate_ranges = (
        join_group_stats(runs, shared_anchors, ["anchor"], "left_semi", weight="uses")
        .groupBy("doc_id")
        .agg(
            sort_array(array_except(starts, stops)).alias("firsts"),
            sort_array(array_except(stops, starts)).alias("stops"),
        )
    )
    return join_group_stats(texts, candidate_ranges, ["doc_id"], "inner").mapInArrow(
        partial(_extract_passages, window), PASSAGE_SCHEMA
    )


def _anchor_runs(window: int, batches: Batches) -> Batches:
    """Yield the runs of consecutive windows that share an anchor."""
    anchor_words = max(window // ANCHOR_DIVISOR, 1)
    for batch in pieces(batches):
        words = WordBatch(batch["text"].to_pylist())
        row_indices, starts = words.windows(window)
        if not len(row_indices):
            continue
        anchors = _sliding_minimum(
            rolling_hashes(words.hashes, anchor_words), window - anchor_words + 1
        )
        anchors = anchors[words.bounds[row_indices] + starts]
        run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        yield make_batch(
            anchor=anchors[run_starts].view(np.int64),
            doc_id=batch["doc_id"].take(row_indices[run_starts]),
            first=starts[run_starts].astype(np.int32),
            windows=np.diff(run_starts, append=len(anchors)).astype(np.int32),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(window: int, batches: Batches) -> Batches:
    for batch in pieces(batches):
        words = WordBatch(batch["text"].to_pylist())
        row_indices = np.repeat(
            np.arange(len(batch)), batch["firsts"].value_lengths().to_numpy()
        )
        starts, stops = (
            batch[name].flatten().to_numpy() for name in ("firsts", "stops")
        )
        spans = map(
            words.span,
            words.bounds[row_indices] + starts,
            words.bounds[row_indices] + stops + window - 1,
        )
        yield make_batch(
            doc_id=batch["doc_id"].take(row_indices),
            start=starts.astype(np.int64),
            text=binary_array(spans),
        )


def _hash_windows(window: int, batches: Batches) -> Batches:
    """Hash each window and the word ``before`` it. The first window of a passage gets a unique ``before`` value."""
    for batch in pieces(batches):
        words = WordBatch(batch["text"].to_pylist())
        row_indices, offsets = words.windows(window)
        word_indices = words.bounds[row_indices] + offsets
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        preceding_hashes = words.hashes[word_indices - 1]
        preceding_hashes[offsets == 0] = mix64(
            mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64)
        )
        yield make_batch(
            fingerprint=rolling_hashes(words.hashes, window)[word_indices].view(
                np.int64
            ),
            before=preceding_hashes.view(np.int64),
            doc_id=doc_ids[row_indices],
            start=starts[row_indices],
            offset=offsets.astype(np.int32),
        )


def _extract_suffixes(window: int, batches: Batches) -> Batches:
    for batch in pieces(batches):
        doc_ids, starts, texts = [], [], []
        for passage in batch.to_pylist():
            words = passage["text"].split()
            for offset, next_offset in pairwise([*passage["offsets"], len(words)]):
                doc_ids.append(passage["doc_id"])
                starts.append(passage["start"] + offset)
                texts.append(b" ".join(words[offset : next_offset + window - 1]) + b" ")
        yield make_batch(
            doc_id=longs(doc_ids), start=longs(starts), text=binary_array(texts)
        )
