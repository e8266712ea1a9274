"""Find and remove long duplicate spans: select candidate suffixes, partition by prefix, and scan each subtree."""

from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    sort_array,
)

from colscope.llm.common.batches import (
    Batches,
    make_batch,
    binary_array,
    groups,
    longs,
    pieces,
)
from colscope.llm.common.inputs import deduplicate_by_id, select_texts
from colscope.llm.substrings.prefixes import build_prefix_index
from colscope.llm.substrings.suffixes import candidate_suffixes
from colscope.llm.substrings.tree import build_tree
from colscope.plans.joins import join_group_stats

SPAN_COLUMNS = ["doc_id", "start", "length", "source_id"]
SPANS_PER_BATCH = 10_000


def repeated_spans(
    docs: DataFrame, window: int = 50, group_words: int = 1_000_000
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, the span's 0-based ``start`` and ``length`` in words, and ``source_id``, the first document
    containing it. Each span corresponds to a suffix tree node of depth ``window`` or more. A duplicate passage in
    which another one starts is returned as several overlapping spans. Input is handled as in ``remove_repeats``.
    """
    return _find_duplicate_spans(
        deduplicate_by_id(select_texts(docs)), window, group_words
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, group_words: int = 1_000_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    single spaces. Sequences are matched exactly against the original input, and duplicates within a single document
    are kept. ``group_words`` is the approximate word limit per subtree and does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the greatest text. Other columns are ignored. Empty input produces an empty result.
    """
    texts = deduplicate_by_id(select_texts(docs))
    return (
        join_group_stats(
            texts,
            _uncovered_ranges(_find_duplicate_spans(texts, window, group_words)),
            ["doc_id"],
        )
        .mapInArrow(
            _remove_spans, "doc_id long, n_words long, n_removed long, text binary"
        )
        .withColumn("text", col("text").cast("string"))
    )


def _find_duplicate_spans(texts: DataFrame, window: int, group_words: int) -> DataFrame:
    if window < 1 or group_words < 1:
        raise ValueError("expected at least one word per window and per group")
    suffixes = candidate_suffixes(texts, window)
    schema = ", ".join(f"{name} long" for name in SPAN_COLUMNS)
    return (
        suffixes.mapInArrow(
            build_prefix_index(suffixes, group_words).route,
            f"subtree long, {schema}, text binary",
        )
        .repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(partial(_scan_subtrees, window), schema)
    )


def _scan_subtrees(window: int, batches: Batches) -> Batches:
    spans = (
        span
        for subtree in groups(batches, ["subtree"])
        for span in _find_longest_matches(subtree, window)
    )
    while rows := list(islice(spans, SPANS_PER_BATCH)):
        yield pa.record_batch([longs(column) for column in zip(*rows)], SPAN_COLUMNS)


def _find_longest_matches(
    subtree: pa.RecordBatch, window: int
) -> list[tuple[int, int, int, int]]:
    """Find each suffix's longest match in an earlier document, from its subtree or else from the prefix index."""
    columns = {
        name: subtree[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("text", *SPAN_COLUMNS)
    }
    leaves = build_tree(columns["text"], columns["doc_id"])
    spans = []
    for leaf, doc_id, start, length, source_id in zip(
        leaves, *(columns[name] for name in SPAN_COLUMNS)
    ):
        if (node := leaf.earlier_repeat()) and node.depth > length:
            length, source_id = node.depth, node.first_doc
        if length >= window:
            spans.append((doc_id, start, length, source_id))
    return spans


def _uncovered_ranges(spans: DataFrame) -> DataFrame:
    """Return the word ranges outside all spans, for each document with spans. The last range has a null ``stop``.

    With starts and ends sorted independently, there is a gap wherever ``ends[n] < starts[n + 1]``.
    """
    starts = sort_array(collect_list(col("start").cast("int")))
    ends = sort_array(collect_list((col("start") + col("length")).cast("int")))
    ranges = arrays_zip(array_prepend(ends, 0).alias("first"), starts.alias("stop"))
    gaps = F.filter(
        ranges, lambda gap: gap["stop"].isNull() | (gap["first"] < gap["stop"])
    )
    return spans.groupBy("doc_id").agg(gaps.alias("gaps"))


def _remove_spans(batches: Batches) -> Batches:
    for batch in pieces(batches):
        word_counts, removed_counts, texts = [], [], []
        for text, gaps in zip(batch["text"].to_pylist(), batch["gaps"].to_pylist()):
            words = text.split()
            kept_words = (
                words
                if gaps is None
                else [
                    word for gap in gaps for word in words[gap["first"] : gap["stop"]]
                ]
            )
            word_counts.append(len(words))
            removed_counts.append(len(words) - len(kept_words))
            texts.append(b" ".join(kept_words))
        yield make_batch(
            doc_id=batch["doc_id"],
            n_words=longs(word_counts),
            n_removed=longs(removed_counts),
            text=binary_array(texts),
        )
