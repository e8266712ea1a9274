"""Utilities for splitting Arrow batches by size and regrouping them by key within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a sub-batch of text to fit in the CPU cache.
SUB_BATCH_BYTES = 2**19


def pieces(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = SUB_BATCH_BYTES,
) -> Batches:
    """Split batches into sub-batches with at most ``limit`` bytes in ``column``, excluding each one's first row."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges with a total weight of at most ``limit``, excluding each one's first item."""
    if not len(weights):
        return []
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return list(pairwise([0, *split_points.tolist(), len(weights)]))


def groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Yield one batch per group. The input must be sorted by ``keys``, which must be numeric and non-null."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield _concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, stop - start))
            current_key = key
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def make_batch(**columns) -> pa.RecordBatch:
    """Build a record batch from Arrow or NumPy arrays, preserving column order."""
    return pa.RecordBatch.from_pydict(columns)


def binary_array(values: Iterable[bytes]) -> pa.Array:
    """Build an Arrow binary array."""
    return pa.array(list(values), pa.binary())


def longs(values: Iterable[int]) -> pa.Array:
    """Build an Arrow int64 array."""
    return pa.array(list(values), pa.int64())


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each item's position within its run, given the lengths of consecutive runs."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
