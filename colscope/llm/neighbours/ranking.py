"""Exact cosine similarity and top-k selection between blocks of queries and candidates."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from colscope.llm.common.batches import Batches, make_batch, positions_within_runs

MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Error bound for cosines computed by matrix multiplication. These only shortlist pairs, which are then rescored
# individually so that identical vectors get identical scores regardless of their position in a block.
DOT_PRODUCT_TOLERANCE = 1e-12
# Approximate limit on the number of elements in any intermediate array during scoring.
MAX_WORKING_VALUES = 2**21
# Number of matches a task buffers before merging and flushing them.
MAX_BUFFERED_MATCHES = 500_000


class Vectors(NamedTuple):
    """A block of double-precision vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        """Load a non-empty batch. Vectors are scaled by a power of two, which is exact and prevents overflow."""
        values = pa.table(batch)["embedding"].combine_chunks().flatten().to_numpy()
        values = values.astype(np.float64).reshape(len(batch), -1)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    @property
    def units(self) -> np.ndarray:
        """The L2-normalised vectors."""
        return self.values / self.norms[:, None]


def find_top_k_matches(queries: Vectors, candidates: Vectors, k: int) -> Batches:
    """Yield the ``k`` nearest candidates for each query, excluding self-matches by id."""
    unit_vectors = candidates.units
    block_size = max(MAX_WORKING_VALUES // len(candidates.ids), 1)
    for start in range(0, len(queries.ids), block_size):
        block = Vectors(*(array[start : start + block_size] for array in queries))
        is_not_self = block.ids[:, None] != candidates.ids
        cosines = np.where(is_not_self, block.units @ unit_vectors.T, -np.inf)
        kth_index = max(len(candidates.ids) - k, 0)
        thresholds = np.partition(cosines, kth_index, axis=1)[:, kth_index, None]
        rows, columns = np.nonzero(
            is_not_self & (cosines >= thresholds - DOT_PRODUCT_TOLERANCE)
        )
        chunks = np.array_split(
            np.arange(len(rows)),
            len(rows) * unit_vectors.shape[1] // MAX_WORKING_VALUES + 1,
        )
        dots = np.concatenate(
            [
                (block.values[rows[idx]] * candidates.values[columns[idx]]).sum(axis=1)
                for idx in chunks
            ]
        )
        scores = dots / (block.norms[rows] * candidates.norms[columns])
        yield _top_k_per_query(
            make_batch(
                query_id=block.ids[rows], vec_id=candidates.ids[columns], score=scores
            ),
            k,
        )


def merge_matches(matches: Iterable[pa.RecordBatch], k: int) -> Batches:
    """Deduplicate each buffer of a task's matches and keep its top ``k`` per query, to reduce shuffle size."""
    buffer, buffered_rows = [], 0
    for batch in matches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= MAX_BUFFERED_MATCHES:
            yield _top_k_per_query(pa.concat_batches(buffer), k)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _top_k_per_query(pa.concat_batches(buffer), k)


def _top_k_per_query(matches: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = (column.to_numpy() for column in matches.columns)
    order = np.lexsort((vec_ids, -scores, query_ids))
    duplicates = np.flatnonzero(
        (np.diff(query_ids[order]) == 0) & (np.diff(vec_ids[order]) == 0)
    )
    order = np.delete(order, duplicates)
    return matches.take(
        order[
            positions_within_runs(np.unique(query_ids[order], return_counts=True)[1])
            < k
        ]
    )
