"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch, whose tokens match those of another set in proportion to their Jaccard
similarity. A bucket of sets is split by sampling sketch positions and grouping the sets by their token at each one.
With 1 / threshold positions on average, a pair at the threshold collides in one child bucket in expectation, while
less similar pairs quickly separate. Small buckets are searched by brute force. If splitting barely shrinks a large
bucket, its members are mostly similar and all become candidates. Independent runs are repeated until the target
recall is reached.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from math import comb, modf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from colscope.llm.common.batches import Batches, make_batch, pieces
from colscope.llm.common.tiles import find_component_roots, map_tiles, with_empty_core
from colscope.llm.common.words import GOLDEN, mix64
from colscope.llm.near_duplicates.cores import LARGE_GROUP_BLOCKS
from colscope.plans.joins import join_group_stats, split_hot_keys
from colscope.plans.parallel import union_all
from colscope.plans.staging import stage

TOKEN_TYPE = np.dtype("<u2")
PATH_SCHEMA = "path long, doc_id long, parent_size long"

# Number of levels a task splits locally before the buckets are shuffled and counted.
LEVELS_PER_STEP = 3
# A bucket is split further only if it is smaller than its parent by at least this factor.
SHRINK_FACTOR = 4


@dataclass(frozen=True)
class PathSearch:
    """Configuration for the Chosen Path candidate search.

    A pair whose similarity is exactly ``threshold`` is found with probability at least ``recall``, and more similar
    pairs are missed far less often. Buckets of up to ``small_bucket`` sets are not split. ``tokens`` is the sketch
    length. Brute-force comparison of a bucket is distributed across tasks in blocks of ``block_sketches``.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 512
    tokens: int = 128
    seed: int = 0
    block_sketches: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.small_bucket > 1
            and self.tokens > 0
        ):
            raise ValueError(
                "expected 0 < threshold <= 1, 0 < recall < 1, buckets of two or more, and some tokens"
            )
        if self.block_sketches < 1:
            raise ValueError("expected at least one sketch per block")
        if not self.least_shared:
            raise ValueError(
                f"{self.tokens} tokens are too few for this threshold and recall"
            )

    def sketches(self, text_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash tokens per text. Shingles must be ordered by text."""
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        values = shingles.astype(np.uint32)
        factors = self._random(range(-self.tokens, 0)).astype(np.uint32) | 1
        min_hashes = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )
        return min_hashes.astype(TOKEN_TYPE)

    def _random(self, counters: range) -> np.ndarray:
        return mix64(
            mix64(np.array(counters).astype(np.uint64) + np.uint64(GOLDEN))
            + np.uint64(self.seed % 2**64)
        )

    def _shared_token_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        n, p = self.tokens, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    @property
    def least_shared(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses up to half of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()),
                (1 - self.recall) / 2,
                side="right",
            )
        )

    def recall_after(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        match_rates = np.arange(self.tokens + 1) / self.tokens
        extra_prob, num_positions = modf(1 / self.threshold)
        miss_probs = [np.zeros(len(match_rates))]
        for _ in range(max(depths, default=0)):
            child_miss_prob = 1 - match_rates + match_rates * miss_probs[-1]
            miss_probs.append(
                child_miss_prob**num_positions
                * (1 - extra_prob + extra_prob * child_miss_prob)
            )
        hit_probs = 1 - np.prod(
            [np.ones(len(match_rates)), *(miss_probs[depth] for depth in depths)],
            axis=0,
        )
        return float((self._shared_token_odds() * hit_probs)[self.least_shared :].sum())

    def first_paths(self, runs: range, batches: Batches) -> Batches:
        """Yield each set's bucket assignments after the first step of each run."""
        roots = self._random(runs)
        for batch in pieces(batches, "sketch"):
            rows, paths = self._descend(
                batch,
                np.repeat(np.arange(len(batch)), len(runs)),
                np.tile(roots, len(batch)),
            )
            yield make_batch(
                path=paths,
                doc_id=batch["doc_id"].take(rows),
                parent_size=pa.nulls(len(rows), pa.int64()),
            )

    def next_paths(self, batches: Batches) -> Batches:
        """Yield the next step's bucket assignments for the members of large buckets."""
        for batch in pieces(batches, "sketch"):
            rows, paths = self._descend(
                batch, np.arange(len(batch)), batch["path"].to_numpy().view(np.uint64)
            )
            yield make_batch(
                path=paths,
                doc_id=batch["doc_id"].take(rows),
                parent_size=batch["size"].take(rows),
            )

    def _descend(
        self, batch: pa.RecordBatch, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend paths by one step. A path is a bucket's id and seed, so all members sample the same positions."""
        sketches = _unpack_sketches(batch["sketch"].to_pylist())
        extra_prob, num_positions = modf(1 / self.threshold)
        for _ in range(LEVELS_PER_STEP):
            extra_parents = np.flatnonzero(mix64(paths) >> 11 < extra_prob * 2**53)
            parents = [*[np.arange(len(paths))] * int(num_positions), extra_parents]
            branch_hashes = np.concatenate(
                [
                    mix64(paths[indices] + np.uint64(n))
                    for n, indices in enumerate(parents, 1)
                ]
            )
            rows = rows[np.concatenate(parents)]
            paths = mix64(
                branch_hashes ^ sketches[rows, branch_hashes % np.uint64(self.tokens)]
            )
        return rows, paths.view(np.int64)


def _unpack_sketches(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), TOKEN_TYPE).reshape(len(sketches), -1)


def find_candidate_edges(sketches: DataFrame, search: PathSearch) -> DataFrame:
    """Return edges from ``doc_id`` to ``other`` that connect every candidate pair, directly or transitively.

    ``sketches`` is a staged table of ``doc_id`` and ``sketch``. The initial number of runs assumes two splitting
    steps. Deeper splitting lowers the recall of each run, so more runs are added as needed.
    """
    edges, depths, depth = [], [], 2 * LEVELS_PER_STEP
    while search.recall_after(depths) < search.recall:
        num_runs = next(
            n
            for n in count(1)
            if search.recall_after(depths + [depth] * n) >= search.recall
        )
        steps = _split_recursively(
            sketches, search, range(len(depths), len(depths) + num_runs)
        )
        edges.append(_search_buckets(union_all(steps), search))
        depth = LEVELS_PER_STEP * len(steps)
        depths += [depth] * num_runs
    return union_all(edges)


def _split_recursively(
    sketches: DataFrame, search: PathSearch, runs: range
) -> list[DataFrame]:
    """Split buckets and return each step's leaf bucket members, with their sketches, for brute-force comparison.

    Bucket sizes are computed from ids alone, so singleton buckets incur no further cost. Only the first step joins
    the full sketch table. Later steps reuse the sketches of the buckets being split, so the extra steps that a
    larger corpus needs do not rescan it.
    """
    paths = sketches.mapInArrow(partial(search.first_paths, runs), PATH_SCHEMA)
    steps = []
    has_shrunk = coalesce(col("size") * SHRINK_FACTOR <= col("parent_size"), lit(True))
    # A set may be in several buckets being split. Flag one row per set to deduplicate sketches for the next step.
    is_sketch_source = col("path") == F.min(when(col("splits"), col("path"))).over(
        Window.partitionBy("doc_id")
    )
    while True:
        paths = _drop_singleton_buckets(stage(paths, columnar=True).table)
        paths = stage(paths, columnar=True).table
        buckets = stage(
            paths.groupBy("path", "parent_size")
            .agg(
                F.count(lit(1)).alias("size"),
                F.min("doc_id").alias("first"),
                bit_xor(xxhash64("doc_id")).alias("members"),
            )
            .where(col("size") > 1)
            .withColumn("splits", (col("size") > search.small_bucket) & has_shrunk)
            # Most runs produce the same small buckets, so deduplicate them to compare each only once.
            .groupBy(
                "size",
                "first",
                "splits",
                when(col("splits"), col("path")).otherwise(col("members")),
            )
            .agg(F.min("path").alias("path"))
            .select("path", "size", "first", "splits")
        )
        members = join_group_stats(
            paths, buckets.table, ["path"], "inner", at_most=buckets.size, weight="size"
        )
        members = stage(
            members.withColumn("passes_on", is_sketch_source).join(sketches, "doc_id"),
            columnar=True,
        ).table
        steps.append(members.where(~col("splits")))
        if not buckets.measure(bool_or("splits")):
            return steps
        paths = members.where("splits").mapInArrow(search.next_paths, PATH_SCHEMA)
        sketches = members.where("passes_on").select("doc_id", "sketch")


def _drop_singleton_buckets(paths: DataFrame) -> DataFrame:
    """Drop single-member buckets, which account for most rows.

    Map-side aggregation would widen these rows without reducing their number, so they are shuffled unaggregated.
    Rows with hot keys need no counting and skip the shuffle.
    """
    hot_rows, other_rows = split_hot_keys(paths, ["path"])
    with_sizes = other_rows.withColumn(
        "size", F.count(lit(1)).over(Window.partitionBy("path"))
    )
    return with_sizes.where(col("size") > 1).drop("size").unionByName(hot_rows)


def _search_buckets(members: DataFrame, search: PathSearch) -> DataFrame:
    """Connect the candidates in each bucket. In large buckets, connect all members and defer to exact verification."""
    members = members.withColumn("blocks", ceil(col("size") / search.block_sketches))
    is_large = col("blocks") > LARGE_GROUP_BLOCKS
    small_buckets = with_empty_core(
        members.where(~is_large).select(
            "doc_id", col("path").alias("group"), "blocks", "sketch"
        )
    )
    compare = partial(_brute_force_bucket, search.least_shared)
    edges = map_tiles(small_buckets, compare, "doc_id long, other long")
    return edges.unionByName(
        members.where(is_large).select("doc_id", col("first").alias("other"))
    )


def _brute_force_bucket(least_shared: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Link each bucket member to the root of its connected component in the sketch similarity graph."""
    ids = tile["doc_id"].to_numpy()
    sketches = _unpack_sketches(tile["sketch"].to_pylist())
    root_ids = ids[
        find_component_roots(
            len(ids),
            lambda node, others: (sketches[others] == sketches[node]).sum(1)
            >= least_shared,
        )
    ]
    return make_batch(doc_id=ids[ids != root_ids], other=root_ids[ids != root_ids])
