"""Build a random-projection forest index and search it with a DataFrame of queries.

The forest's hyperplanes are small enough to send to every task. Leaf ids act as join keys: each vector is assigned
to one leaf per tree, each query probes its nearest leaves, and the two are co-partitioned by leaf for exact scoring.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    negate,
    pmod,
    sequence,
    size,
    xxhash64,
)

from colscope.llm.common.batches import Batches, make_batch, groups
from colscope.llm.common.inputs import bounded_sample, deduplicate_by_id
from colscope.llm.neighbours.forest import Forest
from colscope.llm.neighbours.ranking import (
    MATCH_SCHEMA,
    MAX_WORKING_VALUES,
    Vectors,
    find_top_k_matches,
    merge_matches,
)
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import top_n_per_group
from colscope.plans.staging import stage

# Tree depth is capped so that each leaf holds at least roughly this many sampled vectors.
SAMPLES_PER_LEAF = 8
TILE_KEYS = ("leaf", "candidate_block", "query_block")


@dataclass(frozen=True)
class VectorIndex:
    """A forest and a staged table of all valid vectors, with columns ``vec_id``, ``embedding`` and ``leaves``."""

    forest: Forest
    rows: DataFrame

    @property
    def dimensions(self) -> int:
        """The embedding dimension."""
        return self.forest.normals.shape[2]


def build_index(
    vectors: DataFrame, trees: int = 4, sample_values: int = 2**22, seed: int = 0
) -> VectorIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``.

    Hyperplanes are fitted on a sample of at most ``sample_values`` vector elements, which also bounds the forest's
    size. A tree over n vectors has about sqrt(n) / 2 leaves, limited by the sample size.

    Vectors are dropped if they are null or zero, contain a null or non-finite value, or do not have the most common
    dimension. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector.
    Other columns are ignored. Empty input produces an empty index.
    """
    vectors = _filter_valid_vectors(vectors)
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, n_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.where(size("embedding") == dimensions)
    sample = bounded_sample(
        vectors, "vec_id", max(sample_values // dimensions, 1), seed
    ).toArrow()
    unit_vectors = (
        Vectors.of(sample).units if len(sample) else np.empty((0, dimensions))
    )
    n_leaves = max(min(n_vectors**0.5 / 2, len(unit_vectors) / SAMPLES_PER_LEAF), 1)
    forest = Forest.fit(unit_vectors, trees, round(log2(n_leaves)), seed)
    return VectorIndex(forest, _with_leaves(vectors, forest.leaves_of))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    recall: float = 0.96,
    trial_queries: int = 256,
    block_values: int = MAX_WORKING_VALUES,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Up to ``trial_queries`` queries are first searched by brute force to calibrate how many leaves each query must
    probe to reach the target ``recall``. A leaf whose candidates or queries exceed ``block_values`` vector elements
    is split across tasks. Among identical vectors, only those that can win a tie are scored, which does not affect
    the result.

    Ties are broken by ascending ``vec_id``. A query never matches the vector with its own id, and matches all other
    vectors if there are at most ``count``. Queries are validated as in ``build_index``; invalid ones return no rows.
    """
    if count < 1 or trial_queries < 1 or not 0 < recall <= 1:
        raise ValueError(
            "expected at least one neighbour and one trial query, and 0 < recall <= 1"
        )
    queries = _filter_valid_vectors(queries).where(
        size("embedding") == index.dimensions
    )
    index = VectorIndex(index.forest, _limit_duplicate_vectors(index.rows, count + 1))
    leaf_sizes = _leaf_sizes(index.rows, index.forest)
    n_probes = _probes_for_recall(
        index, bounded_sample(queries, "vec_id", trial_queries, seed=1), count, recall
    )
    routed_queries = _with_leaves(
        queries, partial(_choose_leaves, index.forest, leaf_sizes, n_probes, count)
    )
    tiles = _build_tiles(
        index.rows,
        routed_queries,
        max(block_values // index.dimensions, 1),
        len(leaf_sizes),
    )
    return _rank_matches(tiles.mapInArrow(partial(_rerank, count), MATCH_SCHEMA), count)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and drop invalid vectors. Single precision is kept until scoring to halve shuffle size."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    typed_df = vectors.select(col("vec_id").cast("long"), embedding)
    return deduplicate_by_id(typed_df, "vec_id").where(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _with_leaves(
    vectors: DataFrame, assign_leaves: Callable[[np.ndarray], Iterable]
) -> DataFrame:
    """Add a ``leaves`` column by applying ``assign_leaves`` to the normalised vectors, and stage the result."""

    def add_leaves(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            leaves = pa.array(
                list(assign_leaves(Vectors.of(batch).units)), pa.list_(pa.int32())
            )
            yield make_batch(
                vec_id=batch["vec_id"], embedding=batch["embedding"], leaves=leaves
            )

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, leaves array<int>"
    )
    return stage(vectors.mapInArrow(add_leaves, schema), columnar=True).table


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` rows per distinct vector, preferring the smallest ids.

    Fingerprints are counted first, so only frequent vectors are shuffled, and only each task's top rows for them.
    """
    hashed_df = vectors.withColumn("fingerprint", xxhash64("embedding"))
    frequent = stage(
        hashed_df.groupBy("fingerprint").count().where(col("count") > max_copies)
    )
    if not frequent.size:
        return vectors
    infrequent_df, duplicates_df = (
        join_group_stats(
            hashed_df,
            frequent.table,
            ["fingerprint"],
            how,
            at_most=frequent.size,
            weight="count",
        ).drop("fingerprint")
        for how in ("left_anti", "left_semi")
    )
    capped_df = top_n_per_group(
        duplicates_df, ["embedding"], [col("vec_id")], max_copies, "rank"
    ).drop("rank")
    return infrequent_df.unionByName(stage(capped_df, columnar=True).table)


def _explode_leaves(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", "embedding", explode("leaves").alias("leaf"))


def _leaf_sizes(vectors: DataFrame, forest: Forest) -> np.ndarray:
    n_trees, n_internal = forest.offsets.shape
    sizes = _explode_leaves(vectors).groupBy("leaf").count().toArrow()
    return np.bincount(
        sizes["leaf"].to_numpy(), sizes["count"].to_numpy(), n_trees * (n_internal + 1)
    )


def _choose_leaves(
    forest: Forest, sizes: np.ndarray, visits: int, count: int, units: np.ndarray
) -> list[list[int]]:
    """Select each query's ``visits`` nearest leaves, adding more if needed to cover ``count`` other vectors."""
    min_candidates = len(forest.offsets) * (count + 1)
    leaves_per_query = []
    for unit_vector in units:
        leaf_iter = forest.nearest_leaves(unit_vector)
        leaves = list(islice(leaf_iter, visits))
        while (
            sizes[leaves].sum() < min_candidates
            and (leaf := next(leaf_iter, None)) is not None
        ):
            leaves.append(leaf)
        leaves_per_query.append(leaves)
    return leaves_per_query


def _probes_for_recall(
    index: VectorIndex, sample_queries: DataFrame, count: int, recall: float
) -> int:
    """Return the number of leaves to probe for the sample queries to reach the target ``recall``."""
    if not len(sample_table := sample_queries.toArrow()):
        return len(index.forest.offsets)
    queries = Vectors.of(sample_table)

    def search_brute_force(batches: Batches) -> Batches:
        blocks = (Vectors.of(batch) for batch in filter(len, batches))
        return merge_matches(
            (
                matches
                for block in blocks
                for matches in find_top_k_matches(queries, block, count)
            ),
            count,
        )

    ground_truth = _rank_matches(
        index.rows.drop("leaves").mapInArrow(search_brute_force, MATCH_SCHEMA), count
    )
    neighbour_leaves = defaultdict(list)
    for row in (
        index.rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "leaves")
        .collect()
    ):
        neighbour_leaves[row.query_id].append(set(row.leaves))

    probe_counts = []
    for query_id, unit_vector in zip(queries.ids.tolist(), queries.units):
        leaf_iter, remaining = (
            enumerate(index.forest.nearest_leaves(unit_vector), 1),
            neighbour_leaves[query_id],
        )
        while remaining:
            n_probes, leaf = next(leaf_iter)
            probe_counts += [n_probes for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
    return (
        sorted(probe_counts)[ceil(recall * len(probe_counts)) - 1]
        if probe_counts
        else 1
    )


def _build_tiles(
    candidates: DataFrame, queries: DataFrame, block_rows: int, n_leaves: int
) -> DataFrame:
    """Pair every candidate block with every query block of the same leaf, partitioned and sorted by tile."""

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("leaf").agg(
            F.ceil(F.count(lit(1)) / block_rows).alias(f"{block_col}s")
        )

    def assign_tiles(
        df: DataFrame, block_col: str, other_block_col: str, is_query: bool
    ) -> DataFrame:
        return join_group_stats(
            df, block_counts, ["leaf"], "inner", at_most=n_leaves
        ).select(
            *df.columns,
            lit(is_query).alias("is_query"),
            pmod(xxhash64("vec_id"), col(f"{block_col}s")).alias(block_col),
            explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )

    candidates = _explode_leaves(candidates)
    queries = _explode_leaves(queries)
    block_counts = stage(
        count_blocks(candidates, "candidate_block").join(
            count_blocks(queries, "query_block"), "leaf"
        )
    ).table
    return (
        assign_tiles(candidates, "candidate_block", "query_block", False)
        .unionByName(assign_tiles(queries, "query_block", "candidate_block", True))
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "is_query")
    )


def _rerank(count: int, batches: Batches) -> Batches:
    def score_tile(tile: pa.RecordBatch) -> Batches:
        n_candidates = tile["is_query"].false_count
        if 0 < n_candidates < len(tile):
            yield from find_top_k_matches(
                Vectors.of(tile[n_candidates:]), Vectors.of(tile[:n_candidates]), count
            )

    return merge_matches(
        (
            matches
            for tile in groups(batches, TILE_KEYS)
            for matches in score_tile(tile)
        ),
        count,
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    distinct_matches = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_matches = top_n_per_group(
        distinct_matches, ["query_id"], [negate("score"), col("vec_id")], count, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")
