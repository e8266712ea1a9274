"""All-pairs comparison within groups, using tasks of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile that one task compares. A group may
have a core, whose members need not be compared with each other. Every other pair belongs to exactly one tile, and
pairs are never materialised as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from colscope.llm.common.batches import Batches, groups

TILE_KEYS = ("group", "low_block", "high_block")
# Small per-tile results are buffered and returned to Spark in batches of about this many rows.
RESULT_ROWS = 10_000


def map_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to the members of each tile, sorted by id.

    ``members`` must have ``doc_id``, ``group``, ``in_core``, ``core_blocks`` (the group's number of core blocks) and
    ``blocks`` (its number of non-core blocks). Each tile row also has its ``block``, which is negative for core
    members, and the tile's ``low_block`` and ``high_block``.
    """

    def compare_tiles(batches: Batches) -> Batches:
        results, buffered_rows = [], 0
        for tile in groups(batches, TILE_KEYS):
            results.append(compare(tile))
            buffered_rows += len(results[-1]) + 1
            if buffered_rows >= RESULT_ROWS:
                yield pa.concat_batches(results)
                results, buffered_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    id_hash = xxhash64("doc_id")
    in_core = col("in_core")
    block = when(in_core, -1 - pmod(id_hash, col("core_blocks"))).otherwise(
        pmod(id_hash, col("blocks"))
    )
    first_paired_block = when(in_core, 0).otherwise(-col("core_blocks"))
    return (
        members.where(col("blocks") > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(first_paired_block, col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("other", "blocks", "core_blocks", "in_core")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "doc_id")
        .mapInArrow(compare_tiles, schema)
    )


def with_empty_core(members: DataFrame) -> DataFrame:
    """Mark rows of ``doc_id``, ``group`` and ``blocks`` as non-core, so ``map_tiles`` compares all pairs in a group."""
    return members.withColumns(
        {"in_core": lit(False), "core_blocks": lit(0).cast("long")}
    )


def tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a square boolean mask of the member pairs assigned exclusively to this tile."""
    blocks = tile["block"].to_numpy()
    return (blocks[:, None] != blocks) | (tile["low_block"][0] == tile["high_block"][0])


def find_component_roots(
    size: int, are_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each of ``size`` members, find the smallest index in its connected component by breadth-first search.

    ``are_adjacent`` compares one member with an array of others. Members already known to be connected are never
    compared, so a cluster of near-duplicates takes linear time.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited):
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_neighbour = are_adjacent(member, unvisited)
            component.extend(unvisited[is_neighbour].tolist())
            unvisited = unvisited[~is_neighbour]
        roots[component] = component[0]
    return roots
