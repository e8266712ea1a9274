"""Pivot-based pruning to avoid all-pairs comparison in large groups of near duplicates.

A large group is one that spans many blocks. Its most representative member becomes the pivot, and each member is
compared with the pivot only. Members that are close enough form the core, whose pairwise relationships are inferred
from the pivot. Only non-core members are compared with the whole group, so a million copies of a page that differ
in a date need a million comparisons. The choice of pivot affects performance but never the result.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from colscope.llm.common.batches import Batches, make_batch, groups, pieces
from colscope.llm.common.tiles import with_empty_core
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage

# Up to this many blocks, all-pairs comparison is cheaper than finding a core.
LARGE_GROUP_BLOCKS = 4
# Sample size per large group, and batch size for comparing members with the pivot.
SAMPLED_MEMBERS, JUDGED_TOGETHER = 64, 256
# Safety margin on pruning bounds, so that floating-point error never adds or drops an edge.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CoreRule:
    """A strategy for selecting a group's pivot and core from its members' texts.

    ``similarities`` returns the pairwise similarity matrix of a list of texts. ``belongs`` returns a core
    membership mask, treating the first text as the pivot.
    """

    similarities: Callable[[list[bytes]], np.ndarray]
    belongs: Callable[[list[bytes]], np.ndarray]

    def pivots(self, batches: Batches) -> Batches:
        """Yield the medoid of each group's sample as its pivot. Rows must be sorted by group."""
        for block in groups(batches, ["group"]):
            similarity_sums = self.similarities(
                block["text"][:SAMPLED_MEMBERS].to_pylist()
            ).sum(axis=1)
            medoid = block.slice(int(similarity_sums.argmax()), 1)
            yield make_batch(
                group=medoid["group"],
                weight=medoid["blocks"],
                pivot=medoid["doc_id"],
                pivot_text=medoid["text"],
            )

    def cores(self, batches: Batches) -> Batches:
        """Yield the core members of each group. Rows must include their pivot and may be in any order."""
        for batch in pieces(batches):
            for group in groups([batch.sort_by("group")], ["group"]):
                for start in range(0, len(group), JUDGED_TOGETHER):
                    rows = group.slice(start, JUDGED_TOGETHER)
                    core_mask = self.belongs(
                        [rows["pivot_text"][0].as_py(), *rows["text"].to_pylist()]
                    )
                    yield rows.select(["group", "doc_id", "pivot"]).filter(
                        core_mask[1:]
                    )


def sample_block_per_group(df: DataFrame) -> DataFrame:
    """Sample one of the ``blocks`` of each ``group``, sorted by group and then in deterministic pseudorandom order."""
    id_hash = xxhash64("doc_id")
    return (
        df.where(pmod(id_hash, col("blocks")) == 0)
        .repartition("group")
        .sortWithinPartitions("group", id_hash)
    )


def separate_cores(
    members: DataFrame, texts: DataFrame, rule: CoreRule, blocks_needed: Column
) -> DataFrame:
    """Prepare members for ``map_tiles``, setting ``pivot`` on those in a core.

    ``members`` has ``doc_id``, ``group`` and the group's total ``blocks``. The aggregate expression
    ``blocks_needed`` recomputes the block counts for the core and non-core members of each large group.
    """
    is_large = col("blocks") > LARGE_GROUP_BLOCKS
    small_groups = with_empty_core(members.where(~is_large)).withColumn(
        "pivot", lit(None).cast("long")
    )
    large_groups = stage(members.where(is_large), columnar=True)
    if not large_groups.size:
        return small_groups

    member_texts = join_group_stats(
        texts,
        large_groups.table.select("doc_id", "group", "blocks"),
        ["doc_id"],
        "inner",
        at_most=large_groups.size,
    )
    pivots = sample_block_per_group(member_texts).mapInArrow(
        rule.pivots, "group long, weight long, pivot long, pivot_text binary"
    )
    cores = join_group_stats(member_texts, pivots, ["group"], "inner", weight="weight")
    cores = cores.mapInArrow(rule.cores, "group long, doc_id long, pivot long")
    flagged_members = large_groups.table.drop("blocks").join(
        cores, ["group", "doc_id"], "left"
    )
    flagged_members = stage(
        flagged_members.withColumn("in_core", col("pivot").isNotNull()), columnar=True
    ).table
    return small_groups.unionByName(_with_block_counts(flagged_members, blocks_needed))


def _with_block_counts(members: DataFrame, blocks_needed: Column) -> DataFrame:
    """Add each group's core and non-core block counts to its members as ``core_blocks`` and ``blocks``."""
    subgroup_blocks = members.groupBy("group", "in_core").agg(
        blocks_needed.alias("needed")
    )
    group_blocks = subgroup_blocks.groupBy("group").agg(
        F.sum("needed").alias("weight"),
        F.sum(when(col("in_core"), col("needed")).otherwise(0)).alias("core_blocks"),
    )
    with_counts = join_group_stats(members, group_blocks, ["group"], weight="weight")
    return with_counts.withColumn("blocks", col("weight") - col("core_blocks")).drop(
        "weight"
    )
