"""Cluster near duplicates using MinHash sketches, Chosen Path search, exact verification and connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, least, lit, when

from colscope.llm.common.batches import Batches, make_batch, binary_array, pieces
from colscope.llm.common.components import connected_components
from colscope.llm.common.inputs import deduplicate_by_id, select_texts
from colscope.llm.common.tiles import find_component_roots, map_tiles, tile_pair_mask
from colscope.llm.common.words import WordBatch
from colscope.llm.near_duplicates.chosen_paths import PathSearch, find_candidate_edges
from colscope.llm.near_duplicates.cores import (
    LARGE_GROUP_BLOCKS,
    ROUNDING_MARGIN,
    CoreRule,
    separate_cores,
)
from colscope.llm.near_duplicates.templates import TemplateRule, split_large_groups
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import union_all
from colscope.plans.staging import stage

# Approximate maximum number of words per block of a large candidate group.
BLOCK_WORDS = 500_000
# Shingles in more than RARE_SHINGLE of a tile's texts are counted by matrix multiplication, PRODUCT_SHINGLES at a time.
RARE_SHINGLE, PRODUCT_SHINGLES = 16, 1024
# A subgroup is split again only if it retains at most this fraction of its parent group's blocks.
MAX_REMAINING_FRACTION = 0.9


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    search: PathSearch = PathSearch(),
    block_texts: int = 500,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingles have a Jaccard similarity of at least ``search.threshold``.

    Returns one row per document: ``doc_id``, ``class_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other documents it is similar to, including exact duplicates). Every link is verified
    against the full texts and is found with probability at least ``search.recall``. Pairs are never materialized as
    rows: exact duplicates are searched once, the core of a large group is compared with a single pivot, large groups
    that share only a template are split, and all other links are counted in blocks distributed across tasks.
    Disabling ``count_links`` omits ``n_links``. The classes are the same, but cheaper to compute when a large group
    has many weak links.

    Words are not normalized. A text shorter than a shingle yields one shingle of all its words, so null and empty
    texts are exact duplicates. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    maximum text. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or block_texts < 1:
        raise ValueError(
            "expected at least one word per shingle and one text per block"
        )
    texts = deduplicate_by_id(select_texts(docs))
    documents = _sketch_documents(texts, shingle_words, search)
    canonical_docs = documents.where(col("doc_id") == col("original"))
    candidate_groups = connected_components(
        find_candidate_edges(canonical_docs.select("doc_id", "sketch"), search)
    )
    candidates = candidate_groups.join(
        canonical_docs.select("doc_id", "n_words", "copies"), "doc_id"
    )
    members = _prune_large_groups(
        candidates,
        texts,
        _build_core_rule(shingle_words, search.threshold, count_links),
        TemplateRule(shingle_words, search.threshold),
        block_texts,
    )
    member_texts = join_group_stats(texts, members.drop("pivot"), ["doc_id"], "inner")
    verify = partial(_verify_candidates, shingle_words, search.threshold)
    tile_edges = map_tiles(member_texts, verify, "doc_id long, other long, links long")
    verified_edges = stage(
        tile_edges.unionByName(_intra_core_edges(members.where("in_core"))),
        columnar=True,
    ).table
    linked_docs = (
        verified_edges.groupBy("doc_id")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(verified_edges), "doc_id")
        .withColumnRenamed("doc_id", "original")
    )
    classes = join_group_stats(documents, linked_docs, ["original"]).select(
        "doc_id",
        coalesce("root", "original").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return classes if count_links else classes.drop("n_links")


def _sketch_documents(
    texts: DataFrame, shingle_words: int, search: PathSearch
) -> DataFrame:
    """Compute sketches and identify exact duplicates by word sequence.

    ``original`` is the canonical (smallest) id among the duplicates and ``copies`` is their total count. Only
    canonical documents keep their sketch.
    """

    def sketch_batches(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = WordBatch(batch["text"].to_pylist())
            yield make_batch(
                doc_id=batch["doc_id"],
                n_words=words.counts,
                digest=binary_array(
                    xxhash.xxh3_128_digest(words.hashes_of(i))
                    for i in range(len(batch))
                ),
                sketch=binary_array(
                    row.tobytes()
                    for row in search.sketches(*words.shingles(shingle_words))
                ),
            )

    sketches = texts.mapInArrow(
        sketch_batches, "doc_id long, n_words long, digest binary, sketch binary"
    )
    sketches = stage(sketches, columnar=True).table
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count(lit(1)).alias("copies")
    )
    canonical_id = coalesce("original", "doc_id")
    documents = join_group_stats(
        sketches, digest_stats.where(col("copies") > 1), ["digest"], weight="copies"
    ).select(
        "doc_id",
        "n_words",
        canonical_id.alias("original"),
        coalesce("copies", lit(1)).alias("copies"),
        when(canonical_id == col("doc_id"), col("sketch")).alias("sketch"),
    )
    return stage(documents, columnar=True).table


def _blocks_needed(block_texts: int) -> Column:
    count = F.count(lit(1))
    return least(
        ceil(greatest(count / block_texts, F.sum("n_words") / BLOCK_WORDS)), count
    )


def _with_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Add the number of ``blocks`` needed by each member's group (a connected component of candidates)."""
    members = stage(members.withColumnRenamed("root", "group"), columnar=True).table
    multi_block_groups = (
        members.groupBy("group")
        .agg(_blocks_needed(block_texts).alias("blocks"))
        .where("blocks > 1")
    )
    return join_group_stats(
        members, multi_block_groups, ["group"], weight="blocks"
    ).fillna({"blocks": 1})


def _prune_large_groups(
    candidates: DataFrame,
    texts: DataFrame,
    core_rule: CoreRule,
    template_rule: TemplateRule,
    block_texts: int,
) -> DataFrame:
    """Reduce the pairs to compare in large groups and return the members of all groups, ready for ``map_tiles``.

    A group that is still large without its core is split, and the process repeats on subgroups while they shrink.
    """
    results = []
    candidates = candidates.withColumn("most_blocks", lit(float("inf")))
    should_split = (col("blocks") > LARGE_GROUP_BLOCKS) & (
        col("blocks") <= col("most_blocks")
    )
    while True:
        members = separate_cores(
            _with_blocks(candidates, block_texts),
            texts,
            core_rule,
            _blocks_needed(block_texts),
        )
        results.append(members.where(~should_split).drop("most_blocks"))
        groups_to_split = members.where(should_split).withColumns(
            {
                "most_blocks": MAX_REMAINING_FRACTION * col("blocks"),
                "blocks": col("blocks") + col("core_blocks"),
            }
        )
        if not groups_to_split.count():
            return union_all(results)
        subgroups = split_large_groups(groups_to_split, texts, template_rule)
        candidates = subgroups.join(
            groups_to_split.select("doc_id", "n_words", "copies", "most_blocks"),
            "doc_id",
        )


def _build_core_rule(
    shingle_words: int, threshold: float, count_links: bool
) -> CoreRule:
    """Build the rule that determines which texts can skip pairwise comparison.

    Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a pivot are all
    linked to each other. When only classes are needed, a transitive connection to the pivot is sufficient.
    """
    compute_similarities = partial(_jaccard_matrix, shingle_words)

    def compute_core_mask(texts: list[bytes]) -> np.ndarray:
        similarities = compute_similarities(texts)
        if count_links:
            return similarities[0] >= min((1 + threshold) / 2 + ROUNDING_MARGIN, 1)
        return (
            find_component_roots(
                len(texts), lambda node, others: similarities[node, others] >= threshold
            )
            == 0
        )

    return CoreRule(compute_similarities, compute_core_mask)


def _intra_core_edges(cores: DataFrame) -> DataFrame:
    """Connect each core member to its pivot, counting links to all other core members and their exact duplicates."""
    totals = cores.groupBy("group").agg(F.sum("copies").alias("documents"))
    return join_group_stats(cores, totals, ["group"], weight="documents").select(
        "doc_id",
        col("pivot").alias("other"),
        (col("documents") - col("copies")).alias("links"),
    )


def _verify_candidates(
    shingle_words: int, threshold: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify a tile's pairs by exact Jaccard similarity and return each linked text's component root and link count."""
    adjacency = (
        _jaccard_matrix(shingle_words, tile["text"].to_pylist()) >= threshold
    ) & tile_pair_mask(tile)
    np.fill_diagonal(adjacency, False)
    ids = tile["doc_id"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    root_ids = ids[
        find_component_roots(len(ids), lambda node, others: adjacency[node, others])
    ]
    return make_batch(
        doc_id=ids[link_counts > 0],
        other=root_ids[link_counts > 0],
        links=link_counts[link_counts > 0],
    )


def _jaccard_matrix(shingle_words: int, texts: list[bytes]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix of the texts."""
    sizes, overlaps = _count_shingle_overlaps(*WordBatch(texts).shingles(shingle_words))
    overlaps = np.triu(overlaps, 1)
    overlaps = overlaps + overlaps.T + np.diag(sizes)
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _count_shingle_overlaps(
    text_indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a matrix of intersection sizes, valid only above the diagonal."""
    order = np.argsort(shingles, kind="stable")
    text_indices = text_indices[order]
    shingles = shingles[order]
    is_new_shingle = np.append(True, shingles[1:] != shingles[:-1])
    is_distinct = is_new_shingle | np.append(
        True, text_indices[1:] != text_indices[:-1]
    )
    text_indices = text_indices[is_distinct]
    shingle_ids = np.cumsum(is_new_shingle[is_distinct]) - 1
    sizes = np.bincount(text_indices)
    doc_freqs = np.bincount(shingle_ids)[shingle_ids]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)

    is_rare = (doc_freqs > 1) & (doc_freqs <= RARE_SHINGLE)
    rare_text_indices = text_indices[is_rare]
    rare_ids = shingle_ids[is_rare]
    for lag in range(1, min(RARE_SHINGLE, len(sizes))):
        is_match = rare_ids[lag:] == rare_ids[:-lag]
        np.add.at(
            overlaps.ravel(),
            rare_text_indices[:-lag][is_match] * len(sizes)
            + rare_text_indices[lag:][is_match],
            1,
        )

    text_indices = text_indices[doc_freqs > RARE_SHINGLE]
    common_ids = shingle_ids[doc_freqs > RARE_SHINGLE]
    columns = np.cumsum(np.diff(common_ids, prepend=common_ids[:1]) > 0)
    for start in range(0, columns.max(initial=-1) + 1, PRODUCT_SHINGLES):
        entries = slice(*np.searchsorted(columns, [start, start + PRODUCT_SHINGLES]))
        incidence = np.zeros((len(sizes), PRODUCT_SHINGLES), np.float32)
        incidence[text_indices[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return sizes, overlaps
