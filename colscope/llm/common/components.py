"""Distributed connected components for graphs of any size.

Each task contracts a bounded partition of the edges. The small-star and large-star steps of Kiveris et al. (2014)
then merge components across partitions in a logarithmic number of iterations.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from colscope.llm.common.batches import Batches, make_batch
from colscope.plans.joins import join_group_stats
from colscope.plans.settings import get_max_slice_rows
from colscope.plans.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``doc_id`` to ``other``, return each node's ``doc_id`` and its component's min id, ``root``."""
    max_rows = get_max_slice_rows(edges.sparkSession)
    while True:
        staged = stage(_orient_edges(edges), columnar=True)
        num_partitions = max(1, ceil(staged.size / max_rows))
        stars = stage(
            staged.table.repartition(num_partitions).mapInArrow(
                _contract_edges, "doc_id long, other long"
            )
        ).table
        if num_partitions == 1 or _is_star_forest(stars):
            roots = stars.select(col("other").alias("doc_id"), "other").distinct()
            return stars.unionByName(roots).withColumnRenamed("other", "root")
        edges = _large_star(stage(_small_star(stars)).table)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest("doc_id", "other").alias("doc_id"), least(
        "doc_id", "other"
    ).alias("other")
    return edges.where(col("doc_id") != col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("doc_id"), col("doc_id").alias("other"))
    )


def _node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and minimum neighbour id (``least``)."""
    return edges.groupBy("doc_id").agg(
        F.min("other").alias("least"), count(lit(1)).alias("degree")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_group_stats(edges, _node_stats(edges), ["doc_id"], weight="degree")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source = when(col("other") == col("least"), col("doc_id")).otherwise(col("other"))
    return _with_min_neighbour(edges).select(
        source.alias("doc_id"), col("least").alias("other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("other") > col("doc_id")
    )
    return larger_neighbours.select(
        col("other").alias("doc_id"), least("doc_id", "least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        not _node_stats(_symmetrize_edges(edges))
        .where((col("least") < col("doc_id")) & (col("degree") > 1))
        .count()
    )


def _contract_edges(batches: Batches) -> Batches:
    """Contract one partition's edges into a star forest with the same connected components."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    yield make_batch(doc_id=nodes[is_leaf], other=nodes[roots[is_leaf]])
