"""A forest of random-projection trees over unit vectors, searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Iteration count and per-node sample size for two-means. Each split direction starts as the difference of two
# random vectors and is then refined towards the node's direction of greatest spread.
TURNS, TURN_VECTORS = 3, 256


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. Node n has children 2n + 1 and, above its hyperplane, 2n + 2.

    ``normals`` and ``offsets`` define the splitting hyperplane of each internal node in each tree. Leaf ids are
    consecutive across the forest, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Fit trees of ``depth`` levels to a sample, splitting each node at the median of a random projection."""
        rng = np.random.default_rng(seed)
        n_internal = 2**depth - 1
        forest = cls(
            np.zeros((trees, n_internal, unit_vectors.shape[1]), np.float32),
            np.zeros((trees, n_internal), np.float32),
        )
        for tree in range(trees):
            rows_by_node = {0: np.arange(len(unit_vectors))}
            for node in range(n_internal):
                rows = rows_by_node.pop(node)
                forest.normals[tree, node] = _choose_split_direction(
                    unit_vectors[rng.choice(rows, TURN_VECTORS)], rng
                )
                projections = unit_vectors[rows] @ forest.normals[tree, node]
                forest.offsets[tree, node] = np.median(projections)
                rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = np.array_split(
                    rows[np.argsort(projections)], 2
                )
        return forest

    def leaves_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ids of each vector, with one column per tree."""
        n_trees, n_internal = self.offsets.shape
        nodes = np.zeros((len(unit_vectors), n_trees), np.int32)
        tree_ids = np.arange(n_trees, dtype=np.int32)
        for _ in range(n_internal.bit_length()):
            projections = np.einsum(
                "vtd,vd->vt", self.normals[tree_ids, nodes], unit_vectors
            )
            nodes = 2 * nodes + 1 + (projections > self.offsets[tree_ids, nodes])
        return tree_ids * (n_internal + 1) + nodes - n_internal

    def nearest_leaves(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in the forest in best-first order.

        Unvisited branches of all trees share one priority queue, ordered by the sum of squared margins of the
        hyperplanes crossed to reach them. The search therefore backtracks to the most ambiguous splits first.
        """
        n_trees, n_internal = self.offsets.shape
        queue = [(0.0, tree, 0) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_internal:
                margin = float(
                    self.normals[tree, node] @ unit_vector - self.offsets[tree, node]
                )
                node, sibling = (
                    (2 * node + 2, 2 * node + 1)
                    if margin > 0
                    else (2 * node + 1, 2 * node + 2)
                )
                heapq.heappush(queue, (cost + margin**2, tree, sibling))
            yield tree * (n_internal + 1) + node - n_internal


def _choose_split_direction(
    unit_vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    direction = unit_vectors[0] - unit_vectors[1]
    if not direction.any():
        direction = rng.normal(size=unit_vectors.shape[1])
    for _ in range(TURNS):
        projections = unit_vectors @ direction
        is_above = projections > projections.mean()
        if (
            0 < is_above.sum() < len(unit_vectors)
            and (
                refined := unit_vectors[is_above].mean(0)
                - unit_vectors[~is_above].mean(0)
            ).any()
        ):
            direction = refined
    return direction / np.linalg.norm(direction)
