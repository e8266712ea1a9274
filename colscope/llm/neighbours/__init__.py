"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees."""

from colscope.llm.neighbours.search import VectorIndex, build_index, nearest_neighbours

__all__ = ["VectorIndex", "build_index", "nearest_neighbours"]
