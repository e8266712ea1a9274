"""Vectorized segmentation lattices for computing marginal probabilities over batches of words."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np

from colscope.llm.common.batches import positions_within_runs, split_by_weight

# Words over LONG_WORD bytes, such as a paragraph of Chinese, are split into chunks of about STRETCH_BYTES.
LONG_WORD, STRETCH_BYTES = 1024, 64
# Number of bytes scanned at a time when searching for split points.
SEARCHED_BYTES = 2**15


class Vocabulary:
    """A byte-level subword vocabulary. It includes every single byte, so any word can be segmented.

    Pieces are stored in a reversed trie, traversed from a piece's last byte to its first.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        suffixes = {
            piece[start:] for piece in self.pieces for start in range(len(piece))
        }
        # This node order keeps the incoming edge keys sorted, as binary search requires.
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))
        nodes = {b"": -1} | {suffix: node for node, suffix in enumerate(suffixes)}
        self._edges = np.array(
            [256 * nodes[suffix[1:]] + suffix[0] for suffix in suffixes]
        )
        self._piece_at = np.full(len(suffixes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._longest = len(suffixes[-1])

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded piece and its rank per line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def endings(
        self, data: np.ndarray, end_positions: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Find the pieces that end at ``end_positions`` (inclusive) and are no longer than ``max_lengths``.

        Returns three rows, sorted by the first: the index into ``end_positions``, the piece length and the piece id.
        """
        matches, length = [], 1
        indices = np.arange(len(end_positions))
        nodes = data[end_positions].astype(np.int64)
        while len(indices):
            piece_ids = self._piece_at[nodes]
            matches.append(
                np.stack([indices, np.full(len(indices), length), piece_ids]).compress(
                    piece_ids >= 0, axis=1
                )
            )
            can_extend = max_lengths[indices] > length
            indices = indices[can_extend]
            edge_keys = 256 * nodes[can_extend] + data[end_positions[indices] - length]
            nodes = np.minimum(
                np.searchsorted(self._edges, edge_keys), len(self._edges) - 1
            )
            exists = self._edges[nodes] == edge_keys
            indices = indices[exists]
            nodes = nodes[exists]
            length = length + 1
        matches = np.concatenate(matches, axis=1)
        return matches.take(np.argsort(matches[0], kind="stable"), axis=1)

    def stretches(self, word: bytes) -> list[bytes]:
        """Split a word into chunks at boundaries that no piece spans, so its probability factorizes over the chunks."""
        data, split_points = np.frombuffer(word, np.uint8), []
        for offset in range(1, len(data), SEARCHED_BYTES):
            end_positions = np.arange(
                offset, min(offset + SEARCHED_BYTES + self._longest, len(data))
            )
            indices, lengths, _ = self.endings(data, end_positions, end_positions + 1)
            earliest_starts = np.minimum.accumulate(
                (end_positions[indices] - lengths + 1)[::-1]
            )[::-1][lengths == 1]
            boundaries = offset + np.flatnonzero(
                (earliest_starts == end_positions)[:SEARCHED_BYTES]
            )
            split_points += boundaries[
                np.diff(boundaries // STRETCH_BYTES, prepend=0) > 0
            ].tolist()
        return [
            word[start:stop] for start, stop in pairwise([0, *split_points, len(word)])
        ]


def build_lattices(
    vocabulary: Vocabulary, words: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[np.ndarray, "Lattice"]]:
    """Build lattices of about ``max_bytes`` each, prefixing every word with a space and chunking long words.

    Yields ``(word_indices, lattice)``, where the indices map each word or chunk in the lattice to its input word.
    """
    word_chunks = [
        vocabulary.stretches(b" " + word) if len(word) > LONG_WORD else (b" " + word,)
        for word in words
    ]
    word_indices = np.repeat(np.arange(len(word_chunks)), list(map(len, word_chunks)))
    chunks = list(chain.from_iterable(word_chunks))
    for start, stop in split_by_weight(
        np.fromiter(map(len, chunks), np.int64), max_bytes
    ):
        yield word_indices[start:stop], Lattice(vocabulary, chunks[start:stop])


class Lattice:
    """The segmentation lattice for a batch of non-empty words.

    A node is a word prefix of n bytes, and an edge is a piece that extends one prefix to a longer one. Nodes are
    ordered by n, so each vectorized step advances all words by one byte. The last node is the empty start prefix.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        depths = positions_within_runs(sizes) + 1
        end_positions = np.argsort(depths, kind="stable")
        depths = depths[end_positions]
        node_ids = np.empty_like(end_positions)
        node_ids[end_positions] = np.arange(len(end_positions))

        self._heads, lengths, self.pieces = vocabulary.endings(
            data, end_positions, depths
        )
        self._tails = np.where(
            lengths < depths[self._heads],
            node_ids[end_positions[self._heads] - lengths],
            len(end_positions),
        )
        self._first_edges = np.append(np.flatnonzero(lengths == 1), len(lengths))
        self._levels = list(pairwise([0, *np.cumsum(np.bincount(depths)[1:]).tolist()]))
        self._word_ends = node_ids[np.cumsum(sizes) - 1]
        self._node_words = np.repeat(np.arange(len(words)), sizes)[end_positions]

    @property
    def edge_words(self) -> np.ndarray:
        """The word index of each edge."""
        return self._node_words[self._heads]

    def log_likelihoods(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability over all segmentations. ``edge_log_probs`` has one column per model."""
        return self._forward(edge_log_probs)[self._word_ends]

    def expected_uses(
        self, edge_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected edge counts, weighted by ``word_counts``, and word log probabilities for a single model."""
        forward = self._forward(edge_log_probs)
        edge_counts = np.exp(
            forward[self._tails] + edge_log_probs - forward[self._heads]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._word_ends] = word_counts
        for start, stop in reversed(self._levels):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            edge_counts[edges] *= node_counts[self._heads[edges]]
            node_counts[self._tails[edges]] += edge_counts[edges]
        return edge_counts, forward[self._word_ends]

    def _forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm to get the log probability of reaching each node by any path."""
        forward = np.zeros((len(self._first_edges), *edge_log_probs.shape[1:]))
        for start, stop in self._levels:
            edges = slice(self._first_edges[start], self._first_edges[stop])
            path_log_probs = (
                forward.take(self._tails[edges], axis=0) + edge_log_probs[edges]
            )
            forward[start:stop] = np.logaddexp.reduceat(
                path_log_probs, self._first_edges[start:stop] - edges.start
            )
        return forward
