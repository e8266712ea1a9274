"""A word-level suffix tree over one group of suffixes."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf


@dataclass
class Node:
    """A node whose suffixes share a prefix of ``depth`` words. ``first_doc`` is their smallest document id."""

    depth: float
    first_doc: float = inf
    parent: "Node | None" = None

    def hang_under(self, parent: "Node") -> None:
        """Attach this completed node to ``parent`` and propagate its ``first_doc``."""
        self.parent = parent
        parent.first_doc = min(parent.first_doc, self.first_doc)

    def earlier_repeat(self) -> "Node | None":
        """Return this leaf's deepest ancestor that also has a leaf from an earlier document, if any."""
        node = self.parent
        while node is not None and node.first_doc >= self.first_doc:
            node = node.parent
        return node


def count_common_prefix_words(left: bytes, right: bytes) -> int:
    """Count the words in the longest common prefix of two suffixes. Every word must be followed by a space."""
    if left == right:
        return left.count(b" ")
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return left.count(b" ", 0, min_length - (diff_bits.bit_length() + 7) // 8)


def build_tree(suffixes: Sequence[bytes], doc_ids: Sequence[int]) -> list[Node]:
    """Build the suffix tree and return its leaves in input order.

    Suffixes are inserted in sorted order, so each one branches off the path to the previous leaf at the depth of
    their longest common prefix. Deeper nodes on that path are then complete.
    """
    leaves = [Node(inf, doc_id) for doc_id in doc_ids]
    path, previous = [Node(0)], b""
    for index in sorted(range(len(suffixes)), key=suffixes.__getitem__):
        _unwind_path(path, count_common_prefix_words(previous, suffixes[index]))
        path.append(leaves[index])
        previous = suffixes[index]
    _unwind_path(path, 0)
    return leaves


def _unwind_path(path: list[Node], depth: int) -> None:
    """Pop nodes deeper than ``depth`` and attach them to their parents, so the path ends at exactly that depth."""
    while path[-1].depth > depth:
        child = path.pop()
        if path[-1].depth < depth:
            path.append(Node(depth))
        child.hang_under(path[-1])
