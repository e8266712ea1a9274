"""Near-duplicate detection using a Chosen Path self-join on the Jaccard similarity of word shingles."""

from colscope.llm.near_duplicates.chosen_paths import PathSearch
from colscope.llm.near_duplicates.join import similarity_classes

__all__ = ["PathSearch", "similarity_classes"]
