"""Cross-document substring deduplication using prefix-partitioned, word-level suffix trees."""

from colscope.llm.substrings.dedup import remove_repeats, repeated_spans

__all__ = ["remove_repeats", "repeated_spans"]
