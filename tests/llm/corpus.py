"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "count",
    "group",
    "size",
    "rank",
    "score",
    "row",
    "kept",
    "recipe",
    "class_id",
    "spans",
    "ids",
    "n_tokens",
    "taken",
    "leaves",
    "block",
    "a.b",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those that the operators create."""
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, with the clashing columns added."""
    return with_clashing_columns(table(spark, "doc_id bigint, text string", rows))


def texts_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def split_words(text: str) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in text.encode().split()]


def random_words(rng: Random, num_words: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words of varying length that include non-ASCII characters."""
    return [
        f"wé{'x' * (word_id % 7) ** 2}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=num_words)
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] if i in edit_indices else word
        for i, word in enumerate(words)
    ]
