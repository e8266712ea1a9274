"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on the content, so identical passages produce identical chunks. Each distinct chunk gets a
short identifier, and each document is represented by its recipe: the ordered list of its chunk identifiers. Recipes
are compared instead of texts. Full texts are never shuffled, and each chunk is shuffled at most once, to check for
identifier collisions.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit

from colscope.llm.common.batches import Batches, make_batch, binary_array, pieces
from colscope.llm.common.inputs import deduplicate_by_id, select_texts
from colscope.llm.common.words import GOLDEN, sliding_uint64_view
from colscope.plans.joins import join_group_stats
from colscope.plans.settings import get_max_broadcast_rows
from colscope.plans.staging import stage

DIGEST_BYTES = 32


def collapse_whitespace(text: bytes) -> bytes:
    """Replace each run of ASCII whitespace with a single space, including leading and trailing runs."""
    return b" ".join((b"." + text + b".").split())[1:-1]


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks and hashes them. Sizes are in bytes and do not affect which texts are duplicates."""

    shortest: int = 256
    usual: int = 2048
    longest: int = 16_384
    identifier_bytes: int = 12

    def __post_init__(self) -> None:
        if not (
            0 < self.shortest <= self.usual <= self.longest
            and self.identifier_bytes > 0
        ):
            raise ValueError(
                "expected 0 < shortest <= usual <= longest, and identifiers of at least one byte"
            )

    def chunks(self, text: bytes) -> list[bytes]:
        """Split after each 8-byte window whose hash is at or below a threshold, subject to the chunk size limits."""
        hashes = sliding_uint64_view(text) * np.uint64(GOLDEN)
        cut_points = [
            *(np.flatnonzero(hashes <= (2**64 - 1) // self.usual) + 8).tolist(),
            len(text) + self.shortest,
        ]
        chunks, start = [], 0
        while start < len(text):
            stop = min(
                cut_points[bisect_left(cut_points, start + self.shortest)],
                start + self.longest,
            )
            chunks.append(text[start:stop])
            start = stop
        return chunks

    def identifier(self, chunk: bytes) -> bytes:
        """Return the chunk's SHA-256 digest, truncated to ``identifier_bytes``."""
        return hashlib.sha256(chunk).digest()[: self.identifier_bytes]

    def recipes(self, batches: Batches) -> Batches:
        """Yield batches with each document's recipe and the SHA-256 digest of its normalised text."""
        for batch in pieces(batches):
            texts = [collapse_whitespace(text) for text in batch["text"].to_pylist()]
            recipes = [
                [self.identifier(chunk) for chunk in self.chunks(text)]
                for text in texts
            ]
            yield make_batch(
                doc_id=batch["doc_id"],
                recipe=pa.array(recipes, pa.list_(pa.binary())),
                text_sha256=pa.array(
                    [hashlib.sha256(text).hexdigest() for text in texts], pa.string()
                ),
            )

    def named_chunks(self, batches: Batches) -> Batches:
        """Yield batches with an (identifier, chunk) row for every chunk of every document."""
        for batch in pieces(batches):
            chunks = [
                chunk
                for text in batch["text"].to_pylist()
                for chunk in self.chunks(collapse_whitespace(text))
            ]
            yield make_batch(
                identifier=binary_array(map(self.identifier, chunks)),
                chunk=binary_array(chunks),
            )


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each document's ``doc_id``, ``recipe`` and ``text_sha256``, with identifiers verified byte for byte.

    On a collision, the identifier length is doubled and the recipes are rebuilt and verified again.
    """
    texts_df = deduplicate_by_id(select_texts(docs))
    while True:
        chunked_df = texts_df.mapInArrow(
            chunker.recipes, "doc_id long, recipe array<binary>, text_sha256 string"
        )
        recipes_df = stage(chunked_df, columnar=True).table
        if _identifiers_are_collision_free(texts_df, recipes_df, chunker):
            return recipes_df
        if chunker.identifier_bytes >= DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256")
        chunker = replace(chunker, identifier_bytes=2 * chunker.identifier_bytes)


def _identifiers_are_collision_free(
    texts_df: DataFrame, recipes_df: DataFrame, chunker: Chunker
) -> bool:
    """Return whether every identifier maps to exactly one distinct chunk.

    An identifier that occurs only once cannot collide. If the repeated identifiers fit within the broadcast limit,
    only their chunks are shuffled. Either way, chunks are deduplicated within each task before the shuffle.
    """
    counts_df = (
        recipes_df.select(explode("recipe").alias("identifier"))
        .groupBy("identifier")
        .count()
    )
    repeated_ids = stage(counts_df.where(col("count") > 1).select("identifier"))
    if not repeated_ids.size:
        return True
    chunks_df = texts_df.mapInArrow(
        chunker.named_chunks, "identifier binary, chunk binary"
    )
    if repeated_ids.size <= get_max_broadcast_rows(texts_df.sparkSession):
        chunks_df = chunks_df.join(
            broadcast(repeated_ids.table), "identifier", "left_semi"
        )
    return (
        not chunks_df.distinct()
        .groupBy("identifier")
        .count()
        .where(col("count") > 1)
        .count()
    )


def exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Returns one row per document: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    Null texts are treated as empty, and all empty texts form one group; whitespace-only texts normalise to a single
    space. Texts are never truncated. Rows with a null id are dropped, and rows that share an id are deduplicated by
    keeping the greatest text. Other columns are ignored. Empty input produces empty output.
    """
    recipes_df = build_chunk_recipes(docs, chunker)
    duplicate_groups_df = (
        recipes_df.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), count(lit(1)).alias("group_size"))
        .where(col("group_size") > 1)
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_group_stats(
        recipes_df, duplicate_groups_df, ["recipe"], weight="group_size"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )
