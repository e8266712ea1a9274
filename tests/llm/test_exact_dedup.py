"""Test that chunk-based deduplication groups documents if and only if their normalised texts are equal."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from colscope.llm.exact_dedup import Chunker, build_chunk_recipes, exact_duplicates
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpus import texts_by_id, documents, random_words

LONG_TEXT = " ".join(random_words(Random(0), 100_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\t\n"),
    (5, "a b"),
    (6, "a \x0b\r\nb"),
    (7, "a b "),
    (8, "a\xa0b"),
    (9, "A b"),
    (10, LONG_TEXT),
    (11, LONG_TEXT.replace(" ", "  ")),
    (12, LONG_TEXT + "."),
    (5, "a b"),
    (13, "x"),
    (13, "y"),
    (None, "y"),
    *((doc_id, "the same") for doc_id in range(-20, 0)),
]


def expected_groups(rows) -> list[dict]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        ids_by_digest[
            hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()
        ].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": min(ids),
            "group_size": len(ids),
            "kept": doc_id == min(ids),
            "text_sha256": digest,
        }
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]


def test_groups_edge_case_rows_by_normalised_text(spark):
    assert_same_rows(
        collect_dicts(exact_duplicates(documents(spark, EDGE_CASE_ROWS))),
        expected_groups(EDGE_CASE_ROWS),
    )


def test_widens_chunk_ids_on_hash_collision(spark, large_table_plans):
    rows = [(doc_id, f"text {doc_id % 200}") for doc_id in range(300)]
    docs = documents(spark, rows)
    short_id_chunker = Chunker(identifier_bytes=1)
    assert len(build_chunk_recipes(docs, short_id_chunker).first().recipe[0]) > 1
    assert_same_rows(
        collect_dicts(exact_duplicates(docs, short_id_chunker)), expected_groups(rows)
    )


def test_chunks_are_content_defined_and_within_size_limits():
    chunker, text = Chunker(), LONG_TEXT.encode()
    chunks = chunker.chunks(text)
    shifted_chunks = chunker.chunks(b"a new start " + text)
    assert b"".join(chunks) == text
    assert all(
        chunker.shortest <= len(chunk) <= chunker.longest for chunk in chunks[:-1]
    )
    assert len(set(chunks) - set(shifted_chunks)) <= 3 < len(chunks) / 50
    assert chunker.chunks(b"") == []
    with pytest.raises(ValueError):
        Chunker(shortest=0)


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(exact_duplicates(documents(spark, []))) == []
