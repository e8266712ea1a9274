"""Test the built-in queries on the sample corpus against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from colscope.llm import queries
from colscope.llm.bpe import ID_TYPE
from tests.helpers import (
    assert_has,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_duckdb_sql,
)
from tests.llm.corpus import split_words
from tests.llm.test_mixing import expected_targets
from tests.llm.test_neighbours import compute_recall


@pytest.fixture
def docs(corpus_dir):
    return run_duckdb_sql("FROM documents", corpus_dir)


@pytest.mark.parametrize(
    "query",
    [queries.exact_copies, queries.near_duplicate_classes, queries.repeated_passages],
)
def test_query_matches_sql(spark, corpus_dir, query):
    expected = run_duckdb_sql(queries.equivalent_sql(query.__name__), corpus_dir)
    assert_same_rows(collect_dicts(query(spark, str(corpus_dir))), expected)


def test_main_text_extracts_articles_from_out_of_sample_pages(spark, data_root):
    actual = collect_by_key(
        queries.main_text(spark, str(data_root / "sf0.1")), "page_id"
    )
    for page in run_duckdb_sql("FROM pages", data_root / "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert_has(
            actual[page["page_id"]], url=page["url"], text=text, n_chars=len(text)
        )


def test_tokens_and_lengths_match_reference_tokenizer(spark, corpus_dir, docs, codec):
    actual = collect_by_key(queries.token_round_trip(spark, str(corpus_dir)), "doc_id")
    length_counts = Counter()
    for doc in docs:
        ids = codec.tokenizer.encode(doc["text"], add_special_tokens=False).ids
        length_counts[len(ids)] += 1
        assert_has(
            actual[doc["doc_id"]],
            n_tokens=len(ids),
            ids_sha256=hashlib.sha256(np.array(ids, ID_TYPE)).hexdigest(),
            decoded_sha256=hashlib.sha256(
                codec.tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
    assert (
        dict(
            queries.token_lengths(spark, str(corpus_dir))
            .select("n_tokens", "documents")
            .collect()
        )
        == length_counts
    )


def test_identifies_languages_of_held_out_documents(spark, corpus_dir, docs):
    predictions = collect_by_key(
        queries.document_languages(spark, str(corpus_dir)), "doc_id"
    )
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    docs_with_letters = [doc for doc in held_out if any(map(str.isalpha, doc["text"]))]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in docs_with_letters
            ]
        )
        > 0.97
    )
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_each_source_meets_its_target_size(spark, corpus_dir, docs):
    actual = collect_by_key(queries.source_mixture(spark, str(corpus_dir)), "doc_id")
    sizes = Counter()
    taken = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
        taken[doc["source"]] += actual[doc["doc_id"]]["taken"]
    targets = expected_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    assert taken == pytest.approx(targets, abs=0.5)
    for doc in docs:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert_has(
            row,
            size=len(split_words(doc["text"])),
            source_size=sizes[source],
            target=targets[source],
        )
        assert 0 <= row["taken"] <= 2 * row["size"]


def test_nearest_vectors_recall_is_at_least_90_percent(spark, data_root):
    rows = run_duckdb_sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id", data_root / "sf0.1"
    )
    results = collect_dicts(queries.nearest_vectors(spark, str(data_root / "sf0.1")))
    assert (
        compute_recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 50),
        )
        >= 0.9
    )
