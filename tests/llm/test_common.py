"""Test the shared corpus utilities against plain Python reference implementations."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from colscope.llm.common.batches import groups, pieces
from colscope.llm.common.components import connected_components
from colscope.llm.common.inputs import (
    TOKENIZER_DIR,
    bounded_sample,
    deduplicate_by_id,
    select_texts,
    resolve_tokenizer_path,
)
from colscope.llm.common.words import WordBatch, rolling_hashes
from tests.helpers import table

FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xc2\xa0",
    b"12345678",
    b"y" * 31,
    b" ",
    b"\t",
    b"\n",
    b"\x0b",
    b"\x0c",
    b"\r",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map(b"".join), max_size=6
)


def same_partition(left: list, right: list) -> bool:
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@given(TEXTS)
def test_words_and_hashes_match_builtin_split(texts):
    word_batch = WordBatch(texts)
    expected = [word for text in texts for word in text.split()]
    assert word_batch.counts.tolist() == [len(text.split()) for text in texts]
    assert [word_batch.span(i, i + 1) for i in range(len(expected))] == expected
    assert same_partition(word_batch.hashes.tolist(), expected)


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40), st.integers(1, 13))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    assert same_partition(
        rolling_hashes(WordBatch([b" ".join(words)]).hashes, ngram_size).tolist(),
        ngrams,
    )


def test_groups_span_batches_and_splitting_preserves_rows():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in groups(batches, ["key"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]
    texts = [b"", b"abc", b"x" * 50, b"d", b"efghijk"]
    sub_batches = [
        batch["text"].to_pylist()
        for batch in pieces([pa.record_batch({"text": texts})], limit=10)
    ]
    assert sub_batches == [texts[:2], texts[2:4], texts[4:]]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(1000, numPartitions=num_partitions), "id", 50, 0
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 30 < len(samples[0]) <= 50
    assert bounded_sample(spark.range(50), "id", 50, 0).count() == 50


def test_deduplicate_by_id_keeps_max_row_with_unorderable_columns(spark):
    df = spark.range(5).selectExpr(
        "nullif(id div 2, 2) AS doc_id", "map(id, id) AS extra", "id"
    )
    assert sorted(deduplicate_by_id(df).collect()) == [(0, {1: 1}, 1), (1, {3: 3}, 3)]


def test_select_texts_does_not_retain_off_heap_buffers(spark, tmp_path):
    rng = Random(0)
    path = str(tmp_path / "documents.parquet")
    texts = [rng.randbytes(2**11).hex() for _ in range(2**14)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), path, compression="none"
    )
    get_direct_memory = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    ).getMetricValue
    bytes_before = get_direct_memory(None)
    assert (
        select_texts(spark.newSession().read.parquet(path))
        .selectExpr("sum(length(text))")
        .first()[0]
        == 2**26
    )
    assert get_direct_memory(None) - bytes_before < 2**25


@pytest.mark.parametrize("prefix", ["", "spark.hadoop."])
def test_select_texts_preserves_explicit_vectored_io_setting(spark, prefix):
    session = spark.newSession()
    config_key = "parquet.hadoop.vectored.io.enabled"
    session.conf.set(prefix + config_key, "true")
    select_texts(session.sql("SELECT 1 AS doc_id, 'a' AS text"))
    assert session.conf.get(config_key, "true") == "true"


def test_resolve_tokenizer_path_requires_directory(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR, raising=False)
    assert resolve_tokenizer_path("a.json", "/folder") == "/folder/a.json"
    with pytest.raises(ValueError, match=TOKENIZER_DIR):
        resolve_tokenizer_path("a.json")


def test_connected_components_of_chain_star_and_pairs_across_slices(
    spark, large_table_plans
):
    chain = Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 160)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    roots = dict(
        connected_components(table(spark, "doc_id long, other long", edges)).collect()
    )
    assert roots == {
        node: node // 100 * 100 for node in np.unique(edges).tolist() if node != 300
    }
