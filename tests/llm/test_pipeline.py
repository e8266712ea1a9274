"""Test the output of each pipeline stage on a synthetic corpus with edge-case rows."""

from collections import Counter
from random import Random

import corpus_pipeline
from colscope.plans.staging import stage
from tests.helpers import collect_dicts, table
from tests.llm.corpus import replace_random_words, random_words, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_or_upsamples_expected_documents(spark, codec, tmp_path):
    rng = Random(0)
    clean_docs = [random_words(rng, 200) for _ in range(30)]
    texts = {i: " ".join(words) for i, words in enumerate(clean_docs)} | {
        30: "one long text " * 3000
    }
    texts |= {
        40: None,
        41: "",
        42: "1 2 3",
        50: "\n".join(clean_docs[0]),
        60: " ".join(replace_random_words(rng, clean_docs[1], 1)),
    }
    sources = ["a", "b", None]
    languages = ["xx", "xx", "xx", None]
    rows = [
        (doc_id, text, languages[doc_id % 4], sources[doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(spark, SCHEMA, [*rows, rows[2], (None, "no id", "xx", "a", 5)])
    )

    results, columns = [], docs.columns
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(run_stage(spark, docs, str(tmp_path)), columnar=True).table
        results.append(collect_dicts(docs))
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in result) for result in results
    )
    assert (lang_filtered, exact_deduped, near_deduped) == tuple(
        Counter([*range(31), *extra_ids]) for extra_ids in ([50, 60], [60], [])
    )
    assert all(
        row["text"] == texts[row["doc_id"]] for result in results[:-1] for row in result
    )
    assert set(mixed.values()) <= {1, 2} and mixed != near_deduped and mixed == encoded
    assert all(
        row["ids"] == codec.encode(texts[row["doc_id"]].encode()) for row in results[-1]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and collect_dicts(tokens) == []
    )
