"""Test suffix-tree substring deduplication against a brute-force sliding-window lookup."""

from os.path import commonprefix
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from colscope.llm.substrings import remove_repeats, repeated_spans
from colscope.llm.substrings.prefixes import build_prefix_index
from colscope.llm.substrings.tree import build_tree
from tests.helpers import assert_same_rows, collect_dicts, table
from tests.llm.corpus import (
    texts_by_id,
    documents,
    replace_random_words,
    random_words,
    split_words,
)


def brute_force_duplicate_spans(rows, window_size: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in sorted(texts_by_id(rows).items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "text": deduped_text,
            }
        )
        seen.update(ngrams)
    return results


@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([b"a", b"ab", b"a\x01"]), max_size=5),
            st.integers(0, 3),
        )
    )
)
def test_leaf_finds_longest_match_in_earlier_document(suffixes):
    texts = [b"".join(word + b" " for word in words) for words, _ in suffixes]
    for leaf, (words, doc_id) in zip(
        build_tree(texts, [doc_id for _, doc_id in suffixes]), suffixes
    ):
        matches = [
            (len(commonprefix([words, other_words])), -other_id)
            for other_words, other_id in suffixes
            if other_id < doc_id
        ]
        node = leaf.earlier_repeat()
        assert (node and (node.depth, -node.first_doc)) == max(matches, default=None)


def test_edge_case_rows_and_passages_near_window_size(spark):
    rng = Random(0)
    source = random_words(rng, 200)
    long_doc = random_words(rng, 20_000)
    passage = random_words(rng, 60)
    texts = [
        source,
        long_doc,
        long_doc,
        replace_random_words(rng, long_doc, 50),
        passage + passage,
        ["a"] * 500,
        ["a"] * 70,
        ["a", "b"] * 90,
        [],
    ]
    texts += [
        [*random_words(rng, 9), *source[70 : 70 + size], *random_words(rng, 9)]
        for size in (49, 50, 51)
    ]
    texts += [source[:30], source[30:60], [word.upper() for word in source]]
    rows = [(3 * i - 4, " \n"[i % 2].join(words)) for i, words in enumerate(texts)]
    rows += [
        (100, None),
        (None, " ".join(passage)),
        rows[0],
        (101, "x"),
        (101, "\t".join(source[-50:])),
    ]
    assert_same_rows(
        collect_dicts(remove_repeats(documents(spark, rows))),
        brute_force_duplicate_spans(rows, 50),
    )


def test_splitting_hot_prefixes_preserves_matches(spark, large_table_plans):
    rng = Random(1)
    passage = random_words(rng, 30)
    texts = [random_words(rng, rng.randrange(60), vocabulary=3) for _ in range(60)]
    texts += [
        [*random_words(rng, 2), *passage[: rng.randrange(5, 31)], *texts[n % 9]]
        for n in range(80)
    ]
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    assert_same_rows(
        collect_dicts(remove_repeats(documents(spark, rows), 8, group_words=100)),
        brute_force_duplicate_spans(rows, 8),
    )


def test_subtrees_respect_size_limit_with_hot_prefixes(spark):
    rows = [
        (doc_id, 0, f"one passage for all {doc_id % 2} {doc_id % 50} end ".encode())
        for doc_id in range(300)
    ]
    rows += [(doc_id, 9, b"just the same ") for doc_id in range(300)]
    suffixes = table(spark, "doc_id long, start long, text binary", rows)
    sizes = {}
    for batch in build_prefix_index(suffixes, 60).route(
        suffixes.toArrow().to_batches()
    ):
        for row in batch.to_pylist():
            sizes[row["subtree"]] = sizes.get(row["subtree"], 0) + max(
                len(row["text"].split()), 1
            )
    assert max(sizes.values()) == 6 * 7


def test_spans_are_maximal_repeats_with_their_first_document(spark):
    rows = [(1, "p a b c d q"), (2, "r a b c d e s"), (3, "a b c d e"), (4, "a b")]
    assert sorted(repeated_spans(documents(spark, rows), window=3).collect()) == [
        (2, 1, 4, 1),
        (3, 0, 5, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeats(documents(spark, []))) == []
