"""Test the Chosen Path similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import ceil, count, lit

from colscope.llm.common.batches import make_batch
from colscope.llm.common.tiles import map_tiles, tile_pair_mask
from colscope.llm.common.words import WordBatch
from colscope.llm.near_duplicates import PathSearch, chosen_paths, similarity_classes
from colscope.llm.near_duplicates.chosen_paths import (
    LEVELS_PER_STEP,
    PATH_SCHEMA,
    TOKEN_TYPE,
    find_candidate_edges,
)
from colscope.llm.near_duplicates.cores import CoreRule, separate_cores
from colscope.llm.near_duplicates.templates import TemplateRule, split_large_groups
from tests.helpers import assert_same_rows, collect_dicts, shuffle_row_counts, table
from tests.llm.corpus import (
    texts_by_id,
    documents,
    replace_random_words,
    random_words,
    split_words,
)


def brute_force_near_duplicates(
    rows, shingle_size: int = 5, threshold: float = 0.8
) -> list[dict]:
    def get_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        }

    shingles = {
        doc_id: get_shingles(split_words(text))
        for doc_id, text in texts_by_id(rows).items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [
        {
            "doc_id": doc_id,
            "class_id": min(components[doc_id]),
            "n_links": degrees[doc_id],
        }
        for doc_id in shingles
    ]


def test_edge_case_rows_chains_and_pairs_at_threshold(spark):
    rng = Random(0)
    chain = random_words(rng, 300)
    pair = random_words(rng, 40)
    long_doc = random_words(rng, 60_000)
    texts = [None, "", " \n", "a b", "a\tb ", "b a", "A b", "a " * 9, "a " * 900]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(words)
        for words in (
            pair[:39],
            pair[:32],
            pair[9:],
            long_doc,
            replace_random_words(rng, long_doc, 600),
        )
    ]
    texts.append(" ".join(long_doc[:30_000] + random_words(rng, 30_000)))
    rows = [*enumerate(texts), (3, "a b"), (5, "a a"), (None, "a b")]
    assert_same_rows(
        collect_dicts(similarity_classes(documents(spark, rows))),
        brute_force_near_duplicates(rows),
    )


def test_splitting_and_tiling_large_groups_preserves_edges(spark, large_table_plans):
    rng = Random(1)
    base_doc = random_words(rng, 120)
    passage = random_words(rng, 40)
    texts = [replace_random_words(rng, base_doc, rng.randrange(4)) for _ in range(90)]
    texts += [passage + random_words(rng, rng.randrange(30)) for _ in range(90)]
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    result_df = similarity_classes(
        documents(spark, rows), search=PathSearch(small_bucket=20), block_texts=25
    )
    assert_same_rows(collect_dicts(result_df), brute_force_near_duplicates(rows))


def test_additional_split_step_does_not_rescan_all_sketches(spark):
    search = PathSearch(small_bucket=20)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tokens = (
        np.random.default_rng(6)
        .integers(2**16, size=(200, search.tokens))
        .astype(TOKEN_TYPE)
    )
    tokens[:30], tokens[199] = tokens[0], tokens[198]
    sketches = table(
        spark, "doc_id long, sketch binary", enumerate(row.tobytes() for row in tokens)
    )
    edges = find_candidate_edges(
        sketches.mapInArrow(count_rows, sketches.schema), search
    )
    assert set(map(tuple, edges.collect())) == {
        (199, 198),
        *((doc_id, 0) for doc_id in range(1, 30)),
    }
    assert rows_read.value == 2 * len(tokens)


def test_drops_singleton_buckets_in_one_shuffle_that_excludes_hot_buckets(
    spark, large_table_plans
):
    hot_rows = [(-1, n, None) for n in range(100)]
    pairs = [(n // 2, n, None) for n in range(20)]
    singletons = [(1000 + n, n, None) for n in range(300)]
    paths = table(spark, PATH_SCHEMA, hot_rows + pairs + singletons).localCheckpoint()
    result_df = chosen_paths._drop_singleton_buckets(paths)
    assert shuffle_row_counts(result_df) == [len(pairs + singletons)]
    assert sorted(result_df.collect()) == hot_rows + pairs
    assert chosen_paths._drop_singleton_buckets(paths.limit(0)).collect() == []


def test_null_texts_and_duplicate_ids_with_bucket_splitting(spark):
    rng = Random(7)
    page = random_words(rng, 120)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, page, rng.randrange(3))))
        for doc_id in range(40)
    ]
    rows += [
        *rows[:5],
        (None, rows[0][1]),
        (6, None),
        (40, None),
        (41, ""),
        (42, "alone"),
    ]
    result_df = similarity_classes(
        documents(spark, rows), search=PathSearch(small_bucket=10)
    )
    assert_same_rows(collect_dicts(result_df), brute_force_near_duplicates(rows))


@pytest.mark.parametrize("count_links", [True, False])
def test_preserves_edges_in_full_core_partial_core_and_chain_groups(spark, count_links):
    rng = Random(3)
    page = random_words(rng, 200)
    base_doc = random_words(rng, 150)
    chain = random_words(rng, 700)
    texts = [[*page, f"visitor{i % 70}"] for i in range(80)]
    texts += [replace_random_words(rng, base_doc, rng.randrange(7)) for _ in range(120)]
    texts += [chain[start : start + 100] for start in range(0, 600, 8)]
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    search = PathSearch(block_sketches=10)
    result_df = similarity_classes(
        documents(spark, rows), search=search, block_texts=12, count_links=count_links
    )
    assert ("n_links" in result_df.columns) == count_links
    assert_same_rows(
        collect_dicts(result_df),
        [
            {name: row[name] for name in result_df.columns}
            for row in brute_force_near_duplicates(rows)
        ],
    )


def test_core_members_pair_once_with_non_core_members_and_never_with_each_other(spark):
    def pairwise_equal(values: list[bytes]) -> np.ndarray:
        return np.array(values)[:, None] == np.array(values)

    def get_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right = np.nonzero(np.triu(tile_pair_mask(tile), 1))
        return make_batch(
            one=tile["doc_id"].take(left), other=tile["doc_id"].take(right)
        )

    outlier_ids = (0, 7, 150)
    small_group_ids = range(600, 605)
    rows = [
        (
            n,
            n // 300,
            1 if n in small_group_ids else 30,
            b"%d" % n if n in outlier_ids else b"usual",
        )
        for n in range(605)
    ]
    rows = table(spark, "doc_id long, group long, blocks long, text binary", rows)
    members = rows.drop("text")
    texts = rows.select("doc_id", "text")
    rule = CoreRule(pairwise_equal, lambda values: pairwise_equal(values)[0])
    members = separate_cores(members, texts, rule, ceil(count(lit(1)) / 10))
    cores = members.where("in_core")
    assert sorted(row["doc_id"] for row in collect_dicts(cores)) == [
        n for n in range(600) if n not in outlier_ids
    ]
    expected = [
        pair for pair in combinations(range(300), 2) if set(pair) & set(outlier_ids)
    ] + [*combinations(small_group_ids, 2)]
    assert (
        sorted(map_tiles(members, get_pairs, "one long, other long").collect())
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8, 1])
@pytest.mark.parametrize("template", [[], [1, 4, 5], range(1, 8)])
def test_similar_sets_share_prefix_key_for_any_template(threshold, template):
    rule = TemplateRule(1, threshold)
    keys = {}
    prefix_keys = {}
    for shingles in (
        subset for size in range(1, 8) for subset in combinations(range(1, 8), size)
    ):
        shingle_keys, prefix_mask = rule.keys_of(
            np.array(shingles, np.uint64), np.array(template, np.uint64)
        )
        keys[frozenset(shingles)], prefix_keys[frozenset(shingles)] = set(
            shingle_keys
        ), set(shingle_keys[prefix_mask])
    for smaller, larger in combinations(keys, 2):
        if len(smaller & larger) / len(smaller | larger) >= threshold:
            assert prefix_keys[smaller] & keys[larger]
    assert all(prefix_keys.values())


def test_separates_pages_that_only_share_a_template(spark):
    rng = Random(4)
    template = random_words(rng, 170)
    pages = [template + random_words(rng, rng.randrange(25, 90)) for _ in range(200)]
    pages += [[*pages[3], "again"], [*pages[9], "again"]]
    rows = [
        (doc_id, 0, 5, " ".join(words).encode()) for doc_id, words in enumerate(pages)
    ]
    rows = table(spark, "doc_id long, group long, blocks long, text binary", rows)
    subgroups = split_large_groups(
        rows.drop("text"), rows.select("doc_id", "text"), TemplateRule(5, 0.8)
    )
    assert dict(subgroups.select("doc_id", "root").collect()) == {
        3: 3,
        200: 3,
        9: 9,
        201: 9,
    }


def test_large_group_with_empty_sample_block_preserves_edges(spark):
    rows = [
        (doc_id, 0, 10**9, text)
        for doc_id, text in enumerate([b"a b c d", b"x y", b"a b c d e"])
    ]
    rows = table(spark, "doc_id long, group long, blocks long, text binary", rows)
    subgroups = split_large_groups(
        rows.drop("text"), rows.select("doc_id", "text"), TemplateRule(1, 0.8)
    )
    assert dict(subgroups.select("doc_id", "root").collect()) == {0: 0, 2: 0}


def test_large_groups_with_multiple_templates_preserve_edges(spark):
    rng = Random(5)
    footer, texts = random_words(rng, 100), []
    for num_pages in (200, 30):
        template = random_words(rng, 25) + footer
        texts += [
            random_words(rng, rng.randrange(8, 50)) + template for _ in range(num_pages)
        ]
    texts += [
        replace_random_words(rng, words, rng.randrange(5))
        for words in rng.sample(texts, 40)
    ]
    rows = list(enumerate(" ".join(words) for words in rng.sample(texts, len(texts))))
    result_df = similarity_classes(
        documents(spark, rows), search=PathSearch(block_sketches=10), block_texts=8
    )
    assert_same_rows(collect_dicts(result_df), brute_force_near_duplicates(rows))


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_recall_estimate_used_for_stopping_matches_observed_recall(threshold):
    rng, collisions = Random(2), []
    for seed in range(400):
        search, words = PathSearch(threshold, seed=seed), [
            f"{seed}-{n}" for n in range(100)
        ]
        overlap = round(100 * threshold)
        texts = [
            " ".join(doc_words).encode()
            for doc_words in (words, rng.sample(words, overlap))
        ]
        sketches = [
            row.tobytes() for row in search.sketches(*WordBatch(texts).shingles(1))
        ]
        (paths,) = search.first_paths(
            range(1), [pa.record_batch({"doc_id": [0, 1], "sketch": sketches})]
        )
        collisions.append(len(paths["path"].unique()) < len(paths))
    assert np.mean(collisions) == pytest.approx(
        search.recall_after([LEVELS_PER_STEP]), abs=0.07
    )
    assert (
        search.recall_after([]) == 0
        and search.recall_after([LEVELS_PER_STEP] * 40) >= search.recall
    )


def test_empty_input_returns_no_rows_and_invalid_settings_are_rejected(spark):
    assert collect_dicts(similarity_classes(documents(spark, []))) == []
    for settings in (
        {"threshold": 0},
        {"recall": 1},
        {"tokens": 2},
        {"block_sketches": 0},
    ):
        with pytest.raises(ValueError):
            PathSearch(**settings)
