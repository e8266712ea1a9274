"""Test that split-and-merge BPE encoding matches the tokenizers library, regardless of the split points."""

import mmap
from multiprocessing import get_context
from pathlib import Path
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from colscope.llm import bpe
from colscope.llm.bpe import (
    ID_TYPE,
    Codec,
    EncodedSegment,
    merge_segments,
    decode,
    encode,
    bisect_text,
)
from colscope.llm.common.inputs import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_dicts, table
from tests.llm.corpus import documents, random_words

# Synthetic fragments whose normalisation, pre-tokenization or BPE merges change when they are split.
FRAGMENTS = [
    "a",
    "aaaaaaa",
    "ab" * 20,
    "the",
    "ing",
    "X",
    "ΟΔΟΣ",
    "İ",
    "é",
    "̣̇" * 9,
    "각",
    "漢字",
    "🙂",
    "'",
    "'s",
    "'ll",
    "!" * 9,
    "12",
    " ",
    " " * 30,
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "\x00",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "|>",
]


def reference_token_ids(codec: Codec, text: str | None) -> list[int]:
    return codec.tokenizer.encode(text or "", add_special_tokens=False).ids


def tree_token_ids(codec: Codec, text: str, leaf_chars: int) -> list[int]:
    segments = [
        EncodedSegment(leaf, np.frombuffer(codec.encode(leaf.encode()), ID_TYPE))
        for leaf in bisect_text(text, leaf_chars)
    ]
    return merge_segments(codec, segments).ids.tolist()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_codec(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "FIRST_REACH", 1)
        yield Codec(resolve_tokenizer_path(request.param))


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.integers(0, 200), st.sampled_from([7, 60, 300]))
def test_merged_segments_match_full_text_encoding(
    any_codec, seed, num_fragments, leaf_chars
):
    text = "".join(Random(seed).choices(FRAGMENTS, k=num_fragments))
    assert tree_token_ids(any_codec, text, leaf_chars) == reference_token_ids(
        any_codec, text
    )


def test_plain_word_fast_path_matches_reference(any_codec):
    rng = Random(0)
    latin1_chars = [chr(code) for code in range(33, 256)]
    letters = list(filter(str.isalpha, latin1_chars))
    for _ in range(5000):
        word = "".join(
            rng.choices(letters, k=rng.randrange(6))
            + rng.choices(latin1_chars, k=rng.randrange(3))
        )
        assert np.frombuffer(
            any_codec.encode(word.encode()), ID_TYPE
        ).tolist() == reference_token_ids(any_codec, word)


@pytest.mark.parametrize("unit", ["a", "ab", "!", " ", "́", "0"])
def test_merge_window_expands_over_long_repeated_runs(any_codec, unit):
    text = "e" + unit * 3001 + "z"
    assert tree_token_ids(any_codec, text, 700) == reference_token_ids(any_codec, text)


def test_encode_and_decode_match_reference_on_edge_cases(spark, codec):
    long_text = " ".join(random_words(Random(0), 3000))
    long_word = "".join(Random(1).choices("etaoinshr", k=50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "".join(FRAGMENTS)),
        (5, long_text),
        (5, long_text),
        (5, long_word),
        (None, long_text),
    ]
    encoded_df = encode(documents(spark, rows), codec, leaf_size=2000, decoded=True)
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(codec, text)
        packed = np.array(ids, ID_TYPE).tobytes()
        decoded = codec.tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            {"doc_id": doc_id, "n_tokens": len(ids), "ids": packed, "decoded": decoded}
        )
    assert_same_rows(collect_dicts(encoded_df), expected)
    assert collect_dicts(encode(documents(spark, []), codec)) == []


def test_byte_level_encoding_round_trips(spark):
    codec = Codec(resolve_tokenizer_path("byte_bpe_50k.json"))
    text = "".join(FRAGMENTS)
    unknown_ids = np.array([2**31], ID_TYPE).tobytes()
    encoded_df = table(
        spark,
        "doc_id long, ids binary",
        [(1, codec.encode(text.encode())), (2, None), (3, unknown_ids)],
        1,
    )
    assert dict(decode(encoded_df, codec).collect()) == {1: text, 2: "", 3: ""}


def test_ignores_truncation_and_padding_in_tokenizer_file(codec, tmp_path):
    tokenizer = Tokenizer.from_str(codec.definition)
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    tokenizer.save(path := str(tmp_path / "padded.json"))
    assert Codec(path).encode(b"1234 5") == codec.encode(b"1234 5")


def resident_bytes_after_each_task(path: str, tasks: int) -> list[int]:
    rng, rss_bytes = Random(0), []
    text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=20)) for _ in range(10_000)
    ).encode()
    for _ in range(tasks):
        Codec(path).encode(text)
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    return rss_bytes


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_worker_does_not_leak_memory_across_tasks(name):
    with get_context("spawn").Pool(1) as pool:
        rss_bytes = pool.apply(
            resident_bytes_after_each_task, (resolve_tokenizer_path(name), 16)
        )
    assert rss_bytes[-1] - max(rss_bytes[:5]) < 20 * 2**20
