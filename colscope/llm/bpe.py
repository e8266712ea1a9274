"""BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected, regardless of token boundaries, and the leaves are encoded in separate tasks.
Adjacent segments are then merged bottom-up. Tokens near a boundary may be wrong, so a window around it is
re-encoded and doubled in size until it matches both sides on a long run of tokens. A BPE token sequence is the
canonical encoding if and only if every adjacent pair is, so the spliced ids match those of the unsplit text.

Ids are packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import re
import struct
import unicodedata
from collections import Counter
from functools import cached_property, partial
from itertools import groupby, pairwise
from pathlib import Path
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, sha2
from tokenizers import Tokenizer
from tokenizers.models import BPE

from colscope.llm.common.batches import Batches, make_batch, binary_array, longs, pieces
from colscope.llm.common.inputs import select_texts

ID_TYPE = np.dtype("<u4")

# Initial radius, in characters, of the window that is re-encoded around a segment boundary.
FIRST_REACH = 256
# Maximum context used by normalisation and pre-tokenization, except for special tokens and combining marks.
CONTEXT_BYTES = 16
# Limits of the per-task word cache: maximum number of entries and maximum word length in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 340_000, 48


class _PlainWordEncoder:
    """Fast path for words made of Latin letters and an optional trailing punctuation mark.

    These words can skip the normaliser and pre-tokenizer, which dominate encoding time. The tokenizer is probed once
    for how it normalises each letter within a word and which punctuation it splits off. The fast path is disabled
    if such a word could contain a special token.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            normalizer = tokenizer.normalizer
            pre_tokenizer = tokenizer.pre_tokenizer
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        probes = {
            code: re.fullmatch(r"a(\S+)a", " ".join(pre_tokenize(f"a{chr(code)}a")))
            for code in range(256)
        }
        self.spellings = {
            code: probe[1]
            for code, probe in probes.items()
            if probe and chr(code).isalpha()
        }
        letters = "".join(map(chr, self.spellings))
        marks = "".join(
            mark
            for mark in punctuation
            if pre_tokenize(f"a{mark}") == ["a", *pre_tokenize(mark)]
        )
        self.match = re.compile(
            f"([{letters}]+)([{re.escape(marks)}]?)" if letters and marks else "(?!)"
        ).fullmatch
        if any(
            self.match(f"a{token.content}")
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            self.match = re.compile("(?!)").fullmatch


class _WordIdCache(dict):
    """Cache of packed ids by word. Evicts the newest third when full, since frequent words tend to appear early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._plain = _PlainWordEncoder(tokenizer)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (plain_match := self._plain.match(text)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif plain_match[2]:
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = [
                token.id for token in self._merge(text.translate(self._plain.spellings))
            ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                for _ in range(REMEMBERED_WORDS // 3):
                    self.popitem()
            self[word] = ids
        return ids


class Codec:
    """A BPE tokenizer in the JSON format of the ``tokenizers`` library, without truncation or padding.

    The file is read once, on construction. Tasks receive its contents and load the tokenizer lazily.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with its built-in word cache disabled.

        That cache outlives the tokenizer, so a Python worker would leak memory with every task.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, BPE):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def context_bytes(self) -> int:
        """The maximum distance in bytes over which a split can affect normalisation or pre-tokenization."""
        return max([CONTEXT_BYTES, *map(len, self._special_tokens)])

    @cached_property
    def _special_tokens(self) -> list[bytes]:
        return [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _word_ids(self) -> _WordIdCache:
        return _WordIdCache(self.tokenizer)

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether whitespace is only a delimiter, so that words can be encoded independently."""
        probe = b" a  B.\tc\n\n1 \r'd\x0b-\x0ce "
        per_word_ids = b"".join(self._word_ids[word] for word in probe.split())
        return per_word_ids == self._word_ids[probe] and all(
            len(token.split()) == 1 for token in self._special_tokens
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        vocab_size = max(self.tokenizer.get_vocab().values()) + 1
        return pa.array(
            [self.tokenizer.id_to_token(token_id) for token_id in range(vocab_size)],
            pa.string(),
        )

    def encode(self, text: bytes) -> bytes:
        """Encode one text as packed token ids."""
        if self._drops_white_space:
            return b"".join(map(self._word_ids.__getitem__, text.split()))
        return self._word_ids[text]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Decode each packed id sequence, keeping special tokens and skipping out-of-vocabulary ids."""
        ids = np.frombuffer(b"".join(packed), ID_TYPE)
        if (
            self.tokenizer.decoder is not None
            or self._tokens.null_count
            or ids.max(initial=0) >= len(self._tokens)
        ):
            id_lists = [np.frombuffer(row, ID_TYPE).tolist() for row in packed]
            return pa.array(
                [
                    self.tokenizer.decode(row, skip_special_tokens=False)
                    for row in id_lists
                ],
                pa.string(),
            )
        offsets = np.cumsum([0, *map(len, packed)]) // ID_TYPE.itemsize
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
        )


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Bisect a text until each segment has at most roughly ``leaf_chars`` characters."""
    count = 1
    while len(text) > count * leaf_chars:
        count *= 2
    return [
        text[start:stop]
        for start, stop in pairwise(
            _find_split_point(text, len(text) * n // count) for n in range(count + 1)
        )
    ]


def _find_split_point(text: str, position: int) -> int:
    """Return the first index at or after ``position`` that does not split a combining mark from its base character."""
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += 1
    return max(position, 0)


def merge_segments(codec: Codec, segments: list[EncodedSegment]) -> EncodedSegment:
    """Recursively merge adjacent segments into the encoding of their concatenated text."""
    if len(segments) == 1:
        return segments[0]
    middle = len(segments) // 2
    return _merge_pair(
        codec,
        merge_segments(codec, segments[:middle]),
        merge_segments(codec, segments[middle:]),
    )


def _merge_pair(
    codec: Codec, left: EncodedSegment, right: EncodedSegment
) -> EncodedSegment:
    def tokenize(text: str) -> np.ndarray:
        return np.frombuffer(codec.encode(text.encode()), ID_TYPE)

    # A token spans at least one byte, so the middle of a run this long is unaffected by either split point.
    min_run = 2 * codec.context_bytes
    radius = FIRST_REACH
    while True:
        tail = left.text[_find_split_point(left.text, len(left.text) - radius) :]
        head = right.text[: _find_split_point(right.text, radius)]
        window = tokenize(tail + head)
        left_splice = _find_splice(
            left.ids,
            tokenize(tail),
            window,
            min_run if len(tail) < len(left.text) else 0,
        )
        right_splice = _find_splice(
            right.ids[::-1],
            tokenize(head)[::-1],
            window[::-1],
            min_run if len(head) < len(right.text) else 0,
        )
        if left_splice and right_splice:
            middle = window[left_splice.skipped : len(window) - right_splice.skipped]
            ids = [
                left.ids[: len(left.ids) - left_splice.replaced],
                middle,
                right.ids[right_splice.replaced :],
            ]
            return EncodedSegment(left.text + right.text, np.concatenate(ids))
        radius *= 2


class _Splice(NamedTuple):
    """A splice point: drop the segment's last ``replaced`` ids and the window's first ``skipped`` ids."""

    replaced: int
    skipped: int


def _find_splice(
    side: np.ndarray, overlap: np.ndarray, window: np.ndarray, run: int
) -> _Splice | None:
    """Find a splice point where ``side`` and ``window`` share ``run`` tokens at the same text position.

    ``overlap`` encodes their shared text. It ends where ``side`` ends and starts where ``window`` starts,
    which aligns the three sequences without character offsets.
    """
    replaced = _common_prefix_length(side[::-1], overlap[::-1])
    skipped = len(overlap) - replaced
    return (
        _Splice(replaced, skipped)
        if _common_prefix_length(overlap, window) - skipped >= run
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.argmax(np.append(first[:size] != second[:size], True)))


def encode(
    docs: DataFrame, codec: Codec, leaf_size: int = 32_768, decoded: bool = False
) -> DataFrame:
    """Encode each row into ``doc_id``, ``n_tokens`` and packed ``ids``, plus the round-tripped text if ``decoded``.

    Texts larger than ``leaf_size`` bytes are encoded as a tree; ``leaf_size`` does not affect the result. Special
    tokens in the text are recognised, but none are added.

    Null or empty text produces no ids. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored. Empty input produces empty output.
    """
    texts = select_texts(docs)
    is_long = length("text") > leaf_size
    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    leaf_schema = "doc_id long, digest string, leaf long, text binary"
    tree_encoded = (
        texts.where(is_long)
        .select("doc_id", sha2("text", 256).alias("digest"), "text")
        .mapInArrow(partial(_split_into_leaves, leaf_size), leaf_schema)
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(partial(_encode_leaves, codec), f"{leaf_schema}, ids binary")
        .repartition("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest", "leaf")
        .mapInArrow(partial(_merge_leaves, codec, decoded), schema)
    )
    return (
        texts.where(~is_long)
        .mapInArrow(partial(_encode_documents, codec, decoded), schema)
        .unionByName(tree_encoded)
    )


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and the text ``decoded`` from its packed ``ids``. Null ids give an empty string."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in pieces(batches, "ids"):
            yield make_batch(
                doc_id=batch["doc_id"], decoded=codec.decode(batch["ids"].to_pylist())
            )

    df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return df.mapInArrow(decode_batches, "doc_id long, decoded string")


def _build_result_batch(
    codec: Codec, decoded: bool, doc_ids: pa.Array, ids: list[bytes]
) -> pa.RecordBatch:
    batch = make_batch(
        doc_id=doc_ids,
        n_tokens=longs(len(row) // ID_TYPE.itemsize for row in ids),
        ids=binary_array(ids),
    )
    return batch.append_column("decoded", codec.decode(ids)) if decoded else batch


def _encode_documents(codec: Codec, decoded: bool, batches: Batches) -> Batches:
    for batch in pieces(batches):
        yield _build_result_batch(
            codec,
            decoded,
            batch["doc_id"],
            [codec.encode(text) for text in batch["text"].to_pylist()],
        )


def _split_into_leaves(leaf_size: int, batches: Batches) -> Batches:
    for batch in pieces(batches):
        leaves_per_doc = [
            bisect_text(text.decode(errors="replace"), leaf_size)
            for text in batch["text"].to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(leaves) for leaves in leaves_per_doc]
        )
        yield make_batch(
            doc_id=batch["doc_id"].take(row_indices),
            digest=batch["digest"].take(row_indices),
            leaf=longs(
                leaf_index
                for leaves in leaves_per_doc
                for leaf_index in range(len(leaves))
            ),
            text=binary_array(
                leaf.encode() for leaves in leaves_per_doc for leaf in leaves
            ),
        )


def _encode_leaves(codec: Codec, batches: Batches) -> Batches:
    for batch in pieces(batches):
        yield batch.append_column(
            "ids", binary_array(map(codec.encode, batch["text"].to_pylist()))
        )


def _merge_leaves(codec: Codec, decoded: bool, batches: Batches) -> Batches:
    """Merge each document's leaves into one row. Duplicate input rows repeat their leaves and yield one copy each."""
    rows = (row for batch in pieces(batches) for row in batch.to_pylist())
    for (doc_id, _), leaves in groupby(
        rows, lambda row: (row["doc_id"], row["digest"])
    ):
        segments, leaf_counts = {}, Counter()
        for row in leaves:
            segments[row["leaf"]] = EncodedSegment(
                row["text"].decode(), np.frombuffer(row["ids"], ID_TYPE)
            )
            leaf_counts[row["leaf"]] += 1
        ids = merge_segments(codec, list(segments.values())).ids.tobytes()
        yield from [
            _build_result_batch(codec, decoded, longs([doc_id]), [ids])
        ] * leaf_counts[0]
