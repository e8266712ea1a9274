"""Train the block labeller on a sample of pages and apply it to the full dataset (after Leonhardt et al., 2020).

Each page is a sequence of leaf blocks. Each block is encoded as a feature vector of its tag path and hashed words,
and a bidirectional LSTM over the sequence classifies the blocks as main text or boilerplate.
"""

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from colscope.llm.common.batches import Batches, make_batch, longs, pieces
from colscope.llm.common.inputs import (
    bounded_sample,
    configure_small_batches,
    utf8_bytes,
)
from colscope.llm.common.words import WordBatch
from colscope.llm.extraction.blocks import STEPS, Block, extract_leaf_blocks
from colscope.llm.extraction.lessons import (
    LabelledPage,
    label_from_markup,
    augment_pages,
)
from colscope.llm.extraction.lstm import BiLstm

WORD_BUCKETS = 64
# Added to a block's word count when computing term frequencies, so that a single word cannot outweigh the tag path.
PRIOR_WORDS = 5
EMBEDDING_WIDTH, LSTM_UNITS = 32, 16
BATCH_PAGES, LEARNING_RATE = 24, 0.015
# Number of synthetic layouts generated from the sampled texts for data augmentation.
NUM_LAYOUTS = 1500
# Inference batch size, in bytes of HTML.
BATCH_BYTES = 2**21


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block.

    The features are the tag path, hashed term frequencies, word count, link density and sentence-ending punctuation.
    """
    blocks = [block for page in pages for block in page]
    path_masks = {
        path: bytes(step in path for step in STEPS)
        for path in {block.path for block in blocks}
    }
    words = WordBatch([block.text.encode(errors="replace").lower() for block in blocks])
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        len(blocks), WORD_BUCKETS
    )
    columns = [
        np.frombuffer(
            b"".join(path_masks[block.path] for block in blocks), bool
        ).reshape(len(blocks), len(STEPS)),
        counts / (words.counts[:, None] + PRIOR_WORDS),
        np.tanh(words.counts[:, None] / [3, 12, 50]),
        [block.link_share for block in blocks],
        [block.text[-1] in ".!?" for block in blocks],
    ]
    return np.split(
        np.column_stack(columns).astype(np.float32),
        np.cumsum([len(page) for page in pages])[:-1],
    )


def train_labeller(
    pages: Sequence[LabelledPage], num_steps: int = 700, seed: int = 0
) -> BiLstm:
    """Train a block labeller on manually or automatically labelled pages."""
    pages = sorted(filter(None, pages), key=len)
    if not pages:
        raise ValueError("expected at least one labelled block")
    rng = np.random.default_rng(seed)
    features = featurize_blocks([[block for block, _ in page] for page in pages])
    examples = [
        (rows, np.array([label for _, label in page], np.float32))
        for rows, page in zip(features, pages)
    ]
    # Sample each batch from a single page-length decile to reduce padding.
    length_buckets = np.array_split(np.arange(len(examples)), min(10, len(examples)))
    batches = [
        rng.choice(length_buckets[rng.integers(len(length_buckets))], BATCH_PAGES)
        for _ in range(num_steps)
    ]
    model = BiLstm.untrained(features[0].shape[1], EMBEDDING_WIDTH, LSTM_UNITS, rng)
    model.train(
        [[examples[index] for index in batch] for batch in batches], LEARNING_RATE
    )
    return model


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 2**18,
    max_page_blocks: int = 100,
    seed: int = 0,
) -> BiLstm:
    """Train a labeller on labels derived from the pages' markup, augmented with synthetic layouts.

    Samples at most ``max_pages`` pages and skips those larger than ``max_page_bytes``. Each page contributes at most
    ``max_page_blocks`` blocks, half from each end. If the input is empty, only synthetic layouts are used.
    """
    sample_df = bounded_sample(
        pages.select("page_id", utf8_bytes("html")), "page_id", max_pages, seed
    )
    htmls = [
        row.html.decode(errors="replace")
        for row in sample_df.where(length("html") <= max_page_bytes).collect()
    ]
    labelled_pages = list(
        filter(None, (label_from_markup(extract_leaf_blocks(html)) for html in htmls))
    )
    for page in labelled_pages:
        del page[max_page_blocks // 2 : -max_page_blocks // 2]
    return train_labeller(augment_pages(labelled_pages, NUM_LAYOUTS, seed), seed=seed)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` extracted from ``html``, and ``n_chars`` in code points.

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined with single spaces
    in document order. Pages are never truncated, and every block is labelled.

    Null pages and pages with no main text produce an empty string. Each input row produces one output row, even if
    its id or URL is null or duplicated. Other columns are ignored. Empty input produces empty output.
    """

    def extract_partition(batches: Batches) -> Batches:
        for batch in pieces(batches, "html", BATCH_BYTES):
            blocks = [
                extract_leaf_blocks(html.decode("utf-8-sig", "replace"))
                for html in batch["html"].to_pylist()
            ]
            labels = labeller.label(featurize_blocks(blocks))
            texts = [
                " ".join(block.text for block in compress(*page))
                for page in zip(blocks, labels)
            ]
            yield make_batch(
                page_id=batch["page_id"],
                url=batch["url"],
                text=pa.array(texts, pa.string()),
                n_chars=longs(map(len, texts)),
            )

    df = configure_small_batches(pages).select(
        col("page_id").cast("long"), col("url").cast("string"), utf8_bytes("html")
    )
    return df.mapInArrow(
        extract_partition, "page_id long, url string, text string, n_chars long"
    )
