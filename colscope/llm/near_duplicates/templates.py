"""Prefix filtering to split large groups that are connected only by a shared template.

Pages from one site can share most of their text even when few are near duplicates. Sketches cannot distinguish them,
so they form one large group without a core. If all texts order their shingles the same way, with template shingles
last, any two texts that meet the threshold share a shingle in their prefixes (Xiao et al., 2008). Connecting texts
by prefix shingles therefore splits the group in linear time without losing links, for any choice of template.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from colscope.llm.common.batches import (
    Batches,
    make_batch,
    binary_array,
    groups,
    pieces,
)
from colscope.llm.common.components import connected_components
from colscope.llm.common.words import WordBatch
from colscope.llm.near_duplicates.cores import (
    ROUNDING_MARGIN,
    SAMPLED_MEMBERS,
    sample_block_per_group,
)
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage

# A template shingle must occur in at least this fraction of the sampled texts, and in at least two.
TEMPLATE_FRACTION = 0.25
# Sentinel join key that represents all template shingles.
TEMPLATE_KEY = np.uint64(0)


@dataclass(frozen=True)
class TemplateRule:
    """A prefix filter for pairs of texts in a large group that may reach a Jaccard similarity of ``threshold``."""

    shingle_words: int
    threshold: float

    def keys_of(
        self, shingles: np.ndarray, template: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix keys of a sorted shingle set and a mask of those in the shorter indexing prefix.

        Any two linked sets share a key in the indexing prefix of the smaller set.
        """
        content_shingles = np.setdiff1d(shingles, template, assume_unique=True)
        max_mismatches = (1 - self.threshold + ROUNDING_MARGIN) * len(shingles)
        keys = np.append(content_shingles, TEMPLATE_KEY)[: int(max_mismatches) + 1]
        return keys, np.arange(len(keys)) <= max_mismatches / (1 + self.threshold)

    def templates(self, batches: Batches) -> Batches:
        """Yield the template shingles of each group. Rows must be sorted by group."""
        for block in groups(batches, ["group"]):
            shingle_sets = self._sets(block["text"][:SAMPLED_MEMBERS].to_pylist())
            shingles, doc_freqs = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            template = shingles[
                doc_freqs >= max(TEMPLATE_FRACTION * len(shingle_sets), 2)
            ].tobytes()
            yield make_batch(
                group=block["group"][:1],
                weight=block["blocks"][:1],
                template=binary_array([template]),
            )

    def keys(self, batches: Batches) -> Batches:
        """Yield each text's prefix keys. Rows must include their template, which is null if the sample was empty."""
        for batch in pieces(batches):
            templates = (
                np.frombuffer(template.as_py() or b"", np.uint64)
                for template in batch["template"]
            )
            keys, index_masks = zip(
                *map(self.keys_of, self._sets(batch["text"].to_pylist()), templates)
            )
            text_indices = np.repeat(np.arange(len(batch)), list(map(len, keys)))
            yield make_batch(
                group=batch["group"].take(text_indices),
                doc_id=batch["doc_id"].take(text_indices),
                key=np.concatenate(keys).view(np.int64),
                leads=np.concatenate(index_masks),
            )

    def _sets(self, texts: list[bytes]) -> list[np.ndarray]:
        text_indices, shingles = WordBatch(texts).shingles(self.shingle_words)
        return [
            np.unique(text_shingles)
            for text_shingles in np.split(
                shingles, np.flatnonzero(np.diff(text_indices)) + 1
            )
        ]


def split_large_groups(
    large_groups: DataFrame, texts: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return each ``doc_id`` that may have a link, with the smallest id in its subgroup as ``root``.

    ``large_groups`` has ``doc_id``, ``group`` and the group's total ``blocks``. No link crosses subgroups.
    """
    member_texts = join_group_stats(
        texts, large_groups.select("doc_id", "group", "blocks"), ["doc_id"], "inner"
    )
    templates = sample_block_per_group(member_texts).mapInArrow(
        rule.templates, "group long, weight long, template binary"
    )
    member_texts = join_group_stats(member_texts, templates, ["group"], weight="weight")
    keys = stage(
        member_texts.mapInArrow(
            rule.keys, "group long, doc_id long, key long, leads boolean"
        ),
        columnar=True,
    ).table
    shared_keys = (
        keys.groupBy("group", "key")
        .agg(
            F.min("doc_id").alias("other"),
            count(lit(1)).alias("holders"),
            bool_or("leads").alias("leads"),
        )
        .where(col("leads") & (col("holders") > 1))
        .drop("leads")
    )
    return connected_components(
        join_group_stats(keys, shared_keys, ["group", "key"], "inner", weight="holders")
    )
