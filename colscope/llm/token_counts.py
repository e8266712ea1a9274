"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and truncation at any context
limit are then computed from cumulative sums, without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from colscope.llm.bpe import ID_TYPE, Codec
from colscope.llm.common.batches import Batches, make_batch, longs, pieces
from colscope.llm.common.inputs import configure_small_batches, utf8_bytes
from colscope.plans.ordered import running_totals
from colscope.plans.staging import stage


def length_histogram(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return a histogram with one row per distinct document length ``n_tokens``.

    - ``documents``: the number of documents of this length.
    - ``cumulative_share``: the fraction of documents of at most this length.
    - ``documents_at_least`` and ``tokens_at_least``: totals over documents of at least this length.
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    - ``total_documents`` and ``total_tokens``: corpus totals.

    Texts are encoded in full; null or empty text has length 0. Only ``text`` is read, and rows are not
    deduplicated. Empty input produces an empty result.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in pieces(batches):
            packed_ids = map(codec.encode, batch["text"].to_pylist())
            yield make_batch(
                n_tokens=longs(len(ids) // ID_TYPE.itemsize for ids in packed_ids)
            )

    lengths = (
        configure_small_batches(docs)
        .select(utf8_bytes("text"))
        .mapInArrow(count_tokens, "n_tokens long")
    )
    counts = stage(
        lengths.groupBy("n_tokens").agg(
            lit(0).alias("corpus"),
            count(lit(1)).alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    documents_at_least = col("documents_total") - col("documents_before")
    return running_totals(
        counts.table, counts.size, ["corpus"], "n_tokens", ["documents", "tokens"]
    ).select(
        "n_tokens",
        "documents",
        ((col("documents_before") + col("documents")) / col("documents_total")).alias(
            "cumulative_share"
        ),
        documents_at_least.alias("documents_at_least"),
        (col("tokens_total") - col("tokens_before")).alias("tokens_at_least"),
        (col("tokens_before") + col("n_tokens") * documents_at_least).alias(
            "truncated_tokens"
        ),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` for each ``context_limit``.

    All counts are 0 for an empty histogram.
    """
    if not limits or min(limits) < 0:
        raise ValueError("expected at least one limit, and none below 0")

    def build_totals_struct(limit: int) -> Column:
        documents, tokens = (
            coalesce(F.max(when(col("n_tokens") > limit, col(suffix_sum))), lit(0))
            for suffix_sum in ("documents_at_least", "tokens_at_least")
        )
        lost_tokens = tokens - limit * documents
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            documents.alias("truncated_documents"),
            (coalesce(F.max("total_tokens"), lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
        )

    return histogram.agg(
        array(*map(build_totals_struct, limits)).alias("answers")
    ).select(inline("answers"))


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each ``probability``, the smallest ``n_tokens`` whose cumulative share of documents reaches it.

    ``n_tokens`` is null for an empty histogram.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("expected at least one probability, each from 0 to 1")
    cumulative_docs = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )

    def build_quantile_struct(probability: float) -> Column:
        reaches_quantile = cumulative_docs >= lit(Decimal(str(probability))) * col(
            "total_documents"
        )
        length = F.min(when(reaches_quantile, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("probability"), length.alias("n_tokens")
        )

    return histogram.agg(
        array(*map(build_quantile_struct, probabilities)).alias("answers")
    ).select(inline("answers"))
