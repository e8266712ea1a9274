"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch, concatenated up to the source's target and split into blocks
with a fixed token count. Slot i of the training order is assigned to the source whose cumulative weight interval
contains the i-th van der Corput point, and a source's k-th slot gets its k-th block. This keeps each source
within a few blocks of its target share over any contiguous range of slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from colscope.llm.common.inputs import deduplicate_by_id
from colscope.plans.joins import join_group_stats, null_safe_join
from colscope.plans.ordered import running_totals
from colscope.plans.staging import Staged, stage

# Documents and slots are sorted in bands of about this many rows, regardless of source size.
BAND_ROWS = 256


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, and the number of tokens ``taken`` from the document across all epochs.

    ``schedule`` has one row per document segment in a block: the block's ``slot``, the ``position`` in the
    block, ``doc_id``, ``epoch``, and the segment's ``start`` and ``length`` in the document. Slots define the
    training order; slot numbers have gaps towards the end.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Mix documents (``doc_id``, ``source``, ``size`` in tokens) by ``weights`` (``source``, ``weight``).

    The token budget is ``share`` times the corpus size. Each source is capped at ``max_epochs`` epochs, and any
    excess is redistributed by weight among the sources with remaining capacity. Each source meets its target to
    the nearest token, so its last document may be truncated and its last block may be incomplete.
    The result is deterministic for a given seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight contribute no tokens, and
    multiple weights for one source are summed. Null and negative sizes count as 0. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the maximum by source and size. Other columns are ignored. Empty
    input produces empty output.
    """
    if share < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "expected a share of at least 0, and at least one epoch and one token per block"
        )
    size = greatest(col("size").cast("long"), lit(0))
    sizes = deduplicate_by_id(
        stage(sizes.select("doc_id", "source", size.alias("size")), columnar=True).table
    )
    sources = stage(
        _with_blocks(_compute_targets(sizes, weights, share, max_epochs), block_size)
    )
    documents = join_group_stats(sizes, sources.table, ["source"], at_most=sources.size)
    schedule = _split_into_blocks(documents, block_size, seed).join(
        _assign_slots(sources), ["source_number", "block"]
    )
    tokens_per_doc = schedule.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return Mixture(
        documents.join(tokens_per_doc, "doc_id", "left").select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        ),
        schedule.select("slot", "position", "doc_id", "epoch", "start", "length"),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the distinct sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", lit(1))
    weight = get(
        lit([float(weight) for weight in pattern]),
        (col("sources_before") % len(pattern)).cast("int"),
    )
    return _with_prefix_sums(sources, [asc_nulls_last("source")], ["sources"]).select(
        "source", weight.alias("weight")
    )


def _with_prefix_sums(
    sources: DataFrame, order_by: Sequence[Column], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``place``, increasing in sort order, and each value column's exclusive prefix sum (``_before``) and ``_total``.

    The sort and the sums are distributed, so this scales to high cardinalities, such as one source per website.
    """
    sorted_sources = stage(
        sources.orderBy(*order_by).withColumns(
            {"corpus": lit(0), "place": monotonically_increasing_id()}
        )
    )
    return running_totals(
        sorted_sources.table, sorted_sources.size, ["corpus"], "place", value_cols
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its token ``target``: its weight times a common rate, capped at its limit.

    Sources saturate in order of limit / weight. Assuming that only the first k saturate gives a lower bound on the
    rate, which is exact for the correct k. The rate is therefore the maximum over all k.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count(lit(1)).alias("documents")
    )
    weights = weights.where(nanvl(col("weight").cast("double"), lit(0.0)) > 0)
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    limit = when(col("weight").isNotNull(), max_epochs * col("source_size")).otherwise(
        0
    )
    sources = _with_prefix_sums(
        null_safe_join(sources, weights, ["source"]).withColumn("limit", limit),
        [col("limit") / col("weight"), col("source")],
        ["source_size", "limit", "weight"],
    )
    remaining_tokens = share * col("source_size_total") - col("limit_before")
    remaining_weight = col("weight_total") - col("weight_before")
    rate = (
        sources.agg(F.max(try_divide(remaining_tokens, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(col("limit").cast("double"), rate * col("weight"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _with_blocks(sources: DataFrame, block_size: int) -> DataFrame:
    """Add each source's ``source_number``, token ``quota`` and block range (``first_block``, ``blocks``)."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", expr(f"(quota + {block_size - 1}) div {block_size}")
    )
    return _with_prefix_sums(sources, [col("source")], ["blocks"]).select(
        *sources.columns,
        col("blocks_before").alias("first_block"),
        col("place").alias("source_number"),
    )


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    num_bands = F.ceil(col("documents") / BAND_ROWS)
    doc_epochs = (
        documents.where((col("size") > 0) & (col("quota") > 0))
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(quota - 1) div source_size")))
        )
        .withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
        .withColumn("band", col("epoch") * num_bands + pmod("lot", num_bands))
        .select("source_number", "quota", "band", "lot", "doc_id", "epoch", "size")
    )
    block_start = col("block") * block_size
    start = greatest("offset", block_start)
    stop = least("stop", block_start + block_size)
    return (
        _with_offsets(doc_epochs, "lot", "doc_id")
        .where(col("offset") < col("quota"))
        .withColumn("stop", least(col("offset") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(offset div {block_size}, (stop - 1) div {block_size})")
            ),
        )
        .withColumns(
            {
                "position": start - block_start,
                "start": start - col("offset"),
                "length": stop - start,
            }
        )
    )


def _assign_slots(sources: Staged) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots.

    The first 2^m points are evenly spaced, so using at least as many points as blocks gives every source enough slots.
    """
    total_blocks = sources.measure(F.sum("blocks")) or 1
    bits = total_blocks.bit_length()
    bin_width = ceil(total_blocks / max(sources.size, 1))
    bit_reversed = (
        f"cast(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10) as decimal(19))"
    )
    points = (
        sources.table.sparkSession.range(2**bits)
        .select(
            col("id").alias("slot"),
            expr(f"{bit_reversed} * {total_blocks} div {2**bits}").alias("point"),
        )
        .withColumn("bin", expr(f"point div {bin_width}"))
    )
    # Use as many bins as sources to turn the range join between points and block ranges into an equi-join.
    bins = expr(
        f"sequence(first_block div {bin_width}, (first_block + blocks - 1) div {bin_width})"
    )
    block_ranges = sources.table.where(col("blocks") > 0).select(
        "source_number", "first_block", "blocks", explode(bins).alias("bin")
    )
    slots = (
        join_group_stats(
            points, block_ranges, ["bin"], "inner", at_most=2 * sources.size
        )
        .where(
            col("point").between(
                col("first_block"), col("first_block") + col("blocks") - 1
            )
        )
        .withColumn(
            "band", floor(col("slot") / total_blocks * col("blocks") / BAND_ROWS)
        )
        .select("source_number", "band", "slot", lit(1).alias("size"))
    )
    return _with_offsets(slots, "slot").select(
        "source_number", "slot", col("offset").alias("block")
    )


def _with_offsets(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per source, ordered by ``band`` and then ``order_by``."""
    keys = ["source_number", "band"]
    bands = stage(df.groupBy(*keys).agg(F.sum("size").alias("size")))
    band_offsets = running_totals(
        bands.table, bands.size, ["source_number"], "band", ["size"]
    ).select(*keys, "size_before")
    running_size = F.sum("size").over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("size_before") + running_size - col("size")
    return join_group_stats(df, band_offsets, keys, at_most=bands.size).withColumn(
        "offset", offset
    )
