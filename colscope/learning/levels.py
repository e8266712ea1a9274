"""Per-level statistics and target encoding for categorical columns of any cardinality.

The statistics stay distributed and are joined back to the rows, so rare and frequent levels both inform a model,
weighted by their evidence. A level is identified by a 64-bit hash of its column index and its text, ignoring case,
leading and trailing spaces and Unicode form. Placeholders are treated as missing.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import ColumnKind, as_number, as_text, kind_of
from colscope.functions.numbers import is_finite
from colscope.functions.text import (
    NUMBER_PLACEHOLDER,
    normalize_nfc,
    placeholder_to_null,
)
from colscope.learning.matrix import FeatureMatrix
from colscope.plans.joins import join_group_stats, split_by_size
from colscope.plans.staging import Staged, stage
from colscope.sources.tables import create_small_df

# A relation is significant if it exceeds its chance level by this many standard errors.
EVIDENCE_THRESHOLD = 4.0
# Lower bound on the within-level variance, for targets with a variance of about 1.
MIN_NOISE = 1e-6

_ENTRY_TYPE = "struct<excess:double,weight:double>"


def level_text(field: StructField) -> Column:
    """Return the field's value as normalized text, or null if it is missing or a placeholder."""
    if kind_of(field) is ColumnKind.NUMERIC:
        return when(as_number(field) != NUMBER_PLACEHOLDER, as_text(field))
    return normalize_nfc(placeholder_to_null(as_text(field)))


def with_levels(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add the ``_levels`` array with the level hash of each field's value, or null if it is missing."""
    texts = F.array(*map(level_text, fields)).cast("array<string>")
    hashes = transform(
        "_levels", lambda text, source: when(text.isNotNull(), xxhash64(source, text))
    )
    return df.withColumn("_levels", texts).withColumn("_levels", hashes)


def aggregate_by_level(df: DataFrame, values: Column) -> DataFrame:
    """Aggregate finite ``values`` into ``count``, ``total`` and ``squares`` arrays per ``source`` column and ``level``.

    Each batch is pre-aggregated before the shuffle to one row per level, regardless of the length of ``values``.
    """
    stat_names = ["count", "total", "squares"]

    def to_record_batch(
        sources: np.ndarray, levels: np.ndarray, sums: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.arange(len(sums) + 1) * (sums.shape[1] // len(stat_names))
        arrays = [
            pa.ListArray.from_arrays(offsets, part.ravel())
            for part in np.hsplit(sums, len(stat_names))
        ]
        return pa.record_batch(
            [pa.array(sources, pa.int32()), pa.array(levels), *arrays],
            ["source", "level", *stat_names],
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_levels = batch["_levels"].flatten()
            batch_values, keys, has_level = (
                flat.to_numpy(zero_copy_only=False).reshape(len(batch), -1).T.copy()
                for flat in (
                    batch["values"].flatten(),
                    flat_levels.fill_null(0),
                    flat_levels.is_valid(),
                )
            )
            finite_mask = np.isfinite(batch_values)
            batch_values[~finite_mask] = 0
            terms = np.vstack([finite_mask, batch_values, batch_values * batch_values])
            for source in np.flatnonzero(has_level.any(axis=1)):
                levels = np.unique(keys[source, has_level[source]])
                level_indices = np.where(
                    has_level[source],
                    np.searchsorted(levels, keys[source]),
                    len(levels),
                )
                sums = np.array(
                    [np.bincount(level_indices, term)[: len(levels)] for term in terms]
                ).T
                yield to_record_batch(np.full(len(levels), source), levels, sums)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            sums = np.hstack(
                [
                    batch[name].flatten().to_numpy().reshape(len(batch), -1)
                    for name in stat_names
                ]
            )
            parts = batch["source"].to_numpy(), batch["level"].to_numpy(), sums
            # Carry over the last level of each batch, since it may continue in the next one.
            sources, levels, sums = (
                map(np.concatenate, zip(pending, parts)) if pending else parts
            )
            group_starts = np.flatnonzero(
                np.r_[True, (levels[1:] != levels[:-1]) | (sources[1:] != sources[:-1])]
            )
            merged = (
                sources[group_starts],
                levels[group_starts],
                np.add.reduceat(sums, group_starts),
            )
            pending = [part[-1:] for part in merged]
            yield to_record_batch(*(part[:-1] for part in merged))
        if pending:
            yield to_record_batch(*pending)

    schema = ", ".join(
        [
            "source int",
            "level bigint",
            *(f"{name} array<double>" for name in stat_names),
        ]
    )
    partials_df = df.select(
        values.cast("array<double>").alias("values"), "_levels"
    ).mapInArrow(pre_aggregate, schema)
    return (
        partials_df.repartition("level")
        .sortWithinPartitions("level", "source")
        .mapInArrow(merge_partials, schema)
    )


@dataclass(frozen=True)
class LevelEffects:
    """Target encoding: each level's deviation from the mean of every numeric target associated with its column.

    ``relations`` lists these associations as (source, target, target mean). Per ``source`` and ``level``, ``table``
    holds an ``excess`` and a ``weight`` for each of the source's relations. The effect is ``excess / weight``.
    """

    table: DataFrame
    relations: list[tuple[int, int, float]]

    @classmethod
    def learn(cls, df: DataFrame, targets: Column) -> "LevelEffects":
        """Estimate level effects on an array of targets, with empirical Bayes shrinkage of noisy level means.

        A one-way ANOVA per column and target estimates the variance of the true level means. If it is not
        significant, all effects are 0 and the relation is omitted.
        """
        level_stats_df = (
            stage(aggregate_by_level(df, targets), columnar=True)
            .table.select(
                "source",
                "level",
                "total",
                "squares",
                posexplode("count").alias("target", "count"),
            )
            .withColumns({name: get(name, "target") for name in ("total", "squares")})
            .withColumn("count", col("count").cast("long"))
            .where("count > 0")
        )
        count, total = col("count"), col("total")
        dof_between = F.count(count) - 1
        dof_within = F.sum(count) - F.count(count)
        ms_between = try_divide(
            F.sum(total**2 / count) - F.sum(total) ** 2 / F.sum(count), dof_between
        )
        ms_within = greatest(
            try_divide(F.sum(col("squares") - total**2 / count), dof_within),
            lit(MIN_NOISE),
        )
        effective_group_size = try_divide(
            F.sum(count) - F.sum(count**2) / F.sum(count), dof_between
        )
        f_threshold = 1 + EVIDENCE_THRESHOLD * sqrt(
            try_divide(lit(2), dof_between) + try_divide(lit(2), dof_within)
        )
        relations = level_stats_df.groupBy("source", "target").agg(
            (F.sum(total) / F.sum(count)).alias("mean"),
            when(
                ms_between > f_threshold * ms_within,
                ms_within * effective_group_size / (ms_between - ms_within),
            ).alias("prior_rows"),
        )
        relations = sorted(relations.where(col("prior_rows").isNotNull()).collect())

        priors_df = create_small_df(
            df.sparkSession,
            relations,
            "source int, target int, mean double, prior_rows double",
        )
        entry = expr(
            "struct(target, struct(total - count * mean AS excess, count + prior_rows AS weight))"
        )
        effects_df = (
            join_group_stats(
                level_stats_df,
                priors_df,
                ["source", "target"],
                "inner",
                at_most=len(relations),
            )
            .groupBy("source", "level")
            .agg(
                map_from_entries(collect_list(entry)).alias("entries"),
                F.max("count").alias("_rows"),
            )
        )
        return cls(
            stage(effects_df, columnar=True).table,
            [relation[:3] for relation in relations],
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Add the ``_excess`` and ``_weight`` arrays, with one element per relation (null for an unseen level).

        Each column is joined separately, so a high-cardinality column does not force a shuffle join for the others.
        """
        cardinalities = (
            dict(sorted(self.table.groupBy("source").count().collect()))
            if self.relations
            else {}
        )
        for source, cardinality in cardinalities.items():
            lookup_df = self.table.where(col("source") == source)
            lookup_df = lookup_df.select(
                col("level").alias("_level"),
                col("entries").alias(f"_from{source}"),
                "_rows",
            )
            df = df.withColumn("_level", col("_levels")[source])
            df = join_group_stats(
                df, lookup_df, ["_level"], at_most=cardinality, weight="_rows"
            ).drop("_level", "_rows")

        def build_entries_sql(source: int) -> str:
            targets = ", ".join(
                str(target)
                for relation_source, target, _ in self.relations
                if relation_source == source
            )
            return f"transform(array({targets}), target -> _from{source}[target])"

        entries = flatten(
            expr(f"array({', '.join(map(build_entries_sql, cardinalities))})").cast(
                f"array<array<{_ENTRY_TYPE}>>"
            )
        )
        df = df.withColumns(
            {"_excess": entries["excess"], "_weight": entries["weight"]}
        )
        return df.drop(*(f"_from{source}" for source in cardinalities))

    def without_own(self, targets: Column) -> Column:
        """Return leave-one-out effects, excluding each row's own ``targets`` to prevent target leakage."""
        target_indices, means = (
            from_json(
                lit(json.dumps([relation[position] for relation in self.relations])),
                f"array<{data_type}>",
            )
            for position, data_type in ((1, "int"), (2, "double"))
        )

        def compute_effect(excess: Column, index: Column) -> Column:
            deviation = targets[target_indices[index]] - means[index]
            weight = col("_weight")[index]
            leave_one_out = when(
                is_finite(deviation), try_divide(excess - deviation, weight - 1)
            )
            return coalesce(leave_one_out, excess / weight, lit(0.0))

        return transform("_excess", compute_effect)

    def matrix(self, df: DataFrame, width: int) -> FeatureMatrix:
        """Build a matrix of the ``width`` targets in ``_features``, followed by their leave-one-out effects.

        Expects ``df`` to be staged. The effects are many times larger than the input, so they are looked up per block
        rather than materialized. Only columns with too many levels to broadcast are joined to the rows, once.
        """
        if not self.relations:
            return FeatureMatrix(df, width)
        sources, target_indices, means = map(np.array, zip(*self.relations))
        cardinalities = self.table.groupBy("source").count().collect()
        small_sources, large_sources = split_by_size(
            df.sparkSession,
            {source: count * sum(sources == source) for source, count in cardinalities},
        )
        lookups = self._lookups(small_sources)
        input_columns = ["_features", "_levels"]
        joined_indices = np.flatnonzero(np.isin(sources, large_sources))
        if large_sources:
            effects_to_join = LevelEffects(
                self.table.where(col("source").isin(large_sources)),
                [self.relations[index] for index in joined_indices],
            )
            df = stage(effects_to_join.beside(df), columnar=True).table
            input_columns = [*input_columns, "_excess", "_weight"]

        def assemble_block(
            features: pa.Array, levels: pa.Array, *joined_arrays: pa.Array
        ) -> np.ndarray:
            flat_levels = levels.flatten()
            flat_arrays = (
                flat_levels.fill_null(0),
                flat_levels.is_valid(),
                *(array.flatten() for array in (features, *joined_arrays)),
            )
            keys, has_level, targets, *joined_stats = (
                np.asarray(flat).reshape(len(features), -1) for flat in flat_arrays
            )
            relation_stats = [(joined_indices, joined_stats)] if joined_stats else []
            for source, (known_levels, entries) in lookups.items():
                level_indices = known_levels.searchsorted(keys[:, source]) % len(
                    known_levels
                )
                level_indices[
                    ~has_level[:, source]
                    | (known_levels[level_indices] != keys[:, source])
                ] = -1
                relation_stats.append(
                    (
                        np.flatnonzero(sources == source),
                        entries.take(level_indices, axis=1),
                    )
                )
            block = np.empty((len(targets), width + len(target_indices)))
            block[:, :width] = targets
            for relation_indices, (excess, weight) in relation_stats:
                deviations = (
                    targets.take(target_indices[relation_indices], axis=1)
                    - means[relation_indices]
                )
                is_counted = np.isfinite(deviations) & (weight != 1)
                effects = (excess - np.where(is_counted, deviations, 0)) / (
                    weight - is_counted
                )
                block[:, width + relation_indices] = np.where(
                    np.isnan(weight), 0, effects
                )
            return block

        return FeatureMatrix(
            df, width + len(target_indices), input_columns, assemble_block
        )

    def _lookups(self, sources: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Collect each source's sorted levels, with their excess and weight per relation.

        A trailing row of NaNs is the sentinel for missing or unseen levels.
        """
        entries_df = self.table.where(col("source").isin(sources)).select(
            "source", "level", explode("entries")
        )
        lookups = {}
        for source, group in (
            entries_df.select("source", "level", "key", "value.*")
            .toArrow()
            .to_pandas()
            .groupby("source")
        ):
            targets = [
                target
                for relation_source, target, _ in self.relations
                if relation_source == source
            ]
            levels, level_indices = np.unique(group["level"], return_inverse=True)
            entries = np.full((2, len(levels) + 1, len(targets)), np.nan)
            entries[:, level_indices, np.searchsorted(targets, group["key"])] = (
                group[["excess", "weight"]].to_numpy().T
            )
            lookups[source] = levels, entries
        return lookups


def explode_cooccurrences(
    df: DataFrame, contexts: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode into one row per pair of a ``target`` column's ``level`` and a different ``source``'s ``context``.

    ``contexts`` is an array of ``_levels``, optionally followed by other keys that describe the row.
    """
    return (
        df.select(*passthrough_columns, contexts.alias("contexts"), "_levels")
        .select(
            *passthrough_columns,
            "contexts",
            posexplode("_levels").alias("target", "level"),
        )
        .select(
            *passthrough_columns,
            "target",
            "level",
            posexplode("contexts").alias("source", "context"),
        )
        .where("source <> target AND context IS NOT NULL")
    )


def count_cooccurrences(
    df: DataFrame,
    contexts: Column,
    categorical_count: int,
    context_filter: Column | None = None,
) -> Staged:
    """Count co-occurrences of non-null levels and contexts. ``context_filter`` applies only to non-level contexts.

    Counts between two categorical columns are symmetric, so only one direction is computed and stored, then mirrored.
    """
    is_symmetric = col("source") < categorical_count
    pairs_df = explode_cooccurrences(df, contexts).where(
        "level IS NOT NULL AND source > target"
    )
    if context_filter is not None:
        pairs_df = pairs_df.where(is_symmetric | context_filter)
    counts_df = stage(
        pairs_df.groupBy("level", "context", "target", "source").count(), columnar=True
    ).table
    mirrored_df = counts_df.where(is_symmetric).toDF(
        "context", "level", "source", "target", "count"
    )
    return Staged(counts_df.unionByName(mirrored_df))
