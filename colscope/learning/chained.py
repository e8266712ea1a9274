"""Impute missing values in all columns by chained equations (van Buuren and Groothuis-Oudshoorn, 2011)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructField

from colscope.functions.columns import (
    ColumnNames,
    col,
    cols,
    resolve_fields,
    is_missing,
)
from colscope.learning.encoding import Scale, fit_scales, split_fields
from colscope.learning.levels import LevelEffects, with_levels
from colscope.learning.matrix import BlockFunction, FeatureMatrix, feature_array
from colscope.learning.rules import predict_levels
from colscope.plans.settings import with_short_methods
from colscope.plans.staging import stage

# Ridge penalty, expressed as a number of pseudo-observations with no correlation.
PRIOR_ROWS = 10.0


@dataclass(frozen=True)
class ChainedImputationResult:
    """The imputed table and the change in imputed values per sweep, in standard deviations."""

    table: DataFrame
    changes: list[float]


@with_short_methods
def chained_imputation(
    df: DataFrame,
    columns: ColumnNames,
    nominal: ColumnNames = (),
    tolerance: float = 0.02,
    max_sweeps: int = 200,
) -> ChainedImputationResult:
    """Impute nulls and NaNs in numeric, temporal and categorical columns, predicting each from the others in turn.

    Numeric and temporal values are initialized to the column mean. A sweep is one pass over the data that fits a
    ridge regression per column on its observed rows, using the other numeric features (as currently imputed) and the
    row's level effects as predictors. Sweeps repeat until the RMS change in imputed values is below ``tolerance``;
    failing to converge within ``max_sweeps`` raises ``RuntimeError``. Categorical columns (strings and the ``nominal``
    columns, such as codes) are then imputed from the converged numeric features and from each other, always with a
    value observed in the column, however rare.

    Observed values and column types are preserved. Entirely missing columns cannot be imputed. The result adds
    ``filled_columns``, the columns imputed in each row, and ``guessed_columns``, the subset that fell back to the
    column mode because the row had no useful predictor.
    """
    quantitative_fields, categorical_fields = split_fields(df, columns, nominal)
    scales = fit_scales(df, quantitative_fields)
    features_df = with_levels(df, categorical_fields).withColumn(
        "_features", feature_array(scales)
    )
    features_df = stage(
        features_df.withColumn("_row", monotonically_increasing_id()), columnar=True
    ).table
    changes = []
    if scales:
        features_df, changes = _impute_numeric(
            features_df, scales, tolerance, max_sweeps
        )
    fill_values = {
        scale.field.name: expr(scale.decoded(f"_numbers[{index}]"))
        for index, scale in enumerate(scales)
    }
    is_mode_fallback = {}
    if categorical_fields:
        features_df = features_df.join(
            predict_levels(
                FeatureMatrix(features_df, len(scales)), categorical_fields
            ).hint("merge"),
            "_row",
            "left",
        )
        for index, field in enumerate(categorical_fields):
            fill_values[field.name] = F.col("_fills")[index]["text"].cast(
                field.dataType
            )
            is_mode_fallback[field.name] = F.col("_fills")[index]["is_mode"]

    fields = [
        field for field in resolve_fields(df, columns) if field.name in fill_values
    ]
    updates = {
        field.name: when(is_missing(field), fill_values[field.name]).otherwise(
            col(field.name)
        )
        for field in fields
    }
    was_filled = {
        name: fill_values[name].isNotNull() if name in is_mode_fallback else lit(True)
        for name in fill_values
    }
    audit_columns = {
        "filled_columns": _missing_column_names(fields, was_filled),
        "guessed_columns": _missing_column_names(fields, is_mode_fallback),
    }
    return ChainedImputationResult(
        stage(
            features_df.withColumns(updates | audit_columns).select(
                *cols([*df.columns, *audit_columns])
            )
        ).table,
        changes,
    )


def _missing_column_names(
    fields: Sequence[StructField], conditions: dict[str, Column]
) -> Column:
    names = [
        when(is_missing(f) & conditions[f.name], lit(f.name))
        for f in fields
        if f.name in conditions
    ]
    return array_compact(array(*names).cast("array<string>"))


def _impute_numeric(
    features_df: DataFrame, scales: list[Scale], tolerance: float, max_sweeps: int
) -> tuple[DataFrame, list[float]]:
    """Sweep until convergence. ``_numbers`` holds the imputed features, ``_features`` a copy clipped to the fences."""
    effects = LevelEffects.learn(features_df, F.col("_features"))
    matrix = effects.matrix(features_df, len(scales))
    chain = _Chain.over(
        matrix, scales, np.array([target for _, target, _ in effects.relations])
    )

    sweeps, changes = [chain.sweep(matrix, [])[0]], []
    while True:
        weights, change = chain.sweep(matrix, sweeps)
        changes.append(change)
        if change < tolerance:
            break
        if len(sweeps) >= max_sweeps:
            raise RuntimeError(
                f"the fills still moved by {change:.3g} after {len(sweeps)} sweeps"
            )
        sweeps.append(weights)

    impute, (low, high), num_features = chain.filler(sweeps), chain.fences, len(scales)

    def impute_and_clip(block: np.ndarray) -> np.ndarray:
        imputed = impute(block)
        return np.hstack([imputed, imputed.clip(low, high)])

    feature_slices = {
        "_numbers": F.slice("_features", 1, num_features),
        "_features": F.slice("_features", num_features + 1, num_features),
    }
    imputed_df = matrix.table.withColumn(
        "_features", matrix.map_blocks(impute_and_clip)
    ).drop("_excess", "_weight")
    return stage(imputed_df, columnar=True).table.withColumns(feature_slices), changes


@dataclass(frozen=True)
class _Chain:
    """The mean and fences of each numeric feature, plus one equation per feature with missing values.

    An equation holds the index of its target feature and the indices of the level effects on that feature.
    Its weights are ordered as intercept, other numeric features, then level effects.
    """

    means: np.ndarray
    fences: np.ndarray
    equations: list[tuple[int, np.ndarray]]

    @classmethod
    def over(
        cls, matrix: FeatureMatrix, scales: list[Scale], effect_targets: np.ndarray
    ) -> "_Chain":
        (means, missingness), num_features = matrix.means(), len(scales)
        equations = [
            (target, num_features + np.flatnonzero(effect_targets == target))
            for target in np.flatnonzero(missingness)
        ]
        return cls(
            means[:num_features],
            np.array([scale.fences for scale in scales]).T,
            equations,
        )

    def filler(self, sweeps: list[list[np.ndarray]]) -> BlockFunction:
        """Return a function that imputes a block by replaying sweeps, which is cheaper than storing their results."""
        means, (low, high), equations, num_features = (
            self.means,
            self.fences,
            self.equations,
            len(self.means),
        )

        def impute(
            block: np.ndarray, initial_values: np.ndarray | None = None
        ) -> np.ndarray:
            missing_mask = np.isnan(block[:, :num_features])
            imputed = np.where(
                missing_mask,
                means if initial_values is None else initial_values,
                block[:, :num_features],
            )
            clipped = imputed.clip(low, high)
            rows_to_impute = [
                np.flatnonzero(missing_mask[:, target]) for target, _ in equations
            ]
            effects_by_equation = [
                block[rows[:, None], effect_indices]
                for (_, effect_indices), rows in zip(equations, rows_to_impute)
            ]
            for sweep in sweeps:
                for (target, _), rows, effects, weights in zip(
                    equations, rows_to_impute, effects_by_equation, sweep
                ):
                    numeric_term = clipped[rows] @ np.insert(
                        weights[1:num_features], target, 0
                    )
                    imputed[rows, target] = predictions = (
                        weights[0] + numeric_term + effects @ weights[num_features:]
                    )
                    clipped[rows, target] = predictions.clip(low[target], high[target])
            return imputed

        return impute

    def sweep(
        self, matrix: FeatureMatrix, sweeps: list[list[np.ndarray]]
    ) -> tuple[list[np.ndarray], float]:
        """Return the next sweep's weights and the RMS change in imputed values from the last sweep.

        The Gram matrix of the numeric features is computed once for all equations. Each equation then subtracts the
        contribution of rows where its target is missing or infinite.
        """
        replay_previous = self.filler(sweeps[:-1])
        replay_last = self.filler(sweeps[-1:])
        (low, high), equations, num_features = (
            self.fences,
            self.equations,
            len(self.means),
        )

        def compute_block_stats(block: np.ndarray) -> np.ndarray:
            missing_mask = np.isnan(block[:, :num_features])
            previous = replay_previous(block)
            imputed = replay_last(block, previous)
            stats = [
                [
                    ((imputed[missing_mask] - previous[missing_mask]) ** 2).sum(),
                    missing_mask.sum(),
                ]
            ]
            shared_design = np.column_stack(
                [np.ones(len(block)), imputed.clip(low, high)]
            )
            full_gram = shared_design.T @ shared_design
            for target, effect_indices in equations:
                is_excluded = ~np.isfinite(block[:, target])
                predictor_indices = np.delete(np.arange(1 + num_features), 1 + target)
                excluded_rows = shared_design[is_excluded]
                effects_and_target = block.take(np.r_[effect_indices, target], axis=1)
                effects_and_target[is_excluded] = 0
                observed_gram = (full_gram - excluded_rows.T @ excluded_rows)[
                    predictor_indices
                ][:, predictor_indices]
                cross_products = (shared_design.T @ effects_and_target)[
                    predictor_indices
                ]
                stats.append(
                    np.block(
                        [
                            [observed_gram, cross_products],
                            [
                                cross_products.T,
                                effects_and_target.T @ effects_and_target,
                            ],
                        ]
                    )[:-1].ravel()
                )
            return np.concatenate(stats)

        weight_counts = [
            num_features + len(effect_indices) for _, effect_indices in equations
        ]
        system_sizes = [
            num_weights * (num_weights + 1) for num_weights in weight_counts
        ]
        (sum_squared_change, missing_count), *flat_systems = np.split(
            matrix.sum_blocks(compute_block_stats), np.cumsum([2, *system_sizes[:-1]])
        )
        weights = []
        for num_weights, flat_system in zip(weight_counts, flat_systems):
            system = flat_system.reshape(num_weights, -1)
            penalty = np.diag([0.0] + [PRIOR_ROWS] * (num_weights - 1))
            weights.append(np.linalg.solve(system[:, :-1] + penalty, system[:, -1]))
        return weights, float(np.sqrt(sum_squared_change / max(missing_count, 1)))
