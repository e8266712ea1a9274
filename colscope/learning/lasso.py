"""Sparse linear models over columns of any type.

Many columns of a wide table are uninformative about the target, and the lasso penalty zeroes their coefficients.
The result is a short formula in plain SQL and a table with the effect of every categorical level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, count, expr, stddev_pop
from pyspark.sql.types import StructField

from colscope.learning.encoding import NORMAL_IQR, Scale, double_literal_sql
from colscope.learning.levels import LevelEffects, with_levels
from colscope.learning.models import FIT_OPTIONS, FormulaModel, require_converged
from colscope.plans.staging import stage

# L1 penalty, as a fraction of the strength that would zero out every pure-noise feature.
PENALTY_RATIO = 0.6


@dataclass(frozen=True)
class LinearFormula:
    """An intercept and a SQL expression for the contribution of each selected column.

    The expressions reference ``cells``, the ``_levels`` of ``categories`` and the arrays added by ``levels``.
    """

    cells: dict[str, str]
    categories: list[str]
    levels: LevelEffects
    intercept: float
    effects: dict[str, str]

    @property
    def sql(self) -> str:
        """SQL for the intercept plus all effects. Never evaluates to null, even if inputs are missing."""
        return f"({' + '.join([double_literal_sql(self.intercept), *self.effects.values()])})"

    def as_model(self, **outputs: str) -> FormulaModel:
        """Build a model that adds the ``outputs`` columns, given as SQL expressions based on this formula."""
        return FormulaModel(self.cells, self.categories, self.levels, outputs)


def _number_terms(column: str) -> list[str]:
    """Return SQL for a numeric column's features: its value, bottom and top quartile flags, and a missing flag."""
    quartile_flags = [
        f"CAST({sign}{column} > {double_literal_sql(NORMAL_IQR / 2)} AS DOUBLE)"
        for sign in "-+"
    ]
    return [
        *(f"coalesce({feature}, 0D)" for feature in (column, *quartile_flags)),
        f"CAST({column} IS NULL AS DOUBLE)",
    ]


def fit_lasso(
    train_df: DataFrame,
    scales: Sequence[Scale],
    categorical_fields: Sequence[StructField],
    label: Column,
    logistic: bool,
) -> LinearFormula | None:
    """Fit a lasso regression of ``label`` on numeric and categorical columns. Return None if no row has a label.

    With ``logistic``, the label is 0 or 1 and the formula gives log-odds. The penalty scales with the label's
    standard deviation and decreases with the row count, so it needs no tuning. Each categorical column contributes
    a target encoding (leave-one-out for training rows) and a missing flag.
    """
    scaled_exprs = {
        f"_cell{index}": scale.predictor for index, scale in enumerate(scales)
    }
    prepared_df = with_levels(train_df, categorical_fields).select(
        label.alias("label"),
        "_levels",
        *(expr(sql).alias(name) for name, sql in scaled_exprs.items()),
    )
    labelled_df = stage(prepared_df.dropna(subset="label"), columnar=True).table
    row_count, label_stddev = labelled_df.agg(
        count("label"), stddev_pop("label")
    ).first()
    if row_count == 0:
        return None

    level_effects = LevelEffects.learn(labelled_df, array("label"))
    terms = [
        (scale.field.name, term)
        for scale, column in zip(scales, scaled_exprs)
        for term in _number_terms(column)
    ]
    terms += [
        (field.name, f"CAST(_levels[{source}] IS NULL AS DOUBLE)")
        for source, field in enumerate(categorical_fields)
    ]
    base_features = expr(f"array({', '.join(['0D', *(term for _, term in terms)])})")
    features = array_to_vector(
        concat(base_features, level_effects.without_own(array("label")))
    ).alias("features")
    for index, (source, _, _) in enumerate(level_effects.relations):
        terms.append(
            (
                categorical_fields[source].name,
                f"coalesce(_excess[{index}] / _weight[{index}], 0D)",
            )
        )

    penalty = (
        PENALTY_RATIO
        * label_stddev
        * math.sqrt(2 * math.log(len(terms) + 1) / row_count)
    )
    if logistic:
        estimator = LogisticRegression(
            family="binomial", elasticNetParam=1.0, regParam=penalty, **FIT_OPTIONS
        )
    else:
        # Halve the penalty: a useful model's residual standard deviation is at most about half the label's.
        estimator = LinearRegression(
            elasticNetParam=1.0, regParam=penalty / 2, **FIT_OPTIONS
        )
    model = require_converged(
        estimator.fit(
            stage(level_effects.beside(labelled_df).select("label", features)).table
        )
    )

    terms_by_column: dict[str, list[str]] = {}
    for (name, term), coefficient in zip(terms, model.coefficients.toArray()[1:]):
        if coefficient:
            terms_by_column.setdefault(name, []).append(
                f"{double_literal_sql(coefficient)} * {term}"
            )
    selected_exprs = {
        column: sql
        for scale, (column, sql) in zip(scales, scaled_exprs.items())
        if scale.field.name in terms_by_column
    }
    effects = {
        name: f"({' + '.join(column_terms)})"
        for name, column_terms in terms_by_column.items()
    }
    return LinearFormula(
        selected_exprs,
        [field.name for field in categorical_fields],
        level_effects,
        model.intercept,
        effects,
    )
