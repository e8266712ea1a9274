"""Supervised models for a column's missing values: missingness prediction and imputation."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    expr,
    get,
    lit,
    stddev_pop,
    try_divide,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_number,
    col,
    resolve_fields,
    is_missing,
    require_columns,
)
from colscope.functions.numbers import finite, is_finite
from colscope.learning.encoding import fit_scales, split_fields
from colscope.learning.lasso import fit_lasso
from colscope.learning.models import publish_model
from colscope.plans.ordered import running_totals
from colscope.plans.parallel import run_in_parallel
from colscope.plans.settings import with_short_methods
from colscope.plans.staging import stage
from colscope.sources.store import publish
from colscope.sources.tables import create_small_df


def area_under_curve(scored_df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Return one row with ``row_count`` and the exact ROC ``auc`` (ties count half; null if a class is absent)."""
    counts = stage(
        scored_df.where(score.isNotNull())
        .groupBy(lit(0).alias("curve"), score.alias("score"))
        .agg(count_if(label).alias("hits"), count_if(~label).alias("misses"))
    )
    cumulative_df = running_totals(
        counts.table, counts.size, ["curve"], "score", ["misses"]
    )
    concordant_pairs = F.sum(
        F.col("hits") * (F.col("misses_before") + F.col("misses") / 2)
    )
    return cumulative_df.agg(
        coalesce(F.sum("hits") + F.sum("misses"), lit(0)).alias("row_count"),
        try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("misses")
        ).alias("auc"),
    )


@with_short_methods
def learn_missingness(
    df: DataFrame,
    key: str,
    target: str,
    predictors: ColumnNames,
    in_training: Column,
    output_dir: str,
    nominal: ColumnNames = (),
) -> DataFrame:
    """Predict whether ``target`` is missing from other columns. Predictable missingness is not completely random.

    Returns each row's key, ``in_training``, ``is_missing`` and ``probability``. Writes the model, a ``report`` with
    the ROC AUC on the holdout rows, and a ``predictors`` table that ranks the selected columns by ``effect``, the
    standard deviation of their contribution to the log-odds. ``nominal`` lists numeric columns to treat as categorical.
    """
    spark = df.sparkSession
    _, target_field, *_ = resolve_fields(df, [key, target, *predictors])
    is_train = in_training.eqNullSafe(True)
    target_missing = is_missing(target_field)
    train_df = df.where(is_train)
    numeric_fields, categorical_fields = split_fields(df, predictors, nominal)
    formula = fit_lasso(
        train_df,
        fit_scales(train_df, numeric_fields),
        categorical_fields,
        target_missing.cast("double"),
        logistic=True,
    )
    if formula is None:
        model, effects = None, {}
        predictions_df = df.withColumns(
            {"probability": lit(None).cast("double"), "_effects": array()}
        )
    else:
        probability_sql, effects = f"1 / (1 + exp(-{formula.sql}))", formula.effects
        model = formula.as_model(probability=probability_sql)
        predictions_df = formula.as_model(
            probability=probability_sql,
            _effects=f"array({', '.join(effects.values())})",
        ).transform(df)

    output_columns = (
        col(key),
        is_train.alias("in_training"),
        target_missing.alias("is_missing"),
        "probability",
        "_effects",
    )
    scored = stage(predictions_df.select(*output_columns))
    effect_stddevs = scored.measure(
        array(*(stddev_pop(get("_effects", index)) for index in range(len(effects))))
    )
    sorted_effects = sorted(zip(effect_stddevs, effects), reverse=True)
    ranking_rows = [
        (rank, name, effect) for rank, (effect, name) in enumerate(sorted_effects, 1)
    ]
    ranking_df = create_small_df(
        spark, ranking_rows, "effect_rank int, column_name string, effect double"
    )
    report = area_under_curve(
        scored.table.where("NOT in_training"), F.col("is_missing"), F.col("probability")
    )
    run_in_parallel(
        spark,
        partial(publish_model, model, report, output_dir),
        partial(publish, ranking_df, output_dir, "predictors"),
    )
    return scored.table.drop("_effects")


@with_short_methods
def learn_imputation(
    df: DataFrame,
    target: str,
    predictors: ColumnNames,
    in_training: Column,
    output_dir: str,
    nominal: ColumnNames = (),
) -> DataFrame:
    """Impute a numeric column's missing values with predictions from other columns.

    A skewed target is modelled on a log scale, which estimates its conditional median. Writes the model, a
    ``report`` comparing its mean absolute error on the holdout rows with a training-median baseline, and the
    ``filled`` table, which is also returned. That table has ``target`` imputed and adds ``in_training``,
    ``was_missing`` and ``prediction``. Predictors are clipped to their outlier fences, but the target and its
    predictions are not. ``nominal`` lists numeric columns to treat as categorical.
    """
    require_columns(df, [target, *predictors])
    (target_field,) = resolve_fields(df, [target], ColumnKind.NUMERIC)
    actual = as_number(target_field)
    is_train = (in_training & is_finite(actual)).eqNullSafe(True)
    numeric_fields, categorical_fields = split_fields(df, predictors, nominal)
    scales = fit_scales(df.where(is_train), [target_field, *numeric_fields])

    result_df = df.withColumns(
        {"in_training": is_train, "was_missing": actual.isNull()}
    )
    if scales and scales[0].field == target_field:
        target_scale, *predictor_scales = scales
        formula = fit_lasso(
            df.where(is_train),
            predictor_scales,
            categorical_fields,
            expr(target_scale.standardised),
            logistic=False,
        )
        model = formula.as_model(prediction=target_scale.number(formula.sql))
        median = expr(target_scale.number("0D"))
        result_df = model.transform(result_df)
    else:
        model, median = None, lit(None).cast("double")
        result_df = result_df.withColumn("prediction", median)

    imputed_df = publish(
        result_df.withColumn(target, coalesce(actual, "prediction")),
        output_dir,
        "filled",
    )
    observed = finite(col(target))
    report = imputed_df.where("NOT in_training AND NOT was_missing").agg(
        count(observed).alias("row_count"),
        avg(F.abs(observed - F.col("prediction"))).alias("model_error"),
        avg(F.abs(observed - median)).alias("median_error"),
    )
    publish_model(model, report, output_dir)
    return imputed_df
