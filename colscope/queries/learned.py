"""Model-based queries over survey responses and spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from colscope.learning import anomalies, chained, gaps, mixture, scales, variable_types
from colscope.plans.staging import new_scratch_path
from colscope.sources.store import publish_all
from colscope.sources.tables import read_table, read_tables, create_small_df

# Holdout cutoffs: models are trained on earlier data and evaluated on the rest.
HELD_OUT_WAVE, HELD_OUT_UPLOADS = 4, "2024-10-01"

# Numeric identifiers, treated as categorical.
CODE_COLUMNS = ["store_id", "voucher"]
TEXT_ANSWER_COLUMNS = [f"r{number:02d}" for number in range(1, 9)]
NUMERIC_ANSWER_COLUMNS = [f"q{number:02d}" for number in range(1, 31)]


def _is_training_wave() -> Column:
    return col("wave") < HELD_OUT_WAVE


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def _income_predictors(responses: DataFrame) -> list[str]:
    """Return all columns except income, the key and the two columns that identify the holdout wave."""
    return _columns_except(responses, "income", "response_id", "wave", "submitted_at")


def learned_variable_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each spreadsheet column's variable type with a model trained on earlier, labelled uploads."""
    output_dir = output_dir or new_scratch_path(spark, "variable_types")
    columns, cells = read_tables(
        spark, data_dir, ["sheet_columns", "sheet_cells"]
    ).values()
    is_training = col("uploaded_on") < lit(HELD_OUT_UPLOADS).cast("date")
    return variable_types.learn_variable_types(
        columns, cells, "reviewed_type", is_training, output_dir
    )


def learned_missingness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that income is missing in each survey response, given its other answers."""
    output_dir = output_dir or new_scratch_path(spark, "income_missingness")
    responses = read_table(spark, data_dir, "survey_responses")
    predictors = _income_predictors(responses)
    return gaps.learn_missingness(
        responses,
        "response_id",
        "income",
        predictors,
        _is_training_wave(),
        output_dir,
        CODE_COLUMNS,
    )


def learned_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing incomes with predictions from the other answers."""
    output_dir = output_dir or new_scratch_path(spark, "income_imputation")
    responses = read_table(spark, data_dir, "survey_responses")
    predictors = _income_predictors(responses)
    return gaps.learn_imputation(
        responses, "income", predictors, _is_training_wave(), output_dir, CODE_COLUMNS
    ).select(
        "response_id",
        "in_training",
        "was_missing",
        col("prediction").alias("predicted_income"),
        col("income").alias("filled_income"),
    )


def chained_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute all survey columns, writing the result to ``filled`` and the convergence history to ``sweeps``."""
    output_dir = output_dir or new_scratch_path(spark, "chained_imputation")
    responses = read_table(spark, data_dir, "survey_responses")
    imputation = chained.chained_imputation(
        responses, _columns_except(responses, "response_id"), CODE_COLUMNS
    )
    convergence_df = create_small_df(
        spark, list(enumerate(imputation.changes, 1)), "sweep int, change double"
    )
    return publish_all(output_dir, filled=imputation.table, sweeps=convergence_df)[
        "filled"
    ]


def mixture_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture to survey durations to separate rushed from regular responses."""
    return mixture.fit_lognormal_mixture(
        read_table(spark, data_dir, "survey_responses"), "duration_s"
    )


def ordinal_level_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the level order of the eight ordinal text columns from the thirty numeric answers."""
    return scales.order_levels(
        read_table(spark, data_dir, "survey_responses"),
        TEXT_ANSWER_COLUMNS,
        NUMERIC_ANSWER_COLUMNS,
    )


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each survey response from its answers and missing-value pattern."""
    responses = read_table(spark, data_dir, "survey_responses")
    return anomalies.anomaly_scores(
        responses,
        ["response_id"],
        _columns_except(responses, "response_id"),
        CODE_COLUMNS,
    )
