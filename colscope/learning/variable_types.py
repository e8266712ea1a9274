"""Train a classifier that infers the variable types of spreadsheet columns from labelled examples.

The rule-based profiler misclassifies postcodes as numeric, 1-5 ratings as counts, and unrecognised ordinal scales
as nominal. A classifier trained on cell formats, cell text and column headings is more accurate.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    least,
    length,
    lit,
    log1p,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    replace,
    signum,
    when,
    xxhash64,
)

from colscope.functions.columns import require_columns
from colscope.functions.numbers import finite
from colscope.functions.text import (
    NUMBER_PATTERN,
    has_ordinal_keyword,
    full_match,
    placeholder_to_null,
    try_parse,
)
from colscope.learning.models import FIT_OPTIONS, publish_model, require_converged
from colscope.plans.staging import stage

TYPES = ("discrete", "continuous", "ordinal", "nominal", "temporal")

# Cell format patterns. Each produces one feature: the fraction of cells that match.
CELL_PATTERNS = {
    "whole": r"-?[0-9]+([.,]0+)?",
    "fractional": r"-?[0-9]*[.,]0*[1-9][0-9]*",
    "one_digit": r"[1-9]",
    "zero_padded": r"0[0-9]+",
    "date": r"[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}([ t][0-9:.]+)?",
    "words": r"[^0-9]+",
}
# Number of additional features that a column's text values and heading words are hashed into.
NUM_HASHED_FEATURES = 4096
# Ordinal scales rarely have more levels than this.
SCALE_LEVELS = 5


def _feature_aggs() -> dict[str, Column]:
    """Return feature aggregations over a column's distinct values, each ranging from 0 to roughly 1."""
    text, cell_count = col("text"), F.sum("freq")
    number = finite(
        try_parse(replace(text, lit(","), lit(".")), NUMBER_PATTERN, "double")
    )

    def match_ratio(condition: Column) -> Column:
        return F.sum(when(condition, col("freq"))) / cell_count

    pattern_ratios = {
        name: match_ratio(full_match(text, pattern))
        for name, pattern in CELL_PATTERNS.items()
    }
    distinct_ratio = count(text) / cell_count
    return {
        **pattern_ratios,
        "any_zero_padded": signum(pattern_ratios["zero_padded"]),
        "keywords": match_ratio(has_ordinal_keyword("text")),
        "variety": distinct_ratio,
        "word_variety": distinct_ratio * pattern_ratios["words"],
        "few_values": count(text) <= SCALE_LEVELS,
        "many_words": (count(text) > SCALE_LEVELS).cast("double")
        * pattern_ratios["words"],
        "rating_range": (F.min(number) >= 1)
        & (F.max(number) <= 5)
        & (pattern_ratios["whole"] == 1),
        "fixed_width": (F.min(length(text)) == F.max(length(text)))
        & (F.max(number) >= 1000),
        "magnitude": least(log1p(coalesce(F.max(F.abs(number)), lit(0))) / 10, lit(2)),
    }


def extract_column_features(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the classifier's features to each row of ``columns``, producing the input for a saved model."""
    require_columns(columns, ["column_id", "heading"])
    require_columns(cells, ["column_id", "cell"])
    texts = cells.select(
        "column_id", placeholder_to_null(col("cell")).alias("text")
    ).dropna(subset="text")
    value_counts = stage(
        texts.groupBy("column_id", "text").agg(count(lit(1)).alias("freq"))
    ).table

    aggs = _feature_aggs()
    stats = value_counts.groupBy("column_id").agg(
        *(expr.cast("double").alias(name) for name, expr in aggs.items())
    )
    words = value_counts.where(full_match(col("text"), CELL_PATTERNS["words"]))
    bucket = pmod(xxhash64("text"), lit(NUM_HASHED_FEATURES)).cast("string")
    hashed = words.groupBy("column_id").agg(collect_set(bucket).alias("tokens"))
    heading_words = regexp_extract_all(lower("heading"), lit(r"\p{L}+"), 0)
    tokens = flatten(array_compact(array(col("tokens"), heading_words)))
    features = columns.join(stats, "column_id", "left").join(
        hashed, "column_id", "left"
    )
    return features.fillna(0.0, list(aggs)).withColumn("tokens", tokens)


def _fit(train_df: DataFrame, row_count: int) -> PipelineModel:
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="hashed",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=[*_feature_aggs(), "hashed"], outputCol="features"),
        LogisticRegression(
            family="multinomial",
            regParam=1 / row_count,
            standardization=False,
            **FIT_OPTIONS,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=list(TYPES)
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    require_converged(model.stages[2])
    return model


def learn_variable_types(
    columns: DataFrame,
    cells: DataFrame,
    label_col: str,
    in_training: Column,
    output_dir: str,
) -> DataFrame:
    """Train on the ``in_training`` columns whose ``label_col`` is in ``TYPES``, then predict every column's type.

    Returns ``column_id``, ``in_training`` and ``predicted_type``. Writes the model and a ``report`` of its
    accuracy (``agreement``) on the held-out labels.
    """
    require_columns(columns, [label_col])
    label_index = nullif(array_position(lit(list(TYPES)), col(label_col)), lit(0)) - 1.0
    is_train = (in_training & label_index.isNotNull()).eqNullSafe(True)
    labelled = columns.select(
        "column_id",
        "heading",
        label_index.alias("label"),
        is_train.alias("in_training"),
    )
    features = stage(extract_column_features(labelled, cells))

    model = None
    if train_count := features.measure(count_if("in_training")):
        model = _fit(features.table.where("in_training"), train_count)
        predictions = model.transform(features.table)
    else:
        null_predictions = {
            "prediction": lit(None).cast("double"),
            "predicted_type": lit(None).cast("string"),
        }
        predictions = features.table.withColumns(null_predictions)

    is_correct = (col("prediction") == col("label")).cast("double")
    report = predictions.where("NOT in_training").agg(
        count("label").alias("row_count"), avg(is_correct).alias("agreement")
    )
    publish_model(model, report, output_dir)
    return predictions.select("column_id", "in_training", "predicted_type")
