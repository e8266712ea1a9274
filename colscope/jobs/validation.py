"""Validate each day's rows against a stored baseline and quarantine the days that fail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    cols,
    resolve_fields,
)
from colscope.functions.labels import is_more_severe
from colscope.functions.numbers import outlier_side
from colscope.operators.cells import column_kind
from colscope.operators.frequencies import Frequencies, base_counts, compute_frequencies
from colscope.operators.missing import graded
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import join_group_stats
from colscope.sources.store import publish, publish_all, read_output

# A column fails for a day when more than 1/N of its non-missing values are anomalous.
ANOMALY_RATE_DENOMINATOR = 10


def _filter_categorical_values(freq: Frequencies) -> DataFrame:
    is_categorical = column_kind(freq.fields) == ColumnKind.CATEGORICAL.value
    return freq.table.where(is_categorical & col("text").isNotNull())


def write_baseline(df: DataFrame, columns: ColumnNames, baseline_dir: str) -> None:
    """Write ``baseline`` (each column's missingness severity and fences) and ``known_values`` for later validation."""
    freq = compute_frequencies(df, resolve_fields(df, columns)).staged()
    severity_df = graded(freq.table.groupBy(*freq.keys).agg(*base_counts()))
    stats_df = join_group_stats(
        severity_df, quartiles(freq.finite()), freq.keys, at_most=freq.most_groups
    )
    publish_all(
        baseline_dir,
        baseline=freq.named(
            stats_df, "row_count", "missing_pct", "severity", "low_fence", "high_fence"
        ),
        known_values=freq.named(
            _filter_categorical_values(freq), col("text").alias("value"), "freq"
        ),
    )


def validate_days(
    df: DataFrame,
    time_column: str,
    baseline_dir: str,
    output_dir: str,
    load: str | None = None,
) -> DataFrame:
    """Validate each baseline column per day and write each whole day to ``accepted`` or ``quarantine``.

    A column fails if its missingness severity exceeds the baseline's or too many of its values are anomalous
    (numbers outside the baseline fences, or unseen categories). A day is accepted only if every column passes.
    Writes and returns ``verdicts``. Output accumulates across runs with different ``load`` names.
    """
    spark = df.sparkSession
    baseline_df = read_output(spark, baseline_dir, "baseline")
    fields = resolve_fields(
        df, sorted(name for (name,) in baseline_df.select("column_name").collect())
    )
    (time_field,) = resolve_fields(df, [time_column], ColumnKind.TEMPORAL)
    dated_df = df.withColumn("_day", as_timestamp_ntz(time_field).cast("date"))

    thresholds_df = baseline_df.select(
        "column_name",
        "low_fence",
        "high_fence",
        col("severity").alias("usual_severity"),
    )
    known_values_df = read_output(spark, baseline_dir, "known_values").select(
        "column_name", col("value").alias("text")
    )
    freq = compute_frequencies(dated_df, fields, ["_day"]).staged()
    unseen_df = (
        freq.named(_filter_categorical_values(freq), "text", "freq")
        .join(known_values_df, ["column_name", "text"], "left_anti")
        .groupBy("_day", "column_name")
        .agg(F.sum("freq").alias("unseen"))
    )
    outlier_count = F.sum(
        when(outlier_side(col("value")).isNotNull(), col("freq")).otherwise(0)
    )
    counts_df = (
        join_group_stats(
            freq.named(freq.table, "value", "moment", "text", "freq"),
            thresholds_df,
            ["column_name"],
            at_most=len(fields),
        )
        .groupBy("_day", "column_name", "usual_severity")
        .agg(*base_counts(), outlier_count.alias("outlying"))
    )
    anomaly_count = col("outlying") + coalesce("unseen", lit(0))
    has_failed = is_more_severe(col("severity"), col("usual_severity")) | (
        anomaly_count * ANOMALY_RATE_DENOMINATOR > col("present_count")
    )
    verdicts_df = join_group_stats(
        graded(counts_df), unseen_df, ["_day", "column_name"], at_most=freq.most_groups
    ).select(
        col("_day").alias("day"),
        "column_name",
        "row_count",
        "present_count",
        "severity",
        anomaly_count.alias("unusual_count"),
        (~has_failed).alias("passed"),
    )
    verdicts_df = publish(verdicts_df, output_dir, "verdicts", load)

    daily_status_df = verdicts_df.groupBy(col("day").alias("_day")).agg(
        bool_and("passed").alias("_passed")
    )
    flagged_df = join_group_stats(dated_df, daily_status_df, ["_day"])
    publish_all(
        output_dir,
        load,
        accepted=flagged_df.where("_passed").select(*cols(df.columns)),
        quarantine=flagged_df.where("NOT _passed").select(*cols(df.columns)),
    )
    return verdicts_df
