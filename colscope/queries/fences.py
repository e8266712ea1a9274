"""Queries that count, list, cap and quarantine outliers."""

from pyspark.sql import DataFrame, SparkSession

from colscope.jobs import cleaning
from colscope.operators import numeric, outliers, trailing, trimming
from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.tables import read_table


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences for each purchase amount column and count the values beyond each fence."""
    return numeric.outlier_summary(
        read_table(spark, data_dir, "purchases"), shop.AMOUNT_COLUMNS
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with an amount outside its column's outlier fences."""
    return outliers.outlier_rows(
        read_table(spark, data_dir, "purchases"), ["purchase_id"], shop.AMOUNT_COLUMNS
    )


def row_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missingness severity and outlier columns for each survey response."""
    numeric_columns = [
        "age",
        "household",
        "income",
        "spend",
        "visits",
        "duration_s",
        "score",
    ]
    return outliers.row_quality(
        read_table(spark, data_dir, "survey_responses"),
        ["response_id"],
        numeric_columns,
    )


def trailing_fence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily price outliers per channel, using fences from the preceding 28 days."""
    purchases = read_table(spark, data_dir, "purchases")
    return trailing.trailing_outliers(purchases, "precio", "fecha", ["canal"], days=28)


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim price outliers per channel until none remain."""
    return trimming.trim_outliers(
        read_table(spark, data_dir, "purchases"), "precio", ["canal"]
    )


def cap_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purchases with price and quantity capped at their outlier fences, and report the effect."""
    output_dir = output_dir or new_scratch_path(spark, "cap_outliers")
    return cleaning.cap_outliers(
        read_table(spark, data_dir, "purchases"), ["precio", "cantidad"], output_dir
    )


def quarantine_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split readings into clean and quarantine tables using per-meter fences, and return their row counts."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine_outliers")
    readings = read_table(spark, data_dir, "meter_readings")
    return cleaning.quarantine_outliers(
        readings, "reading", ["meter_id"], "read_at", "received_at", output_dir
    )
