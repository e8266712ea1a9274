"""Queries that profile column values and their frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from colscope.functions.numbers import percentage
from colscope.jobs import standardize
from colscope.operators import categories, modes
from colscope.operators.profile import categorical_profile
from colscope.plans.parallel import for_each_table
from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.tables import read_table, read_tables


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, ranked frequency tables for seven purchases columns."""
    columns = [
        "store_id",
        "buyer_id",
        "cantidad",
        "satisfaccion",
        "categoria",
        "devuelto",
        "canal",
    ]
    return modes.value_counts(read_table(spark, data_dir, "purchases"), columns)


def top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each string column in purchases, with its count, percentage and number of tied modes."""
    profile = categorical_profile(
        read_table(spark, data_dir, "purchases"), order_by="purchase_id"
    )
    return profile.select(
        "column_name", "top_value", "top_count", "top_pct", "mode_count"
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent answers in each string column of the survey responses."""
    return modes.top_values(
        read_table(spark, data_dir, "survey_responses"),
        count=10,
        order_by="response_id",
    )


def top_value_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known buyer's most frequent product category and distinct category count."""
    purchases = read_table(spark, data_dir, "purchases").where(
        col("buyer_id").isNotNull()
    )
    profile = categorical_profile(
        purchases,
        ["categoria"],
        ["buyer_id"],
        order_by="purchase_id",
        small_groups=True,
    )
    return profile.select(
        "buyer_id",
        "present_count",
        "distinct_count",
        "top_value",
        "top_count",
        "mode_count",
        percentage(col("top_count"), col("present_count")).alias("top_pct"),
    )


def numeric_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all modes of each numeric column of the survey responses, formatted as text."""
    return modes.numeric_modes(
        read_table(spark, data_dir, "survey_responses"), order_by="response_id"
    )


def ordinal_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword matches that classify string columns in purchases and survey responses as ordinal."""
    tables = read_tables(spark, data_dir, ["purchases", "survey_responses"])
    return for_each_table(tables, categories.ordinal_evidence)


def ordinal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's distribution of ratings across the satisfaction levels."""
    purchases = read_table(spark, data_dir, "purchases")
    return categories.ordinal_distribution(
        purchases, "satisfaccion", shop.SATISFACTION_LEVELS, ["store_id"]
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants in the categorical purchases columns to the most frequent spelling."""
    return categories.spelling_variants(
        read_table(spark, data_dir, "purchases"), shop.CATEGORY_COLUMNS
    )


def standardize_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purchases with placeholders removed and spellings standardized, and report the changes in counts."""
    output_dir = output_dir or new_scratch_path(spark, "standardize_values")
    purchases = read_table(spark, data_dir, "purchases")
    return standardize.standardize_values(
        purchases, ["cantidad", *shop.CATEGORY_COLUMNS], output_dir
    )


def text_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string column lengths in three tables to detect blank, padded and oversized values."""

    def profile_string_lengths(df: DataFrame) -> DataFrame:
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        return categories.text_lengths(df, string_columns)

    return for_each_table(
        read_tables(spark, data_dir, ["purchases", "survey_responses", "deliveries"]),
        profile_string_lengths,
    )
