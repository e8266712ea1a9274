"""Missing-data queries: rates, sources, patterns and imputation."""

from pyspark.sql import DataFrame, SparkSession

from colscope.jobs import cleaning
from colscope.operators import missing, series
from colscope.plans.parallel import for_each_table
from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.tables import read_table, read_tables


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank survey columns by missing-value rate, highest first."""
    return missing.missing_values(read_table(spark, data_dir, "survey_responses"))


def missing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and overall missing-value rate of six tables."""
    table_names = [
        "purchases",
        "purchase_changes",
        "survey_responses",
        "meter_readings",
        "deliveries",
        "stores",
    ]
    return for_each_table(
        read_tables(spark, data_dir, table_names), missing.missing_overview
    )


def column_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variable type and missingness severity of each survey column."""
    diagnosis = missing.diagnose(read_table(spark, data_dir, "survey_responses"))
    return diagnosis.select("column_name", "variable_type", "missing_pct", "severity")


def variable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the variable type of every column in purchases, stores and deliveries, including nested columns."""
    diagnoses = for_each_table(
        read_tables(spark, data_dir, ["purchases", "stores", "deliveries"]),
        missing.diagnose,
    )
    return diagnoses.select("table_name", "column_name", "variable_type")


def diagnosis_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade missingness per store to identify the sources of missing purchase data."""
    purchases = read_table(spark, data_dir, "purchases")
    return missing.grade_missingness_by_group(
        purchases, ["store_id"], ["buyer_id", *shop.SALE_SCHEMA.names]
    )


def disguised_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder values in purchases and survey responses, and regrade with them counted as missing."""
    return for_each_table(
        read_tables(spark, data_dir, ["purchases", "survey_responses"]),
        missing.disguised_missing,
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of survey questions is left unanswered."""
    return missing.missing_patterns(
        read_table(spark, data_dir, "survey_responses"), "response_id"
    )


def missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-occurrence of missing values for each pair of survey columns."""
    return missing.missing_pairs(read_table(spark, data_dir, "survey_responses"))


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (runs of consecutive missing readings) for each meter."""
    return series.missing_runs(
        read_table(spark, data_dir, "meter_readings"),
        "reading",
        "read_at",
        ["meter_id"],
    )


def time_coverage_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's active period, typical reading interval and coverage gaps."""
    return series.time_coverage(
        read_table(spark, data_dir, "meter_readings"), "read_at", ["meter_id"]
    )


def prune_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write survey responses without sparse or constant columns, and report which were dropped."""
    output_dir = output_dir or new_scratch_path(spark, "prune_columns")
    return cleaning.prune_columns(
        read_table(spark, data_dir, "survey_responses"), output_dir
    )


def impute_median_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing prices with the store's median and missing product categories with its mode."""
    output_dir = output_dir or new_scratch_path(spark, "impute_median_mode")
    purchases = read_table(spark, data_dir, "purchases")
    imputed_df = cleaning.impute(
        purchases, "purchase_id", ["precio", "categoria"], ["store_id"], output_dir
    )
    return imputed_df.select(
        "purchase_id", "precio", "precio_filled", "categoria", "categoria_filled"
    )
