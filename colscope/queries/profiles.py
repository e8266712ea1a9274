"""Profiling queries for whole tables and specific column types."""

from pyspark.sql import DataFrame, SparkSession

from colscope.jobs.report import profile_catalog, write_report
from colscope.operators import associations, nested, numeric, profile, sheets
from colscope.plans.parallel import for_each_table
from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.store import publish
from colscope.sources.tables import read_table, read_tables, table_path


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full profile of every column in purchases."""
    return profile.profile(
        read_table(spark, data_dir, "purchases"), order_by="purchase_id"
    )


def profile_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full profile of the price column without reading unrelated columns."""
    return profile.profile(
        read_table(spark, data_dir, "purchases"), ["precio"], order_by="purchase_id"
    )


def profile_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full profile of the five sale columns per channel, for comparison across channels."""
    purchases = read_table(spark, data_dir, "purchases")
    return profile.profile(
        purchases, shop.SALE_SCHEMA.names, by=["canal"], order_by="purchase_id"
    )


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile report for the five sale columns and return its combined diagnosis and overview."""
    output_dir = output_dir or new_scratch_path(spark, "profile_report")
    path = table_path(data_dir, "purchases")
    return write_report(
        spark,
        path,
        "purchases",
        output_dir,
        expected=shop.SALE_SCHEMA,
        order_by="purchase_id",
    )


def profile_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile of survey responses with ``allow_wide`` enabled, and return its statistics."""
    responses = read_table(spark, data_dir, "survey_responses")
    profile_df = profile.profile(
        responses, order_by="response_id", allow_wide=True, top_for_numbers=True
    )
    return publish(
        profile_df,
        output_dir or new_scratch_path(spark, "profile_wide_table"),
        "profile",
    ).select(
        "column_name",
        "position",
        "row_count",
        "missing_count",
        "distinct_count",
        "top_count",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "mean",
        "stddev",
        "low_fence",
        "high_fence",
        "outlier_pct",
        "skewness",
        "kurtosis",
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return central tendency, dispersion, outliers and shape labels for each numeric line item column."""
    return numeric.numeric_profile(read_table(spark, data_dir, "lineitem"))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, distinct count and mode of the text columns in documents."""
    documents = read_table(spark, data_dir, "documents")
    return profile.categorical_profile(
        documents, ["text", "lang", "source"], order_by="doc_id"
    ).drop("mode_count")


def profile_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, span and mode of every date and timestamp column in three tables."""
    tables = read_tables(
        spark, data_dir, ["purchases", "meter_readings", "survey_responses"]
    )
    return for_each_table(tables, profile.temporal_profile)


def temporal_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of each temporal column in meter readings, using only its min and max."""
    return profile.temporal_extent(read_table(spark, data_dir, "meter_readings"))


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data types and basic counts for the columns in deliveries, and flag candidate keys."""
    return profile.column_counts(read_table(spark, data_dir, "deliveries"))


def nested_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each leaf field of the structs and arrays in deliveries as a separate column."""
    return nested.nested_profile(read_table(spark, data_dir, "deliveries"))


def sheet_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types and compute profiles for all uploaded spreadsheet columns in one batch."""
    columns = read_table(spark, data_dir, "sheet_columns").select(
        "column_id", "sheet_id"
    )
    return sheets.profile_sheets(columns, read_table(spark, data_dir, "sheet_cells"))


def text_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the text formats used in each uploaded spreadsheet column."""
    return sheets.text_formats(read_table(spark, data_dir, "sheet_cells"))


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each pair of numeric or text survey columns."""
    return associations.associations(read_table(spark, data_dir, "survey_responses"))


def catalog_profile_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile three of six tables, resume with the rest in a second run, and return the stored profiles."""
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    table_names = [
        "customer",
        "orders",
        "lineitem",
        "events",
        "purchases",
        "meter_readings",
    ]
    profile_catalog(spark, data_dir, output_dir, table_names[:3])
    return profile_catalog(spark, data_dir, output_dir, table_names)
