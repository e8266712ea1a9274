"""Monitoring queries for purchases: persisted profiles, drift detection and validation."""

from pyspark.sql import DataFrame, SparkSession

from colscope.jobs.loads import DailyProfile, RunningMoments, split_by_quarter
from colscope.jobs.recipe import apply_recipe, write_recipe
from colscope.jobs.validation import write_baseline, validate_days
from colscope.jobs.versions import compare_versions, write_version
from colscope.operators import drift
from colscope.plans.staging import new_scratch_path, stage
from colscope.queries import shop
from colscope.sources.tables import read_table


def daily_profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily purchase profiles from quarterly batches and return the stored result."""
    output_dir = output_dir or new_scratch_path(spark, "daily_profile")
    daily_profile = DailyProfile(
        spark,
        output_dir,
        key="purchase_id",
        time="fecha",
        columns=shop.MONITORED_COLUMNS,
    )
    for quarter_start, batch_df in split_by_quarter(
        read_table(spark, data_dir, "purchases"), "received_at"
    ):
        daily_profile.add_load(batch_df, quarter_start.isoformat())
    return daily_profile.read()


def incremental_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running moments of purchase amounts after each quarterly batch, using stored summaries."""
    moments = RunningMoments(
        spark,
        output_dir or new_scratch_path(spark, "running_moments"),
        shop.AMOUNT_COLUMNS,
    )
    for quarter_start, batch_df in split_by_quarter(
        read_table(spark, data_dir, "purchases"), "received_at"
    ):
        moments.add_load(batch_df, quarter_start)
    return moments.history()


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile purchase amounts by month, with month-over-month changes."""
    return drift.monthly_drift(
        read_table(spark, data_dir, "purchases"), "received_at", shop.AMOUNT_COLUMNS
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appeared, disappeared or changed in relative frequency since the baseline period."""
    return drift.category_drift(
        read_table(spark, data_dir, "purchases"),
        shop.in_baseline(),
        shop.CATEGORY_COLUMNS,
    )


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from the baseline period for each purchase amount column."""
    return drift.distribution_distance(
        read_table(spark, data_dir, "purchases"),
        shop.in_baseline(),
        shop.AMOUNT_COLUMNS,
    )


def load_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline profile and validate each subsequent daily load against it."""
    output_dir = output_dir or new_scratch_path(spark, "load_validation")
    purchases = read_table(spark, data_dir, "purchases")
    write_baseline(
        purchases.where(shop.in_baseline()), shop.MONITORED_COLUMNS, output_dir
    )
    return validate_days(
        purchases.where(~shop.in_baseline()), "received_at", output_dir, output_dir
    )


def schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write profiles of the original and relaunched surveys, and list added, removed and changed columns."""
    output_dir = output_dir or new_scratch_path(spark, "schema_drift")
    versions = ("survey_responses", "survey_relaunch")
    for version in versions:
        write_version(read_table(spark, data_dir, version), version, output_dir)
    return compare_versions(spark, output_dir, *versions)


def cleaning_recipe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaning recipe fitted on the baseline period and apply it to subsequent purchases."""
    output_dir = output_dir or new_scratch_path(spark, "cleaning_recipe")
    purchases = read_table(spark, data_dir, "purchases")
    columns = ["precio", "cantidad", "satisfaccion", "categoria"]
    baseline_df = (
        purchases.where(shop.in_baseline()).select("purchase_id", *columns).distinct()
    )
    write_recipe(baseline_df, columns, "purchase_id", output_dir)
    post_baseline_df = stage(
        purchases.where(~shop.in_baseline()).distinct(), columnar=True
    ).table
    cleaned_df = apply_recipe(post_baseline_df, "purchase_id", output_dir, output_dir)
    return cleaned_df.select(
        "purchase_id", *columns, "filled_columns", "capped_columns"
    )
