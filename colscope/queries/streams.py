"""Streaming profile queries. Each processes all available files and returns its output table.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.tables import read_parquet_stream, read_table, table_path
from colscope.streaming import alerts, profiles
from colscope.streaming.counts import incremental_value_counts
from colscope.streaming.status import series_status
from colscope.streaming.tops import running_top_values


def _read_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "purchases"), shop.PURCHASES_SCHEMA
    )


def _read_meter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "meter_readings"), shop.METER_READINGS_SCHEMA
    )


def stream_column_diagnosis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current missingness severity and variable type of every purchases column."""
    output_dir = output_dir or new_scratch_path(spark, "stream_diagnosis")
    return profiles.running_diagnosis(
        _read_purchases_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_moments_by_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running price statistics per store, deduplicating purchases by ID."""
    output_dir = output_dir or new_scratch_path(spark, "stream_moments")
    job = profiles.running_moments(
        _read_purchases_stream(spark, data_dir),
        "purchase_id",
        "precio",
        ["store_id"],
        output_dir,
    )
    return job.catch_up().withColumnRenamed("row_count", "purchase_count")


def stream_top_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each store's current most frequent rating, product category and channel."""
    output_dir = output_dir or new_scratch_path(spark, "stream_top_values")
    job = running_top_values(
        _read_purchases_stream(spark, data_dir),
        shop.CATEGORY_COLUMNS,
        ["store_id"],
        "purchase_id",
        output_dir,
    )
    return job.catch_up().drop("first_seen")


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile meter readings per metric and day, updating the results when late data arrives."""
    output_dir = output_dir or new_scratch_path(spark, "stream_daily_profile")
    readings = _read_meter_stream(spark, data_dir)
    return profiles.running_daily_profile(
        readings, "reading", "read_at", ["metric"], output_dir
    ).catch_up()


def stream_approx_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return approximate price quartiles and outlier fences per channel, using compact state."""
    output_dir = output_dir or new_scratch_path(spark, "stream_quartiles")
    return profiles.running_quartiles(
        _read_purchases_stream(spark, data_dir), "precio", ["canal"], output_dir
    ).catch_up()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one alert per post-baseline purchase whose price is outside its store's baseline fences."""
    output_dir = output_dir or new_scratch_path(spark, "stream_alerts")
    fence_kwargs = {
        "key": "purchase_id",
        "column": "precio",
        "by": ["store_id"],
        "fences_dir": output_dir,
    }
    if not alerts.has_fences(spark, output_dir):
        alerts.write_fences(
            read_table(spark, data_dir, "purchases").where(shop.in_baseline()),
            **fence_kwargs
        )
    recent_purchases = _read_purchases_stream(spark, data_dir).where(
        ~shop.in_baseline()
    )
    return alerts.outlier_alerts(
        recent_purchases, **fence_kwargs, output_dir=output_dir, group_word="store"
    ).catch_up()


def stream_meter_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each meter's latest non-missing reading and the number of missing readings since."""
    output_dir = output_dir or new_scratch_path(spark, "stream_meter_status")
    job = series_status(
        _read_meter_stream(spark, data_dir),
        "reading",
        ["meter_id"],
        "read_at",
        "received_at",
        output_dir,
    )
    last_reading = col("last_value").alias("last_reading")
    return job.catch_up().select(
        "meter_id", "last_time", "last_present_time", last_reading, "missing_since"
    )


def stream_value_counts_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return value counts for quantity, rating and product category before and after applying the change feed."""
    output_dir = output_dir or new_scratch_path(spark, "stream_value_counts")
    changes = read_parquet_stream(
        spark, table_path(data_dir, "purchase_changes"), shop.PURCHASE_CHANGES_SCHEMA
    )
    feed = replace(
        shop.PURCHASE_CHANGE_FEED, values=("cantidad", "satisfaccion", "categoria")
    )
    counts = incremental_value_counts(
        read_table(spark, data_dir, "purchases"), changes, feed, output_dir
    ).catch_up()
    return counts.where((col("start_freq") > 0) | (col("end_freq") > 0))
