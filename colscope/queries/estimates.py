"""Fast, approximate profiling of purchases using sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from colscope.functions.numbers import percentage
from colscope.functions.times import period_start
from colscope.operators import sketches
from colscope.operators.profile import brief_profile
from colscope.operators.sampling import stratified_sample
from colscope.plans.staging import new_scratch_path
from colscope.sources.store import publish
from colscope.sources.tables import read_table


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile purchases in one pass, with approximate distinct counts and quartiles."""
    return sketches.approx_profile(read_table(spark, data_dir, "purchases"))


def approx_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price outlier fences per store and count the prices outside them."""
    return sketches.approx_outlier_summary(
        read_table(spark, data_dir, "purchases"), "precio", ["store_id"]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent stores, buyers, product categories and comments, using a 0.5% frequency threshold."""
    columns = ["store_id", "buyer_id", "categoria", "comentario"]
    return sketches.frequent_values(
        read_table(spark, data_dir, "purchases"), columns, share=0.005
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per store and month, and merge them to estimate distinct buyers at each rollup level."""
    output_dir = output_dir or new_scratch_path(spark, "buyer_sketches")
    purchases = read_table(spark, data_dir, "purchases").withColumn(
        "month", period_start(col("received_at"), "month")
    )
    sketch_df = publish(
        sketches.distinct_summaries(purchases, "buyer_id", ["store_id", "month"]),
        output_dir,
        "buyers",
    )
    return sketches.roll_up_distinct(sketch_df, {"store_id": "store", "month": "month"})


def sampled_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a weighted sample of 1,000 purchases per store and use it to estimate per-store price statistics."""
    output_dir = output_dir or new_scratch_path(spark, "sample")
    sample_df = stratified_sample(
        read_table(spark, data_dir, "purchases"),
        "purchase_id",
        ["store_id"],
        1000,
        seed,
    )
    published_df = publish(sample_df, output_dir, "sample")
    return brief_profile(
        published_df, ["precio"], ["store_id", "population_count"]
    ).select(
        "store_id",
        "population_count",
        col("row_count").alias("sample_count"),
        percentage(col("missing_count"), col("row_count")).alias("missing_pct"),
        "median",
    )
