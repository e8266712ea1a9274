"""Central tendency, dispersion and distribution shape of numeric columns."""

from pyspark.sql import DataFrame, SparkSession

from colscope.operators import numeric, quantiles, shape
from colscope.operators.profile import brief_profile
from colscope.operators.rollup import rollup_summary
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import for_each_table
from colscope.plans.staging import stage
from colscope.queries import shop
from colscope.sources.tables import read_table


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fourteen exact summary statistics for price."""
    return numeric.numeric_summary(read_table(spark, data_dir, "purchases"), "precio")


def numeric_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price statistics per store."""
    return numeric.grouped_summary(
        read_table(spark, data_dir, "purchases"), "precio", ["store_id"]
    )


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median of purchase amounts. A large difference suggests a long tail."""
    stats = brief_profile(read_table(spark, data_dir, "purchases"), shop.AMOUNT_COLUMNS)
    return stats.select("column_name", "value_count", "mean", "median")


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary, interquartile range and outlier fences of purchase amounts."""
    return quantiles.quartile_summary(
        read_table(spark, data_dir, "purchases"), shop.AMOUNT_COLUMNS
    )


def dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, range, variance and standard deviation of numeric line item columns in one pass."""
    stats = shape.moment_profile(read_table(spark, data_dir, "lineitem"))
    return stats.select(
        "column_name",
        "value_count",
        "min_value",
        "max_value",
        "value_range",
        "variance",
        "stddev",
    )


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each numeric purchase column in one pass."""
    stats = shape.moment_profile(read_table(spark, data_dir, "purchases"))
    return stats.select("column_name", "value_count", "skewness", "skew_label")


def kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kurtosis of each numeric survey column in one pass."""
    stats = shape.moment_profile(read_table(spark, data_dir, "survey_responses"))
    return stats.select("column_name", "value_count", "kurtosis", "kurtosis_label")


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles for four monetary columns across three tables."""
    columns_by_table = {
        "purchases": ["precio", "descuento"],
        "events": ["value"],
        "lineitem": ["l_extendedprice"],
    }
    tables = {
        name: read_table(spark, data_dir, name).select(columns)
        for name, columns in columns_by_table.items()
    }
    return for_each_table(tables, quantiles.percentiles)


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each purchase by price."""
    prices = (
        read_table(spark, data_dir, "purchases")
        .select("purchase_id", "precio")
        .distinct()
    )
    return quantiles.percentile_ranks(stage(prices, columnar=True).table, "precio")


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each purchase amount column, with 20 equal-width bins plus separate outlier bins."""
    return numeric.histograms(
        read_table(spark, data_dir, "purchases"), shop.AMOUNT_COLUMNS
    )


def box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price by product category and channel."""
    return numeric.box_plots(
        read_table(spark, data_dir, "purchases"), "precio", ["categoria", "canal"]
    )


def weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity-weighted price statistics per channel."""
    return numeric.weighted_summary(
        read_table(spark, data_dir, "purchases"), "precio", "cantidad", ["canal"]
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and distinct buyer counts per town, per area and overall."""
    store_locations = read_table(spark, data_dir, "stores").select(
        "store_id", "area", "town"
    )
    purchases = join_group_stats(
        read_table(spark, data_dir, "purchases"), store_locations, ["store_id"]
    )
    rollup_df = rollup_summary(purchases, "precio", "buyer_id", ["area", "town"])
    return rollup_df.withColumnRenamed("distinct_count", "distinct_buyers")


def shape_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispersion statistics and distribution shape labels for each meter's readings."""
    return shape.shape_by_group(
        read_table(spark, data_dir, "meter_readings"), "reading", ["meter_id"]
    )


def skew_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a root or log transform reduces skewness in five numeric survey columns."""
    responses = read_table(spark, data_dir, "survey_responses")
    return shape.skew_transforms(
        responses, ["income", "spend", "visits", "duration_s", "score"]
    )


def symmetrizing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Box-Cox power that removes skewness from each of five numeric survey columns."""
    responses = read_table(spark, data_dir, "survey_responses")
    return shape.symmetrizing_power(
        responses, ["income", "spend", "spend_per_visit", "duration_s", "score"]
    )
