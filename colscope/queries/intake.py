"""Ingestion checks for raw files, payloads, keys and change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from colscope.jobs import ingest
from colscope.jobs.merge import merge_changes
from colscope.operators import keys
from colscope.plans.parallel import union_all
from colscope.plans.staging import new_scratch_path
from colscope.queries import shop
from colscope.sources.tables import read_table, read_tables

CANDIDATE_KEYS = {
    "purchases": ["purchase_id"],
    "meter_readings": ["meter_id", "read_at"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}
# Child table -> (parent table, join key).
FOREIGN_KEYS = {
    "purchases": ("stores", "store_id"),
    "deliveries": ("purchases", "purchase_id"),
    "purchase_changes": ("purchases", "purchase_id"),
}


def csv_load_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load point-of-sale exports, quarantine invalid lines and profile the valid ones."""
    output_dir = output_dir or new_scratch_path(spark, "csv_load")
    stats = ingest.load_exports(
        spark,
        read_table(spark, data_dir, "export_lines"),
        shop.POS_EXPORT_LAYOUT,
        output_dir,
    )
    return stats.select(
        "column_name",
        "good_lines",
        "bad_lines",
        "missing_count",
        "distinct_count",
        "mean",
        "median",
    )


def csv_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each point-of-sale export file and accept or reject it."""
    output_dir = output_dir or new_scratch_path(spark, "csv_gate")
    return ingest.gate_exports(
        spark,
        read_table(spark, data_dir, "export_lines"),
        shop.POS_EXPORT_LAYOUT,
        output_dir,
    )


def json_key_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the keys in carrier JSON payloads and quarantine payloads that cannot be parsed."""
    output_dir = output_dir or new_scratch_path(spark, "json_keys")
    return ingest.profile_payloads(
        read_table(spark, data_dir, "deliveries"),
        "payload",
        ["delivery_id"],
        output_dir,
    )


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit three tables for exact duplicates and conflicting rows that share a candidate key."""
    return union_all(
        keys.audit_duplicates(read_table(spark, data_dir, name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in CANDIDATE_KEYS.items()
    )


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure join key coverage for three foreign key relationships."""
    tables = read_tables(spark, data_dir, ["stores", *FOREIGN_KEYS])
    return union_all(
        keys.key_coverage(tables[child], key, tables[parent], key).select(
            lit(child).alias("child_table"), "*"
        )
        for child, (parent, key) in FOREIGN_KEYS.items()
    )


def merged_table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into purchases and return the profiles before and after the merge."""
    output_dir = output_dir or new_scratch_path(spark, "merge")
    purchases, changes = read_tables(
        spark, data_dir, ["purchases", "purchase_changes"]
    ).values()
    profiles = merge_changes(purchases, changes, shop.PURCHASE_CHANGE_FEED, output_dir)
    return profiles.select(
        "stage",
        "column_name",
        "row_count",
        "missing_count",
        "distinct_count",
        "mean",
        "median",
    )
