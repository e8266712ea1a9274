"""Streaming aggregation of the most frequent value and exact distinct count per group.

Spark's state store holds a count per value, and each micro-batch emits only the counts it updated. Counts never
decrease, so a group's new top value is either its previous top value or one of the updated values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    current_timestamp,
    explode,
    lit,
    struct,
    when,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    alias_group_columns,
    col,
    cols,
    resolve_fields,
    group_aliases,
    require_columns,
    restore_group_columns,
)
from colscope.operators.cells import cells, column_name, is_present
from colscope.plans.joins import filter_by_keys
from colscope.plans.staging import stage
from colscope.streaming.job import StreamJob
from colscope.streaming.tables import stream_table


def running_top_values(
    stream_df: DataFrame,
    columns: ColumnNames,
    by: ColumnNames,
    order_by: str,
    output_dir: str,
) -> StreamJob:
    """Upsert the counts and ``top_value`` of each column for every updated group.

    Ties are broken by the earliest ``order_by`` value, which is stored in ``first_seen``.
    """
    fields = resolve_fields(stream_df, columns, ColumnKind.CATEGORICAL)
    require_columns(stream_df, [order_by])
    keys = [*by, "column_name"]
    table = stream_table(stream_df.sparkSession, output_dir, "top_values", keys)

    # Count each cell under both its value and null, so the null row holds the group total.
    top_value = F.col("top_value")
    is_total = F.col("top_value").isNull()
    cells_df = cells(
        stream_df,
        fields,
        *alias_group_columns(stream_df, by),
        col(order_by).alias("first_seen"),
    )
    cells_df = cells_df.where(is_present()).withColumn(
        "top_value", explode(array("text", lit(None)))
    )
    # In a streaming query, current_timestamp() is the batch timestamp, even when the batch is replayed.
    cells_df = cells_df.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    value_counts_df = cells_df.groupBy(
        *group_aliases(by), "column_no", "top_value"
    ).agg(
        count(lit(1)).alias("top_count"),
        F.min("first_seen").alias("first_seen"),
        is_new.alias("is_new"),
    )
    candidates_df = value_counts_df.select(
        *restore_group_columns(by),
        column_name(fields),
        when(is_total, F.col("top_count")).alias("present_count"),
        (F.col("is_new") & ~is_total).cast("long").alias("distinct_count"),
        "top_value",
        "top_count",
        "first_seen",
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = stage(batch_df).table
        previous_df = filter_by_keys(
            table.read(before=label, schema=batch_df.schema),
            batch_df.where(is_total),
            keys,
        )
        previous_df = previous_df.drop("present_count")
        sort_key = struct(-F.col("top_count"), "first_seen", top_value, "top_count")
        merged_df = (
            batch_df.unionByName(previous_df, allowMissingColumns=True)
            .groupBy(*cols(keys))
            .agg(
                F.max("present_count").alias("present_count"),
                F.sum("distinct_count").alias("distinct_count"),
                F.min(when(~is_total, sort_key)).alias("top"),
            )
        )
        stat_columns = (
            "present_count",
            "distinct_count",
            "top.top_value",
            "top.top_count",
            "top.first_seen",
        )
        table.upsert(merged_df.select(*cols(keys), *stat_columns), label)

    return StreamJob(candidates_df, "update", table, upsert_batch, large_state=True)
