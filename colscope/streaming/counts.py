"""Frequency tables maintained incrementally from a change feed of inserts, updates and deletes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from colscope.functions.columns import as_text, col, cols, resolve_fields
from colscope.operators.changes import ChangeFeed
from colscope.plans.joins import filter_by_keys, split_hot_keys
from colscope.plans.parallel import run_in_parallel
from colscope.plans.staging import stage
from colscope.streaming.job import StreamJob
from colscope.streaming.tables import stream_table

_VALUE_KEY = ["column_name", "value"]
_COUNTS_SCHEMA = "column_name string, value string, start_freq bigint, end_freq bigint"


def _count_values(df: DataFrame, feed: ChangeFeed, weight: Column) -> DataFrame:
    """Sum ``weight`` into ``freq`` for each non-missing value in the feed's value columns."""
    entries = [
        struct(lit(field.name), as_text(field).alias("value"))
        for field in resolve_fields(df, feed.values)
    ]
    unpivoted_df = df.select(
        inline(array(*entries)).alias(*_VALUE_KEY), weight.alias("freq")
    )
    return (
        unpivoted_df.where(F.col("value").isNotNull())
        .groupBy(*_VALUE_KEY)
        .agg(F.sum("freq").alias("freq"))
    )


def _initial_snapshot(
    base_df: DataFrame, feed: ChangeFeed, null_version: Column
) -> DataFrame:
    """Return the distinct rows of ``base_df`` in the storage layout, using a single shuffle.

    The range partitioning used to write a stored table also co-locates duplicates, and deduplication reuses the
    sort that the write needs. Only hot keys are deduplicated before the shuffle.
    """
    columns = [feed.key, *feed.values]
    hot_key_df, remaining_df = split_hot_keys(
        base_df.select(*cols(columns)), [feed.key]
    )
    partitioned_df = remaining_df.unionByName(hot_key_df.distinct()).repartitionByRange(
        col(feed.key)
    )
    # The version struct forces a sort-based aggregation. A plain distinct() would add two hash tables to each task.
    return partitioned_df.withColumns(
        {"_version": null_version, "_deleted": lit(False)}
    ).dropDuplicates(columns)


def incremental_value_counts(
    base_df: DataFrame, changes: DataFrame, feed: ChangeFeed, output_dir: str
) -> StreamJob:
    """Count the values in ``base_df`` once, then update the counts with each micro-batch of ``changes``.

    ``value_counts`` holds each value's ``start_freq`` and ``end_freq``; both are 0 for a value that was added and
    later removed. Changes with an unknown operation are written to ``rejected_changes``. Rows of ``base_df`` with
    the same key are assumed to be duplicates.

    ``base_df`` is read only to seed the ``rows`` table, which stores each key's values and the version of its latest
    change, including deletes, so that a late-arriving older change has no effect. Each micro-batch reads and writes
    only the keys and values it affects.
    """
    spark = base_df.sparkSession
    counts_table = stream_table(spark, output_dir, "value_counts", _VALUE_KEY)
    state_table = stream_table(spark, output_dir, "rows", [feed.key])
    rejected_table = stream_table(spark, output_dir, "rejected_changes")
    if not counts_table.commits():
        null_version = lit(None).cast(
            feed.deciding(changes).schema["_version"].dataType
        )
        snapshot = _initial_snapshot(base_df, feed, null_version)
        initial_counts = _count_values(
            state_table.replace(snapshot.to(feed.deciding(changes).schema), "start"),
            feed,
            lit(1),
        )
        counts_table.replace(
            initial_counts.selectExpr(
                *_VALUE_KEY, "freq AS start_freq", "freq AS end_freq"
            ),
            "start",
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        latest_changes = stage(feed.deciding(batch_df)).table
        previous_state = filter_by_keys(
            state_table.read(before=label, schema=latest_changes.schema),
            latest_changes,
            [feed.key],
        )

        # Rows from the initial snapshot have a null version, so their state sorts before that of any change.
        state = struct("_version", "_deleted", *cols(feed.values))
        versions = previous_state.select(
            col(feed.key), state.alias("_old")
        ).unionByName(
            latest_changes.select(col(feed.key), state.alias("_new")),
            allowMissingColumns=True,
        )
        state_pairs = versions.groupBy(col(feed.key)).agg(
            F.max("_old").alias("_old"), F.max("_new").alias("_new")
        )
        old_version = F.col("_old._version")
        transitions = stage(
            state_pairs.where(
                old_version.isNull() | (F.col("_new._version") > old_version)
            )
        ).table

        retractions = transitions.select("_old.*", lit(-1).alias("_step"))
        additions = transitions.select("_new.*", lit(1).alias("_step"))
        deltas = _count_values(
            retractions.unionByName(additions).where("NOT _deleted"),
            feed,
            F.col("_step"),
        )
        deltas = stage(deltas.where(F.col("freq") != 0)).table
        updated_counts = (
            deltas.join(
                filter_by_keys(
                    counts_table.read(before=label, schema=_COUNTS_SCHEMA),
                    deltas,
                    _VALUE_KEY,
                ),
                _VALUE_KEY,
                "left",
            )
            .fillna(0, ["start_freq", "end_freq"])
            .select(
                *_VALUE_KEY,
                "start_freq",
                (F.col("end_freq") + F.col("freq")).alias("end_freq")
            )
        )
        run_in_parallel(
            spark,
            partial(counts_table.upsert, updated_counts, label),
            partial(
                state_table.upsert, transitions.select(col(feed.key), "_new.*"), label
            ),
            partial(rejected_table.append, feed.rejected(batch_df), label),
        )

    return StreamJob(changes, "append", counts_table, write_batch)
