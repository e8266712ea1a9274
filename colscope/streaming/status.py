"""Track each series' latest non-missing value and trailing run of missing values over an out-of-order stream.

A late-arriving value can shorten the run at any point, so the timestamps of all missing values after the latest
non-missing one must be retained. They are stored as table rows rather than as a list in a single state record,
so a series with an unbounded run of missing values is distributed across tasks like any other data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, when

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_timestamp_ntz,
    as_number,
    col,
    cols,
    resolve_fields,
    require_columns,
)
from colscope.plans.joins import join_group_stats, null_safe_join, filter_by_keys
from colscope.plans.staging import stage
from colscope.streaming.job import StreamJob
from colscope.streaming.tables import stream_table

# Fields of a non-missing observation, in the sort order used to select the latest one.
_LAST_PRESENT = ("last_present_time", "last_arrival", "last_value")


def series_status(
    df: DataFrame,
    column: str,
    by: ColumnNames,
    time_column: str,
    arrival_column: str,
    output_dir: str,
) -> StreamJob:
    """Upsert the status of each series that appears in a micro-batch.

    ``last_value`` is the last non-missing value to arrive for ``last_present_time``; ties go to the greatest value.
    ``missing_since`` counts the distinct timestamps after it, up to ``last_time``. Each micro-batch reads stored rows
    only for its own series, and writes only their status and the timestamps of its own missing values. Output files
    are range-partitioned by series, so lookups can skip unrelated files.
    """
    spark = df.sparkSession
    (field,) = resolve_fields(df, [column], ColumnKind.NUMERIC)
    (time_field,) = resolve_fields(df, [time_column], ColumnKind.TEMPORAL)
    require_columns(df, [*by, arrival_column])
    status_table = stream_table(spark, output_dir, "status", by)
    missing_times_table = stream_table(
        spark, output_dir, "lost_times", [*by, "lost_time"]
    )

    event_time = as_timestamp_ntz(time_field)
    value = as_number(field)
    non_missing_exprs = (
        when(value.isNotNull(), expr)
        for expr in (event_time, col(arrival_column), value)
    )
    observations = df.where(event_time.isNotNull()).select(
        *cols(by),
        event_time.alias("last_time"),
        *(expr.alias(name) for expr, name in zip(non_missing_exprs, _LAST_PRESENT))
    )

    def filter_trailing_missing(
        times: DataFrame, statuses: DataFrame, max_series: int | None = None
    ) -> DataFrame:
        times = join_group_stats(
            times,
            statuses.select(*cols(by), "last_present_time"),
            by,
            at_most=max_series,
        )
        is_superseded = (F.col("lost_time") <= F.col("last_present_time")).eqNullSafe(
            True
        )
        return times.where(~is_superseded).drop("last_present_time")

    def get_latest_per_series(observations_df: DataFrame) -> DataFrame:
        aggs = F.max("last_time").alias("last_time"), F.max(
            struct(*_LAST_PRESENT)
        ).alias("_last")
        return (
            observations_df.groupBy(*cols(by))
            .agg(*aggs)
            .select(*cols(by), "last_time", "_last.*")
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        previous_status = status_table.read(before=label, schema=batch_df.schema)
        batch_latest = stage(get_latest_per_series(batch_df))
        merged_status = stage(
            get_latest_per_series(
                batch_latest.table.unionByName(
                    filter_by_keys(previous_status, batch_latest.table, by)
                )
            )
        ).table

        def drop_superseded(times: DataFrame) -> DataFrame:
            return filter_trailing_missing(
                times,
                filter_by_keys(
                    previous_status, stage(times.select(*cols(by)).distinct()).table, by
                ),
            )

        missing_times = batch_df.where(F.col("last_value").isNull()).select(
            *cols(by), F.col("last_time").alias("lost_time")
        )
        new_missing_times = filter_trailing_missing(
            missing_times, merged_status, batch_latest.size
        ).distinct()
        missing_times_table.append(
            new_missing_times.repartitionByRange(*cols(missing_times_table.keys)),
            label,
            keep=drop_superseded,
        )
        missing_times = filter_trailing_missing(
            filter_by_keys(
                missing_times_table.read(schema=missing_times.schema), merged_status, by
            ),
            merged_status,
            batch_latest.size,
        )
        missing_counts = missing_times.groupBy(*cols(by)).agg(
            count(lit(1)).alias("missing_since")
        )
        statuses = null_safe_join(merged_status, missing_counts, by).fillna(
            {"missing_since": 0}
        )
        status_table.upsert(statuses.repartitionByRange(*cols(by)), label)

    return StreamJob(observations, "append", status_table, write_batch)
