"""Streaming alerts for values outside the outlier fences computed from their group's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_number,
    col,
    cols,
    resolve_fields,
    require_columns,
)
from colscope.functions.numbers import outlier_side
from colscope.operators.frequencies import compute_frequencies
from colscope.operators.outliers import collect_fences, outlier_side_and_fence
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import join_group_stats
from colscope.sources.store import output_table, publish_all, read_output
from colscope.streaming.copies import deduplicate_stream
from colscope.streaming.job import StreamJob
from colscope.streaming.tables import stream_table


def write_fences(
    history: DataFrame, key: str, column: str, by: ColumnNames, fences_dir: str
) -> None:
    """Write the ``group_fences`` and ``overall_fences`` of a column's finite values, counting each ``key`` once.

    Rows with a null grouping column contribute only to the overall fences.
    """
    require_columns(history, [key, *by])
    fields = resolve_fields(history, [column], ColumnKind.NUMERIC)
    frequencies = (
        compute_frequencies(
            history.select(*cols([key, column, *by])).distinct(), fields, by
        )
        .finite()
        .staged()
    )
    group_freqs = frequencies.in_groups()
    overall_freqs = frequencies.overall()
    stat_columns = ("value_count", "low_fence", "high_fence")
    publish_all(
        fences_dir,
        group_fences=group_freqs.named(quartiles(group_freqs), *stat_columns),
        overall_fences=overall_freqs.named(quartiles(overall_freqs), *stat_columns),
    )


def has_fences(spark: SparkSession, fences_dir: str) -> bool:
    """Return whether ``write_fences`` has completed for this directory."""
    return all(
        output_table(spark, fences_dir, name).commits()
        for name in ("group_fences", "overall_fences")
    )


def outlier_alerts(
    rows: DataFrame,
    key: str,
    column: str,
    by: ColumnNames,
    fences_dir: str,
    output_dir: str,
    group_word: str = "group",
) -> StreamJob:
    """Append one alert per ``key`` whose value is outside the stored fences.

    Groups with history use their own fences, with ``basis`` set to ``group_word``. Other rows fall back to the
    overall fences, with ``basis`` set to ``all``. Deduplication runs after the outlier filter, so the state
    holds only alerted keys.
    """
    spark = rows.sparkSession
    (field,) = resolve_fields(rows, [column], ColumnKind.NUMERIC)
    stored_fences = read_output(spark, fences_dir, "group_fences")
    group_fences = stored_fences.select(
        *cols(by), "value_count", struct("low_fence", "high_fence").alias("_fences")
    )
    overall_side, _ = outlier_side_and_fence(
        field, collect_fences(read_output(spark, fences_dir, "overall_fences"))
    )
    group_side = outlier_side(
        as_number(field), F.col("_fences.low_fence"), F.col("_fences.high_fence")
    )

    has_history = F.col("_fences").isNotNull()
    classified_df = join_group_stats(
        rows, group_fences, by, at_most=stored_fences.count(), weight="value_count"
    ).select(
        col(key),
        *cols(by),
        col(column),
        when(has_history, group_side).otherwise(overall_side).alias("side"),
        when(has_history, group_word).otherwise("all").alias("basis"),
    )
    table = stream_table(spark, output_dir, "alerts")
    alerts = deduplicate_stream(classified_df.where(F.col("side").isNotNull()), key)
    return StreamJob(alerts, "append", table, table.append, large_state=True)
