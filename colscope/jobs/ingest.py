"""Ingestion of delimited exports and JSON payloads. Malformed records are quarantined with their source metadata.

Each run overwrites the previous output unless a ``load`` name is given; loads with different names are appended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when

from colscope.functions.columns import ColumnNames, col, cols, require_columns
from colscope.functions.labels import HIGH_MISSING_PCT, severity
from colscope.functions.numbers import rounded_percentage
from colscope.operators.nested import (
    ALLOW_DUPLICATE_KEYS_CONF,
    json_key_profile,
    with_json_object,
)
from colscope.operators.profile import brief_profile
from colscope.plans.joins import join_group_stats
from colscope.plans.settings import session_options
from colscope.plans.staging import stage
from colscope.sources.exports import (
    BAD,
    GOOD,
    LINE_COLUMNS,
    SKIPPED,
    ExportLayout,
    parse_lines,
    read_export_files,
)
from colscope.sources.store import publish, publish_all


def _parse_source(
    spark: SparkSession, source: DataFrame | str, layout: ExportLayout
) -> DataFrame:
    """Parse a DataFrame of lines or a directory of files, and stage the result for reuse by all output tables."""
    lines_df = (
        source
        if isinstance(source, DataFrame)
        else read_export_files(spark, str(source))
    )
    lines_df = lines_df.select(*LINE_COLUMNS).withColumn(
        "line_no", F.col("line_no").cast("long")
    )
    return stage(parse_lines(lines_df, layout), columnar=True).table


def _select_valid_rows(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    return lines_df.where(F.col("status") == GOOD).select(
        "file_name", "line_no", *cols(layout.schema.names)
    )


def load_exports(
    spark: SparkSession,
    source: DataFrame | str,
    layout: ExportLayout,
    output_dir: str,
    load: str | None = None,
) -> DataFrame:
    """Write valid lines as typed ``rows`` and malformed lines to ``quarantine``, then profile the valid rows.

    ``source`` is a directory of files, or a DataFrame of ``file_name``, ``line_no`` and ``raw_line``. Returns the
    brief profile with ``good_lines``, ``bad_lines`` and ``skipped_lines``, which sum to the input line count.
    """
    lines_df = _parse_source(spark, source, layout)
    published_tables = publish_all(
        output_dir,
        load,
        rows=_select_valid_rows(lines_df, layout),
        quarantine=lines_df.where(F.col("status") == BAD).select(
            *LINE_COLUMNS, "reason"
        ),
    )
    status_counts = dict(lines_df.groupBy("status").count().collect())
    count_columns = {
        f"{status}_lines": lit(status_counts.get(status, 0)).cast("long")
        for status in (GOOD, BAD, SKIPPED)
    }
    return brief_profile(published_tables["rows"], layout.schema.names).withColumns(
        count_columns
    )


def gate_exports(
    spark: SparkSession,
    source: DataFrame | str,
    layout: ExportLayout,
    output_dir: str,
    load: str | None = None,
) -> DataFrame:
    """Accept or reject each file based on the percentage of its cells that are missing or on malformed lines.

    A file is accepted if it has a valid line and that percentage is below ``HIGH_MISSING_PCT``. Writes the valid
    lines of accepted files as typed ``rows``, their malformed lines to ``quarantine``, all lines of rejected
    files unchanged to ``held_back``, and the per-file results to ``verdicts``, which is returned.
    """
    lines_df = _parse_source(spark, source, layout)
    status = F.col("status")
    num_columns = len(layout.schema)
    null_count = sum(
        column.isNull().cast("int") for column in cols(layout.schema.names)
    )
    good_lines = F.col("good_lines")
    bad_lines = F.col("bad_lines")
    lost_pct = F.col("lost_pct")
    file_results = stage(
        lines_df.groupBy("file_name")
        .agg(
            count_if(status == GOOD).alias("good_lines"),
            count_if(status == BAD).alias("bad_lines"),
            F.sum(
                when(status == GOOD, null_count)
                .when(status == BAD, num_columns)
                .otherwise(0)
            ).alias("lost_cells"),
        )
        .withColumn(
            "lost_pct",
            rounded_percentage(
                F.col("lost_cells"), num_columns * (good_lines + bad_lines)
            ),
        )
        .withColumns(
            {
                "severity": severity(lost_pct),
                "accepted": (good_lines > 0) & (lost_pct < HIGH_MISSING_PCT),
            }
        )
    )
    flagged_df = join_group_stats(
        lines_df,
        file_results.table.select("file_name", "accepted"),
        ["file_name"],
        at_most=file_results.size,
    )
    accepted_df = flagged_df.where("accepted")
    return publish_all(
        output_dir,
        load,
        rows=_select_valid_rows(accepted_df, layout),
        quarantine=accepted_df.where(status == BAD).select(*LINE_COLUMNS, "reason"),
        held_back=flagged_df.where("NOT accepted").select(*LINE_COLUMNS),
        verdicts=file_results.table,
    )["verdicts"]


def profile_payloads(
    df: DataFrame, column: str, passthrough_columns: ColumnNames, output_dir: str
) -> DataFrame:
    """Profile the keys of a JSON column, and write payloads that are not JSON objects to ``quarantine``."""
    require_columns(df, [*passthrough_columns, column])
    payloads_df = df.select(*cols(passthrough_columns), col(column)).where(
        col(column).isNotNull()
    )
    with session_options(df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        invalid_df = (
            with_json_object(payloads_df, column, "_object")
            .where(F.col("_object").isNull())
            .drop("_object")
        )
        publish(invalid_df, output_dir, "quarantine")
    return json_key_profile(payloads_df, column)
