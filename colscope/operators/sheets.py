"""Batch profiling of many small spreadsheets, given as a table of columns and a table of their text cells.

``columns`` has one row per ``column_id``. ``cells`` has ``column_id``, ``row_no`` and ``cell``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from colscope.functions.columns import ColumnKind, resolve_fields, require_columns
from colscope.functions.labels import variable_type
from colscope.functions.text import (
    CLOCK_PATTERN,
    DATE_PATTERN,
    NUMBER_PATTERN,
    has_fraction,
    has_ordinal_keyword,
    try_parse,
)
from colscope.operators.frequencies import compute_frequencies
from colscope.operators.modes import summarize_frequencies
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage


def profile_sheets(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the inferred variable type, counts, most frequent value and median to each row of ``columns``.

    Cells are trimmed of spaces, and empty ones count as missing. A column is numeric or temporal only if
    every non-missing cell parses as a number, or as an ISO date with an optional time, respectively.
    """
    trimmed = cells.withColumn("cell", nullif(trim("cell"), lit("")))
    freq = compute_frequencies(
        trimmed,
        resolve_fields(trimmed, ["cell"], ColumnKind.CATEGORICAL),
        ["column_id"],
        "row_no",
    )
    text, (join_key, _) = col("text"), freq.keys
    freq = freq.with_table(
        freq.table.withColumn("value", try_parse(text, NUMBER_PATTERN, "double"))
    ).staged()

    timestamp = try_parse(text, f"{DATE_PATTERN}({CLOCK_PATTERN})?", "timestamp_ntz")
    counts = summarize_frequencies(
        freq,
        all_numbers=(F.min, text.isNull() | col("value").isNotNull()),
        all_times=(F.min, text.isNull() | timestamp.isNotNull()),
        all_whole=(F.min, ~has_fraction(text)),
        ordinal=(F.max, has_ordinal_keyword("text")),
    )
    stats = counts.join(quartiles(freq).select(*freq.keys, "median"), freq.keys, "left")

    kind = (
        when(coalesce("all_numbers", lit(True)), ColumnKind.NUMERIC.value)
        .when(col("all_times"), ColumnKind.TEMPORAL.value)
        .otherwise(ColumnKind.CATEGORICAL.value)
    )
    column_metadata = columns.select(
        col("column_id").alias(join_key), struct("*").alias("sheet_column")
    )
    return (
        column_metadata.join(stats, join_key, "left")
        .fillna(0, ["row_count", "missing_count", "distinct_count", "top_count"])
        .select(
            "sheet_column.*",
            variable_type(kind, col("all_whole"), col("ordinal")).alias(
                "variable_type"
            ),
            "row_count",
            "missing_count",
            "distinct_count",
            "top_value",
            "top_count",
            when(col("all_numbers"), col("median")).alias("median"),
        )
    )


def text_formats(cells: DataFrame) -> DataFrame:
    """Count the format patterns of each column's cells, to detect inconsistent formats and anomalous entries.

    ``cell_format`` masks the text, replacing each run of digits with ``9`` and each run of letters and combining
    marks with ``a``. ``example`` is the format's first cell. ``is_dominant`` marks the most frequent format, with
    ties broken by first occurrence. Null cells are excluded.
    """
    require_columns(cells, ["column_id", "row_no"])
    require_columns(cells, ["cell"], ColumnKind.CATEGORICAL)
    cell_format = regexp_replace(
        regexp_replace("cell", r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9"
    )
    formats = stage(
        cells.where(col("cell").isNotNull())
        .groupBy("column_id", "cell")
        .agg(count(lit(1)).alias("freq"), F.min("row_no").alias("row_no"))
        .groupBy("column_id", cell_format.alias("cell_format"))
        .agg(
            F.sum("freq").alias("freq"),
            count(lit(1)).alias("distinct_count"),
            F.min(struct("row_no", "cell")).alias("first"),
        )
    ).table
    sort_key = struct(
        (-col("freq")).alias("rarity"),
        "first.row_no",
        xxhash64("cell_format").alias("lot"),
    )
    totals = formats.groupBy("column_id").agg(
        F.sum("freq").alias("cells"), F.min(sort_key).alias("best")
    )
    return join_group_stats(formats, totals, ["column_id"], weight="cells").select(
        "column_id",
        "cell_format",
        "freq",
        "distinct_count",
        (100.0 * col("freq") / col("cells")).alias("share_pct"),
        col("first.cell").alias("example"),
        (sort_key == col("best")).alias("is_dominant"),
    )
