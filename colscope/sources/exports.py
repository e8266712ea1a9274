"""Strict line-by-line parsing of delimited text exports, so that every line is accounted for.

Spark's CSV reader is too permissive for this: it parses ``1e3`` and ``+5`` as numbers, and cannot report
the file and line number of a rejected record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from colscope.functions.columns import col, require_columns
from colscope.functions.text import (
    CLOCK_PATTERN,
    DATE_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    try_parse,
)
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage

LINE_COLUMNS = ("file_name", "line_no", "raw_line")
GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Regex that a field of each type must match. String fields are not validated.
FIELD_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": NUMBER_PATTERN,
    "timestamp_ntz": DATE_PATTERN + CLOCK_PATTERN,
}


@dataclass(frozen=True)
class ExportLayout:
    """Layout of a delimited export with unquoted fields and a header listing the schema's field names."""

    schema: StructType
    delimiter: str = ";"
    missing: tuple[str, ...] = ("", "NA", "NaN")

    def __post_init__(self) -> None:
        supported_types = ("string", *FIELD_PATTERNS)
        if unsupported := [
            field.simpleString()
            for field in self.schema
            if field.dataType.simpleString() not in supported_types
        ]:
            raise TypeError(
                f"export fields must be one of {supported_types}, got {unsupported}"
            )
        if reserved_names := {name.lower() for name in self.schema.names} & {
            *LINE_COLUMNS,
            "status",
            "reason",
        }:
            raise ValueError(
                f"these names describe the lines and cannot be fields: {sorted(reserved_names)}"
            )

    @property
    def header(self) -> str:
        """The expected header line."""
        return self.delimiter.join(self.schema.names)


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the lines of all files in a directory, numbered from 1 within each file.

    A large file is split across tasks. Each task numbers the lines of its own block, and the cumulative
    line counts of the blocks provide the offsets.
    """
    lines = spark.read.text(export_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_line"),
    )
    lines = stage(lines).table
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(count(lit(1)).alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_path",
            "block",
            (cumulative_line_count - F.col("last_serial")).alias("offset"),
        )
    )
    encoded_name = replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    return join_group_stats(lines, block_offsets, ["file_path", "block"]).select(
        url_decode(encoded_name).alias("file_name"),
        (F.col("serial") + F.col("offset")).alias("line_no"),
        "raw_line",
    )


def parse_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each line into typed fields, adding a ``status`` and, for bad lines, the first failure ``reason``.

    Empty lines and headers are skipped. Fields are trimmed of spaces, and their values are valid only in good lines.
    """
    require_columns(lines, LINE_COLUMNS)
    raw_line = F.col("raw_line")
    parts = F.col("_parts")
    is_skipped = raw_line.isNull() | raw_line.isin("", layout.header)
    indexed_fields = list(enumerate(layout.schema))

    def extract_field_text(index: int) -> Column:
        text = trim(get(parts, index))
        return when(~text.isin(*layout.missing), text)

    def parse_field(index: int, field: StructField) -> Column:
        text = F.col(f"_text{index}")
        type_name = field.dataType.simpleString()
        return (
            try_parse(text, FIELD_PATTERNS[type_name], type_name)
            if type_name in FIELD_PATTERNS
            else text
        )

    reason = when(is_skipped, None).when(
        size(parts) != len(indexed_fields),
        format_string(f"expected {len(indexed_fields)} fields, found %d", size(parts)),
    )
    for index, field in indexed_fields:
        parse_failed = F.col(f"_text{index}").isNotNull() & col(field.name).isNull()
        reason = reason.when(
            parse_failed, f"{field.name} is not a {field.dataType.simpleString()}"
        )

    return (
        lines.withColumn(
            "_parts",
            split(
                raw_line,
                "".join(c if c.isalnum() else f"\\{c}" for c in layout.delimiter),
            ),
        )
        .withColumns(
            {f"_text{index}": extract_field_text(index) for index, _ in indexed_fields}
        )
        .withColumns(
            {field.name: parse_field(index, field) for index, field in indexed_fields}
        )
        .withColumn("reason", reason)
        .withColumn(
            "status",
            when(is_skipped, SKIPPED)
            .when(F.col("reason").isNull(), GOOD)
            .otherwise(BAD),
        )
        .drop("_parts", *(f"_text{index}" for index, _ in indexed_fields))
    )
