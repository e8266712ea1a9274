"""Batch and streaming readers for input tables.

A data directory contains one ``<name>.parquet`` per table, which is either a file or a directory of files.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from colscope.sources.files import find_paths

SUFFIX = ".parquet"

# Reader options for each file format supported when reading a single table.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {"header": "true", "inferSchema": "true", "escape": '"'},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}{SUFFIX}"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the table names in a data directory."""
    return [
        path.rsplit("/", 1)[1].removesuffix(SUFFIX)
        for path in find_paths(spark, data_dir, f"*{SUFFIX}")
    ]


def read_path(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table using its embedded or inferred schema. CSV files must have a header line."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {list(FORMATS)}"
        )
    return spark.read.format(file_format).options(**FORMATS[file_format]).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_path(spark, table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables from a data directory into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving at a path as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # Spark's file stream source accepts a directory or a glob but not a single file, so convert the path to a glob.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
