"""Input preparation for the corpus operators: null handling, deduplication, word counts and sampling."""

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from colscope.functions.columns import cols

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TOKENIZER_DIR = "TOKENIZER_DIR"

# Sending a batch to Python keeps several off-heap copies of it. Spark's default limit of 64 MiB suits narrow
# rows, which never reach it; text rows do, and then use hundreds of megabytes per core.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 2**21
# A vectored read fetches a whole column chunk at once. For local files it goes through an off-heap buffer that
# each reader thread retains. A text column chunk is about as large as its row group.
VECTORED_READS_OPTION = "parquet.hadoop.vectored.io.enabled"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set {TOKENIZER_DIR}")
    return os.path.join(directory, name)


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def configure_small_batches(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size and disable vectored reads, unless already set. Return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_OPTION, None) is None:
        conf.set(BATCH_BYTES_OPTION, TEXT_BATCH_BYTES)
    if all(
        conf.get(prefix + VECTORED_READS_OPTION, None) is None
        for prefix in ("", "spark.hadoop.")
    ):
        conf.set(VECTORED_READS_OPTION, "false")
    return df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return configure_small_batches(docs).select(
        col("doc_id").cast("long"), utf8_bytes("text")
    )


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row that sorts highest on the other orderable columns.

    The duplicate check reads only the key column. If there are no duplicates, no other columns are shuffled.
    """
    df = df.where(col(key).isNotNull())
    if not df.groupBy(key).count().where(col("count") > 1).count():
        return df
    orderable_cols = [
        name
        for name, data_type in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b", data_type)
    ]
    max_row = max_by(struct(*cols(df.columns)), struct(*cols(orderable_cols)))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so that task retries produce the same value."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / 2**53


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return a deterministic sample of about ``max_rows`` rows, never more, or all rows if within that limit."""
    random_value = deterministic_uniform(col(key), seed)
    return (
        df.where(random_value * df.count() < max_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )
