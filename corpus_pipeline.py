"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns.

Null text is treated as empty, so the first stage filters it out. Rows with a null id are dropped, and the rest are
deduplicated by id. Extra columns pass through regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, sha2, try_divide

from colscope.llm.bpe import Codec, encode
from colscope.llm.common.inputs import deduplicate_by_id, resolve_tokenizer_path
from colscope.llm.exact_dedup import exact_duplicates
from colscope.llm.language import UNDETERMINED
from colscope.llm.near_duplicates import similarity_classes
from colscope.llm.queries import TOKENIZER, mix_by_words, predict_languages
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage
from colscope.sources.tables import read_table

# Minimum language probability required to keep a document. A single sentence is usually enough to reach it.
MIN_LANGUAGE_SCORE = 0.9


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or with too little text to identify the language confidently."""
    docs = deduplicate_by_id(docs)
    is_rejected = (col("lang_pred") == UNDETERMINED) | (
        col("score") < MIN_LANGUAGE_SCORE
    )
    return _exclude_docs(docs, predict_languages(docs).where(is_rejected))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, exact_duplicates(docs).where(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    clusters_df = similarity_classes(docs, count_links=False)
    return _exclude_docs(docs, clusters_df.where(col("class_id") != col("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture, emitting each zero, one or two times.

    Documents are never truncated. If a source's last sample exceeds its target, it is kept if at least half fits.
    """
    docs = deduplicate_by_id(docs)
    repeat_count = F.round(try_divide("taken", "size")).cast("int")
    sampled_df = mix_by_words(docs).documents.select(
        explode(array_repeat("doc_id", repeat_count)).alias("doc_id")
    )
    return join_group_stats(docs, sampled_df, ["doc_id"], "inner")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, the packed ``ids`` and the decoded text's SHA-256."""
    encoded_df = encode(docs, Codec(resolve_tokenizer_path(TOKENIZER)), decoded=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return join_group_stats(docs, excluded_df.select("doc_id"), ["doc_id"], "left_anti")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read back, so losing an executor
    requires recomputing at most part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), columnar=True).table
    return docs
