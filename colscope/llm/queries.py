"""Predefined queries over a corpus directory containing ``documents``, ``pages`` and ``embeddings``.

Each takes a Spark session and the directory, and applies one operator with production settings to a whole table.
Vocabulary files are read from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from colscope.llm.bpe import Codec, encode
from colscope.llm.common.inputs import resolve_tokenizer_path, word_count
from colscope.llm.exact_dedup import exact_duplicates
from colscope.llm.extraction import extract_main_text, fit_labeller
from colscope.llm.language import Vocabulary, fit_languages, identify_languages
from colscope.llm.mixing import Mixture, mix_sources, assign_cyclic_weights
from colscope.llm.near_duplicates import similarity_classes
from colscope.llm.neighbours import build_index, nearest_neighbours
from colscope.llm.substrings import remove_repeats
from colscope.llm.token_counts import length_histogram
from colscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SHARE = 1.5
MOST_EPOCHS = 2
# 1-in-N sampling rates for documents held out from language classifier training and for vectors used as queries.
HELD_OUT_ONE_IN, QUERY_ONE_IN = 5, 50


def equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. It expects views named after the tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return a predicate for documents held out from training to measure the language classifier's accuracy."""
    return crc32(col("doc_id").cast("string")) % HELD_OUT_ONE_IN == 0


def predict_languages(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return identify_languages(
        docs, fit_languages(docs.where(~is_held_out()), vocabulary)
    )


def mix_by_words(docs: DataFrame) -> Mixture:
    """Build the default source mixture, using word count as the document size."""
    doc_sizes = docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    return mix_sources(
        doc_sizes,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIXTURE_SHARE,
        MOST_EPOCHS,
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, for 5-word shingles and similarity >= 0.8."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with totals, cumulative shares and truncated totals."""
    return length_histogram(
        read_table(spark, data_dir, "documents"),
        Codec(resolve_tokenizer_path(TOKENIZER, tokenizer_dir)),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    codec = Codec(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return encode(read_table(spark, data_dir, "documents"), codec, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions = predict_languages(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture."""
    documents = mix_by_words(read_table(spark, data_dir, "documents")).documents
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % QUERY_ONE_IN == 0), count=5
    )
