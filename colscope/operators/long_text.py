"""Restore the full text of each column's mode after long strings were replaced by tokens for counting.

A column of documents is nearly unique, so its frequency table would be as large as the column. Tokens keep it
small, and only the candidates for each column's mode are read again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, substring, when

from colscope.functions.text import TOKEN_PREFIX_LENGTH, is_long_text, column_as_token
from colscope.operators.cells import cells, lookup_by_column
from colscope.operators.frequencies import Frequencies
from colscope.plans.joins import join_group_stats, filter_by_keys
from colscope.plans.staging import stage


def restore_top_values(
    modes: DataFrame, freq: Frequencies, df: DataFrame, order_by: str | None
) -> DataFrame:
    """Set each ``top_value`` to the string that would be selected without tokens. ``modes`` has one row per field.

    Tokens preserve sort order only for the prefix, so all values that tie with the top value and share its prefix
    are candidates, and the smallest full string is selected. With ``order_by``, only the rows in which the
    candidates first appear are read.
    """
    num_columns = len(freq.fields)
    prefix = substring("text", 1, TOKEN_PREFIX_LENGTH)
    modes = stage(modes).table
    top_value = col("top_value")
    needs_lookup = (length(top_value) >= TOKEN_PREFIX_LENGTH) & (
        is_long_text(top_value) | (col("mode_count") > 1)
    )
    mode_rows = sorted(
        modes.select(
            "column_no", when(needs_lookup, top_value).alias("text"), "mode_count"
        ).collect()
    )
    if not any(row.text for row in mode_rows):
        return modes

    if order_by is not None:
        df = filter_by_keys(
            df,
            modes.where(needs_lookup).select(col("first_seen").alias(order_by)),
            [order_by],
        )
    prefix_matches = prefix == lookup_by_column(
        [row.text and row.text[:TOKEN_PREFIX_LENGTH] for row in mode_rows]
    )
    texts = cells(df, freq.fields).where(prefix_matches)
    texts = texts.select(
        "column_no", column_as_token("text").alias("text"), col("text").alias("whole")
    )
    if any(row.text and row.mode_count > 1 for row in mode_rows):
        ranks = modes.select("column_no", col("top_count").alias("freq"), "first_seen")
        candidates = join_group_stats(
            freq.table.where(prefix_matches),
            ranks,
            ranks.columns,
            "left_semi",
            at_most=num_columns,
        )
        matches = join_group_stats(
            texts, candidates, ["column_no", "text"], "left_semi", weight="freq"
        )
    else:
        matches = texts.where(
            col("text") == lookup_by_column([row.text for row in mode_rows])
        )
    full_values = matches.groupBy("column_no").agg(F.min("whole").alias("whole"))
    restored = join_group_stats(modes, full_values, ["column_no"], at_most=num_columns)
    return restored.withColumn("top_value", coalesce("whole", "top_value")).drop(
        "whole"
    )
