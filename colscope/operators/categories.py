"""Text column profiling: ordinal keywords, spelling variants, lengths and ordinal distributions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode_outer,
    inline,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    trim,
    try_divide,
    when,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_text,
    cols,
    resolve_fields,
)
from colscope.functions.text import (
    ORDINAL_KEYWORDS,
    normalize_nfc,
    contains_keyword,
    is_ascii,
    normalize_text,
    column_as_token,
)
from colscope.operators.cells import (
    cells,
    column_name,
    is_present,
    add_placeholder_rows,
)
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import null_safe_join
from colscope.plans.staging import stage


def ordinal_evidence(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Explain why columns are classified as ordinal, with one row per column and matched keyword.

    ``whole_rows`` counts exact matches. If it is 0, the keyword only matched as a substring ("low" in "yellow"),
    which indicates a false positive. Only matching values are shuffled, with long strings replaced by tokens.
    """
    fields = resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    lowered = col("lowered")
    matched_keywords = F.filter(
        lit(list(ORDINAL_KEYWORDS)), lambda keyword: lowered.contains(keyword)
    )
    return (
        cells(df, fields)
        .withColumn("lowered", lower("text"))
        .withColumn("keywords", when(contains_keyword(lowered), matched_keywords))
        .withColumn("token", when(col("keywords").isNotNull(), column_as_token("text")))
        .withColumn("keyword", explode_outer("keywords"))
        .where(col("keyword").isNotNull())
        .groupBy("column_no", "keyword", "token")
        .agg(
            F.count(lit(1)).alias("freq"),
            count_if(trim(lowered) == col("keyword")).alias("whole"),
        )
        .groupBy(column_name(fields), "keyword")
        .agg(
            F.sum("freq").alias("hit_rows"),
            F.count(lit(1)).alias("hit_values"),
            F.sum("whole").alias("whole_rows"),
        )
    )


def spelling_variants(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Find values that differ only in case, leading or trailing spaces, or Unicode normalization form.

    ``canonical`` is the most frequent spelling, with ties going to the smallest by code point. Normalization
    runs after aggregation, so each distinct value is normalized only once.
    """
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    ).where(is_present())
    normalized = normalize_nfc(normalize_text(col("text"))).alias("folded")
    spellings = stage(freq.table.select("column_no", "text", "freq", normalized))
    variant_groups = (
        spellings.table.groupBy("column_no", "folded")
        .agg(
            min_by("text", struct(-col("freq"), "text")).alias("canonical"),
            F.sum("freq").alias("folded_freq"),
            F.count(lit(1)).alias("spellings"),
        )
        .where(col("spellings") > 1)
    )
    variants = spellings.table.join(variant_groups, ["column_no", "folded"])
    return freq.named(
        variants,
        col("text").alias("value"),
        "folded",
        "canonical",
        "freq",
        "folded_freq",
    )


def text_lengths(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Summarise each text column's lengths in code points, and count blank, padded and non-ASCII values.

    Only the lengths are shuffled, not the strings.
    """
    fields = resolve_fields(df, columns, ColumnKind.CATEGORICAL)
    text, length = col("text"), col("value")
    trimmed_bytes = octet_length(trim(text))
    checks = {
        "blank_count": trimmed_bytes == 0,
        "padded_count": (trimmed_bytes > 0) & (trimmed_bytes < octet_length(text)),
        "non_ascii_count": ~is_ascii(text),
    }
    length_counts = (
        cells(df, fields)
        .where(text.isNotNull())
        .groupBy("column_no", F.length(text).cast("double").alias("value"))
        .agg(
            F.count(lit(1)).alias("freq"),
            *(count_if(check).alias(name) for name, check in checks.items()),
        )
    )
    freq = Frequencies(add_placeholder_rows(length_counts, fields), fields).staged()
    totals = freq.table.groupBy(*freq.keys).agg(
        F.sum("freq").alias("present_count"),
        try_divide(F.sum(length * col("freq")), F.sum("freq")).alias("mean_length"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in checks),
    )
    return freq.named(
        null_safe_join(totals, quartiles(freq), freq.keys),
        "present_count",
        col("min_value").cast("int").alias("min_length"),
        col("max_value").cast("int").alias("max_length"),
        "mean_length",
        col("median").alias("median_length"),
        *checks,
    )


def ordinal_distribution(
    df: DataFrame, column: str, levels: Sequence[str], by: ColumnNames = ()
) -> DataFrame:
    """Compute each group's distribution over an ordinal scale, with cumulative percentages and the median level.

    ``levels`` are lowercase labels in ascending order. Matching ignores case and leading or trailing spaces, and
    unmatched values are excluded. A group with at least one match gets a row for every level.
    """
    if not levels or len(set(levels)) < len(levels):
        raise ValueError("a scale needs one or more distinct levels")
    (field,) = resolve_fields(df, [column], ColumnKind.CATEGORICAL)
    rating = col("_rating")
    group_counts = (
        df.select(*cols(by), normalize_text(as_text(field)).alias("_rating"))
        .groupBy(*cols(by))
        .agg(array(*(count_if(rating == level) for level in levels)).alias("_counts"))
    )
    counts = [col("_counts")[index] for index in range(len(levels))]
    cumulative_counts = list(accumulate(counts))
    total = cumulative_counts[-1]
    level_structs = [
        struct(
            lit(level_no).alias("level_no"),
            lit(level).alias("level"),
            count.alias("freq"),
            try_divide(100.0 * cumulative_count, total).alias("cumulative_pct"),
            (
                (2 * cumulative_count >= total)
                & (2 * (cumulative_count - count) < total)
            ).alias("is_median"),
        )
        for level_no, (level, count, cumulative_count) in enumerate(
            zip(levels, counts, cumulative_counts), 1
        )
    ]
    return group_counts.where(total > 0).select(
        *cols(by), inline(array(*level_structs))
    )
