"""The most frequent values of columns: modes, top-N values and complete frequency tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    resolve_fields,
    group_aliases,
    kind_of,
)
from colscope.functions.labels import MOST_LISTED_MODES, mode_label
from colscope.functions.numbers import rounded_percentage
from colscope.operators.cells import SLOT_TYPES, is_present
from colscope.operators.frequencies import (
    Frequencies,
    base_counts,
    compute_frequencies,
    present_freq,
)
from colscope.plans.joins import join_group_stats, null_safe_join
from colscope.plans.ordered import top_n_per_group

# Break frequency ties by first occurrence, then by smallest value.
TIE_BREAK_COLUMNS = ("first_seen", *SLOT_TYPES)

MinMaxAggregate = tuple[Callable[[Column], Column], Column]


def summarize_frequencies(
    freq: Frequencies, top_value_agg: Column | None = None, **extremes: MinMaxAggregate
) -> DataFrame:
    """Compute each group's base counts, ``top_count``, ``mode_count`` and ``top_value`` in one scan.

    Values are grouped by frequency first, so modes can be counted without a join.
    ``extremes`` adds aggregates, each given as ``F.min`` or ``F.max`` and the expression to apply it to.
    Breaking ties by ``TIE_BREAK_COLUMNS`` requires a sort; pass ``top_value_agg`` to use a cheaper aggregate,
    a struct whose fields replace ``top_value``.
    """
    # For a single unstaged column, column_no is a literal. Grouping by it makes Spark re-sort for every aggregation.
    omit_column_key = (
        bool(freq.by) and len(freq.fields) == 1 and freq.count_rows is None
    )
    keys = group_aliases(freq.by) if omit_column_key else freq.keys
    stats_by_freq = freq.table.groupBy(*keys, present_freq().alias("tier")).agg(
        F.sum("freq").alias("cells"),
        count_if(is_present()).alias("members"),
        (
            F.min(struct(*TIE_BREAK_COLUMNS))
            if top_value_agg is None
            else top_value_agg
        ).alias("leader"),
        *(
            agg_func(expression).alias(name)
            for name, (agg_func, expression) in extremes.items()
        ),
    )
    present_count = F.sum(col("tier") * col("members"))
    group_stats = stats_by_freq.groupBy(*keys).agg(
        F.sum("cells").alias("row_count"),
        present_count.alias("present_count"),
        (F.sum("cells") - present_count).alias("missing_count"),
        F.sum("members").alias("distinct_count"),
        F.max("tier").alias("top_count"),
        max_by("members", "tier").alias("mode_count"),
        max_by("leader", "tier").alias("leader"),
        *(agg_func(col(name)).alias(name) for name, (agg_func, _) in extremes.items()),
    )
    if omit_column_key:
        group_stats = group_stats.withColumn("column_no", lit(1))
    group_stats = group_stats.select("*", "leader.*").drop("leader")
    return (
        group_stats.withColumn("top_value", freq.rendered())
        if top_value_agg is None
        else group_stats
    )


def compute_modes(freq: Frequencies, **extremes: MinMaxAggregate) -> DataFrame:
    """Compute the ``summarize_frequencies`` statistics and ``mode_label`` in two scans, without sorting the table.

    Every value of a unique column is a mode, so modes are counted first and listed only if there are few.
    """
    freq = freq.staged()
    summary = summarize_frequencies(
        freq, struct(F.min("first_seen").alias("first_mode_seen")), **extremes
    )
    has_few_modes = col("mode_count") <= MOST_LISTED_MODES
    is_first_seen = col("first_seen").eqNullSafe(col("first_mode_seen"))
    candidates = freq.beside(summary).where(
        (present_freq() == col("top_count")) & (has_few_modes | is_first_seen)
    )
    mode_entry = struct(*TIE_BREAK_COLUMNS, freq.rendered().alias("label"))
    summary_columns = summary.drop("first_mode_seen").columns
    group_modes = candidates.groupBy(*summary_columns).agg(
        F.min(struct(*TIE_BREAK_COLUMNS)).alias("leader"),
        sort_array(collect_list(when(has_few_modes, mode_entry))).alias("listed"),
    )
    return group_modes.select("*", "leader.*").select(
        *summary_columns,
        "first_seen",
        freq.rendered().alias("top_value"),
        mode_label(col("mode_count"), col("listed.label")).alias("mode_label"),
    )


def numeric_modes(
    df: DataFrame, columns: ColumnNames | None = None, order_by: str | None = None
) -> DataFrame:
    """Return the mode frequency, number of modes and mode label for each numeric column."""
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.NUMERIC), order_by=order_by
    )
    return freq.named(compute_modes(freq), "top_count", "mode_count", "mode_label")


def value_counts(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return ``freq`` and ``freq_rank`` for every non-missing value of each non-nested column. Ties share a rank.

    Ranks are computed over the distinct frequencies. N rows have fewer than sqrt(2N) distinct
    frequencies, regardless of the column's cardinality.
    """
    fields = [
        field
        for field in resolve_fields(df, columns)
        if kind_of(field) is not ColumnKind.NESTED
    ]
    freq = compute_frequencies(df, fields).where(is_present()).staged()
    higher_freq_window = (
        Window.partitionBy("column_no")
        .orderBy(desc("freq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        freq.table.groupBy("column_no", "freq")
        .count()
        .select(
            "column_no",
            "freq",
            (coalesce(F.sum("count").over(higher_freq_window), lit(0)) + 1).alias(
                "freq_rank"
            ),
        )
    )
    counts = join_group_stats(
        freq.table, ranks, ["column_no", "freq"], at_most=freq.size
    )
    return freq.named(
        counts, freq.rendered(booleans_as="boolean").alias("value"), "freq", "freq_rank"
    )


def top_values(
    df: DataFrame,
    columns: ColumnNames | None = None,
    count: int = 10,
    order_by: str | None = None,
) -> DataFrame:
    """Return each categorical column's ``count`` most frequent values, with individual and cumulative percentages."""
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.CATEGORICAL), order_by=order_by
    )
    freq = freq.where(is_present()).staged()
    sort_keys = [-col("freq"), col("first_seen"), col("text")]
    top_df = top_n_per_group(
        freq.table, freq.keys, sort_keys, count, "top_rank"
    ).withColumn(
        "covered",
        F.sum("freq").over(Window.partitionBy(*freq.keys).orderBy("top_rank")),
    )
    totals = freq.table.groupBy(*freq.keys).agg(*base_counts())
    return freq.named(
        null_safe_join(top_df, totals, freq.keys),
        "top_rank",
        col("text").alias("value"),
        "freq",
        rounded_percentage(col("freq"), col("present_count")).alias("share_pct"),
        rounded_percentage(col("covered"), col("present_count")).alias(
            "cumulative_pct"
        ),
    )
