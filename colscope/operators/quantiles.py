"""Exact quantiles, interpolated linearly at the zero-based rank (n - 1)p."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_number,
    resolve_fields,
)
from colscope.functions.numbers import fence_columns, interpolate, is_finite
from colscope.operators.cells import lookup_by_column
from colscope.operators.frequencies import Frequencies, compute_frequencies
from colscope.operators.selection import select_quartiles
from colscope.plans.joins import join_group_stats
from colscope.plans.ordered import running_totals
from colscope.sources.tables import create_small_df

FIVE_NUMBER_COLUMNS = ("min_value", "q1", "median", "q3", "max_value")


def rank_values(
    freq: Frequencies, predicate: Column | None = None, carried: ColumnNames = ()
) -> DataFrame:
    """Return the numeric rows with the count of smaller observations (``freq_before``) and ``freq_total``."""
    freq = freq.staged()
    numeric_df = freq.table.where(col("value").isNotNull()).select(
        *freq.keys, "value", "freq", *carried
    )
    return running_totals(
        numeric_df, freq.size, freq.keys, "value", ["freq"], predicate
    )


def quantile_index_range(num_quantiles: int) -> tuple[Column, Column]:
    """Return the first and last quantile indices that depend on a ``rank_values`` row or contiguous range of rows.

    Quantile ``i`` lies at rank ``(freq_total - 1) * i / num_quantiles`` and is interpolated from the observations
    less than one rank away. Integer arithmetic keeps this exact for any number of rows.
    """
    max_rank = "greatest(freq_total - 1, 1)"
    end = "(freq_before + freq)"
    first = f"if(freq_before = 0, 0, (freq_before - 1) * {num_quantiles} DIV {max_rank} + 1)"
    last = f"if({end} = freq_total, {num_quantiles}, ({end} * {num_quantiles} - 1) DIV {max_rank})"
    return expr(first), expr(last)


def _covers_quantile(num_quantiles: int) -> Column:
    first, last = quantile_index_range(num_quantiles)
    return first <= last


def _cut_points(
    ranked_df: DataFrame, keys: ColumnNames, num_quantiles: int
) -> DataFrame:
    """Compute each group's quantile cut points: one ``value`` per ``cut`` from 0 to ``num_quantiles``."""
    bounds = (
        ranked_df.where(_covers_quantile(num_quantiles))
        .withColumn("cut", explode(sequence(*quantile_index_range(num_quantiles))))
        .groupBy(*keys, "cut")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max("freq_total").alias("value_count"),
        )
    )
    value = interpolate(
        "low", "high", f"(value_count - 1) * cut % {num_quantiles} / {num_quantiles}"
    )
    return bounds.select(*keys, "value_count", "cut", value.alias("value"))


def quartiles_of_ranked(ranked_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Compute ``quartiles`` from the output of ``rank_values``, without sorting again."""
    aggs = [
        expr(f"max(if(cut = {cut}, value, NULL)) AS {name}")
        for cut, name in enumerate(FIVE_NUMBER_COLUMNS)
    ]
    summary = (
        _cut_points(ranked_df, keys, 4)
        .groupBy(*keys)
        .agg(F.max("value_count").alias("value_count"), *aggs)
    )
    return summary.withColumns(fence_columns())


def quartiles(freq: Frequencies) -> DataFrame:
    """Compute ``value_count``, the five-number summary, ``iqr`` and fences for each group with numeric values.

    Ungrouped columns are few, so they use a selection algorithm. Groups can be numerous, so they are ranked in slices.
    """
    if freq.by:
        return quartiles_of_ranked(rank_values(freq, _covers_quantile(4)), freq.keys)
    rows = [
        (column_no, *summary)
        for column_no, summary in select_quartiles(freq.staged()).items()
    ]
    schema = ", ".join(
        [
            "column_no int",
            "value_count bigint",
            *(f"{name} double" for name in FIVE_NUMBER_COLUMNS),
        ]
    )
    return create_small_df(freq.table.sparkSession, rows, schema).withColumns(
        fence_columns()
    )


def with_quartiles_and_fences(freq: Frequencies) -> DataFrame:
    """Add each group's ``q1``, ``median``, ``q3``, ``iqr`` and fences to its rows in the frequency table.

    The table is read several times, so it should be staged or cheap to compute.
    """
    quartile_names = FIVE_NUMBER_COLUMNS[1:-1]
    if freq.by:
        return freq.beside(
            quartiles(freq).select(*freq.keys, *quartile_names, *fence_columns())
        )
    summary_by_column = {
        column_no: dict(zip(FIVE_NUMBER_COLUMNS, summary[1:]))
        for column_no, summary in select_quartiles(freq).items()
    }
    summaries = [
        summary_by_column.get(column_no, {})
        for column_no in range(1, len(freq.fields) + 1)
    ]
    lookups = {
        name: lookup_by_column([summary.get(name) for summary in summaries], "double")
        for name in quartile_names
    }
    return freq.table.withColumns(lookups).withColumns(fence_columns())


def quartile_summary(
    df: DataFrame, columns: ColumnNames | None = None, by: ColumnNames = ()
) -> DataFrame:
    """Compute quartiles and Tukey fences of the finite values, for each column and group that has any."""
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.NUMERIC), by
    ).finite()
    return freq.named(
        quartiles(freq),
        "value_count",
        *FIVE_NUMBER_COLUMNS,
        "iqr",
        "low_fence",
        "high_fence",
    )


def percentiles(
    df: DataFrame, columns: ColumnNames | None = None, by: ColumnNames = ()
) -> DataFrame:
    """Compute percentiles of the finite values: one ``value`` per integer ``percent`` from 0 to 100."""
    freq = compute_frequencies(
        df, resolve_fields(df, columns, ColumnKind.NUMERIC), by
    ).finite()
    percentiles_df = _cut_points(
        rank_values(freq, _covers_quantile(100)), freq.keys, 100
    )
    return freq.named(percentiles_df, col("cut").cast("int").alias("percent"), "value")


def percentile_ranks(df: DataFrame, column: str) -> DataFrame:
    """Compute the percentile rank of each row that has a finite value in ``column``.

    Adds ``at_or_below``, ``cumulative_share`` and the quartile ``band`` from 1 to 4. Ranks are computed
    once per distinct value and joined back to the rows, which are never sorted.
    """
    fields = resolve_fields(df, [column], ColumnKind.NUMERIC)
    finite_df = df.withColumn("_value", as_number(fields[0])).where(
        is_finite(col("_value"))
    )
    freq = compute_frequencies(finite_df, [finite_df.schema["_value"]]).staged()

    count_below = col("freq_before")
    total = col("freq_total")
    at_or_below = count_below + col("freq")
    quartile_index = sum(
        (count_below * 4 > (total - 1) * quartile).cast("int") for quartile in (1, 2, 3)
    )
    ranks = rank_values(freq).select(
        col("value").alias("_value"),
        at_or_below.alias("at_or_below"),
        (at_or_below / total).alias("cumulative_share"),
        (quartile_index + 1).alias("band"),
    )
    return join_group_stats(finite_df, ranks, ["_value"], at_most=freq.size).drop(
        "_value"
    )
