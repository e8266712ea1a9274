"""Build a cleaning recipe (fill values and outlier fences) from a baseline period and apply it to later data.

Strings are first trimmed of spaces, lowercased and normalized to Unicode NFC. Nulls, NaN, infinities and
placeholders are treated as missing and excluded from all statistics.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when
from pyspark.sql.types import StringType, StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    as_finite,
    col,
    cols,
    resolve_fields,
    kind_of,
    require_columns,
)
from colscope.functions.numbers import outlier_side
from colscope.functions.text import (
    NUMBER_PLACEHOLDER,
    normalize_nfc,
    placeholder_to_null,
)
from colscope.operators.cells import column_kind
from colscope.operators.frequencies import compute_frequencies
from colscope.operators.modes import summarize_frequencies
from colscope.operators.profile import brief_profile
from colscope.operators.quantiles import quartiles
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import for_each_table
from colscope.sources.store import publish, publish_all, read_output


def _normalize_cell(field: StructField) -> Column:
    """Return the cell as a double or a normalized string, or null if it is missing."""
    if kind_of(field) is ColumnKind.NUMERIC:
        return when(as_finite(field) != NUMBER_PLACEHOLDER, as_finite(field))
    if not isinstance(field.dataType, StringType):
        raise TypeError(
            f"only numbers and text can be cleaned, got {field.simpleString()}"
        )
    return normalize_nfc(placeholder_to_null(col(field.name)))


def write_recipe(
    baseline_df: DataFrame, columns: ColumnNames, order_by: str, recipe_dir: str
) -> DataFrame:
    """Write and return the ``recipe``: the median and fences of numeric columns and the mode of string columns.

    Ties are broken by first occurrence in ``order_by`` order. Columns with no valid values get no fill value or fences.
    """
    normalized_df = baseline_df.withColumns(
        {
            field.name: _normalize_cell(field)
            for field in resolve_fields(baseline_df, columns)
        }
    )
    freq = compute_frequencies(
        normalized_df, resolve_fields(normalized_df, columns), order_by=order_by
    ).staged()
    stats_df = join_group_stats(
        summarize_frequencies(freq.where(F.col("value").isNull())),
        quartiles(freq),
        freq.keys,
        at_most=freq.most_groups,
    )
    recipe_df = freq.named(
        stats_df,
        F.col("column_no").alias("position"),
        column_kind(freq.fields).alias("kind"),
        F.col("median").alias("fill_number"),
        F.col("top_value").alias("fill_text"),
        "low_fence",
        "high_fence",
    )
    return publish(recipe_df, recipe_dir, "recipe")


def apply_recipe(
    df: DataFrame, key: str, recipe_dir: str, output_dir: str, load: str | None = None
) -> DataFrame:
    """Fill missing values and cap outliers at their fences using the stored recipe. Neither step shuffles rows.

    Writes and returns ``cleaned``, with numeric recipe columns cast to double and per-row ``filled_columns`` and
    ``capped_columns``. Also writes a ``profile`` of the recipe columns for each ``stage`` (before and after) and a
    ``changes`` log with each changed cell's ``old_value``, ``new_value`` and ``reason``. The reason is ``filled``,
    ``capped``, ``folded`` (string normalization only) or ``blanked`` (missing, with no fill value in the recipe).

    Each run overwrites these tables. If ``load`` is given, only that load's rows are overwritten.
    """
    rules = sorted(
        read_output(df.sparkSession, recipe_dir, "recipe").collect(),
        key=lambda rule: rule.position,
    )
    require_columns(df, [key])
    fields = [
        resolve_fields(df, [rule.column_name], ColumnKind(rule.kind))[0]
        for rule in rules
    ]
    temp_names = [f"_cell{index}" for index in range(len(rules))]
    cells_df = df.withColumns(
        {name: _normalize_cell(field) for name, field in zip(temp_names, fields)}
    )
    cells_df = cells_df.withColumns(
        {name: _clean_cell(F.col(name), rule) for name, rule in zip(temp_names, rules)}
    )

    changes = array(*(f"{name}.change" for name in temp_names))

    def get_changed_columns(reason: str) -> Column:
        return F.filter(changes, lambda change: change["reason"] == reason)[
            "column_name"
        ].alias(f"{reason}_columns")

    cleaned_df = cells_df.withColumns(
        {
            rule.column_name: F.col(f"{name}.value")
            for name, rule in zip(temp_names, rules)
        }
    )
    cleaned_df = publish_all(
        output_dir,
        load,
        cleaned=cleaned_df.select(
            *cols(df.columns),
            get_changed_columns("filled"),
            get_changed_columns("capped"),
        ),
        changes=cells_df.select(col(key), inline(changes)).where(
            F.col("reason").isNotNull()
        ),
    )["cleaned"]
    profile_fn = partial(brief_profile, columns=[field.name for field in fields])
    publish(
        for_each_table({"before": df, "after": cleaned_df}, profile_fn, label="stage"),
        output_dir,
        "profile",
        load,
    )
    return cleaned_df


def _clean_cell(normalized: Column, rule: Row) -> Column:
    """Return a struct of the cleaned ``value`` and its ``change`` log entry, whose reason is null if unchanged."""
    if rule.kind == ColumnKind.NUMERIC:
        low, high, fill_value = (
            lit(stat).cast("double")
            for stat in (rule.low_fence, rule.high_fence, rule.fill_number)
        )
        side = outlier_side(normalized, low, high)
        old_value = col(rule.column_name).cast("double")
        fence = when(side == "low", low).when(side == "high", high)
    else:
        fence = lit(None)
        fill_value = lit(rule.fill_text)
        old_value = col(rule.column_name)
    new_value = coalesce(fence, normalized, fill_value)
    reason = (
        when(normalized.isNull() & fill_value.isNotNull(), "filled")
        .when(fence.isNotNull(), "capped")
        .when(normalized.isNull() & old_value.isNotNull(), "blanked")
        .when(normalized != old_value, "folded")
    )
    change = struct(
        lit(rule.column_name).alias("column_name"),
        col(rule.column_name).cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
        reason.alias("reason"),
    )
    return struct(new_value.alias("value"), change.alias("change"))
