"""Standardize manually entered data for accurate profiling: merge spelling variants and nullify placeholders."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import NumericType, StringType, StructField

from colscope.functions.columns import ColumnNames, col, resolve_fields
from colscope.functions.text import NUMBER_PLACEHOLDER, placeholder_to_null
from colscope.operators.categories import spelling_variants
from colscope.operators.missing import graded
from colscope.operators.profile import brief_profile
from colscope.plans.joins import join_group_stats
from colscope.plans.parallel import for_each_table
from colscope.sources.store import publish


def _nullify_placeholders(field: StructField) -> Column:
    cell = col(field.name)
    if isinstance(field.dataType, StringType):
        return when(placeholder_to_null(cell).isNotNull(), cell)
    return (
        when(cell != NUMBER_PLACEHOLDER, cell)
        if isinstance(field.dataType, NumericType)
        else cell
    )


def standardize_spellings(
    df: DataFrame, columns: ColumnNames, spellings_df: DataFrame
) -> DataFrame:
    """Replace values with their ``canonical`` spelling, using a lookup table from ``spelling_variants``."""
    for name in columns:
        variants_df = spellings_df.where(F.col("column_name") == name)
        mapping_df = variants_df.select(
            F.col("value").alias(name), F.col("canonical").alias("_canonical")
        )
        df = (
            join_group_stats(df, mapping_df, [name])
            .withColumn(name, coalesce("_canonical", col(name)))
            .drop("_canonical")
        )
    return df


def standardize_values(
    df: DataFrame, columns: ColumnNames, output_dir: str
) -> DataFrame:
    """Replace placeholders in ``columns`` with null and map each string to its most frequent spelling.

    Writes ``spellings``, for reuse on later data, and ``standardized``, which keeps every row. Returns
    each column's counts and missingness severity for each ``stage`` (before and after).
    """
    fields = resolve_fields(df, columns)
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    nullified_df = df.withColumns(
        {field.name: _nullify_placeholders(field) for field in fields}
    )
    spellings_df = publish(
        spelling_variants(nullified_df, string_columns), output_dir, "spellings"
    )
    standardized_df = publish(
        standardize_spellings(nullified_df, string_columns, spellings_df),
        output_dir,
        "standardized",
    )

    profile_fn = partial(brief_profile, columns=columns, with_quartiles=False)
    profile_df = graded(
        for_each_table(
            {"before": df, "after": standardized_df}, profile_fn, label="stage"
        )
    )
    return profile_df.select(
        "stage",
        "column_name",
        "missing_count",
        "severity",
        "distinct_count",
        "top_count",
    )
