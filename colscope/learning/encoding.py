"""Encode numeric and temporal columns as standardized features, using scales fitted from their profile.

Scales are SQL expressions, so a saved pipeline includes them and needs only Spark to run.
Placeholders are treated as missing. Categorical columns are not scaled; see ``levels``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    resolve_fields,
    kind_of,
    timestamp_ntz_sql,
    number_sql,
    quote_identifier,
)
from colscope.functions.text import NUMBER_PLACEHOLDER
from colscope.functions.times import EPOCH
from colscope.operators.frequencies import compute_frequencies
from colscope.operators.quantiles import quartiles

# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349
# A column is considered skewed if its absolute Bowley (quartile) skewness exceeds this.
SKEW_THRESHOLD = 0.1
# Upper bound on exponents, so that exp() does not overflow a double.
MAX_LOG = 709.0


def double_literal_sql(value: float) -> str:
    """Format any double, including NaN and infinities, as a SQL literal."""
    return f"double('{float(value)!r}')"


def split_fields(
    df: DataFrame, columns: ColumnNames, nominal: ColumnNames = ()
) -> tuple[list[StructField], list[StructField]]:
    """Split the columns into quantitative fields (numeric or temporal) and categorical ones (string or ``nominal``)."""
    nominal_fields = resolve_fields(df, nominal)
    fields = resolve_fields(df, columns)
    categorical_fields = [
        field
        for field in fields
        if field in nominal_fields or isinstance(field.dataType, StringType)
    ]
    return [
        f
        for f in fields
        if f not in categorical_fields
        and kind_of(f) in (ColumnKind.NUMERIC, ColumnKind.TEMPORAL)
    ], categorical_fields


def _numeric_value_sql(field: StructField) -> str:
    """Return SQL for the cell as a double, or null if missing or a placeholder. Times become epoch seconds."""
    if kind_of(field) is ColumnKind.TEMPORAL:
        return f"double(bigint({timestamp_ntz_sql(field)} - {EPOCH}))"
    return f"if(double({quote_identifier(field.name)}) = {NUMBER_PLACEHOLDER}, NULL, {number_sql(field)})"


def _clip_sql(value_sql: str, bounds: tuple[float, float]) -> str:
    return f"least(greatest({value_sql}, {double_literal_sql(bounds[0])}), {double_literal_sql(bounds[1])})"


@dataclass(frozen=True)
class Scale:
    """Standardization of a numeric or temporal column, with a log transform if that reduces skew.

    Predictors are clipped to ``fences`` so that outliers and infinities cannot distort a model. Targets are not
    clipped. ``extremes`` holds the feature's minimum and maximum finite values.
    """

    field: StructField
    logarithmic: bool
    centre: float
    spread: float
    fences: tuple[float, float]
    extremes: tuple[float, float]

    @classmethod
    def from_quartiles(cls, field: StructField, summary: Row, reach: float) -> "Scale":
        """Fit a scale from a five-number summary, with fences ``reach`` IQRs beyond the quartiles."""

        def abs_skewness(q1: float, median: float, q3: float) -> float:
            return abs(q1 + q3 - 2 * median) / (q3 - q1) if q3 > q1 else 0.0

        quartile_values = [summary.q1, summary.median, summary.q3]
        # A few negative values do not rule out a log transform.
        is_log_candidate = (summary.min_value >= 0 or summary.q1 > 0) and abs_skewness(
            *quartile_values
        ) > SKEW_THRESHOLD
        logarithmic = is_log_candidate and abs_skewness(
            *map(math.log1p, quartile_values)
        ) < abs_skewness(*quartile_values)
        five_number_summary = (
            max(summary.min_value, 0) if logarithmic else summary.min_value,
            *quartile_values,
            summary.max_value,
        )
        min_value, q1, median, q3, max_value = (
            map(math.log1p, five_number_summary) if logarithmic else five_number_summary
        )
        low, high = min_value, max_value
        if q3 > q1:
            low, high = max(min_value, q1 - reach * (q3 - q1)), min(
                max_value, q3 + reach * (q3 - q1)
            )
        spread = (q3 - q1) / NORMAL_IQR or (max_value - min_value) or 1.0
        low, high, min_value, max_value = (
            (bound - median) / spread for bound in (low, high, min_value, max_value)
        )
        return cls(
            field, logarithmic, median, spread, (low, high), (min_value, max_value)
        )

    @property
    def standardised(self) -> str:
        """SQL for the unclipped standardized feature; null if the value is missing."""
        value_sql = _numeric_value_sql(self.field)
        transformed_sql = (
            f"if({value_sql} < 0, 0D, log1p({value_sql}))"
            if self.logarithmic
            else value_sql
        )
        return f"(({transformed_sql} - {double_literal_sql(self.centre)}) / {double_literal_sql(self.spread)})"

    @property
    def predictor(self) -> str:
        """SQL for the feature clipped to its fences; null if the value is missing."""
        return f"if({_numeric_value_sql(self.field)} IS NULL, NULL, {_clip_sql(self.standardised, self.fences)})"

    def number(self, feature_sql: str) -> str:
        """Return SQL that inverse-transforms a feature to a double on the original scale."""
        unscaled_sql = f"({feature_sql} * {double_literal_sql(self.spread)} + {double_literal_sql(self.centre)})"
        return (
            f"expm1(least({unscaled_sql}, {double_literal_sql(MAX_LOG)}))"
            if self.logarithmic
            else unscaled_sql
        )

    def decoded(self, feature_sql: str) -> str:
        """Return SQL that decodes a feature to the nearest value of the column's original type.

        Types other than double are clipped to ``extremes`` so that the cast cannot overflow.
        """
        data_type = self.field.dataType
        value_sql = self.number(
            feature_sql
            if data_type == DoubleType()
            else _clip_sql(feature_sql, self.extremes)
        )
        if isinstance(data_type, (DateType, TimestampNTZType)):
            value_sql = f"{EPOCH} + INTERVAL '1' SECOND * rint({value_sql})"
        elif isinstance(data_type, (IntegralType, BooleanType)):
            value_sql = f"rint({value_sql})"
        return f"CAST({value_sql} AS {data_type.simpleString()})"


def fit_scales(
    df: DataFrame, fields: Sequence[StructField], reach: float = 3.0
) -> list[Scale]:
    """Fit scales for numeric and temporal columns in one scan. Columns with no valid values are skipped."""
    numeric_df = df.selectExpr(
        *(
            f"{_numeric_value_sql(field)} AS {quote_identifier(field.name)}"
            for field in fields
        )
    )
    summaries = sorted(
        quartiles(
            compute_frequencies(numeric_df, resolve_fields(numeric_df)).finite()
        ).collect()
    )
    return [
        Scale.from_quartiles(fields[row.column_no - 1], row, reach) for row in summaries
    ]
