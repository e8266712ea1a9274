"""Schema-based column classification, validation and type conversion."""

from collections import Counter
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from colscope.functions.times import EPOCH

ColumnNames = Sequence[str]


class ColumnKind(StrEnum):
    """Column category that determines which statistics apply."""

    NUMERIC = "numeric"
    TEMPORAL = "temporal"
    CATEGORICAL = "categorical"
    NESTED = "nested"


def kind_of(field: StructField) -> ColumnKind:
    """Classify a field by type. Booleans and decimals are numeric, dates are temporal, and strings are never parsed."""
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return ColumnKind.NUMERIC
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return ColumnKind.TEMPORAL
    if isinstance(
        field.dataType, (ArrayType, MapType, StructType, VariantType, UserDefinedType)
    ):
        return ColumnKind.NESTED
    return ColumnKind.CATEGORICAL


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as struct field access."""
    return F.col(quote_identifier(name))


def cols(names: ColumnNames) -> list[Column]:
    """Apply ``col`` to each name."""
    return [col(name) for name in names]


def resolve_fields(
    df: DataFrame, columns: ColumnNames | None = None, kind: ColumnKind | None = None
) -> list[StructField]:
    """Validate an operator's input using only the schema, and return the fields to process.

    If ``columns`` is omitted, return all fields of the given kind. Explicitly requested columns must
    exist and be of that kind.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a Spark DataFrame, got {type(df).__name__}")
    if isinstance(columns, str):
        raise TypeError(f"expected a list of column names, got the string {columns!r}")
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    _require_unique_names(
        [name if case_sensitive else name.lower() for name in df.columns]
    )
    if columns is None:
        return [field for field in df.schema if kind in (None, kind_of(field))]

    _require_unique_names(columns)
    if unknown_columns := [name for name in columns if name not in df.columns]:
        raise ValueError(f"unknown columns: {unknown_columns}")
    fields = [df.schema[name] for name in columns]
    if mismatched_fields := [
        field.simpleString() for field in fields if kind not in (None, kind_of(field))
    ]:
        raise TypeError(f"expected {kind} columns, got {mismatched_fields}")
    return fields


def require_columns(
    df: DataFrame, columns: ColumnNames, kind: ColumnKind | None = None
) -> None:
    """Raise unless the named columns exist, are unique and are of the given kind."""
    resolve_fields(df, columns, kind)


def _require_unique_names(names: ColumnNames) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"repeated column names: {duplicates}")


def require_group_columns(by: ColumnNames) -> None:
    """Raise unless at least one grouping column is given."""
    if not by:
        raise ValueError("expected at least one group column")


def group_aliases(by: ColumnNames) -> list[str]:
    """Return internal aliases for the grouping columns, to avoid collisions with an operator's own columns."""
    return [f"_group{index}" for index in range(len(by))]


def alias_group_columns(df: DataFrame, by: ColumnNames) -> list[Column]:
    """Return the grouping columns renamed to their ``group_aliases``."""
    return [
        col(field.name).alias(alias)
        for field, alias in zip(resolve_fields(df, by), group_aliases(by))
    ]


def restore_group_columns(by: ColumnNames) -> list[Column]:
    """Return the ``group_aliases`` columns with their original names restored."""
    return [F.col(alias).alias(name) for alias, name in zip(group_aliases(by), by)]


def nan_to_null_sql(field: StructField) -> str:
    """Build SQL that replaces NaN with null, preserving the type. Empty strings and infinities are kept."""
    identifier = quote_identifier(field.name)
    return (
        f"if(isnan({identifier}), NULL, {identifier})"
        if isinstance(field.dataType, (FloatType, DoubleType))
        else identifier
    )


def number_sql(field: StructField) -> str:
    """Build SQL that casts a numeric column to double, with null for missing values."""
    return f"CAST({nan_to_null_sql(field)} AS DOUBLE)"


def finite_sql(field: StructField) -> str:
    """Build SQL that casts a numeric column to double, with null for missing or infinite values."""
    double_sql = f"CAST({quote_identifier(field.name)} AS DOUBLE)"
    return f"if(abs({double_sql}) < double('Infinity'), {double_sql}, NULL)"


def timestamp_ntz_sql(field: StructField) -> str:
    """Build SQL that converts a temporal column to TIMESTAMP_NTZ, using midnight for dates and UTC for instants."""
    identifier = quote_identifier(field.name)
    if isinstance(field.dataType, TimestampType):
        return f"({EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({identifier}))"
    return f"CAST({identifier} AS TIMESTAMP_NTZ)"


def text_sql(field: StructField) -> str:
    """Build SQL that casts a column to string, with null for missing values. Binary values are hex-encoded."""
    if isinstance(field.dataType, BinaryType):
        return f"hex({quote_identifier(field.name)})"
    return f"CAST({nan_to_null_sql(field)} AS STRING)"


def is_missing(field: StructField) -> Column:
    """Check whether a value is null or NaN."""
    return expr(f"{nan_to_null_sql(field)} IS NULL")


def as_number(field: StructField) -> Column:
    """Return ``number_sql`` as a column expression."""
    return expr(number_sql(field))


def as_finite(field: StructField) -> Column:
    """Return ``finite_sql`` as a column expression."""
    return expr(finite_sql(field))


def as_timestamp_ntz(field: StructField) -> Column:
    """Return ``timestamp_ntz_sql`` as a column expression."""
    return expr(timestamp_ntz_sql(field))


def as_text(field: StructField) -> Column:
    """Return ``text_sql`` as a column expression."""
    return expr(text_sql(field))
