"""Unpivot a table to long format (one row per cell), so one compact query plan handles any number of columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    from_json,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, LongType, StructField, TimestampType

from colscope.functions.columns import (
    ColumnKind,
    kind_of,
    timestamp_ntz_sql,
    quote_identifier,
    text_sql,
)
from colscope.functions.numbers import is_whole
from colscope.functions.text import as_token, has_fraction
from colscope.functions.times import UTC_OFFSET, format_timestamp

# Slots are the typed value columns. A cell populates those matching its type; a missing cell is null in all of them.
SLOT_TYPES = {"value": "double", "moment": "timestamp_ntz", "text": "string"}

# Double precision distinguishes all integers below this magnitude, and all decimals up to this many digits.
EXACT_INTEGER, EXACT_DIGITS = 2**53, 15

# A row's cells are packed into one array per type family. These templates map an array element to its slots.
# Numbers that would lose precision as doubles are also stored as strings, which keeps them distinct.
_SLOT_SQL_BY_FAMILY = {
    "doubles": {"value": "nanvl({0}, NULL)"},
    "longs": {
        "value": "double({0})",
        "text": f"if(abs(double({{0}})) < {EXACT_INTEGER}, NULL, string({{0}}))",
    },
    "digits": {"value": "double({0})", "text": "{0}"},
    "moments": {"moment": "{0}"},
    "texts": {"text": "{0}"},
}


def _pack(field: StructField) -> tuple[str, str]:
    """Return a field's type family and the SQL for its array element. Nested values keep only their null status."""
    kind = kind_of(field)
    quoted_name = quote_identifier(field.name)
    if kind is ColumnKind.TEMPORAL:
        return "moments", timestamp_ntz_sql(field)
    if kind is ColumnKind.CATEGORICAL:
        return "texts", text_sql(field)
    if kind is ColumnKind.NESTED:
        return "texts", f"if({quoted_name} IS NULL, NULL, '')"
    if isinstance(field.dataType, LongType):
        return "longs", quoted_name
    if (
        isinstance(field.dataType, DecimalType)
        and field.dataType.precision > EXACT_DIGITS
    ):
        return "digits", f"string({quoted_name})"
    return "doubles", f"double({quoted_name})"


def _unpack(elements: dict[str, str]) -> dict[str, Column]:
    """Build the slot columns from each type family's element SQL. At most one element is non-null per cell."""
    slot_exprs = {
        slot: [f"CAST(NULL AS {data_type})"] for slot, data_type in SLOT_TYPES.items()
    }
    for family, element in elements.items():
        for slot, template in _SLOT_SQL_BY_FAMILY[family].items():
            slot_exprs[slot].append(template.format(element))
    return {
        slot: expr(f"coalesce({', '.join(exprs)})")
        for slot, exprs in slot_exprs.items()
    }


def cells(
    df: DataFrame,
    fields: Sequence[StructField],
    *passthrough: Column,
    tokens: bool = False,
) -> DataFrame:
    """Unpivot to one row per cell, with the ``passthrough`` columns, a 1-based ``column_no`` and the slots.

    Per-column work before the explode is kept to a minimum, so Spark's generated code stays small enough
    for the JVM to compile. This is ten times faster on a 70-column table.

    With ``tokens``, long strings are replaced by tokens. This step does run before the explode: it has no codegen
    support, so Spark would otherwise copy the entire row once per cell to evaluate it.
    """
    tokens = tokens and ColumnKind.CATEGORICAL in map(kind_of, fields)
    if len(fields) <= 1:
        slots = (
            slot.alias(name) for name, slot in _unpack(dict(map(_pack, fields))).items()
        )
        projected = df.select(*passthrough, lit(1).alias("column_no"), *slots).where(
            lit(bool(fields))
        )
        return (
            projected.withColumn("text", as_token(col("text"))) if tokens else projected
        )

    families: dict[str, dict[int, str]] = {}
    for column_no, (family, element) in enumerate(map(_pack, fields), 1):
        families.setdefault(family, {})[column_no] = element
    arrays, elements, column_numbers = [], {}, []
    for family, sql_by_column in families.items():
        arrays.append(expr(f"array({', '.join(sql_by_column.values())}) AS _{family}"))
        elements[family] = f"get(_{family}, _index - {len(column_numbers)})"
        column_numbers += map(str, sql_by_column)
    projected = df.select(*passthrough, *arrays)
    if tokens:
        projected = projected.withColumn("_texts", transform("_texts", as_token))
    return (
        projected.selectExpr(
            "*",
            f"posexplode(array({', '.join(column_numbers)})) AS (_index, column_no)",
        )
        .withColumns(_unpack(elements))
        .drop("_index", *(f"_{family}" for family in families))
    )


def is_present() -> Column:
    """Check whether a row from ``cells`` or a frequency table holds a non-missing value."""
    return expr(" OR ".join(f"{slot} IS NOT NULL" for slot in SLOT_TYPES))


def all_whole() -> Column:
    """Return an aggregate that checks whether all numeric slot values are integers, or null if there are none."""
    value = col("value")
    return bool_and(
        when(value.isNotNull(), coalesce(~has_fraction(col("text")), is_whole(value)))
    )


def lookup_by_column(values: Sequence, data_type: str = "string") -> Column:
    """Look up the entry in ``values`` for each row's ``column_no``."""
    # Pass the list as JSON to make one JVM call instead of one per entry; Spark constant-folds the result.
    return element_at(
        from_json(lit(json.dumps(list(values))), f"array<{data_type}>"),
        col("column_no"),
    )


def column_name(fields: Sequence[StructField]) -> Column:
    """Look up the field name for each row's ``column_no``."""
    return lookup_by_column([field.name for field in fields]).alias("column_name")


def column_kind(fields: Sequence[StructField]) -> Column:
    """Look up the ``ColumnKind`` for each row's ``column_no``."""
    return lookup_by_column([kind_of(field) for field in fields])


def format_column_timestamp(ts: Column, fields: Sequence[StructField]) -> Column:
    """Format a timestamp as a string. Values from timezone-aware columns are in UTC and include the offset."""
    offsets = [
        UTC_OFFSET if isinstance(field.dataType, TimestampType) else ""
        for field in fields
    ]
    return (
        concat(format_timestamp(ts), lookup_by_column(offsets))
        if any(offsets)
        else format_timestamp(ts)
    )


def add_placeholder_rows(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add a placeholder row with ``freq`` 0 per field, so every column is reported even for empty input."""
    column_numbers = df.sparkSession.range(1, len(fields) + 1, numPartitions=1)
    return df.unionByName(
        column_numbers.selectExpr("int(id) AS column_no", "0L AS freq"),
        allowMissingColumns=True,
    )
