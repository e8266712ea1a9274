"""Profiles of nested data: the leaf fields of nested types and the keys of JSON strings."""

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    col,
    resolve_fields,
    require_columns,
)
from colscope.functions.numbers import nan_to_null
from colscope.operators.profile import brief_profile
from colscope.plans.parallel import for_each_table
from colscope.plans.settings import session_options
from colscope.plans.staging import stage

# Makes Spark's JSON parser keep the last value of a duplicate key instead of rejecting the input.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Maps each output count column to the variant types it covers.
VALUE_KINDS = {
    "null_count": ("VOID",),
    "number_count": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string_count": ("STRING",),
    "boolean_count": ("BOOLEAN",),
    "nested_count": ("OBJECT", "ARRAY"),
}

_Node = tuple[str, Column, DataType]


def _flatten(nodes: list[_Node]) -> Iterator[_Node]:
    """Recursively flatten structs and maps into scalar and array nodes."""
    for path, column, data_type in nodes:
        if isinstance(data_type, StructType):
            yield from _flatten(
                [
                    (f"{path}.{field.name}", column[field.name], field.dataType)
                    for field in data_type
                ]
            )
        elif isinstance(data_type, MapType):
            yield f"{path}.keys", map_keys(column), ArrayType(data_type.keyType)
            yield f"{path}.values", map_values(column), ArrayType(data_type.valueType)
        else:
            yield path, column, data_type


def _leaf_tables(df: DataFrame, nodes: list[_Node]) -> Iterator[DataFrame]:
    """Yield a flat DataFrame of the leaf fields at this depth, then explode each array and recurse."""
    flattened = list(_flatten(nodes))
    yield df.select(
        *(
            column.alias(path)
            for path, column, data_type in flattened
            if not isinstance(data_type, ArrayType)
        )
    )
    for path, column, data_type in flattened:
        if isinstance(data_type, ArrayType):
            elements = df.select(explode(column).alias("element"))
            yield from _leaf_tables(
                elements, [(f"{path}[]", F.col("element"), data_type.elementType)]
            )


def nested_profile(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Profile the leaf fields of structs, arrays and maps as if they were top-level columns.

    A ``field_path`` looks like ``address.town`` or ``parcels[].weight``. ``slot_count`` is the number of
    parent rows for a struct field, or of elements for an array. Numeric statistics use finite values only.
    """
    nodes = [
        (field.name, col(field.name), field.dataType)
        for field in resolve_fields(df, columns, ColumnKind.NESTED)
    ]
    tables = [table for table in _leaf_tables(df, nodes) if table.columns] or [
        df.select()
    ]
    return for_each_table(
        {str(index): table for index, table in enumerate(tables)}, brief_profile
    ).select(
        F.col("column_name").alias("field_path"),
        F.col("row_count").alias("slot_count"),
        "missing_count",
        "distinct_count",
        "top_count",
        "min_value",
        "median",
        "max_value",
    )


def with_json_object(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Parse a string column into a new variant column, which is null unless the string is a valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the string is wrapped in
    an array with its own hash as a sentinel, which is the second element only if nothing follows the object.
    Build and execute the plan with ``ALLOW_DUPLICATE_KEYS_CONF`` set.
    """
    text, pair = col(column), F.col("_pair")
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed_df = df.withColumn(
        "_pair", when(text.rlike(r"\A[ \t\r\n]*\{"), try_parse_json(wrapped))
    )
    is_fully_parsed = try_variant_get(pair, "$[1]", "bigint") == sentinel
    return parsed_df.withColumn(
        output_column, when(is_fully_parsed, variant_get(pair, "$[0]", "variant"))
    ).drop("_pair")


def json_key_profile(df: DataFrame, column: str) -> DataFrame:
    """Profile each top-level key in a JSON string column: presence, counts by value type and numeric mean.

    Only valid JSON objects are included. Keys are compared exactly, and strings are never parsed as numbers.
    """
    require_columns(df, [column], ColumnKind.CATEGORICAL)
    with session_options(df.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        key_stats = stage(_count_keys(df.select(col(column).alias("text"))))
    object_count = lit(key_stats.measure(F.sum("objects"))).cast("long")
    return key_stats.table.where(F.col("key").isNotNull()).select(
        F.col("key").alias("json_key"),
        object_count.alias("object_count"),
        (object_count - F.col("occurrences")).alias("absent_count"),
        *VALUE_KINDS,
        "mean",
    )


def _count_keys(json_df: DataFrame) -> DataFrame:
    """Compute statistics per key. Each object is also counted once, under its first key or under null if empty."""
    parsed_df = with_json_object(json_df, "text", "object")
    entries = parsed_df.lateralJoin(
        json_df.sparkSession.tvf.variant_explode_outer(F.col("object").outer())
    ).select(
        "key",
        "value",
        schema_of_variant("value").alias("type"),
        (F.col("object").isNotNull() & (coalesce("pos", lit(0)) == 0)).alias(
            "opens_object"
        ),
    )
    type_checks = {
        name: reduce(or_, map(F.col("type").startswith, types))
        for name, types in VALUE_KINDS.items()
    }
    return entries.groupBy("key").agg(
        count_if("opens_object").alias("objects"),
        count(lit(1)).alias("occurrences"),
        *(
            count_if(matches_type).alias(name)
            for name, matches_type in type_checks.items()
        ),
        nan_to_null(
            avg(
                when(
                    type_checks["number_count"], try_variant_get("value", "$", "double")
                )
            )
        ).alias("mean"),
    )
