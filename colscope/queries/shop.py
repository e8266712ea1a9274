"""Schemas and constants for the retail chain tables used by the queries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from colscope.operators.changes import ChangeFeed
from colscope.sources.exports import ExportLayout


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_ID = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

# Point-of-sale fields: price, quantity, satisfaction rating, product category and timestamp.
_SALE_FIELDS = {
    "precio": _NUMBER,
    "cantidad": LongType(),
    "satisfaccion": _TEXT,
    "categoria": _TEXT,
    "fecha": _TIME,
}

SALE_SCHEMA = _schema(**_SALE_FIELDS)
PURCHASES_SCHEMA = _schema(
    purchase_id=_ID,
    store_id=_ID,
    buyer_id=_ID,
    **_SALE_FIELDS,
    descuento=DecimalType(12, 2),
    devuelto=BooleanType(),
    canal=_TEXT,
    comentario=_TEXT,
    received_at=_TIME,
)
PURCHASE_CHANGES_SCHEMA = _schema(
    change_id=_ID, purchase_id=_ID, op=_TEXT, changed_at=_TIME, **_SALE_FIELDS
)
METER_READINGS_SCHEMA = _schema(
    meter_id=_ID,
    store_id=_ID,
    metric=_TEXT,
    read_at=_TIME,
    reading=_NUMBER,
    received_at=_TIME,
)

POS_EXPORT_LAYOUT = ExportLayout(SALE_SCHEMA)
PURCHASE_CHANGE_FEED = ChangeFeed(
    key="purchase_id",
    values=tuple(SALE_SCHEMA.names),
    order=("changed_at", "change_id"),
)

AMOUNT_COLUMNS = ("precio", "cantidad", "descuento")
CATEGORY_COLUMNS = ("satisfaccion", "categoria", "canal")
MONITORED_COLUMNS = ("precio", "cantidad", "categoria")
SATISFACTION_LEVELS = ("malo", "regular", "bueno", "excelente")

BASELINE_END = "2024-07-01"


def in_baseline() -> Column:
    """Return a predicate that matches purchases received during the baseline period."""
    return col("received_at") < lit(BASELINE_END).cast("timestamp_ntz")
