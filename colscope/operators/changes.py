"""Apply a change data capture (CDC) feed of inserts, updates and deletes, regardless of arrival order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, when

from colscope.functions.columns import ColumnNames, col, cols, require_columns

INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a CDC feed: the primary ``key``, the new ``values`` and the sequence columns in ``order``.

    Only the latest change per key is applied. Inserts and updates are both upserts: they overwrite all
    value columns, even with nulls, and insert the row if the key does not exist.
    """

    key: str
    values: ColumnNames
    order: ColumnNames
    operation: str = "op"

    def is_valid(self) -> Column:
        """Check whether the operation is an insert, update or delete."""
        return col(self.operation).isin(INSERT, UPDATE, DELETE).eqNullSafe(True)

    def rejected(self, changes: DataFrame) -> DataFrame:
        """Return the changes with a null or unknown operation, along with the rejection ``reason``."""
        reason = when(col(self.operation).isNull(), "no operation").otherwise(
            "unknown operation"
        )
        return changes.where(~self.is_valid()).withColumn("reason", reason)

    def deciding(self, changes: DataFrame) -> DataFrame:
        """Return the latest valid change per key, with the key, ``_version``, ``_deleted`` and the value columns."""
        require_columns(changes, [self.key, self.operation, *self.order, *self.values])
        version = struct(*cols(self.order))
        is_delete = col(self.operation) == DELETE
        change = struct(
            version.alias("_version"), is_delete.alias("_deleted"), *cols(self.values)
        )
        latest = (
            changes.where(self.is_valid())
            .groupBy(col(self.key))
            .agg(max_by(change, version).alias("_change"))
        )
        return latest.select(col(self.key), "_change.*")

    def apply(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the changes into a table with one row per key. Columns not in the feed keep their values."""
        require_columns(target, [self.key, *self.values])
        updates = self.deciding(changes).select(
            col(self.key), "_deleted", struct(*cols(self.values)).alias("_new")
        )
        is_unchanged = F.col("_deleted").isNull()
        values = {
            name: when(is_unchanged, col(name)).otherwise(F.col("_new")[name])
            for name in self.values
        }
        merged = target.join(updates, self.key, "full").where(
            is_unchanged | ~F.col("_deleted")
        )
        return merged.withColumns(values).select(*cols(target.columns))
