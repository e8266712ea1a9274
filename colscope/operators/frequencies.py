"""The frequency table, from which every exact statistic is derived.

All columns are unpivoted in one scan and counted in one shuffle. Partial aggregation before the shuffle
handles skew: even a value that makes up a third of the table shuffles only one row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count_if,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import BooleanType, StructField

from colscope.functions.columns import (
    ColumnKind,
    ColumnNames,
    alias_group_columns,
    col,
    cols,
    group_aliases,
    kind_of,
    require_columns,
    restore_group_columns,
)
from colscope.functions.numbers import finite
from colscope.operators.cells import (
    SLOT_TYPES,
    cells,
    column_name,
    is_present,
    format_column_timestamp,
    add_placeholder_rows,
)
from colscope.plans.joins import join_group_stats
from colscope.plans.staging import stage


@dataclass(frozen=True)
class Frequencies:
    """Value counts per column and, optionally, per group.

    ``table`` contains the ``keys``, the slots, ``freq`` and ``first_seen``. Missing values are counted too, so
    every group has a row. Once the table is staged, ``count_rows`` returns an upper bound on its row count.
    """

    table: DataFrame
    fields: Sequence[StructField]
    by: ColumnNames = ()
    count_rows: Callable[[], int] | None = None

    @property
    def size(self) -> int | None:
        """An upper bound on the row count, computed lazily, or None if the table is not staged."""
        return self.count_rows and self.count_rows()

    @property
    def keys(self) -> list[str]:
        """The group columns, aliased to avoid name collisions, and ``column_no``."""
        return [*group_aliases(self.by), "column_no"]

    @property
    def most_groups(self) -> int | None:
        """An upper bound on the number of distinct keys, if known."""
        return self.size if self.by else len(self.fields)

    def staged(self) -> Frequencies:
        """Stage the table so that operators can read it several times without recomputing it."""
        if self.count_rows is not None:
            return self
        staged_counts = stage(self.table, columnar=True)
        return replace(
            self, table=staged_counts.table, count_rows=lambda: staged_counts.size
        )

    def with_table(self, table: DataFrame) -> Frequencies:
        """Return a copy using ``table``, which must be derived from the current table and have no more rows."""
        return replace(self, table=table)

    def where(self, condition: Column) -> Frequencies:
        """Filter the table to rows that match ``condition``."""
        return self.with_table(self.table.where(condition))

    def finite(self) -> Frequencies:
        """Return a copy with infinite values treated as missing."""
        return self.with_table(self.table.withColumn("value", finite(F.col("value"))))

    def in_groups(self) -> Frequencies:
        """Drop rows with a null in any group column."""
        return self.with_table(self.table.dropna(subset=self.keys))

    def overall(self) -> Frequencies:
        """Aggregate the frequencies across all groups."""
        aggregates = [
            F.sum("freq").alias("freq"),
            F.min("first_seen").alias("first_seen"),
        ]
        return Frequencies(
            self.table.groupBy("column_no", *SLOT_TYPES).agg(*aggregates), self.fields
        )

    def beside(self, stats: DataFrame) -> DataFrame:
        """Join per-group ``stats`` onto the frequency table."""
        return join_group_stats(self.table, stats, self.keys, at_most=self.most_groups)

    def rendered(self, booleans_as: str = "int") -> Column:
        """Format each value as a string according to its source column's data type."""
        columns_by_type = defaultdict(list)
        for column_no, field in enumerate(self.fields, 1):
            if kind_of(field) is ColumnKind.NUMERIC:
                is_boolean = isinstance(field.dataType, BooleanType)
                columns_by_type[
                    booleans_as if is_boolean else field.dataType.simpleString()
                ].append(column_no)
        numeric_strings = [
            when(
                F.col("column_no").isin(column_numbers),
                F.col("value").try_cast(data_type).cast("string"),
            )
            for data_type, column_numbers in columns_by_type.items()
        ]
        return coalesce(
            F.col("text"),
            format_column_timestamp(F.col("moment"), self.fields),
            *numeric_strings,
        )

    def named(self, stats: DataFrame, *columns: str | Column) -> DataFrame:
        """Select the group columns under their original names, ``column_name`` and ``columns`` from keyed ``stats``."""
        return stats.select(
            *restore_group_columns(self.by), column_name(self.fields), *columns
        )


def compute_frequencies(
    df: DataFrame,
    fields: Sequence[StructField],
    by: ColumnNames = (),
    order_by: str | None = None,
    weight: str | None = None,
    tokens: bool = False,
    whole_groups: bool = False,
) -> Frequencies:
    """Compute value counts for ``fields``, grouped by the ``by`` columns.

    ``first_seen`` is a value's minimum ``order_by`` and breaks ties between values; without ``order_by``, ties go
    to the smaller value. ``weight`` names a column with the number of observations per row. ``tokens`` replaces long
    strings with tokens before counting. ``whole_groups`` repartitions by the group columns first, so per-group
    statistics need no further shuffle. Each group is then processed by a single task, so no group should be large.
    """
    require_columns(df, [name for name in {order_by, weight} if name is not None])
    cells_df = cells(
        df.repartition(*cols(by)) if whole_groups else df,
        fields,
        *alias_group_columns(df, by),
        (lit(0) if order_by is None else col(order_by)).alias("first_seen"),
        (lit(1) if weight is None else col(weight)).cast("long").alias("freq"),
        tokens=tokens,
    )
    if whole_groups:
        return Frequencies(_count_by_sorting(cells_df, by), fields, by)
    counts = cells_df.groupBy(*group_aliases(by), "column_no", *SLOT_TYPES).agg(
        F.sum("freq").alias("freq"),
        (lit(0) if order_by is None else F.min("first_seen")).alias("first_seen"),
    )
    return Frequencies(
        counts if by else add_placeholder_rows(counts, fields), fields, by
    )


def _count_by_sorting(df: DataFrame, by: ColumnNames) -> DataFrame:
    """Count already co-located values with a window, since a hash aggregate would store them in two hash tables."""
    window = Window.partitionBy(*group_aliases(by), "column_no", *SLOT_TYPES).orderBy(
        asc_nulls_last("first_seen")
    )
    total = F.sum("freq").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.withColumns({"freq": total, "place": row_number().over(window)})
        .where("place = 1")
        .drop("place")
    )


def unaggregated_frequencies(
    df: DataFrame, fields: Sequence[StructField]
) -> Frequencies:
    """Return an unaggregated frequency table with one row per cell of ``fields``.

    Suitable for statistics that only sum frequencies. Nothing is shuffled, but each statistic rescans the input.
    """
    return Frequencies(
        add_placeholder_rows(
            cells(df, fields, lit(1).cast("long").alias("freq")), fields
        ),
        fields,
    )


def present_freq() -> Column:
    """Return ``freq`` for non-missing values and 0 for missing ones."""
    return when(is_present(), F.col("freq")).otherwise(0)


def base_counts() -> list[Column]:
    """Return aggregates for a frequency table's row, non-missing, missing and distinct counts and mode frequency."""
    non_missing_freq = present_freq()
    return [
        F.sum("freq").alias("row_count"),
        F.sum(non_missing_freq).alias("present_count"),
        (F.sum("freq") - F.sum(non_missing_freq)).alias("missing_count"),
        count_if(is_present()).alias("distinct_count"),
        F.max(non_missing_freq).alias("top_count"),
    ]
