"""Store a profile for each table version and detect schema changes between two versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from colscope.functions.columns import resolve_fields
from colscope.operators.cells import lookup_by_column
from colscope.operators.missing import diagnose
from colscope.sources.store import output_table

_COMPARED_COLUMNS = ("position", "storage_type", "variable_type")


def write_version(df: DataFrame, version: str, output_dir: str) -> DataFrame:
    """Write each column's position, types and missingness to ``versions``, replacing any rows for this ``version``."""
    storage_type = lookup_by_column(
        [field.dataType.simpleString() for field in resolve_fields(df)]
    )
    position = array_position(
        lit(df.columns).cast("array<string>"), col("column_name")
    ).cast("int")
    profile_df = (
        diagnose(df)
        .select(lit(version).alias("version"), position.alias("column_no"), "*")
        .withColumn("storage_type", storage_type)
        .withColumnRenamed("column_no", "position")
    )
    return output_table(df.sparkSession, output_dir, "versions").append(
        profile_df, version
    )


def compare_versions(
    spark: SparkSession, output_dir: str, old_version: str, new_version: str
) -> DataFrame:
    """Compare two stored profiles without rescanning the data, returning one row per column in either version.

    ``status`` is ``new``, ``gone``, ``changed`` (different storage or variable type) or ``same``. Columns are matched
    by exact name, so a rename appears as one ``gone`` and one ``new`` column. Reordering does not count as a change.
    """
    store = output_table(spark, output_dir, "versions")
    if missing_versions := {old_version, new_version} - store.labels():
        raise FileNotFoundError(
            f"no stored profile of {sorted(missing_versions)} under {store.path}"
        )
    versions_df = store.read()

    def select_version(version: str, prefix: str) -> DataFrame:
        profile_df = versions_df.where(col("version") == version)
        return profile_df.select(
            "column_name",
            *(col(name).alias(f"{prefix}_{name}") for name in _COMPARED_COLUMNS),
        )

    storage_changed, variable_changed = (
        col(f"old_{kind}_type") != col(f"new_{kind}_type")
        for kind in ("storage", "variable")
    )
    status = (
        when(col("old_position").isNull(), "new")
        .when(col("new_position").isNull(), "gone")
        .when(storage_changed | variable_changed, "changed")
        .otherwise("same")
    )
    return (
        select_version(old_version, "old")
        .join(select_version(new_version, "new"), "column_name", "full")
        .select(
            "column_name",
            status.alias("status"),
            *(
                f"{prefix}_{name}"
                for name in _COMPARED_COLUMNS
                for prefix in ("old", "new")
            ),
            storage_changed.alias("storage_changed"),
            variable_changed.alias("variable_changed"),
        )
    )
