"""SparkSession builder with the library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from colscope.plans.settings import CODEGEN_METHOD_LIMIT_CONF

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    **CODEGEN_METHOD_LIMIT_CONF,
    # Clean up a staged table's checkpoint files once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("colscope").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
