"""File listing utilities for any file system that Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` objects for a path."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return java_path, java_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, or an empty list if ``folder`` is missing."""
    glob, file_system = hadoop_path(
        spark, f"{escape_glob(str(folder).rstrip('/'))}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the same form as ``find_paths``."""
    java_path, file_system = hadoop_path(spark, path)
    return file_system.makeQualified(java_path).toString()


def directory_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    java_path, file_system = hadoop_path(spark, folder)
    return file_system.getContentSummary(java_path).getLength()
