"""Materialize intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from colscope.sources.files import escape_glob, hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame. Repeated reads are cheap and return the same rows."""

    table: DataFrame

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.table.count()

    def measure(self, agg_expr: Column) -> Any:
        """Evaluate an aggregate expression over the whole table and return its value."""
        return self.table.agg(agg_expr).first()[0]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    If the session names none, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="colscope-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, *, columnar: bool = False) -> Staged:
    """Materialize a DataFrame for reuse.

    Uses a checkpoint by default. With ``columnar``, writes Parquet instead, which is faster for repeated
    partial reads of a large table. The files go in a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    if not columnar:
        ensure_checkpoint_dir(spark)
        return Staged(df.checkpoint())
    staging_dir = new_scratch_path(spark, "staged")
    df.write.parquet(staging_dir)
    path, file_system = hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(path)
    return Staged(spark.read.schema(df.schema).parquet(escape_glob(staging_dir)))
