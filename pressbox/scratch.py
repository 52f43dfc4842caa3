"""Materialize intermediate tables in the cluster's shared checkpoint folder.

This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
statistics, so that it only broadcasts results that are actually small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pressbox import settings
from pressbox.filesystem import HadoopPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root
    if not settings.is_local(spark):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pressbox-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared checkpoint folder."""
    parent = _scope_folder.get() or f"{get_scratch_root(spark).rstrip('/')}/pressbox"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `df` once, write it to the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    DataFrames materialized inside the block must not be used after it exits.
    """
    folder = new_folder(spark, "scope")
    scope_path = HadoopPath(spark, folder)
    scope_path.make_folder()
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_path.remove()
