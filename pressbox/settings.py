"""Job settings, defined as Spark properties so they can be set via `--conf` or properties files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

ARCHIVE_DIR = "spark.pressbox.archiveDir"
WAREHOUSE_DIR = "spark.pressbox.warehouseDir"
SEED_DIR = "spark.pressbox.seedDir"
DATABASE_URL = "spark.pressbox.database.url"
DATABASE_CONNECTIONS = "spark.pressbox.database.connections"
BUCKET_BYTES = "spark.pressbox.bucketBytes"
STATE_PARTITIONS = "spark.pressbox.statePartitions"
COMMIT_BYTES = "spark.pressbox.commitBytes"
MAX_GROUP_ROWS = "spark.pressbox.maxGroupRows"
TASK_ROWS = "spark.pressbox.taskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_DATABASE_CONNECTIONS = 8
DEFAULT_BUCKET_BYTES = 256 << 20
DEFAULT_COMMIT_BYTES = 256 << 30

# Up to this many rows, sorting or solving a group in one task is faster than distributing it.
DEFAULT_MAX_GROUP_ROWS = 500_000

# A task needs a few hundred MB of memory to aggregate and sort this many rows.
DEFAULT_TASK_ROWS = 500_000


@dataclass(frozen=True)
class Settings:
    """Locations of incoming archives, the warehouse and optional seed data for new tables."""

    archive_dir: str
    warehouse_dir: str
    seed_dir: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Settings:
        return cls(
            archive_dir=required(spark, ARCHIVE_DIR),
            warehouse_dir=required(spark, WAREHOUSE_DIR),
            seed_dir=spark.conf.get(SEED_DIR, None),
        )


def required(spark: SparkSession, name: str) -> str:
    """Return a required setting, raising `ValueError` if it is missing or empty."""
    value = spark.conf.get(name, None)
    if not value:
        raise ValueError(f"the setting {name} is required")
    return value


def database_connections(spark: SparkSession) -> int:
    """Return the maximum number of connections used to read or write one database table."""
    return int(spark.conf.get(DATABASE_CONNECTIONS, str(DEFAULT_DATABASE_CONNECTIONS)))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size: roughly the bytes scanned per game lookup in a large table."""
    return int(spark.conf.get(BUCKET_BYTES, str(DEFAULT_BUCKET_BYTES)))


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new stream. It cannot be changed later.

    Each adds a commit per batch, so local mode, which cannot scale out, defaults to at most one
    per core.
    """
    default = shuffle_partitions(spark)
    if is_local(spark):
        default = min(default, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(STATE_PARTITIONS, str(default)))


def commit_bytes(spark: SparkSession) -> int:
    """Return the approximate number of archive bytes that a load processes between commits."""
    return int(spark.conf.get(COMMIT_BYTES, str(DEFAULT_COMMIT_BYTES)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the limit on average rows per task when processing games or files in order."""
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces the small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(
    spark: SparkSession, properties: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override Spark properties, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in properties}
    try:
        for name, value in properties.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
