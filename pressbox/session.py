"""Build a Spark session with the default configuration for pressbox jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Applied unless overridden by the cluster configuration or the caller.
DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams never evict keys, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cap file listing parallelism. By default, Spark runs one task per new file in a stream.
    LISTING_TASKS: "64",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    options = STARTUP_OPTIONS | dict(conf or {})
    builder = SparkSession.builder.appName("pressbox").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark
