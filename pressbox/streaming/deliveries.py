"""Streaming jobs that ingest new archives and monitor file arrivals."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.ingest import loads
from pressbox.sources import archives
from pressbox.sources.warehouse import Warehouse
from pressbox.streaming.job import StreamJob, upsert_into

RESCAN_INTERVAL_SECONDS = 900


def archive_ingest(landing_dir: str, warehouse: Warehouse) -> StreamJob:
    """Ingest new ZIP files from `landing_dir` into the three tables. The result is the load report.

    Each micro-batch loads only newly discovered files, in arrival order. Spark emits no row for an
    empty file, but those must still be reported. The directory is therefore scanned for empty files
    in every run, whenever a batch is empty, and periodically in between.
    """
    spark = warehouse.spark
    last_scan_time = None

    def scan_empty_files() -> DataFrame:
        nonlocal last_scan_time
        last_scan_time = time.monotonic()
        return archives.list_archives(spark, landing_dir).filter(F.col("size") == 0)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        archives_df = archives.resolve_streamed_archives(batch_df, landing_dir)
        is_scan_due = (
            last_scan_time is None
            or time.monotonic() - last_scan_time > RESCAN_INTERVAL_SECONDS
        )
        if is_scan_due or batch_df.isEmpty():
            archives_df = scan_empty_files().union(
                archives_df.filter(F.col("size") > 0)
            )
        for feed in loads.FEEDS:
            warehouse.table(feed.table).prepare_lookups()
        loads.load_archives(archives_df, warehouse)

    def finish_run() -> None:
        nonlocal last_scan_time
        if last_scan_time is None:
            loads.load_archives(scan_empty_files(), warehouse)
        last_scan_time = None

    archive_stream = archives.watch_archives(spark, landing_dir)
    read_report = partial(loads.load_report, warehouse)
    return StreamJob(
        archive_stream, process_batch, read_report, warehouse.root, finish=finish_run
    )


def delivery_windows(feed_files: DataFrame, target: str, days: int = 7) -> StreamJob:
    """Count files per feed by arrival time, in sliding windows of `days` starting each midnight."""
    counts_df = (
        feed_files.groupBy(F.window("arrived_at", f"{days} days", "1 day"), "feed")
        .agg(
            F.count("*").alias("num_files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(F.col("window.start").cast("date").alias("window_start"), "*")
        .drop("window")
    )
    return upsert_into(counts_df, target, "delivery_windows", ("window_start", "feed"))
