"""Ingest new archives and publish reports in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.ingest import loads
from pressbox.reports import publishing
from pressbox.settings import Settings
from pressbox.sources.dataset import Dataset
from pressbox.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Open the configured warehouse and create any missing tables."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    warehouse.create_tables(
        Dataset(spark, settings.seed_dir) if settings.seed_dir else None
    )
    return warehouse


def refresh(spark: SparkSession, settings: Settings) -> DataFrame:
    """Create missing tables, load the new archives, and publish the six headline reports.

    Returns all six reports in a common schema. Idempotent: a rerun returns the same rows.
    """
    warehouse = open_warehouse(spark, settings)
    loads.load_folder(settings.archive_dir, warehouse)
    return publishing.publish_headlines(warehouse)
