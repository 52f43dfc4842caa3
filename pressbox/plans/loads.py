"""Jobs for ZIP archive ingestion and warehouse-level operations.

The archives stored in the `feed_archives` table are first written to a new folder as ZIP files.
The jobs then run exactly as they do against a live landing folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.concurrency import together
from pressbox.ingest import database_merge, loads, refresh, salvage, staging, withdrawal
from pressbox.ingest.admission import REJECTED
from pressbox.operators.ranking import count_by
from pressbox.operators.waves import in_waves
from pressbox.quality import feeds, stored
from pressbox.schemas import GAME, LINESCORE, RUNNER_PLAY
from pressbox.settings import Settings
from pressbox.sources import archives, layouts, tables
from pressbox.sources.database import Database
from pressbox.sources.dataset import Dataset
from pressbox.sources.warehouse import Warehouse, describe_tables


def _prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    folder = scratch.new_folder(spark, "landing")
    archives.write_archives(Dataset(spark, data_dir).feed_archives, folder)
    return folder


def _list_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.list_archives(spark, _prepare_landing_folder(spark, data_dir))


def _list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.list_members(_list_archives(spark, data_dir))


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch.new_folder(spark, "warehouse"))


def _load_feeds(
    spark: SparkSession, data_dir: str, chosen: Sequence[loads.Feed]
) -> tuple[DataFrame, Warehouse]:
    """Load the given feeds into a copy of the stored tables; return the archives and warehouse."""
    warehouse = _create_warehouse(spark)
    specs = [feed.table for feed in chosen]
    archive_listing, _ = together(
        spark,
        lambda: _list_archives(spark, data_dir),
        lambda: warehouse.create_tables(Dataset(spark, data_dir), specs, check=False),
    )
    loads.load_archives(archive_listing, warehouse, chosen)
    return archive_listing, warehouse


def _load_feed_table(spark: SparkSession, data_dir: str, feed: loads.Feed) -> DataFrame:
    _, warehouse = _load_feeds(spark, data_dir, [feed])
    return warehouse.read(feed.table)


def _get_database(spark: SparkSession) -> Database:
    """Return the database at `spark.pressbox.database.url`, or a new embedded one if unset."""
    if url := spark.conf.get(settings.DATABASE_URL, None):
        return Database(spark, url)
    return Database.embedded(spark, scratch.new_folder(spark, "database"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members, with the target table and arrival order of each feed file."""
    return archives.describe_members(_list_members(spark, data_dir))


def read_games_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zipped games files as typed rows with lineage."""
    return staging.read_games(_list_members(spark, data_dir))


def read_linescores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zipped linescores files as text records with lineage."""
    return staging.read_text(_list_members(spark, data_dir), layouts.LINESCORES)


def read_runners_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zipped runners files as text records with lineage."""
    return staging.read_text(_list_members(spark, data_dir), layouts.RUNNERS)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in the source files and whether each can be loaded."""
    return feeds.header_drift(_list_members(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zipped file would be loaded, rejected or skipped, and why."""
    target = scratch.new_folder(spark, "report")
    with scratch.scope(spark):
        return tables.save(
            loads.check_archives(_list_archives(spark, data_dir)), target, "load_report"
        )


def archive_record_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record that prevents a zipped file from loading, with the reason."""
    return loads.record_problems(_list_archives(spark, data_dir))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the three tables, register them in the catalog and list their columns."""
    warehouse = _create_warehouse(spark)
    database = f"pressbox_{uuid.uuid4().hex}"
    warehouse.create_tables(Dataset(spark, data_dir))
    warehouse.register(database)
    return describe_tables(spark, database)


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all zipped games files and return the game table."""
    return _load_feed_table(spark, data_dir, loads.GAMES)


def load_linescores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all zipped linescores files and return the linescore table."""
    return _load_feed_table(spark, data_dir, loads.LINESCORES)


def load_runner_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all zipped runners files and return the runner_play table."""
    return _load_feed_table(spark, data_dir, loads.RUNNERS)


def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives on top of the stored rows and publish the six headline reports."""
    landing = _prepare_landing_folder(spark, data_dir)
    target = scratch.new_folder(spark, "warehouse")
    return refresh.refresh(spark, Settings(landing, target, seed_dir=data_dir))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load, restart it and return control totals.

    The first run commits the games and linescores from the earlier half of the archives, then stops
    with their runner rows written but unpublished. The second resumes from warehouse state alone.
    """
    landing = _prepare_landing_folder(spark, data_dir)
    interrupted_warehouse = _create_warehouse(spark)
    interrupted_warehouse.create_tables(Dataset(spark, data_dir), check=False)
    pending = loads.pending_archives(
        archives.list_archives(spark, landing), interrupted_warehouse
    )
    first_batch, _ = in_waves(pending, "arrived_at", 2)
    for staged_load in loads.draft_loads(first_batch, interrupted_warehouse)[:-1]:
        staged_load.publish()

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    loads.load_folder(landing, resumed_warehouse)
    return stored.control_totals(
        resumed_warehouse.game,
        resumed_warehouse.linescore,
        resumed_warehouse.runner_play,
    )


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid games from rejected files into a new warehouse; return each game's status."""
    return salvage.salvage(_list_archives(spark, data_dir), _create_warehouse(spark))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives, roll back those with a rejected file and report the changed games."""
    archive_listing, warehouse = _load_feeds(spark, data_dir, loads.FEEDS)
    rejected_files = loads.load_report(warehouse).filter(F.col("status") == REJECTED)
    return withdrawal.withdraw(
        rejected_files, archive_listing, warehouse, Dataset(spark, data_dir)
    )


def merge_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archives specified by path into a database seeded with the stored rows."""
    data = Dataset(spark, data_dir)
    database = _get_database(spark)
    warehouse = _create_warehouse(spark)
    named_archives = archives.write_named_archives(
        data.feed_archives, scratch.new_folder(spark, "landing")
    )
    together(
        spark,
        lambda: database.export(data),
        lambda: loads.load_archives(
            archives.resolve_named_archives(named_archives), warehouse
        ),
    )
    return database_merge.merge_into(database, warehouse)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three tables over JDBC and read back each game with its fact row counts."""
    database = _get_database(spark)
    database.export(Dataset(spark, data_dir))
    return (
        database.read(GAME)
        .join(
            count_by(database.read(LINESCORE), ["gamepk"], "half_innings"),
            "gamepk",
            "left",
        )
        .join(
            count_by(database.read(RUNNER_PLAY), ["gamepk"], "runner_rows"),
            "gamepk",
            "left",
        )
        .fillna(0, ["half_innings", "runner_rows"])
    )
