"""Streaming jobs that run to completion over replayed tables.

Each table is replayed in several batches, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox import scratch
from pressbox.operators.waves import in_waves
from pressbox.quality import stored
from pressbox.sources import archives
from pressbox.sources.dataset import Dataset
from pressbox.sources.warehouse import Warehouse
from pressbox.streaming import deliveries, games, replay, runners
from pressbox.streaming.replay import Replay


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives on top of the stored rows as they arrive and return control totals per game."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    landing = f"{folder}/landing"
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    warehouse.create_tables(data, check=False)
    for batch in in_waves(data.feed_archives, "arrived_at", replay.NUM_DELIVERIES):
        archives.write_archives(batch, landing)
        deliveries.archive_ingest(landing, warehouse).catch_up()
    return stored.control_totals(
        warehouse.game, warehouse.linescore, warehouse.runner_play
    )


def stream_game_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed game versions and return each game's current version and version count."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    versions = Replay(data.game_feed, f"{folder}/versions", order="file_seq")
    return replay.run(games.game_upserts(versions.stream, folder), versions)


def stream_team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season wins per team, applying corrections from later game versions."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    versions = Replay(data.game_feed, f"{folder}/versions", order="file_seq")
    return replay.run(games.team_wins(versions.stream, data.game, folder), versions)


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard for each game in the feed, based on its latest file."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    half_innings = Replay(data.linescore_feed, f"{folder}/halves", order="file_seq")
    return replay.run(games.live_scores(half_innings.stream, folder), half_innings)


def stream_comeback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per comeback win from the game result and half-inning streams."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    results = Replay(data.game, f"{folder}/results")
    half_innings = Replay(data.linescore, f"{folder}/halves")
    return replay.run(
        games.comeback_alerts(results.stream, half_innings.stream, folder),
        results,
        half_innings,
    )


def stream_first_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runner movements, keeping the first version received."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    records = Replay(data.runner_feed, f"{folder}/records", order="file_seq")
    return replay.run(runners.first_movements(records.stream, folder), records)


def stream_runner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each runner's steals, extra bases and aggressive actions."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    plays = Replay(data.runner_play, f"{folder}/plays")
    return replay.run(runners.runner_totals(plays.stream, data.game, folder), plays)


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files delivered per feed over a one-week sliding window."""
    data = Dataset(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    files = Replay(data.feed_files, f"{folder}/files")
    return replay.run(deliveries.delivery_windows(files.stream, folder), files)
