"""Jobs for the unpacked feeds: validation, transformations and merges into copies of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox import scratch
from pressbox.ingest import admission, games, linescores, runners, unpacked
from pressbox.reports import run_credits
from pressbox.sources.dataset import Dataset


def _read_feeds(data: Dataset) -> dict[str, DataFrame]:
    return {feed: data.read(spec) for feed, spec in admission.FEEDS.items()}


def feed_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values and strings that are invalid for their column's type."""
    return admission.value_violations(_read_feeds(Dataset(spark, data_dir)))


def inning_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linescore records whose innings are out of sequence."""
    return linescores.find_sequence_violations(Dataset(spark, data_dir).linescore_feed)


def admit_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or quarantine each file as a whole and return its status."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "admission")
    return admission.admit_files(data.feed_files, _read_feeds(data), target)


def game_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each incoming game version on the game table."""
    data = Dataset(spark, data_dir)
    return games.version_history(data.game, data.game_feed)


def rescheduled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose date changed between versions."""
    data = Dataset(spark, data_dir)
    return games.rescheduled_games(data.game, data.game_feed)


def running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batting team's score and lead before each half-inning in the feed."""
    return linescores.running_scores(Dataset(spark, data_dir).linescore_feed)


def collapse_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each runner's consecutive movements on a play into one row."""
    return runners.collapse_movements(Dataset(spark, data_dir).runner_feed)


def merge_game_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming versions into the game table and return it with row-level lineage."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "games")
    return unpacked.merge_games(data.game, data.game_feed, target)


def player_run_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's runs scored, batted in and allowed per season."""
    data = Dataset(spark, data_dir)
    game = games.merge_versions(data.game, data.game_feed)
    return run_credits.player_run_credits(data.runner_feed, game)


def append_new_half_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming half-innings that are not yet stored and return the appended rows."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "linescores")
    table = unpacked.get_or_create_lineage_table(
        data.linescore, linescores.LINESCORE_WITH_LINEAGE, target
    )
    return unpacked.append_half_innings(table, data.linescore_feed)


def append_new_runner_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming runner rows that are not yet stored and return the appended rows."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "runners")
    table = unpacked.get_or_create_lineage_table(
        data.runner_play, runners.RUNNER_PLAY_WITH_LINEAGE, target
    )
    return unpacked.append_runner_plays(table, data.runner_feed)


def restate_linescores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linescore table with each game in the feed overwritten by its latest delivery."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "linescores")
    table = unpacked.get_or_create_lineage_table(
        data.linescore, linescores.LINESCORE_WITH_LINEAGE, target
    )
    return unpacked.overwrite_games(table, data.linescore_feed)
