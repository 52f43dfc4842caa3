"""Data quality audits of the stored tables and the unpacked feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.quality import feeds, stored
from pressbox.sources.dataset import Dataset


def running_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored half-innings whose running score is inconsistent with the preceding runs."""
    return stored.running_score_audit(Dataset(spark, data_dir).linescore)


def game_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned fact rows, and finished games with missing or misattributed facts."""
    dataset = Dataset(spark, data_dir)
    return stored.coverage_gaps(dataset.game, dataset.linescore, dataset.runner_play)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's runs across the three tables."""
    dataset = Dataset(spark, data_dir)
    return stored.score_reconciliation(
        dataset.game, dataset.linescore, dataset.runner_play
    )


def runner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runners whose counts are split across name variants, with a canonical name."""
    return stored.runner_name_variants(Dataset(spark, data_dir).runner_play)


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names that each team has played under."""
    return stored.team_name_history(Dataset(spark, data_dir).game)


def doubtful_runner_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steals that the headline reports may credit incorrectly, and attempts that they miss."""
    return stored.doubtful_runner_credits(Dataset(spark, data_dir).runner_play)


def repeated_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games and half-innings that were delivered more than once."""
    dataset = Dataset(spark, data_dir)
    return feeds.repeated_feed_keys(dataset.game_feed, dataset.linescore_feed)


def ignored_linescore_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered counts that differ from the stored values and are discarded on load."""
    dataset = Dataset(spark, data_dir)
    return feeds.ignored_corrections(dataset.linescore, dataset.linescore_feed)


def movement_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements that do not continue from the runner's previous movement on the play."""
    return feeds.movement_chain_breaks(Dataset(spark, data_dir).runner_feed)


def approx_frequent_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runner IDs that account for roughly 1% or more of the movement feed."""
    return feeds.frequent_runners(Dataset(spark, data_dir).runner_feed)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between a game and the arrival of its records, by month."""
    dataset = Dataset(spark, data_dir)
    return feeds.delivery_lag(dataset.game_feed, dataset.feed_files)
