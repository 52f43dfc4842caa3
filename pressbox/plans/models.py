"""Ratings and models fitted to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox import scratch
from pressbox.models import (
    colley,
    elo,
    leagues,
    run_values,
    runner_styles,
    steal_success,
    unusual_games,
    win_probability,
)
from pressbox.sources.dataset import Dataset


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components, within which team records are comparable."""
    return leagues.schedule_components(Dataset(spark, data_dir).game)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's final and peak Elo rating per regular season."""
    return elo.compute_elo_ratings(Dataset(spark, data_dir).game)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's regular-season record, adjusted for strength of schedule."""
    return colley.compute_adjusted_ratings(Dataset(spark, data_dir).game)


def markov_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run expectancy for each base-out state using a per-season Markov chain."""
    data = Dataset(spark, data_dir)
    return run_values.markov_run_expectancy(data.runner_play, data.game)


def event_run_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the run value of a hit, walk, steal or out on the bases."""
    data = Dataset(spark, data_dir)
    return run_values.event_run_weights(data.runner_play, data.game)


def runner_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runners into four clusters by baserunning style."""
    return runner_styles.cluster_runner_styles(Dataset(spark, data_dir).runner_play)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the batting team's win probability before each half-inning.

    The model is trained on earlier seasons.
    """
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "win-model")
    return win_probability.train_and_test(data.linescore, data.game, target)


def steal_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each steal attempt's success probability with a model trained on earlier seasons."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "steal-model")
    return steal_success.train_and_test(data.runner_play, data.game, target)


def unusual_game_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank completed games by anomaly score to identify likely recording errors."""
    data = Dataset(spark, data_dir)
    target = scratch.new_folder(spark, "game-model")
    return unusual_games.rank_unusual_games(
        data.game, data.linescore, data.runner_play, target
    )
