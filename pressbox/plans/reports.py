"""Reports on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.reports import base_out, innings, leaderboards, runners, teams
from pressbox.sources.dataset import Dataset


def top_teams_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five teams with the most regular-season wins."""
    return leaderboards.top_teams_by_wins(Dataset(spark, data_dir).game)


def stolen_base_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runners with 35 or more regular-season steals."""
    data = Dataset(spark, data_dir)
    return leaderboards.stolen_base_leaders(data.runner_play, data.game)


def extra_bases_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten runners who safely took the most extra bases on singles and doubles."""
    return leaderboards.extra_bases_taken(Dataset(spark, data_dir).runner_play)


def largest_comeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win that overcame the largest deficit."""
    data = Dataset(spark, data_dir)
    return leaderboards.largest_comeback(data.linescore, data.game)


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five teams with the most wins after trailing."""
    data = Dataset(spark, data_dir)
    return leaderboards.comeback_wins(data.linescore, data.game)


def aggressive_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten runners who took the most baserunning risks, whether safe or out."""
    return leaderboards.aggressive_runners(Dataset(spark, data_dir).runner_play)


def ranked_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five count-based leaderboards in full, with ranks and tie flags."""
    data = Dataset(spark, data_dir)
    return leaderboards.ranked_leaderboards(data.game, data.linescore, data.runner_play)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's regular-season record and rank."""
    return teams.standings(Dataset(spark, data_dir).game)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(Dataset(spark, data_dir).game)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all regular-season winning and losing streaks."""
    return teams.streaks(Dataset(spark, data_dir).game)


def rolling_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling ten-game form and rest days before each regular-season game."""
    return teams.rolling_form(Dataset(spark, data_dir).game)


def comeback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's comebacks and blown leads per season."""
    data = Dataset(spark, data_dir)
    return teams.comeback_rates(data.game, data.linescore)


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scoring at each team's home ballpark with scoring in its road games."""
    return teams.park_factors(Dataset(spark, data_dir).game)


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' runs by inning and totals for each game."""
    data = Dataset(spark, data_dir)
    return innings.box_scores(data.linescore, data.game)


def game_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's lead changes, largest leads and ending type."""
    return innings.lead_changes(Dataset(spark, data_dir).linescore)


def winner_half_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning team's half-innings and largest deficit for each game."""
    data = Dataset(spark, data_dir)
    return innings.winner_half_innings(data.linescore, data.game)


def win_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate by inning, half and lead."""
    data = Dataset(spark, data_dir)
    return innings.win_expectancy(data.linescore, data.game)


def game_win_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the swings in win expectancy within each game."""
    data = Dataset(spark, data_dir)
    return innings.win_swings(data.linescore, data.game)


def inning_scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs per half-inning by season, game type and inning, with subtotals."""
    data = Dataset(spark, data_dir)
    return innings.scoring_rollup(data.linescore, data.game)


def steal_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each runner's regular-season steals, failed attempts and pickoffs."""
    data = Dataset(spark, data_dir)
    return runners.steal_success_rates(data.runner_play, data.game)


def extra_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's extra-base attempt and success rates."""
    return runners.extra_base_rates(Dataset(spark, data_dir).runner_play)


def scoring_position_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring-position, first-to-third and second-to-home splits per runner and season."""
    data = Dataset(spark, data_dir)
    return runners.scoring_position_splits(data.runner_play, data.game)


def base_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runner outcomes by event and starting base."""
    return runners.base_transitions(Dataset(spark, data_dir).runner_play)


def season_runner_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten runners by three metrics for each season and game type."""
    data = Dataset(spark, data_dir)
    return runners.season_leaders(data.runner_play, data.game)


def season_steal_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each season's stolen-base race by day."""
    data = Dataset(spark, data_dir)
    return runners.steal_race(data.runner_play, data.game)


def runner_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip around the bases and its outcome."""
    return runners.trips(Dataset(spark, data_dir).runner_play)


def approx_distinct_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of runners and play ids by month, by season and overall."""
    data = Dataset(spark, data_dir)
    return runners.distinct_runners(data.runner_play, data.game)


def base_out_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-inning, outs and occupied bases before each play."""
    return base_out.base_out_states(Dataset(spark, data_dir).runner_play)


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean runs scored from each base-out state to the end of the half-inning."""
    return base_out.run_expectancy(Dataset(spark, data_dir).runner_play)


def baserunning_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run value each runner gained and lost on steal attempts."""
    return base_out.baserunning_run_values(Dataset(spark, data_dir).runner_play)


def team_baserunning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's steals, extra bases and outs on the bases per season."""
    data = Dataset(spark, data_dir)
    return base_out.team_baserunning(data.runner_play, data.game)
