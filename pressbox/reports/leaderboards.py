"""The six headline reports: wins, steals, extra bases, comebacks and aggressive running.

Runners and teams are grouped by their exact names, so two spellings give two rows. Ties at the row
limit are broken by id and name to keep the results deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions import baserunning, games
from pressbox.functions.games import REGULAR_SEASON
from pressbox.operators.ranking import (
    count_by,
    order_by_metric_desc,
    leaderboard,
    order_by_metric_asc,
    with_rank,
)
from pressbox.operators.skew import union_all

RUNNER_KEY = ("runnerid", "runnerfullname")


def team_wins(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON
) -> DataFrame:
    """Count wins per team name. Tied and unscored games are grouped under `TIE`."""
    return count_by(
        game.filter(games.is_game_type(game_types)),
        [games.winner_name().alias("team")],
        "num_wins",
    )


def runner_steals(
    runner_play: DataFrame,
    game: DataFrame,
    game_types: Sequence[str] | None = REGULAR_SEASON,
) -> DataFrame:
    """Count stolen bases per runner, excluding plays with no matching game row."""
    steals = runner_play.filter(baserunning.is_steal()).join(
        game.filter(games.is_game_type(game_types)), "gamepk", "left_semi"
    )
    return count_by(steals, RUNNER_KEY, "num_stolen_bases")


def runner_extra_bases(runner_play: DataFrame) -> DataFrame:
    """Count plays on which each runner safely took an extra base, regardless of bases advanced."""
    extra_base_plays = runner_play.filter(baserunning.is_extra_base_taken())
    return count_by(extra_base_plays, RUNNER_KEY, "num_extra_bases_taken")


def runner_aggression(runner_play: DataFrame) -> DataFrame:
    """Count aggressive actions per runner. Consumers depend on the misspelled column name."""
    return count_by(
        runner_play.filter(baserunning.is_aggressive()),
        RUNNER_KEY,
        "num_aggresive_actions",
    )


def runner_totals(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """Count regular-season steals, extra bases and aggressive actions per runner in one pass."""
    regular_games = game.filter(games.is_game_type(REGULAR_SEASON))
    is_regular_season_steal = baserunning.is_steal() & F.col("is_regular")
    return (
        runner_play.filter(baserunning.is_aggressive())
        .join(
            regular_games.select("gamepk", F.lit(True).alias("is_regular")),
            "gamepk",
            "left",
        )
        .groupBy(*RUNNER_KEY)
        .agg(
            F.count_if(is_regular_season_steal).alias("steals"),
            F.count_if(baserunning.is_extra_base_taken()).alias("extra_bases"),
            F.count("*").alias("aggressive_actions"),
        )
    )


def winners(game: DataFrame) -> DataFrame:
    """Return each decided game's winner, its opponent and the `half` in which the winner batted."""
    half = games.winning_half()
    return game.filter(F.col("awayteamscore") != F.col("hometeamscore")).select(
        "gamepk",
        half.alias("half"),
        games.batting_team(half, "id").alias("teamid"),
        games.batting_team(half).alias("teamname"),
        games.opposing_team(half).alias("opposingteamname"),
    )


def worst_deficits(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Return the winner's minimum lead before any of its half-innings; negative if it trailed.

    Half-innings are pre-aggregated to one row per game and team before the join to games.
    """
    min_leads = linescore.groupBy("gamepk", "half", "battingteamid").agg(
        F.min("battingteam_score_diff").alias("deficit")
    )
    return min_leads.join(winners(game).drop("teamid"), ["gamepk", "half"])


def team_comebacks(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Count each team's wins after trailing, even if it trailed only before it first batted."""
    comebacks = worst_deficits(
        linescore.filter(F.col("battingteam_score_diff") < 0), game
    )
    return count_by(comebacks, ["battingteamid", "teamname"], "num_comebacks")


def top_teams_by_wins(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON, n: int = 5
) -> DataFrame:
    return leaderboard(
        team_wins(game, game_types), order_by_metric_desc("num_wins", ["team"]), n
    )


def stolen_base_leaders(
    runner_play: DataFrame,
    game: DataFrame,
    game_types: Sequence[str] | None = REGULAR_SEASON,
    min_count: int = 35,
) -> DataFrame:
    steals = runner_steals(runner_play, game, game_types)
    return leaderboard(
        steals.filter(F.col("num_stolen_bases") >= min_count),
        order_by_metric_desc("num_stolen_bases", RUNNER_KEY),
    )


def extra_bases_taken(runner_play: DataFrame, n: int = 10) -> DataFrame:
    order = order_by_metric_desc("num_extra_bases_taken", RUNNER_KEY)
    return leaderboard(runner_extra_bases(runner_play), order, n)


def aggressive_runners(runner_play: DataFrame, n: int = 10) -> DataFrame:
    order = order_by_metric_desc("num_aggresive_actions", RUNNER_KEY)
    return leaderboard(runner_aggression(runner_play), order, n)


def comeback_wins(linescore: DataFrame, game: DataFrame, n: int = 5) -> DataFrame:
    order = order_by_metric_desc("num_comebacks", ["battingteamid", "teamname"])
    return leaderboard(team_comebacks(linescore, game), order, n)


def largest_comeback(linescore: DataFrame, game: DataFrame, n: int = 1) -> DataFrame:
    """Return the wins from the largest deficits. A row is returned even if no winner trailed."""
    deficits = worst_deficits(linescore, game).select(
        "gamepk",
        F.col("battingteamid").alias("teamid"),
        "teamname",
        "opposingteamname",
        "deficit",
    )
    return leaderboard(
        deficits, order_by_metric_asc("deficit", ["gamepk", "teamid"]), n
    )


def ranked_leaderboards(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Return all rows of the five count-based reports, with shared ranks and tie flags."""
    runner_metrics = (
        runner_totals(runner_play, game)
        .toDF(
            *RUNNER_KEY,
            "stolen_base_leaders",
            "extra_bases_taken",
            "aggressive_runners",
        )
        .unpivot(list(RUNNER_KEY), None, "report", "total")
    )
    reports = [
        runner_metrics.filter(F.col("total") > 0).select(
            "report", *RUNNER_KEY, "total"
        ),
        team_wins(game).select(F.lit("top_teams_by_wins"), F.lit(None), "*"),
        team_comebacks(linescore, game).select(F.lit("comeback_wins"), "*"),
    ]
    columns = ("report", "subject_id", "subject_name", "total")
    return with_rank(
        union_all(df.toDF(*columns) for df in reports), "total", ["report"]
    )
