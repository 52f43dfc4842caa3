"""Team reports: standings, head-to-head records, streaks, form, comebacks and park factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions import games
from pressbox.functions.columns import all_not_null, null_to_zero
from pressbox.functions.games import BOTTOM, REGULAR_SEASON, TOP
from pressbox.operators.ranking import with_rank
from pressbox.operators.sequences import Scan, running_count, apply_ordered_scan
from pressbox.operators.skew import aggregate_by_group
from pressbox.operators.stretches import mark_stretches

TEAM_SEASON = ("season", "teamid")
_SCHEDULE_ORDER = ("officialdate", "is_untimed", "gamedate", "gamepk")


def scored_games(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON
) -> DataFrame:
    """Keep games of any status with a date, a score and two different teams, and add `season`."""
    return game.filter(
        games.is_game_type(game_types)
        & all_not_null(["officialdate", "awayteamscore", "hometeamscore"])
        & (F.col("awayteamid") != F.col("hometeamid"))
    ).select("*", games.season())


def explode_by_team(scored_df: DataFrame) -> DataFrame:
    """Explode each game into one row per team. `half` is the half in which that team bats."""
    half = F.col("half")
    runs_for = games.batting_team(half, "score")
    runs_against = games.opposing_team(half, "score")
    return scored_df.withColumn("half", F.explode(F.lit([TOP, BOTTOM]))).withColumns(
        {
            "teamid": games.batting_team(half, "id"),
            "opponent": games.opposing_team(half, "id"),
            "runs_for": runs_for,
            "runs_against": runs_against,
            "margin": runs_for.cast("bigint") - runs_against,
        }
    )


def _is_win() -> Column:
    return F.col("margin") > 0


def _is_loss() -> Column:
    return F.col("margin") < 0


def standings(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON
) -> DataFrame:
    """Return each team's record per season, ranked by wins."""
    records = (
        explode_by_team(scored_games(game, game_types))
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count("*").alias("games"),
            F.count_if(_is_win()).alias("wins"),
            F.count_if(_is_loss()).alias("losses"),
            F.count_if(F.col("margin") == 0).alias("ties"),
            F.count_if(_is_win() & (F.col("half") == BOTTOM)).alias("home_wins"),
            F.sum("runs_for").alias("runs_for"),
            F.sum("runs_against").alias("runs_against"),
        )
        .withColumn("win_pct", F.try_divide("wins", F.col("wins") + F.col("losses")))
    )
    ranked_df = with_rank(records, "wins", ["season"])
    return ranked_df.withColumnRenamed("rank", "season_rank").drop("is_tied")


def head_to_head(game: DataFrame, game_types: Sequence[str] | None = None) -> DataFrame:
    """Return the all-time record of each pair of opponents; `team_a` has the smaller id."""
    winner = F.when(_is_win(), F.col("teamid")).when(_is_loss(), F.col("opponent"))
    latest_game = F.max(F.struct("officialdate", "gamepk", winner.alias("winner")))
    return (
        explode_by_team(scored_games(game, game_types))
        .filter(F.col("teamid") < F.col("opponent"))
        .groupBy(F.col("teamid").alias("team_a"), F.col("opponent").alias("team_b"))
        .agg(
            F.count("*").alias("games"),
            F.count_if(_is_win()).alias("a_wins"),
            F.count_if(_is_loss()).alias("b_wins"),
            F.count_if(F.col("margin") == 0).alias("ties"),
            F.sum("margin").alias("run_margin"),
            latest_game["gamepk"].alias("last_gamepk"),
            latest_game["winner"].alias("last_winner"),
        )
    )


def _build_schedules(game: DataFrame, game_types: Sequence[str] | None) -> DataFrame:
    return explode_by_team(scored_games(game, game_types)).select(
        *TEAM_SEASON,
        "officialdate",
        F.col("gamedate").isNull().alias("is_untimed"),
        "gamedate",
        "gamepk",
        "margin",
    )


def streaks(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON
) -> DataFrame:
    """Return win and loss streaks of one or more games. A tie or season boundary ends a streak."""

    def find_streaks(schedule: DataFrame, scan: Scan) -> DataFrame:
        result = F.when(_is_win(), "W").when(_is_loss(), "L").otherwise("T")
        with_boundaries = mark_stretches(
            schedule.withColumn("result", result), scan, ["result"]
        )
        return (
            scan.add(with_boundaries, streak_no=running_count(F.col("opens")))
            .filter(F.col("result") != "T")
            .groupBy(*TEAM_SEASON, "streak_no")
            .agg(
                F.min_by("gamepk", F.struct(*scan.order)).alias("first_gamepk"),
                F.max_by("gamepk", F.struct(*scan.order)).alias("last_gamepk"),
                F.min("result").alias("result"),
                F.count("*").alias("length"),
                F.min("officialdate").alias("first_date"),
                F.max("officialdate").alias("last_date"),
            )
            .drop("streak_no")
        )

    return apply_ordered_scan(
        _build_schedules(game, game_types), TEAM_SEASON, _SCHEDULE_ORDER, find_streaks
    )


def rolling_form(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON, span: int = 10
) -> DataFrame:
    """Return each team's record over the `span` games before each game, and its days of rest."""
    bucket_size = 100 * span

    def compute_form(schedule: DataFrame, scan: Scan) -> DataFrame:
        # Partition the sliding window into buckets of games (`page`). Each bucket also gets the
        # last `span` games of the previous one, so that its window frames are complete.
        primary_bucket = F.floor(F.col("game_no") / bucket_size)
        buckets = F.sequence(
            primary_bucket, F.floor((F.col("game_no") + span) / bucket_size)
        )
        window = Window.partitionBy(*TEAM_SEASON, "page").orderBy("game_no")
        trailing_window = window.rowsBetween(-span, -1)
        return (
            scan.add(schedule, game_no=running_count(F.lit(True)))
            .withColumn("page", F.explode(buckets))
            .select(
                "gamepk",
                "teamid",
                "season",
                "game_no",
                F.count("*").over(trailing_window).alias("prior_games"),
                F.count_if(_is_win()).over(trailing_window).alias("prior_wins"),
                null_to_zero(F.sum("margin").over(trailing_window)).alias(
                    "prior_margin"
                ),
                F.datediff("officialdate", F.lag("officialdate").over(window)).alias(
                    "rest_days"
                ),
                "page",
            )
            .filter(F.col("page") == primary_bucket)
            .drop("page")
        )

    return apply_ordered_scan(
        _build_schedules(game, game_types), TEAM_SEASON, _SCHEDULE_ORDER, compute_form
    )


def comeback_rates(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Return each team's comeback rate and blown leads per season, across all game types."""
    is_trailing = F.col("battingteam_score_diff") < 0
    trailed_flags = linescore.groupBy("gamepk").agg(
        (F.count_if(is_trailing & (F.col("half") == TOP)) > 0).alias("away_trailed"),
        (F.count_if(is_trailing & (F.col("half") == BOTTOM)) > 0).alias("home_trailed"),
    )
    is_away = F.col("half") == TOP
    has_trailed = F.when(is_away, F.col("away_trailed")).otherwise(
        F.col("home_trailed")
    )
    has_led = F.when(is_away, F.col("home_trailed")).otherwise(F.col("away_trailed"))
    return (
        explode_by_team(scored_games(game, None).join(trailed_flags, "gamepk"))
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count("*").alias("games"),
            F.count_if(has_trailed).alias("games_trailed"),
            F.count_if(has_led).alias("games_led"),
            F.count_if(has_trailed & _is_win()).alias("comeback_wins"),
            F.count_if(has_led & _is_loss()).alias("blown_leads"),
        )
        .withColumn("comeback_rate", F.try_divide("comeback_wins", "games_trailed"))
    )


def park_factors(
    game: DataFrame, game_types: Sequence[str] | None = REGULAR_SEASON
) -> DataFrame:
    """Compare runs per game at each home venue with the same team's road games that season."""
    scored_df = scored_games(game, game_types).withColumn("runs", games.total_runs())
    home_stats = (
        scored_df.filter(F.col("venueid").isNotNull())
        .groupBy("season", F.col("hometeamid").alias("teamid"), "venueid")
        .agg(
            F.count("*").alias("home_games"), F.avg("runs").alias("home_runs_per_game")
        )
    )
    road_stats = aggregate_by_group(
        scored_df.withColumnRenamed("awayteamid", "teamid"),
        TEAM_SEASON,
        road_games=F.count("*"),
        road_runs_per_game=F.avg("runs"),
    )
    return home_stats.join(road_stats, list(TEAM_SEASON), "left").select(
        *TEAM_SEASON,
        "venueid",
        "home_games",
        null_to_zero("road_games").alias("road_games"),
        "home_runs_per_game",
        "road_runs_per_game",
        F.try_divide("home_runs_per_game", "road_runs_per_game").alias("park_factor"),
    )
