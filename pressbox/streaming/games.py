"""Streaming jobs on game versions and half-innings: current games, wins, live scores, comebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import games
from pressbox.functions.columns import null_to_zero
from pressbox.functions.games import BOTTOM, REGULAR_SEASON, TOP
from pressbox.ingest import linescores
from pressbox.ingest.games import changed_games
from pressbox.operators.merge import (
    last_per_key,
    get_latest_versions,
    filter_to_incoming_keys,
)
from pressbox.operators.skew import join_null_safe
from pressbox.reports import leaderboards
from pressbox.schemas import ARRIVAL_ORDER, GAME, LINESCORE, TableSpec
from pressbox.sources.tables import Table
from pressbox.streaming.job import StreamJob, upsert_into

_WINS = TableSpec(
    "team_wins",
    {"team": "string", "num_wins": "bigint", "batch_id": "bigint"},
    key=("team",),
)
_SCOREBOARD = TableSpec(
    "scoreboard",
    {
        "gamepk": "bigint",
        "file_seq": "bigint",
        "inning": "int",
        "half": "int",
        "half_innings": "bigint",
        "away_runs": "bigint",
        "home_runs": "bigint",
    },
    key=("gamepk",),
)


def game_upserts(game_feed: DataFrame, target: str) -> StreamJob:
    """Upsert each game's current version, subject to the `gamedate` check, with a version count."""
    versions_df = game_feed.filter(F.col("gamepk").isNotNull())
    latest_df = get_latest_versions(
        versions_df, GAME.key, "gamedate", ARRIVAL_ORDER, versions_seen=F.count("*")
    )
    return upsert_into(
        latest_df.drop(*ARRIVAL_ORDER), target, "current_games", GAME.key
    )


def team_wins(game_feed: DataFrame, game: DataFrame, target: str) -> StreamJob:
    """Maintain regular-season win totals per team, initialized from the stored games.

    A new game version retracts the previous version's win and adds its own, so only the affected
    teams' totals are rewritten. Each total stores the ID of the batch that last updated it, so a
    replayed batch is not counted twice.
    """
    spark = game.sparkSession
    games_table = Table(spark, target, GAME)
    totals_table = Table(spark, target, _WINS)
    if not games_table.exists():
        totals_table.replace(
            leaderboards.team_wins(game).withColumn("batch_id", F.lit(None))
        )
        games_table.replace(game)

    def get_win_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
        regular_season_df = versions_df.filter(games.is_game_type(REGULAR_SEASON))
        return regular_season_df.select(
            games.winner_name().alias("team"), F.lit(sign).alias("change")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games_table.prepare_lookups()
        existing_df = games_table.read_around(batch_df)
        changed_df = scratch.materialize(
            changed_games(existing_df, batch_df), "changed-games"
        )
        deltas_df = (
            get_win_deltas(changed_df, 1)
            .union(
                get_win_deltas(existing_df.join(changed_df, "gamepk", "left_semi"), -1)
            )
            .groupBy("team")
            .agg(F.sum("change").alias("change"))
        )
        totals_table.upsert(
            join_null_safe(deltas_df, totals_table.read(), ["team"], "left")
            .filter(~F.col("batch_id").eqNullSafe(batch_id))
            .withColumn("num_wins", null_to_zero("num_wins") + F.col("change"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        games_table.upsert(changed_df)

    def read_result() -> DataFrame:
        return totals_table.read().filter(F.col("num_wins") > 0).drop("batch_id")

    return StreamJob(game_feed, process_batch, read_result, target)


def live_scores(linescore_feed: DataFrame, target: str) -> StreamJob:
    """Maintain a scoreboard from each game's latest file, resetting a game when it is redelivered.

    The latest record per half-inning is stored in a table and used to recompute scores for the games
    in each batch. The result is therefore independent of batch boundaries and processing order.
    """
    records_df = linescores.get_valid_half_innings(linescore_feed).select(
        *ARRIVAL_ORDER, *LINESCORE.key, "runs"
    )
    spark = records_df.sparkSession
    half_innings_table = Table(
        spark, target, TableSpec.like("latest_halves", records_df, LINESCORE.key)
    )
    scoreboard_table = Table(spark, target, _SCOREBOARD)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        half_innings_table.prepare_lookups()
        combined_df = batch_df.unionByName(
            filter_to_incoming_keys(
                half_innings_table.read_around(batch_df), batch_df, "gamepk"
            )
        )
        latest_df = half_innings_table.upsert(
            last_per_key(combined_df, LINESCORE.key, ARRIVAL_ORDER)
        )
        scoreboard_table.upsert(_build_scoreboard(latest_df))

    return StreamJob(records_df, process_batch, scoreboard_table.read, target)


def _build_scoreboard(half_innings_df: DataFrame) -> DataFrame:
    last_half_inning = F.max(F.struct("inning", "half"))
    file_scores_df = half_innings_df.groupBy("gamepk", "file_seq").agg(
        last_half_inning["inning"].alias("inning"),
        last_half_inning["half"].alias("half"),
        F.count("*").alias("half_innings"),
        null_to_zero(F.sum(F.when(F.col("half") == TOP, F.col("runs")))).alias(
            "away_runs"
        ),
        null_to_zero(F.sum(F.when(F.col("half") == BOTTOM, F.col("runs")))).alias(
            "home_runs"
        ),
    )
    return last_per_key(file_scores_df, ["gamepk"], ["file_seq"])


def comeback_alerts(game: DataFrame, linescore: DataFrame, target: str) -> StreamJob:
    """Maintain one alert per game whose winner trailed, regardless of which stream arrives first.

    A stream-stream join would keep every half-inning in state. Aggregating the union of both streams
    keeps a single row per game: its result and each team's largest deficit.
    """
    score_diff = F.col("battingteam_score_diff")
    winners_df = leaderboards.winners(game).select(
        "gamepk", F.struct("*").alias("winner")
    )
    deficits_df = linescore.filter(score_diff < 0).select("gamepk", "half", score_diff)
    min_score_diffs = [
        F.min(F.when(F.col("half") == half, score_diff)) for half in (TOP, BOTTOM)
    ]
    game_state_df = (
        winners_df.unionByName(deficits_df, allowMissingColumns=True)
        .groupBy("gamepk")
        .agg(F.max("winner").alias("winner"), F.array(*min_score_diffs).alias("lows"))
    )
    alerts_df = game_state_df.select(
        "gamepk",
        "winner.teamid",
        "winner.teamname",
        "winner.opposingteamname",
        F.get("lows", "winner.half").alias("deficit"),
    ).filter(F.col("deficit").isNotNull())
    return upsert_into(alerts_df, target, "comeback_alerts", GAME.key)
