"""Attribute each run to its runner, batter and pitcher using feed fields dropped during loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions import games, text
from pressbox.ingest import runners
from pressbox.operators.merge import first_per_key
from pressbox.operators.skew import aggregate_by_group
from pressbox.schemas import ARRIVAL_ORDER

_FILE_PLAY_KEY = ["file_seq", "gamepk", "atbatindex", "playindex"]


def player_run_credits(runner_feed: DataFrame, game: DataFrame) -> DataFrame:
    """Count runs scored, runs batted in, runs charged and earned runs per season and player.

    Runs are deduplicated, keeping the first to arrive. The batter is the first runner with no
    origin base in the same play and file. Credits with no player or season are grouped under null,
    so each season's totals of runs scored and runs charged reconcile.
    """
    valid_records = runner_feed.filter(runners.is_usable())
    is_run = (F.col("move_end") == runners.SCORED) & ~text.parse_flag(F.col("isout"))
    scoring_records = valid_records.filter(is_run).select(
        *ARRIVAL_ORDER, *runners.KEY, "responsiblepitcherid", "rbi", "earned"
    )
    batter_rows = valid_records.filter(text.null_to_empty("originbase") == "")
    batters = aggregate_by_group(
        batter_rows, _FILE_PLAY_KEY, batter=F.min_by("runnerid", "row_no")
    )
    runs = (
        first_per_key(scoring_records, runners.KEY, ARRIVAL_ORDER)
        .join(batters, _FILE_PLAY_KEY, "left")
        .join(game.select("gamepk", games.season()), "gamepk", "left")
    )

    rules = {
        "runs_scored": ("runnerid", F.lit(True)),
        "runs_batted_in": ("batter", text.parse_flag(F.col("rbi"))),
        "runs_charged": ("responsiblepitcherid", F.lit(True)),
        "earned_runs": ("responsiblepitcherid", text.parse_flag(F.col("earned"))),
    }

    def build_credit(name: str, player_col: str, condition: Column) -> Column:
        entry = F.struct(
            F.lit(name).alias("credit"), F.col(player_col).alias("playerid")
        )
        return F.when(condition, entry)

    entries = F.array_compact(
        F.array(*(build_credit(name, *rule) for name, rule in rules.items()))
    )
    return (
        runs.select("season", F.inline(entries))
        .groupBy("season", "playerid")
        .agg(*(F.count_if(F.col("credit") == name).alias(name) for name in rules))
    )
