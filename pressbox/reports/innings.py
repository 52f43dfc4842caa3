"""The course of games, half-inning by half-inning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import games
from pressbox.functions.columns import all_not_null, alias_columns, null_to_zero
from pressbox.functions.games import BOTTOM
from pressbox.operators.sequences import (
    Scan,
    apply_ordered_scan,
    last_before,
    running_sum,
)
from pressbox.operators.totals import roll_up
from pressbox.reports.leaderboards import winners

INNING_ORDER = ("inning", "half")
SITUATION_COLUMNS = ("inning", "half", "battingteam_score_diff")


def box_scores(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Each side's printed line: runs by inning, with `x` for a half not played, and totals."""
    cell = F.coalesce(F.col("runs").cast("string"), F.lit("x")).alias("cell")
    cells = F.sort_array(F.collect_list(F.struct("inning", cell)))["cell"]
    summary = {
        "line": F.array_join(cells, " "),
        "innings": F.count("*"),
        **{name: F.sum(name) for name in ("runs", "hits", "errors", "leftonbase")},
    }
    return (
        linescore.filter(games.has_known_half())
        .groupBy("gamepk", "half")
        .agg(*alias_columns(summary))
        .join(game, "gamepk", "left")
        .select(
            "gamepk",
            "half",
            games.batting_team(F.col("half")).alias("teamname"),
            *summary,
        )
    )


def lead_changes(linescore: DataFrame) -> DataFrame:
    """Lead changes, largest leads and walk-off endings, from the runs and not the stored scores."""
    runs = F.col("runs").cast("bigint")
    gain = F.when(F.col("half") == BOTTOM, runs).otherwise(-runs)
    played = linescore.filter(games.has_known_half() & runs.isNotNull()).select(
        "gamepk", *INNING_ORDER, gain.alias("gain")
    )

    def walk(halves: DataFrame, scan: Scan) -> DataFrame:
        margin = F.col("margin")
        home_leads = F.when(margin != 0, margin > 0)
        takes_lead = (
            (F.col("half") == BOTTOM) & (margin > 0) & (margin <= F.col("gain"))
        )
        halves = scan.add(halves, margin=running_sum(F.col("gain")))
        return (
            scan.add(halves, home_led=last_before(home_leads))
            .groupBy("gamepk")
            .agg(
                F.max("inning").alias("last_inning"),
                F.sum("gain").alias("final_margin"),
                F.count_if(home_leads != F.col("home_led")).alias("lead_changes"),
                F.greatest(F.max(margin), F.lit(0)).alias("largest_home_lead"),
                F.greatest(-F.min(margin), F.lit(0)).alias("largest_away_lead"),
                F.max_by(takes_lead, _half_index()).alias("is_walk_off"),
            )
        )

    return apply_ordered_scan(
        played, ["gamepk"], INNING_ORDER, walk, sized_by=linescore
    )


def _half_index() -> Column:
    return 2 * F.col("inning").cast("bigint") + F.col("half")


def winner_half_innings(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """The winner's half-innings, with its largest deficit and a mark where that first arose."""
    lead = F.col("battingteam_score_diff")
    halves = linescore.join(winners(game), ["gamepk", "half"]).select(
        "gamepk", *INNING_ORDER, "battingteamid", "teamname", "opposingteamname", lead
    )

    def walk(rows: DataFrame, scan: Scan) -> DataFrame:
        low = F.min(F.when(lead.isNotNull(), F.struct(lead.alias("lead"), "inning")))
        is_low_point = (lead < 0) & (F.col("inning") == F.col("low.inning"))
        return (
            scan.within("battingteamid")
            .add_totals(rows, low=low)
            .select(
                *rows.columns,
                F.col("low.lead").alias("largest_deficit"),
                is_low_point.eqNullSafe(True).alias("is_low_point"),
            )
        )

    return apply_ordered_scan(
        halves, ["gamepk"], INNING_ORDER, walk, sized_by=linescore
    )


def decided_situations(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """The half-innings of decided games with a known lead, and whether the batting side `won`."""
    situations = linescore.filter(
        games.has_known_half() & all_not_null(SITUATION_COLUMNS)
    )
    decided = game.filter(F.col("awayteamscore") != F.col("hometeamscore"))
    return situations.join(decided, "gamepk").withColumn(
        "won", F.col("half") == games.winning_half()
    )


def win_expectancy(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """How often the batting team went on to win from each inning, half and lead."""
    return (
        decided_situations(linescore, game)
        .groupBy(*SITUATION_COLUMNS)
        .agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("games"))
    )


def win_swings(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """How far the home team's chance swung in each game, and the winner's lowest chance."""
    situations = decided_situations(linescore, game).select(
        "gamepk",
        *SITUATION_COLUMNS,
        (games.winning_half() == BOTTOM).cast("int").alias("home_won"),
    )
    # Every game opens in the same situation. Written down, the few chances are seen to be small
    # and are broadcast, so that the half-innings are not shuffled by that hot key.
    chances = scratch.materialize(
        situations.groupBy(*SITUATION_COLUMNS).agg(F.avg("home_won").alias("chance")),
        "chances",
    )

    def walk(halves: DataFrame, scan: Scan) -> DataFrame:
        chance = F.col("chance")
        swing = F.abs(chance - F.col("chance_before"))
        closing_swing = F.max_by(F.abs(F.col("home_won") - chance), _half_index())
        winner_chance = F.when(F.col("home_won") == 1, chance).otherwise(1 - chance)
        return (
            scan.add(halves, chance_before=last_before(chance))
            .groupBy("gamepk")
            .agg(
                F.count("*").alias("half_innings"),
                (null_to_zero(F.sum(swing)) + closing_swing).alias("total_swing"),
                F.greatest(F.max(swing), closing_swing).alias("largest_swing"),
                F.min(winner_chance).alias("winner_low"),
            )
        )

    rated = situations.join(chances, list(SITUATION_COLUMNS))
    return apply_ordered_scan(rated, ["gamepk"], INNING_ORDER, walk, sized_by=linescore)


def scoring_rollup(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Scoring by season, game type and inning (level 0), with subtotals and a total (level 3).

    A game has one season and type. Once rows are reduced to one per game, or per game and inning,
    distinct games can therefore be counted by adding up.
    """
    played = linescore.filter(F.col("runs").isNotNull())
    dated = game.filter(all_not_null(["officialdate", "gametype"])).select(
        "gamepk", games.season(), "gametype"
    )

    def per_game(*keys: str) -> DataFrame:
        return (
            played.groupBy("gamepk", *keys)
            .agg(
                F.count("*").alias("half_innings"),
                F.sum("runs").alias("runs"),
                F.max("runs").alias("most_runs"),
                F.count_if(F.col("runs") == 0).alias("scoreless"),
            )
            .join(dated, "gamepk")
        )

    totals = {
        "games": F.count("gamepk"),
        "half_innings": null_to_zero(F.sum("half_innings")),
        "runs": F.sum("runs"),
        "most_runs": F.max("most_runs"),
        "scoreless": null_to_zero(F.sum("scoreless")),
    }
    innings = per_game("inning").groupBy("season", "gametype", "inning")
    subtotals = roll_up(per_game(), ["season", "gametype"], **totals)
    return (
        innings.agg(F.lit(0).alias("level"), *alias_columns(totals))
        .unionByName(
            subtotals.withColumn("level", F.col("level") + 1), allowMissingColumns=True
        )
        .select("level", "season", "gametype", "inning", *totals)
        .withColumn("runs_per_half", F.try_divide("runs", "half_innings"))
    )
