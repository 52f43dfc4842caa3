"""Anomaly detection for games that pass load validation but still look incorrectly recorded.

The three tables describe each game redundantly, so a correct record reconciles across them, even
for a blowout or a very long game. Each discrepancy is measured in whole runs, hits, outs or
half-innings. A distribution per measure is fitted on all games: the share of nonzero gaps and the
decay rate of the tail. A game's surprisal on a measure is the negative log probability of a gap at
least as large as its own. One error often affects several measures, so surprisals are combined
with the L2 norm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, games
from pressbox.functions.baserunning import HIT_EVENTS
from pressbox.functions.columns import alias_columns, null_to_zero
from pressbox.functions.games import FINAL
from pressbox.operators.ranking import with_high_cardinality_rank
from pressbox.reports.base_out import OUTS_PER_HALF
from pressbox.sources import tables


def compute_discrepancies(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Return one row per finished game and `measure`, with a `gap` of 0 if the data reconciles."""
    finished_games = game.filter(F.col("codedgamestate") == FINAL)
    play_totals = runner_play.groupBy("gamepk").agg(
        F.count_if(baserunning.has_scored()).alias("scored"),
        F.count_if("is_out").alias("outs"),
        F.count_if(baserunning.is_batter()).alias("batters"),
        F.count_if(baserunning.is_batter_event(*HIT_EVENTS)).alias("batter_hits"),
    )
    measures = {
        "final_score_vs_line_runs": F.col("final_gap"),
        "running_score_vs_line_runs": F.col("running_gap"),
        "halves_of_wrong_team": F.col("wrong_team"),
        "halves_missing": 2 * F.col("last_inning") - F.col("halves"),
        "innings_short": F.greatest(
            F.col("scheduledinnings") - F.col("last_inning"), F.lit(0)
        ),
        "final_score_vs_runners_scored": games.total_runs() - F.col("scored"),
        "line_hits_vs_batter_hits": F.col("hits") - F.col("batter_hits"),
        "halves_vs_outs": OUTS_PER_HALF * F.col("played") - F.col("outs"),
        "batters_unaccounted": F.col("batters")
        - F.col("scored")
        - F.col("outs")
        - F.col("left"),
        "no_winner": games.winning_half().isNull(),
        "no_half_innings": F.col("halves").isNull(),
        "no_plays": F.col("outs").isNull(),
    }
    gaps = {name: F.abs(value.cast("bigint")) for name, value in measures.items()}
    return (
        finished_games.join(
            _aggregate_linescores(linescore, finished_games), "gamepk", "left"
        )
        .join(play_totals, "gamepk", "left")
        .select("gamepk", *alias_columns(gaps))
        .unpivot("gamepk", None, "measure", "gap")
        .filter(F.col("gap").isNotNull())
    )


def _aggregate_linescores(linescore: DataFrame, game: DataFrame) -> DataFrame:
    def sum_if_no_nulls(name: str) -> Column:
        return F.when(F.count(name) == F.count("*"), F.sum(name))

    half = F.col("half")
    runs = null_to_zero(F.sum("runs"))
    score_after_half = F.col("battingteam_score").cast("bigint") + null_to_zero("runs")
    team_aggregates = {
        "final_gap": F.abs(F.max(games.batting_team(half, "score")) - runs),
        "running_gap": F.abs(F.max_by(score_after_half, "inning") - runs),
        "wrong_team": F.count_if(
            F.col("battingteamid") != games.batting_team(half, "id")
        ),
        "halves": F.count("*"),
        "played": F.count("runs"),
        "hits": sum_if_no_nulls("hits"),
        "left": sum_if_no_nulls("leftonbase"),
    }
    last_inning = F.max("inning").cast("bigint")
    return (
        linescore.filter(games.has_known_half())
        .join(game, "gamepk")
        .groupBy("gamepk", "half")
        .agg(*alias_columns(team_aggregates), last_inning.alias("inning"))
        .groupBy("gamepk")
        .agg(
            *(sum_if_no_nulls(name).alias(name) for name in team_aggregates),
            last_inning.alias("last_inning"),
        )
    )


def fit_gap_distributions(discrepancies: DataFrame) -> DataFrame:
    """Fit a power law per measure: `P(gap >= d) = share_off / d ** decay`.

    The decay is estimated from the number of gaps above 1, so a few extreme outliers cannot mask
    themselves by distorting the fit.
    """
    num_nonzero = F.count_if(F.col("gap") > 0)
    num_above_one = F.count_if(F.col("gap") > 1)
    return discrepancies.groupBy("measure").agg(
        ((num_nonzero + 1) / (F.count("*") + 2)).alias("share_off"),
        F.log2((num_nonzero + 2) / (num_above_one + 1)).alias("decay"),
    )


def score_games(discrepancies: DataFrame, distributions: DataFrame) -> DataFrame:
    """Return each game's anomaly `score`, with the measure and gap that contribute most."""
    gap = F.col("gap")
    surprisal = F.when(gap > 0, F.col("decay") * F.log(gap) - F.log("share_off"))
    top_contributor = F.max(F.when(gap > 0, F.struct(surprisal, "measure", "gap")))
    # Sum the few terms in sorted order so games with equal gaps get identical floating-point scores.
    sum_of_squares = F.aggregate(
        F.sort_array(F.collect_list(surprisal**2)), F.lit(0.0), lambda acc, x: acc + x
    )
    # Safe to broadcast: the distributions have one row per measure.
    return (
        discrepancies.join(F.broadcast(distributions), "measure")
        .groupBy("gamepk")
        .agg(
            F.sqrt(sum_of_squares).alias("score"),
            top_contributor["measure"].alias("main_reason"),
            top_contributor["gap"].alias("gap"),
        )
    )


def rank_unusual_games(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame, output_dir: str
) -> DataFrame:
    """Score and `rank` every finished game, and save the fitted `norms` table in `output_dir`."""
    discrepancies = scratch.materialize(
        compute_discrepancies(game, linescore, runner_play), "imbalances"
    )
    distributions = tables.save(
        fit_gap_distributions(discrepancies), output_dir, "norms"
    )
    return with_high_cardinality_rank(
        score_games(discrepancies, distributions), "score", ["gamepk"]
    )
