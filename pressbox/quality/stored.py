"""Consistency audits for the stored tables, which have no cross-table constraints and can drift."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, games
from pressbox.functions.baserunning import BASES, STEAL_EVENTS
from pressbox.functions.columns import all_not_null, null_to_zero
from pressbox.functions.games import BOTTOM, FINAL, TOP
from pressbox.ingest.linescores import SCORE_COLUMNS, prior_run_totals, score_and_lead
from pressbox.ingest.runners import OUT_AT_HOME
from pressbox.operators.ranking import count_by
from pressbox.operators.sequences import Scan, apply_ordered_scan
from pressbox.operators.skew import with_group_aggregates
from pressbox.schemas import LINESCORE


def running_score_audit(linescore: DataFrame) -> DataFrame:
    """Find half-innings whose stored score or lead differs from that recomputed from prior runs."""

    def compute_expected_scores(half_innings: DataFrame, scan: Scan) -> DataFrame:
        score, lead = score_and_lead(F.col("away_runs"), F.col("home_runs"))
        return scan.add(half_innings, **prior_run_totals()).select(
            *LINESCORE.key,
            *SCORE_COLUMNS,
            score.alias("expected_score"),
            lead.alias("expected_diff"),
        )

    half_innings = linescore.filter(games.has_known_half())
    matches_expected = F.equal_null(
        "battingteam_score", "expected_score"
    ) & F.equal_null("battingteam_score_diff", "expected_diff")
    return apply_ordered_scan(
        half_innings, ["gamepk"], ["inning", "half"], compute_expected_scores
    ).filter(~matches_expected)


def coverage_gaps(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Find orphaned fact rows, completed games without fact rows, and batting team mismatches."""
    known_games = game.withColumn("is_known", F.lit(True))
    is_team_mismatch = games.has_known_half() & ~F.col("battingteamid").eqNullSafe(
        games.batting_team(F.col("half"), "id")
    )
    counts_per_game = (
        count_by(linescore, ["gamepk", "half", "battingteamid"], "halves")
        .join(known_games, "gamepk", "full")
        .groupBy("gamepk", "is_known", "codedgamestate")
        .agg(
            F.sum("halves").alias("lines"),
            F.sum(F.when(is_team_mismatch, F.col("halves"))).alias("wrong"),
        )
        .join(count_by(runner_play, ["gamepk"], "plays"), "gamepk", "full")
    )
    is_orphan = F.col("is_known").isNull()
    is_final = F.col("codedgamestate") == FINAL
    problems = counts_per_game.select(
        "gamepk",
        F.when(is_orphan, F.col("lines")).alias("orphan_lines"),
        F.when(is_orphan, F.col("plays")).alias("orphan_plays"),
        F.when(is_final & F.col("lines").isNull(), 0).alias("no_lines"),
        F.when(is_final & F.col("plays").isNull(), 0).alias("no_plays"),
        F.when(~is_orphan, F.col("wrong")).alias("wrong_team"),
    )
    return problems.unpivot("gamepk", None, "problem", "num_rows").dropna(
        subset="num_rows"
    )


def score_reconciliation(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Reconcile each game's final score with its linescore runs and count of runners who scored."""
    linescore_totals = linescore.groupBy("gamepk").agg(
        null_to_zero(F.sum(F.when(F.col("half") == TOP, F.col("runs")))).alias(
            "line_away"
        ),
        null_to_zero(F.sum(F.when(F.col("half") == BOTTOM, F.col("runs")))).alias(
            "line_home"
        ),
    )
    runner_totals = runner_play.groupBy("gamepk").agg(
        F.count_if(baserunning.has_scored()).alias("runners_scored")
    )
    linescore_matches = (F.col("line_away") == F.col("awayteamscore")) & (
        F.col("line_home") == F.col("hometeamscore")
    )
    return (
        game.select("gamepk", "awayteamscore", "hometeamscore")
        .join(linescore_totals, "gamepk", "left")
        .join(runner_totals, "gamepk", "left")
        .withColumn("lines_agree", F.when(games.has_score(), linescore_matches))
        .withColumn("runners_agree", F.col("runners_scored") == games.total_runs())
    )


def control_totals(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Compute per-game control totals from each table, for reconciling two warehouses."""
    linescore_totals = linescore.groupBy("gamepk").agg(
        F.count("*").alias("half_innings"),
        F.sum("runs").alias("line_runs"),
        F.min("battingteam_score_diff").alias("lowest_diff"),
    )
    runner_totals = runner_play.groupBy("gamepk").agg(
        F.count("*").alias("runner_rows"), F.count_if("is_out").alias("outs")
    )
    return (
        game.select("gamepk", "gamedate", "awayteamscore", "hometeamscore")
        .join(linescore_totals, "gamepk", "full")
        .join(runner_totals, "gamepk", "full")
        .fillna(0, ["half_innings", "line_runs", "runner_rows", "outs"])
    )


def runner_name_variants(runner_play: DataFrame) -> DataFrame:
    """List name variants for runners with several, and each one's most frequent non-empty name."""
    name = F.col("runnerfullname")
    name_variants = runner_play.groupBy("runnerid", name).agg(
        F.count("*").alias("num_rows"), F.count_distinct("gamepk").alias("num_games")
    )
    return (
        with_group_aggregates(
            scratch.materialize(name_variants, "spellings"),
            ["runnerid"],
            num_names=F.count("*"),
            all_rows=F.sum("num_rows"),
            preferred_name=F.min_by(
                name, F.when(name != "", F.struct(-F.col("num_rows"), name))
            ),
        )
        .filter(F.col("num_names") > 1)
        .select(
            *name_variants.columns,
            (F.col("num_rows") / F.col("all_rows")).alias("share"),
            "preferred_name",
        )
    )


def team_name_history(game: DataFrame) -> DataFrame:
    """Derive each team's name history from its games, since the schema has no team dimension."""
    team_structs = [
        F.struct(
            F.col(f"{side}teamid").alias("teamid"),
            F.col(f"{side}teamname").alias("teamname"),
        )
        for side in ("away", "home")
    ]
    names = (
        game.select("officialdate", F.inline(F.array(*team_structs)))
        .filter(all_not_null(["officialdate", "teamid", "teamname"]))
        .groupBy("teamid", "teamname")
        .agg(
            F.count("*").alias("num_games"),
            F.min("officialdate").alias("first_date"),
            F.max("officialdate").alias("last_date"),
        )
    )
    names = scratch.materialize(names, "team-names")
    recency_order = F.struct(-F.unix_date("last_date"), -F.col("num_games"), "teamname")
    with_current_name = with_group_aggregates(
        names, ["teamid"], current=F.min_by("teamname", recency_order)
    )
    return with_group_aggregates(
        with_current_name, ["teamname"], teams=F.count("*")
    ).select(
        *names.columns,
        (F.col("teamname") == F.col("current")).alias("is_current"),
        (F.col("teams") > 1).alias("is_shared"),
    )


def doubtful_runner_credits(runner_play: DataFrame) -> DataFrame:
    """Count the plays per runner that the headline reports may overcount or undercount.

    Every runner on a steal play is credited with a steal, even if out (`steals_while_out`) or not
    starting from the base before the stolen base (`steals_from_elsewhere`). An out at home that is
    stored as `4B` is not counted as an extra-base attempt (`attempts_missed`).
    """
    expected_start_base = F.coalesce(
        *(
            F.when(F.col("eventtype") == event, base)
            for event, base in zip(STEAL_EVENTS, BASES)
        )
    )
    is_out_at_home = F.col("endbase") == OUT_AT_HOME
    miscount_conditions = {
        "steals_while_out": baserunning.is_steal() & F.col("is_out"),
        "steals_from_elsewhere": (F.col("startbase") != expected_start_base)
        & ~F.col("is_out"),
        "attempts_missed": baserunning.is_extra_base_opportunity() & is_out_at_home,
    }
    return (
        runner_play.filter(reduce(or_, miscount_conditions.values()))
        .groupBy("runnerid")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in miscount_conditions.items()
            )
        )
    )
