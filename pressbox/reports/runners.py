"""Baserunning reports. Unlike the headline reports, these identify runners by id alone.

The placeholder id for unlisted players is a hot key. It causes no skew here because rows are
partially aggregated within each task before any shuffle by runner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, games, text
from pressbox.functions.baserunning import HOME
from pressbox.functions.columns import alias_columns, null_to_zero
from pressbox.functions.games import REGULAR_SEASON
from pressbox.operators.ranking import count_by, order_by_metric_desc, top_per_group
from pressbox.operators.sequences import (
    Scan,
    count_before,
    running_count,
    following,
    apply_ordered_scan,
    forward_fill,
    previous,
)
from pressbox.operators.skew import with_group_aggregates
from pressbox.operators.totals import roll_up

PLAY_ORDER = ("atbatindex", "playindex")

# HyperLogLog sketches with 2^14 buckets, whose standard error is 0.8 percent.
SKETCH_BITS = 14


def dated_games(game: DataFrame, game_types: Sequence[str] | None = None) -> DataFrame:
    return game.filter(
        games.is_game_type(game_types) & F.col("officialdate").isNotNull()
    ).select("gamepk", "gametype", "officialdate", games.season())


def steal_success_rates(
    runner_play: DataFrame,
    game: DataFrame,
    game_types: Sequence[str] | None = REGULAR_SEASON,
) -> DataFrame:
    """Count steals, failures and pickoffs per runner and season, with the season's success rate."""
    attempts = F.col("steals") + F.col("caught")
    counts = (
        runner_play.filter(baserunning.is_running_event())
        .join(dated_games(game, game_types), "gamepk")
        .groupBy("season", "runnerid")
        .agg(
            F.count_if(baserunning.is_steal()).alias("steals"),
            F.count_if(baserunning.is_caught_stealing()).alias("caught"),
            F.count_if(baserunning.is_pickoff()).alias("picked_off"),
        )
        .withColumn("success_rate", F.try_divide("steals", attempts))
    )
    counts = scratch.materialize(counts, "steal-counts")
    season_rate = F.try_divide(F.sum("steals"), F.sum(attempts))
    return with_group_aggregates(counts, ["season"], season_rate=season_rate)


def extra_base_rates(runner_play: DataFrame) -> DataFrame:
    """Return each runner's attempt and success rates on extra-base opportunities."""
    return (
        runner_play.filter(baserunning.is_extra_base_opportunity())
        .groupBy("runnerid")
        .agg(
            F.count("*").alias("chances"),
            F.count_if(baserunning.is_extra_base_attempt()).alias("attempts"),
            F.count_if(baserunning.is_extra_base_taken()).alias("taken"),
        )
        .withColumns(
            {
                "thrown_out": F.col("attempts") - F.col("taken"),
                "attempt_rate": F.col("attempts") / F.col("chances"),
                "success_rate": F.try_divide("taken", "attempts"),
            }
        )
    )


def scoring_position_splits(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """Count stored flags per runner and season, by outcome. Undated games have a null season."""
    is_out = F.col("is_out")
    return (
        runner_play.join(dated_games(game), "gamepk", "left")
        .groupBy("season", "runnerid")
        .agg(
            F.count("*").alias("plays"),
            F.count_if("is_risp").alias("risp_plays"),
            F.count_if(F.col("is_risp") & baserunning.has_scored()).alias(
                "risp_scored"
            ),
            F.count_if(F.col("is_firsttothird") & ~is_out).alias("first_to_third_safe"),
            F.count_if(F.col("is_firsttothird") & is_out).alias("first_to_third_out"),
            F.count_if(F.col("is_secondtohome") & ~is_out).alias("second_to_home_safe"),
            F.count_if(F.col("is_secondtohome") & is_out).alias("second_to_home_out"),
        )
    )


def base_transitions(runner_play: DataFrame) -> DataFrame:
    """Return the distribution of runner outcomes by event type and starting base."""
    end_base = F.coalesce(text.empty_to_null(F.col("endbase")), F.lit("NONE"))
    outcome = F.when(F.col("is_out"), "OUT").otherwise(end_base)
    outcomes = runner_play.groupBy(
        "eventtype", "startbase", outcome.alias("outcome")
    ).agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("runnerid").alias("num_runners"),
    )
    outcomes = scratch.materialize(outcomes, "outcomes")
    totals = with_group_aggregates(
        outcomes, ["eventtype", "startbase"], total=F.sum("num_rows")
    )
    return totals.select(
        *outcomes.columns, (F.col("num_rows") / F.col("total")).alias("share")
    )


def season_leaders(runner_play: DataFrame, game: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` in steals, extra bases and aggressive actions per season and game type."""
    keys = ["season", "gametype", "runnerid"]
    totals = (
        runner_play.filter(baserunning.is_aggressive())
        .join(dated_games(game).filter(F.col("gametype").isNotNull()), "gamepk")
        .groupBy(*keys)
        .agg(
            F.count_if(baserunning.is_steal()).alias("steals"),
            F.count_if(baserunning.is_extra_base_taken()).alias("extra_bases"),
            F.count("*").alias("aggressive"),
        )
        .unpivot(keys, None, "metric", "total")
        .filter(F.col("total") > 0)
    )
    partition_keys = ["season", "gametype", "metric"]
    leaders = top_per_group(
        totals, partition_keys, order_by_metric_desc("total", ["runnerid"]), n
    )
    return leaders.select(*partition_keys, "position", "runnerid", "total")


def steal_race(
    runner_play: DataFrame,
    game: DataFrame,
    game_types: Sequence[str] | None = REGULAR_SEASON,
    milestone: int = 35,
) -> DataFrame:
    """Return each runner's season-to-date steals and gap to the leader, flagging the milestone day.

    Both windows run over daily aggregates, so no window partition exceeds 366 rows.
    """
    steals = runner_play.filter(baserunning.is_steal()).join(
        dated_games(game, game_types), "gamepk"
    )
    total = F.col("season_total")
    daily_steals = count_by(
        steals, ["runnerid", "officialdate", "season"], "steals"
    ).withColumn(
        "season_total",
        F.sum("steals").over(
            Window.partitionBy("season", "runnerid").orderBy("officialdate")
        ),
    )
    running_max = F.max("best").over(
        Window.partitionBy("season").orderBy("officialdate")
    )
    leaders = (
        daily_steals.groupBy("season", "officialdate")
        .agg(F.max(total).alias("best"))
        .select("officialdate", running_max.alias("leader_total"))
    )
    is_milestone_day = (total >= milestone) & (total - F.col("steals") < milestone)
    return daily_steals.join(leaders, "officialdate").select(
        *daily_steals.columns,
        (F.col("leader_total") - total).alias("behind_leader"),
        is_milestone_day.alias(f"reached_{milestone}"),
    )


def trips(runner_play: DataFrame) -> DataFrame:
    """Return one row per trip around the bases, from the plate until scored, out or left on."""
    ending = F.when(F.col("is_out"), "out").when(F.col("endbase") == HOME, "scored")
    steps = runner_play.select(
        "gamepk",
        "runnerid",
        *PLAY_ORDER,
        "eventtype",
        "endbase",
        baserunning.is_batter().alias("is_batter"),
        ending.alias("ending"),
    )
    return apply_ordered_scan(steps, ["gamepk"], PLAY_ORDER, _scan_trips)


def _scan_trips(steps: DataFrame, game_scan: Scan) -> DataFrame:
    """Summarize each trip at its last row, using values forward-filled from its first row."""
    scan = game_scan.within("runnerid")
    steps = scan.add(
        steps,
        was_done=previous(F.col("ending").isNotNull()),
        bats_next=following(F.col("is_batter")),
        plays_before=count_before(F.lit(True)),
        steals_before=count_before(baserunning.is_steal()),
    )
    is_first = F.col("is_batter") | F.coalesce("was_done", F.lit(True))
    is_last = F.col("ending").isNotNull() | F.coalesce("bats_next", F.lit(True))
    fill_columns = ("atbatindex", "eventtype", "plays_before", "steals_before")
    steps = scan.add(
        steps,
        trip_no=running_count(is_first),
        **{
            f"first_{name}": forward_fill(F.when(is_first, F.col(name)))
            for name in fill_columns
        },
    )
    prior_steals = F.col("steals_before") - F.col("first_steals_before")
    return steps.filter(is_last).select(
        "gamepk",
        "runnerid",
        F.col("trip_no").cast("int"),
        F.col("first_atbatindex").alias("first_atbat"),
        F.col("first_eventtype").alias("first_event"),
        F.col("endbase").alias("last_base"),
        (F.col("plays_before") - F.col("first_plays_before") + 1).alias("plays"),
        (prior_steals + baserunning.is_steal().cast("int")).alias("steals"),
        F.coalesce("ending", F.lit("left")).alias("result"),
    )


def distinct_runners(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """Estimate distinct runners and play ids by month (level 0), by season and overall (level 2).

    HyperLogLog sketches are built once per month and merged for the higher levels.
    """
    # Sketches ignore empty strings, so hash the play ids first.
    playid_hash = F.when(F.col("playid").isNotNull(), F.xxhash64("playid"))
    values = {"runners": F.col("runnerid"), "play_ids": playid_hash}
    sketches = {
        name: F.hll_sketch_agg(value, SKETCH_BITS) for name, value in values.items()
    }
    monthly = (
        runner_play.join(dated_games(game), "gamepk")
        .groupBy("season", F.month("officialdate").alias("month"))
        .agg(F.count("*").alias("num_rows"), *alias_columns(sketches))
    )
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in values}
    return roll_up(
        monthly,
        ["season", "month"],
        num_rows=null_to_zero(F.sum("num_rows")),
        **estimates,
    )
