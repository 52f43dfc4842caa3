"""Reconstruct half-innings and base-out states from runner rows, and compute run values.

Runner rows have no inning or team column. Both are derived by counting outs: the third out ends a
half-inning, and the away team bats in odd-numbered half-innings. Missing rows are not imputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, games
from pressbox.functions.baserunning import FIRST, SECOND, THIRD
from pressbox.functions.columns import alias_columns, null_to_zero
from pressbox.operators.sequences import (
    Scan,
    count_before,
    apply_ordered_scan,
    last_before,
    sum_before,
)

PLAY_KEY = ("gamepk", "atbatindex", "playindex")
STATE_COLUMNS = ("outs_before", "bases_before")
OUTS_PER_HALF = 3

# Occupied bases are encoded as a bitmask of these values.
BASE_BITS = {FIRST: 1, SECOND: 2, THIRD: 4}


def scan_plays(
    runner_play: DataFrame,
    transform: Callable[[DataFrame, Scan], DataFrame],
    **conditions: Column,
) -> DataFrame:
    """Call `transform` with one row per play, including its state, and the per-game ordered scan.

    The rows have `half_no`, `outs_before`, `bases_before`, `outs_made`, `runs`, `ends_half` and
    `bases_after`, plus a count of the play's matching runner rows for each of `conditions`.
    """
    conditions = {
        "outs_made": F.col("is_out"),
        "runs": baserunning.has_scored(),
        **conditions,
    }
    movements = runner_play.select(
        *PLAY_KEY,
        _base_bit("startbase").alias("vacated"),
        F.when(F.col("is_out"), 0).otherwise(_base_bit("endbase")).alias("occupied"),
        *alias_columns(conditions),
    )

    def process_plays(df: DataFrame, scan: Scan) -> DataFrame:
        plays = (
            scan.gather(df)
            .groupBy(*PLAY_KEY)
            .agg(
                F.bit_or("vacated").alias("vacated"),
                F.bit_or("occupied").alias("occupied"),
                *(F.count_if(name).alias(name) for name in conditions),
            )
        )
        return transform(_with_bases(_with_outs(plays, scan), scan), scan)

    return apply_ordered_scan(movements, PLAY_KEY[:1], PLAY_KEY[1:], process_plays)


def _base_bit(base_col: str) -> Column:
    bits = [F.when(F.col(base_col) == name, bit) for name, bit in BASE_BITS.items()]
    return F.coalesce(*bits, F.lit(0))


def _with_outs(plays: DataFrame, scan: Scan) -> DataFrame:
    """Add `outs_before` and `ends_half` without iterating over the plays.

    The out count is not a running sum modulo three, because outs beyond the third are discarded.
    Only a multi-out play can overflow, and the count after it is either zero or two. That count
    depends on the count after the previous multi-out play and the single outs since, modulo three:

    - with no single outs, a double play toggles the count between zero and two;
    - with one, a double play gives the same count as the previous multi-out play;
    - with two, or on a triple play, the count resets to zero.

    So the count is two exactly when the number of toggles since the last reset is odd.
    """
    outs_made = F.col("outs_made")
    plays = scan.add(plays, singles=count_before(outs_made == 1))
    plays = scan.add(
        plays, singles_then=last_before(F.when(outs_made > 1, F.col("singles")))
    )
    single_outs = (F.col("singles") - null_to_zero("singles_then")) % OUTS_PER_HALF
    is_reset = (outs_made > 2) | ((outs_made == 2) & (single_outs == 2))
    plays = scan.add(plays, swaps=count_before((outs_made == 2) & (single_outs == 0)))
    plays = scan.add(plays, swaps_then=last_before(F.when(is_reset, F.col("swaps"))))
    carried_outs = 2 * ((F.col("swaps") - null_to_zero("swaps_then")) % 2)
    outs = ((carried_outs + single_outs) % OUTS_PER_HALF).cast("int")
    return plays.withColumns(
        {"outs_before": outs, "ends_half": outs + outs_made >= OUTS_PER_HALF}
    )


def _with_bases(plays: DataFrame, scan: Scan) -> DataFrame:
    """Add `half_no` and the base bitmasks, forward-filling each base from its last update."""

    def occupancy_after_play(bit: int) -> Column:
        return (
            F.when(F.col("ends_half"), 0)
            .when(F.col("occupied").bitwiseAND(bit) > 0, bit)
            .when(F.col("vacated").bitwiseAND(bit) > 0, 0)
        )

    bases = {
        f"on_{name}": last_before(occupancy_after_play(bit))
        for name, bit in BASE_BITS.items()
    }
    before = sum(null_to_zero(name) for name in bases)
    return scan.add(
        plays, halves_ended=count_before(F.col("ends_half")), **bases
    ).withColumns(
        {
            "half_no": (F.col("halves_ended") + 1).cast("int"),
            "bases_before": before,
            "bases_after": before.bitwiseAND(F.bitwise_not("vacated")).bitwiseOR(
                F.col("occupied")
            ),
        }
    )


def base_out_states(runner_play: DataFrame) -> DataFrame:
    """Return each play's half-inning, starting base-out state, outs made and runs scored."""
    counts = [F.col(name).cast("int") for name in ("outs_made", "runs")]
    return scan_plays(
        runner_play,
        lambda plays, _: plays.select(*PLAY_KEY, "half_no", *STATE_COLUMNS, *counts),
    )


def _filter_complete_halves(plays: DataFrame, scan: Scan) -> DataFrame:
    """Keep plays from half-innings that reached their third out, and add `remaining_runs`."""
    plays = scan.add(plays, runs_earlier=sum_before(F.col("runs")))
    runs_at_end = F.max(
        F.when(F.col("ends_half"), F.col("runs_earlier") + F.col("runs"))
    )
    return (
        scan.within("half_no")
        .add_totals(plays, runs_at_end=runs_at_end)
        .filter(F.col("runs_at_end").isNotNull())
        .withColumn("remaining_runs", F.col("runs_at_end") - F.col("runs_earlier"))
    )


def _aggregate_run_expectancy(plays: DataFrame) -> DataFrame:
    return plays.groupBy(*STATE_COLUMNS).agg(
        F.count("*").alias("plays"),
        F.avg("remaining_runs").alias("expected_runs"),
        F.avg((F.col("remaining_runs") > 0).cast("int")).alias("scoring_share"),
    )


def run_expectancy(runner_play: DataFrame) -> DataFrame:
    """Return mean runs from each of the 24 base-out states to the end of a complete half-inning."""
    return _aggregate_run_expectancy(scan_plays(runner_play, _filter_complete_halves))


def baserunning_run_values(runner_play: DataFrame) -> DataFrame:
    """Return each runner's runs gained and lost on steals, failed steals and pickoffs.

    A play's value is its runs plus the change in run expectancy, split equally among its runners.
    """
    plays = scan_plays(
        runner_play, _filter_complete_halves, runners=baserunning.is_running_event()
    )
    outs_after = F.when(~F.col("ends_half"), F.col("outs_before") + F.col("outs_made"))
    state_after = [outs_after.alias("outs_after"), "bases_after"]
    plays = plays.select(
        *PLAY_KEY, *STATE_COLUMNS, *state_after, "runs", "remaining_runs", "runners"
    )
    plays = scratch.materialize(plays, "plays")
    expectancy = _aggregate_run_expectancy(plays).select(
        *STATE_COLUMNS, "expected_runs"
    )
    expectancy_before = expectancy.toDF(*STATE_COLUMNS, "before")
    expectancy_after = expectancy.toDF("outs_after", "bases_after", "after")
    share = (F.col("runs") + null_to_zero("after") - F.col("before")) / F.col("runners")
    # Broadcast the run expectancy lookups, which have at most 24 rows each.
    shares = (
        plays.filter(F.col("runners") > 0)
        .join(F.broadcast(expectancy_before), list(STATE_COLUMNS))
        .join(F.broadcast(expectancy_after), ["outs_after", "bases_after"], "left")
        .select(*PLAY_KEY, share.alias("share"))
    )
    return (
        runner_play.filter(baserunning.is_running_event())
        .join(shares, list(PLAY_KEY))
        .groupBy("runnerid")
        .agg(
            F.count("*").alias("actions"),
            F.sum(F.greatest("share", F.lit(0.0))).alias("runs_gained"),
            F.sum(F.abs(F.least("share", F.lit(0.0)))).alias("runs_lost"),
        )
    )


def team_baserunning(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """Count steals, extra bases and outs on the bases per season and batting team."""
    conditions = {
        "steals": baserunning.is_steal(),
        "extra_bases": baserunning.is_extra_base_taken(),
        "aggressive_actions": baserunning.is_aggressive(),
        "aggressive_outs": baserunning.is_aggressive() & F.col("is_out"),
    }
    sums = [F.sum(name).alias(name) for name in conditions]
    half = ((F.col("half_no") - 1) % 2).alias("half")
    dated_games = game.filter(F.col("officialdate").isNotNull())

    def join_games(plays: DataFrame, scan: Scan) -> DataFrame:
        return scan.join(plays.select("gamepk", half, *conditions), dated_games)

    return (
        scan_plays(runner_play, join_games, **conditions)
        .withColumn("teamid", games.batting_team(F.col("half"), "id"))
        .filter(F.col("teamid").isNotNull())
        .groupBy(games.season(), "teamid")
        .agg(F.count_distinct("gamepk").alias("games"), *sums)
    )
