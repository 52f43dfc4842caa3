"""Run value models. Spark aggregates plays into the coefficients of fixed-size linear systems."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions import baserunning, games
from pressbox.functions.baserunning import HIT_EVENTS
from pressbox.functions.columns import null_to_zero
from pressbox.operators.sequences import Scan, last_before
from pressbox.reports.base_out import BASE_BITS, OUTS_PER_HALF, scan_plays
from pressbox.reports.runners import dated_games

BASE_STATES = 2 ** len(BASE_BITS)
STATES = OUTS_PER_HALF * BASE_STATES

# Sentinel origin state for the first play of a half-inning.
_NO_STATE = -1


def markov_run_expectancy(runner_play: DataFrame, game: DataFrame) -> DataFrame:
    """Compute run expectancy for each base-out state from a per-season Markov chain.

    A state's value is the mean, over its plays, of the runs scored plus the next state's value.
    Unlike a simple average of remaining runs, this can use incomplete half-innings.
    """
    state = F.col("outs_before") * BASE_STATES + F.col("bases_before")

    def build_transitions(plays: DataFrame, scan: Scan) -> DataFrame:
        origin = last_before(F.when(F.col("ends_half"), _NO_STATE).otherwise(state))
        transitions = scan.add(plays, origin=origin).fillna(_NO_STATE, "origin")
        transitions = transitions.select(
            "gamepk", "origin", state.alias("state"), "runs"
        )
        return scan.join(transitions, dated_games(game).select("gamepk", "season"))

    return (
        scan_plays(runner_play, build_transitions)
        .groupBy("season", "origin", "state")
        .agg(F.count("*").alias("plays"), F.sum("runs").alias("runs"))
        .groupBy("season")
        .applyInPandas(
            _solve_markov_chain,
            "season int, outs_before int, bases_before int, plays bigint, expected_runs double",
        )
    )


def _solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
    """Solve for one season's run expectancies from at most 25 x 24 transition counts."""
    plays = np.bincount(transitions["state"], transitions["plays"], STATES)
    runs = np.bincount(transitions["state"], transitions["runs"], STATES)
    within_half = transitions[transitions["origin"] != _NO_STATE]
    system = np.diag(plays)
    system[within_half["origin"], within_half["state"]] -= within_half["plays"]
    observed = np.flatnonzero(plays)
    return pd.DataFrame(
        {
            "season": transitions["season"].iloc[0],
            "outs_before": observed // BASE_STATES,
            "bases_before": observed % BASE_STATES,
            "plays": plays[observed].astype(np.int64),
            "expected_runs": np.linalg.solve(
                system[np.ix_(observed, observed)], runs[observed]
            ).clip(min=0),
        }
    )


def event_run_weights(
    runner_play: DataFrame, game: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate each event type's run value by ridge regression of game runs on event counts.

    The `penalty` applies to all weights, including the intercept, and features are not scaled.
    """
    events = {
        event: baserunning.is_batter_event(event) for event in (*HIT_EVENTS, "walk")
    }
    events |= {
        "steal": baserunning.is_steal(),
        "caught": baserunning.is_caught_stealing_or_pickoff(),
    }
    features = [*events, "intercept"]
    examples = (
        runner_play.groupBy("gamepk")
        .agg(*(F.count_if(is_event).alias(name) for name, is_event in events.items()))
        .join(game.where(games.has_score()), "gamepk")
        .select(
            *events, F.lit(1).alias("intercept"), games.total_runs().alias("target")
        )
    )
    # Build the normal equations by multiplying each feature by every feature and by the target.
    products = [
        f"CAST(`{a}` AS DOUBLE) * `{b}`" for a in features for b in examples.columns
    ]
    sums = examples.agg(
        F.array(*(null_to_zero(F.sum(name)) for name in features)).alias("totals"),
        F.array(*(F.expr(f"coalesce(sum({term}), 0)") for term in products)).alias(
            "equations"
        ),
    )

    def solve_ridge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for totals, equations in batch.itertuples(index=False):
                system = equations.reshape(len(features), -1)
                ridge = system[:, :-1] + penalty * np.eye(len(features))
                weights = np.linalg.solve(ridge, system[:, -1])
                yield pd.DataFrame(
                    {"feature": features, "total": totals, "weight": weights}
                )

    return sums.mapInPandas(solve_ridge, "feature string, total bigint, weight double")
