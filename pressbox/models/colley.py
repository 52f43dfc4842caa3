"""Team ratings adjusted for strength of schedule, using Colley's matrix method (2002).

The ratings solve one equation per team and season:

    (2 + games) * rating - sum of the opponent's rating over its games = 1 + (wins - losses) / 2

The system is sparse, symmetric and positive definite, so it is solved by conjugate gradients with
a diagonal (Jacobi) preconditioner. Each rating's error is at most half the largest residual.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.models.leagues import TeamIndex, solve_by_league
from pressbox.reports.teams import TEAM_SEASON, explode_by_team, scored_games

TOLERANCE = 1e-12

# The rating of a team with no games. As the initial guess, its residual is (wins - losses) / 2.
NEUTRAL_RATING = 0.5

_SCHEMA = (
    "season int, teamid bigint, games bigint, wins bigint, losses bigint, rating double"
)
_RECORD_COLUMNS = ("games", "wins", "losses")


def compute_adjusted_ratings(game: DataFrame) -> DataFrame:
    """Return each team's regular-season record, rating and mean opponent rating."""
    matchups = (
        explode_by_team(scored_games(game))
        .groupBy(*TEAM_SEASON, "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("margin") > 0).alias("wins"),
            F.count_if(F.col("margin") < 0).alias("losses"),
        )
    )
    ratings = solve_by_league(matchups, _solve_in_task, _solve_distributed, _SCHEMA)
    # Rearranging the team's own equation gives the sum of its opponents' ratings.
    opponent_sum = (
        (2 + F.col("games")) * F.col("rating")
        - 1
        - (F.col("wins") - F.col("losses")) / 2
    )
    return ratings.withColumn("schedule_strength", opponent_sum / F.col("games"))


def _solve_in_task(meetings: pd.DataFrame) -> pd.DataFrame:
    teams = TeamIndex.of(meetings)
    game_counts = meetings["games"].to_numpy()
    record = {
        name: teams.total(meetings[name]).astype(np.int64) for name in _RECORD_COLUMNS
    }
    diagonal = 2.0 + record["games"]
    rating = np.full(len(teams.ids), NEUTRAL_RATING)
    residual = (record["wins"] - record["losses"]) / 2
    direction = np.zeros_like(rating)
    prev_rho = np.inf
    while np.abs(residual).max() > TOLERANCE:
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        matvec = diagonal * direction - teams.total(
            game_counts * direction[teams.opponent]
        )
        step = rho / (direction @ matvec)
        rating = rating + step * direction
        residual = residual - step * matvec
        prev_rho = rho
    season = meetings["season"].iloc[0]
    return pd.DataFrame(
        {"season": season, "teamid": teams.ids, **record, "rating": rating}
    )


def _solve_distributed(meetings: DataFrame) -> DataFrame:
    """Run conjugate gradients with joins for matrix-vector products, collecting only scalars."""
    diagonal = 2 + F.col("games")
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("effect")
    state = meetings.groupBy(*TEAM_SEASON).agg(
        *(F.sum(name).alias(name) for name in _RECORD_COLUMNS),
        F.lit(NEUTRAL_RATING).alias("rating"),
        ((F.sum("wins") - F.sum("losses")) / 2).alias("residual"),
        F.lit(0.0).alias("direction"),
    )
    state = scratch.materialize(state, "ratings")
    prev_rho = np.inf
    while True:
        max_residual, rho = state.agg(
            F.max(F.abs(residual)), F.sum(residual**2 / diagonal)
        ).first()
        if max_residual <= TOLERANCE:
            return state.select(*TEAM_SEASON, *_RECORD_COLUMNS, "rating")
        next_direction = residual / diagonal + rho / prev_rho * direction
        state = state.withColumn("direction", next_direction)
        opponents = state.select("season", F.col("teamid").alias("opponent"), direction)
        opponent_sums = (
            meetings.join(opponents, ["season", "opponent"])
            .groupBy(*TEAM_SEASON)
            .agg(F.sum(F.col("games") * direction).alias("faced"))
        )
        state = state.join(opponent_sums, list(TEAM_SEASON))
        state = state.withColumn("effect", diagonal * direction - F.col("faced")).drop(
            "faced"
        )
        state = scratch.materialize(state, "ratings")
        step = rho / state.agg(F.sum(direction * matvec)).first()[0]
        prev_rho = rho
        state = state.withColumns(
            {
                "rating": F.col("rating") + step * direction,
                "residual": residual - step * matvec,
            }
        )
