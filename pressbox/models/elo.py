"""Regular-season Elo ratings, which give more weight to wins over strong opponents.

Ratings reset at the start of each season. All games on a date use the ratings from before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions.columns import null_to_zero
from pressbox.models.leagues import TeamIndex, solve_by_league
from pressbox.reports.teams import TEAM_SEASON, explode_by_team, scored_games

INITIAL_RATING = 1500.0
K_FACTOR = 8.0

# The rating difference that corresponds to 10:1 odds.
SCALE = 400.0

_SCHEMA = "season int, teamid bigint, games bigint, rating double, peak_rating double"


def compute_elo_ratings(game: DataFrame) -> DataFrame:
    """Return each team's game count, final rating and peak rating per season."""
    matchups = explode_by_team(scored_games(game)).select(
        *TEAM_SEASON,
        "opponent",
        F.dayofyear("officialdate").alias("day"),
        ((F.signum("margin") + 1) / 2).alias("result"),
    )
    return solve_by_league(matchups, _rate_in_task, _rate_distributed, _SCHEMA)


def _rating_delta(result, rating, opponent_rating):
    """Return a team's rating change for one game. Accepts NumPy arrays or Spark columns."""
    return K_FACTOR * (result - 1 / (1 + 10 ** ((opponent_rating - rating) / SCALE)))


def _rate_in_task(meetings: pd.DataFrame) -> pd.DataFrame:
    teams = TeamIndex.of(meetings)
    results = meetings["result"].to_numpy()
    rating = np.full(len(teams.ids), INITIAL_RATING)
    peak = rating.copy()
    for _, day_indices in sorted(meetings.groupby("day").indices.items()):
        team = teams.team[day_indices]
        opponent = teams.opponent[day_indices]
        np.add.at(
            rating,
            team,
            _rating_delta(results[day_indices], rating[team], rating[opponent]),
        )
        peak[team] = np.maximum(peak[team], rating[team])
    return pd.DataFrame(
        {
            "season": meetings["season"].iloc[0],
            "teamid": teams.ids,
            "games": np.bincount(teams.team),
            "rating": rating,
            "peak_rating": peak,
        }
    )


def _rate_distributed(meetings: DataFrame) -> DataFrame:
    """Rate all seasons and leagues together, in one iteration per day of the year (at most 366)."""
    meetings = scratch.materialize(
        meetings.hint("rebalance", "day"), "days", partition_by=["day"]
    )
    initial = F.lit(INITIAL_RATING)
    ratings = meetings.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("games"),
        initial.alias("rating"),
        initial.alias("peak_rating"),
    )
    for day in sorted(meetings.agg(F.collect_set("day")).first()[0]):
        ratings = scratch.materialize(ratings, "ratings")
        opponents = ratings.select(*TEAM_SEASON, "rating").toDF(
            "season", "opponent", "against"
        )
        deltas = (
            meetings.where(F.col("day") == day)
            .join(opponents, ["season", "opponent"])
            .join(ratings, list(TEAM_SEASON))
            .groupBy(*TEAM_SEASON)
            .agg(
                F.sum(
                    _rating_delta(F.col("result"), F.col("rating"), F.col("against"))
                ).alias("gain")
            )
        )
        rating = F.col("rating") + null_to_zero("gain")
        ratings = ratings.join(deltas, list(TEAM_SEASON), "left").select(
            *TEAM_SEASON,
            "games",
            rating.alias("rating"),
            F.greatest("peak_rating", rating).alias("peak_rating"),
        )
    return ratings
