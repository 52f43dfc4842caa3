"""Leagues are the connected components of the schedule graph. Each is rated independently."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions import games
from pressbox.functions.columns import all_not_null
from pressbox.operators.components import connected_components
from pressbox.operators.skew import split_by_size, union_all, with_group_aggregates


class TeamIndex(NamedTuple):
    """Distinct team ids, with each matchup's team and opponent encoded as indices into them."""

    ids: np.ndarray
    team: np.ndarray
    opponent: np.ndarray

    @classmethod
    def of(cls, matchups: pd.DataFrame) -> TeamIndex:
        ids, team = np.unique(matchups["teamid"], return_inverse=True)
        return cls(ids, team, np.searchsorted(ids, matchups["opponent"]))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-matchup `values` by team."""
        return np.bincount(self.team, values, len(self.ids))


def schedule_components(game: DataFrame) -> DataFrame:
    """Return each team's league (its lowest team id) and league size per season and game type."""
    group_cols = ["season", "gametype"]
    matchups = game.where(
        all_not_null(["officialdate", "gametype", "awayteamid", "hometeamid"])
    )
    teams = connected_components(
        matchups.select("*", games.season()), group_cols, "awayteamid", "hometeamid"
    ).withColumnRenamed("node", "teamid")
    return with_group_aggregates(
        teams, [*group_cols, "component"], num_teams=F.count("*")
    )


def solve_by_league(
    matchups: DataFrame,
    task_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Rate the teams in `matchups`, which has `season`, `teamid` and `opponent` for both sides.

    Iterating in memory is far cheaper than a chain of shuffles, so groups verified to fit in one
    task go to `task_solver`: small seasons whole, and large seasons in hash buckets of leagues.
    Only leagues that are themselves too large go to `distributed_solver`.
    """
    small_seasons, large_seasons = split_by_size(matchups, ["season"])
    results = [small_seasons.groupBy("season").applyInPandas(task_solver, schema)]
    if large_seasons is not None:
        league_matchups = _assign_leagues(
            scratch.materialize(large_seasons, "meetings")
        )
        small_leagues, large_leagues = split_by_size(
            league_matchups, ["season", "component"]
        )
        spark = matchups.sparkSession
        num_buckets = max(
            math.ceil(league_matchups.count() / settings.max_group_rows(spark)),
            spark.sparkContext.defaultParallelism,
        )
        bucket = F.pmod(F.xxhash64("component"), num_buckets)
        results.append(
            small_leagues.groupBy("season", bucket).applyInPandas(task_solver, schema)
        )
        if large_leagues is not None:
            results.append(distributed_solver(large_leagues))
    return union_all(results)


def _assign_leagues(matchups: DataFrame) -> DataFrame:
    leagues = connected_components(matchups, ["season"], "teamid", "opponent")
    joined = matchups.join(
        leagues.withColumnRenamed("node", "teamid"), ["season", "teamid"]
    )
    return scratch.materialize(joined, "leagues")
