"""Column expressions for `game`: seasons, teams and winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR_SEASON = ("R",)

# Values of `half`: the away team bats in the top, the home team in the bottom.
TOP, BOTTOM = 0, 1

# Values of `codedgamestate`.
FINAL, POSTPONED, SUSPENDED = "F", "D", "U"


def season() -> Column:
    return F.year("officialdate").alias("season")


def is_game_type(game_types: Sequence[str] | None) -> Column:
    """Match games of the given types, or all games if `game_types` is `None`."""
    return (
        F.lit(True) if game_types is None else F.col("gametype").isin(list(game_types))
    )


def has_known_half() -> Column:
    return F.col("half").isin(TOP, BOTTOM)


def has_score() -> Column:
    return F.col("awayteamscore").isNotNull() & F.col("hometeamscore").isNotNull()


def total_runs() -> Column:
    return F.col("awayteamscore").cast("bigint") + F.col("hometeamscore")


def winning_half() -> Column:
    """Return the half in which the winner batted, or null for a tie or a missing score."""
    away_score = F.col("awayteamscore")
    home_score = F.col("hometeamscore")
    return F.when(away_score > home_score, TOP).when(away_score < home_score, BOTTOM)


def batting_team(half: Column, field: str = "name") -> Column:
    """Return the `name`, `id` or `score` of the team batting in `half`."""
    return F.when(half == TOP, F.col(f"awayteam{field}")).otherwise(
        F.col(f"hometeam{field}")
    )


def opposing_team(half: Column, field: str = "name") -> Column:
    """Return the `name`, `id` or `score` of the team fielding in `half`."""
    return F.when(half == TOP, F.col(f"hometeam{field}")).otherwise(
        F.col(f"awayteam{field}")
    )


def winner_name() -> Column:
    """Return the winning team's name, or `TIE` for a tie or a missing score."""
    half = winning_half()
    return F.when(half.isNull(), "TIE").otherwise(batting_team(half))
