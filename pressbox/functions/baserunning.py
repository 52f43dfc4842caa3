"""Column expressions for `runner_play`. All string comparisons are exact matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATTER = "B"
FIRST = "1B"
SECOND = "2B"
THIRD = "3B"
HOME = "HM"
BASES = (FIRST, SECOND, THIRD)

# `eventtype` values for baserunning without a hit: stolen bases, caught stealing and pickoffs.
STEAL_EVENTS = ("stolen_base_2b", "stolen_base_3b", "stolen_base_home")
CAUGHT_EVENTS = (
    "caught_stealing_2b",
    "caught_stealing_3b",
    "caught_stealing_home",
    "pickoff_caught_stealing_2b",
    "pickoff_caught_stealing_3b",
    "pickoff_caught_stealing_home",
)
PICKOFF_EVENTS = ("pickoff_1b", "pickoff_2b", "pickoff_3b")

HIT_EVENTS = ("single", "double", "triple", "home_run")


def _is_event(*events: str) -> Column:
    return F.col("eventtype").isin(*events)


def _moved_between_bases(start_base: str, *end_bases: str) -> Column:
    return (F.col("startbase") == start_base) & F.col("endbase").isin(*end_bases)


def is_steal() -> Column:
    """Match every runner on a stolen base play, including those who were out or only advanced."""
    return _is_event(*STEAL_EVENTS)


def is_caught_stealing() -> Column:
    return _is_event(*CAUGHT_EVENTS)


def is_pickoff() -> Column:
    return _is_event(*PICKOFF_EVENTS)


def is_caught_stealing_or_pickoff() -> Column:
    return _is_event(*CAUGHT_EVENTS, *PICKOFF_EVENTS)


def is_running_event() -> Column:
    return _is_event(*STEAL_EVENTS, *CAUGHT_EVENTS, *PICKOFF_EVENTS)


def is_batter() -> Column:
    return F.col("startbase") == BATTER


def is_batter_event(*events: str) -> Column:
    """Match the batter's row for any of the given events."""
    return is_batter() & _is_event(*events)


def has_scored() -> Column:
    return (F.col("endbase") == HOME) & ~F.col("is_out")


def is_extra_base_opportunity() -> Column:
    """Match runners on first or second during a single, or on first during a double."""
    start_base = F.col("startbase")
    return (_is_event("single") & start_base.isin(FIRST, SECOND)) | (
        _is_event("double") & (start_base == FIRST)
    )


def is_extra_base_attempt() -> Column:
    """Match runners who tried to advance more bases than the batter, whether safe or out."""
    return (
        _is_event("single")
        & (
            _moved_between_bases(FIRST, THIRD, HOME)
            | _moved_between_bases(SECOND, HOME)
        )
    ) | (_is_event("double") & _moved_between_bases(FIRST, HOME))


def is_extra_base_taken() -> Column:
    return is_extra_base_attempt() & ~F.col("is_out")


def is_aggressive() -> Column:
    return is_extra_base_attempt() | is_running_event()


def is_risp() -> Column:
    """Match runners who began the play in scoring position."""
    return F.col("startbase").isin(SECOND, THIRD)


def is_first_to_third() -> Column:
    """Match first-to-third attempts, safe or out, excluding home runs."""
    return _moved_between_bases(FIRST, THIRD) & ~_is_event("home_run")


def is_second_to_home() -> Column:
    """Match second-to-home attempts, safe or out, excluding home runs."""
    return _moved_between_bases(SECOND, HOME) & ~_is_event("home_run")
