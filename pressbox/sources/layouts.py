"""The CSV layouts of the three feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressbox.schemas import GAME


@dataclass(frozen=True)
class FeedLayout:
    """A feed's CSV fields, identified by their lowercase header names."""

    feed: str
    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def suffix(self) -> str:
        return f"{self.feed}.csv"

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.optional)


GAMES = FeedLayout("games", tuple(GAME.columns))

LINESCORES = FeedLayout(
    "linescores",
    (
        "gamepk",
        "inning",
        "half",
        "battingteamid",
        "runs",
        "hits",
        "errors",
        "leftonbase",
    ),
    optional=("battingteamid", "hits", "errors", "leftonbase"),
)

RUNNERS = FeedLayout(
    "runners",
    (
        "gamepk",
        "atbatindex",
        "playindex",
        "playid",
        "runnerid",
        "runnerfullname",
        "originbase",
        "start",
        "end",
        "outbase",
        "isout",
        "outnumber",
        "event",
        "eventtype",
        "movementreason",
        "isscoringevent",
        "rbi",
        "earned",
        "teamunearned",
        "responsiblepitcherid",
    ),
    optional=(
        "outnumber",
        "event",
        "isscoringevent",
        "rbi",
        "earned",
        "teamunearned",
        "responsiblepitcherid",
    ),
)

LAYOUTS = (GAMES, LINESCORES, RUNNERS)

# Header names that would make awkward column names.
COLUMN_RENAMES = {"start": "move_start", "end": "move_end", "event": "event_label"}


def feed_from_file_name(file_name: Column) -> Column:
    """Return the feed matching the file name's suffix (case-sensitive), or null if none does."""
    return F.coalesce(*(F.when(file_name.endswith(x.suffix), x.feed) for x in LAYOUTS))
