"""Write the six headline reports alongside their source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.concurrency import side_by_side
from pressbox.operators.ranking import with_position
from pressbox.operators.skew import union_all
from pressbox.reports import leaderboards
from pressbox.schemas import GAME, LINESCORE, RUNNER_PLAY, TableSpec
from pressbox.sources import tables
from pressbox.sources.warehouse import Warehouse

DIGEST = TableSpec(
    "digest",
    {
        "report": "string",
        "position": "int",
        "subject_id": "bigint",
        "subject_name": "string",
        "value": "bigint",
        "gamepk": "bigint",
        "opposingteamname": "string",
    },
    key=("report", "position"),
)


class HeadlineReport(NamedTuple):
    """A report function, its input tables and its column mapping to the digest schema."""

    report: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]
    digest_names: Mapping[str, str]


_RUNNER_COLUMN_MAP = {"runnerid": "subject_id", "runnerfullname": "subject_name"}

HEADLINES = {
    "top_teams_by_wins": HeadlineReport(
        leaderboards.top_teams_by_wins,
        (GAME,),
        {"team": "subject_name", "num_wins": "value"},
    ),
    "stolen_base_leaders": HeadlineReport(
        leaderboards.stolen_base_leaders,
        (RUNNER_PLAY, GAME),
        {**_RUNNER_COLUMN_MAP, "num_stolen_bases": "value"},
    ),
    "extra_bases_taken": HeadlineReport(
        leaderboards.extra_bases_taken,
        (RUNNER_PLAY,),
        {**_RUNNER_COLUMN_MAP, "num_extra_bases_taken": "value"},
    ),
    "largest_comeback": HeadlineReport(
        leaderboards.largest_comeback,
        (LINESCORE, GAME),
        {"teamid": "subject_id", "teamname": "subject_name", "deficit": "value"},
    ),
    "comeback_wins": HeadlineReport(
        leaderboards.comeback_wins,
        (LINESCORE, GAME),
        {
            "battingteamid": "subject_id",
            "teamname": "subject_name",
            "num_comebacks": "value",
        },
    ),
    "aggressive_runners": HeadlineReport(
        leaderboards.aggressive_runners,
        (RUNNER_PLAY,),
        {**_RUNNER_COLUMN_MAP, "num_aggresive_actions": "value"},
    ),
}


def publish_headlines(warehouse: Warehouse) -> DataFrame:
    """Write each report under `reports` with a `position` column and return the combined digest."""

    def publish_report(name: str) -> DataFrame:
        build_report, inputs, column_map = HEADLINES[name]
        report_df = with_position(build_report(*map(warehouse.read, inputs)))
        saved_df = tables.save(report_df, f"{warehouse.root}/reports", name)
        saved_df = saved_df.withColumnsRenamed(dict(column_map)).withColumn(
            "report", F.lit(name)
        )
        null_columns = {
            col: F.lit(None) for col in DIGEST.columns if col not in saved_df.columns
        }
        return DIGEST.conform(saved_df.withColumns(null_columns))

    with scratch.scope(warehouse.spark):
        return union_all(side_by_side(warehouse.spark, publish_report, HEADLINES))
