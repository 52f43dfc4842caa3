"""Streaming jobs that deduplicate runner movements and maintain per-runner totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, text
from pressbox.functions.columns import null_to_zero
from pressbox.ingest import runners
from pressbox.operators.merge import select_new_rows, filter_to_incoming_keys
from pressbox.operators.skew import join_null_safe
from pressbox.reports import leaderboards
from pressbox.schemas import ARRIVAL_ORDER, TableSpec
from pressbox.sources.tables import Table
from pressbox.streaming.job import StreamJob

MOVEMENT_KEY = (*runners.KEY, "move_start", "move_end", "outbase")

_COUNTS = dict.fromkeys(["steals", "extra_bases", "aggressive_actions"], "bigint")
_TOTALS = TableSpec(
    "runner_totals",
    {"runnerid": "bigint", "runnerfullname": "string", **_COUNTS, "batch_id": "bigint"},
    key=leaderboards.RUNNER_KEY,
)


def first_movements(runner_feed: DataFrame, target: str) -> StreamJob:
    """Deduplicate movements, keeping the first record no matter how late a duplicate arrives.

    The output table serves as the deduplication state. `dropDuplicates` would hold a second copy
    in the state store, and would keep an arbitrary record from each batch rather than the first.
    """
    movements_df = runner_feed.filter(runners.is_usable()).select(
        *runners.KEY,
        *(
            text.null_to_empty(name).alias(name)
            for name in MOVEMENT_KEY[len(runners.KEY) :]
        ),
        *ARRIVAL_ORDER,
        "eventtype",
        text.parse_flag(F.col("isout")).alias("is_out"),
    )
    table = Table(
        movements_df.sparkSession,
        target,
        TableSpec.like("movements", movements_df, MOVEMENT_KEY),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.prepare_lookups()
        existing_df = filter_to_incoming_keys(
            table.read_around(batch_df), batch_df, "gamepk"
        )
        table.append(
            select_new_rows(existing_df, batch_df, MOVEMENT_KEY, ARRIVAL_ORDER)
        )

    return StreamJob(movements_df, process_batch, table.read, target)


def runner_totals(runner_play: DataFrame, game: DataFrame, target: str) -> StreamJob:
    """Sum each runner's regular-season steals, plus extra bases and aggressive actions in all games.

    The totals table is the only state, so each micro-batch runs as a batch query: adaptive query
    execution splits skewed games, and only the games in the batch are joined. Each total stores the
    ID of the batch that last updated it, so a replayed batch is not counted twice.
    """
    totals_table = Table(game.sparkSession, target, _TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = leaderboards.runner_totals(
            batch_df, filter_to_incoming_keys(game, batch_df, "gamepk")
        )
        deltas_df = scratch.materialize(deltas_df, "gains")
        existing_df = totals_table.read_around(deltas_df).select(
            *_TOTALS.key, F.struct("*").alias("held")
        )
        updated_counts = {
            name: F.col(name) + null_to_zero(f"held.{name}") for name in _COUNTS
        }
        totals_table.upsert(
            join_null_safe(deltas_df, existing_df, _TOTALS.key, "left")
            .filter(~F.col("held.batch_id").eqNullSafe(batch_id))
            .withColumns(updated_counts | {"batch_id": F.lit(batch_id)})
        )

    actions_df = runner_play.filter(baserunning.is_aggressive())
    return StreamJob(
        actions_df, process_batch, lambda: totals_table.read().drop("batch_id"), target
    )
