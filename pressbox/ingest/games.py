"""Upsert game versions. The feed resends a game when it is rescheduled, resumed or corrected.

The table keeps the version with the latest `gamedate`. Only a strictly later date triggers an
update, which overwrites all columns, even with nulls. A version with a null `gamedate` never
replaces another and is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions.games import POSTPONED, SUSPENDED
from pressbox.operators.merge import select_upserts, filter_to_incoming_keys
from pressbox.operators.sequences import (
    Scan,
    apply_ordered_scan,
    last_before,
    max_before,
    min_before,
)
from pressbox.schemas import ARRIVAL_ORDER, GAME
from pressbox.sources import csv_records, layouts


def parse(blocks: DataFrame) -> DataFrame:
    """Parse blocks of games files into typed records, with validation errors in `problem`."""
    records = csv_records.read_by_position(blocks, layouts.GAMES)
    typed_df = csv_records.require_types(records, GAME.columns)
    return typed_df.select(*ARRIVAL_ORDER, *GAME.columns, "problem")


def to_table_rows(records: DataFrame, scan: Scan) -> DataFrame:
    """Convert parsed records to table rows. Set `problem` for null or duplicate keys in a file."""
    problem = F.coalesce(
        "problem",
        F.when(F.col("gamepk").isNull(), "gamepk is missing"),
        F.when(F.col("copies") > 1, "gamepk is repeated"),
    )
    return (
        scan.within("gamepk")
        .add_totals(records, copies=F.count("*"))
        .select(
            *ARRIVAL_ORDER,
            *GAME.columns,
            problem.alias("problem"),
            F.lit(1).alias("num_records"),
        )
    )


def changed_games(game: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the game versions to upsert, with `is_new` marking inserts."""
    versions = versions.filter(F.col("gamepk").isNotNull())
    existing_df = filter_to_incoming_keys(game, versions, "gamepk")
    return select_upserts(existing_df, versions, GAME.key, "gamedate", ARRIVAL_ORDER)


def merge_versions(game: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Return the table after upserting the feed, with each game's merge action and source file."""
    action = F.when(F.col("is_new"), "inserted").otherwise("updated").alias("action")
    changed_df = changed_games(game, game_feed).select(
        *GAME.columns, action, "file_seq"
    )
    changed_df = scratch.materialize(changed_df, "changed-games")
    unchanged_df = game.join(changed_df, "gamepk", "left_anti").withColumn(
        "action", F.lit("unchanged")
    )
    return changed_df.unionByName(unchanged_df, allowMissingColumns=True)


def version_history(game: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Return each incoming version's merge action and the file that superseded it, if any."""
    incoming_df = game_feed.filter(F.col("gamepk").isNotNull())
    versions = incoming_df.select(
        *ARRIVAL_ORDER, "gamepk", "gamedate", F.lit(True).alias("delivered")
    ).unionByName(
        game.select("gamepk", "gamedate", F.lit(False).alias("delivered")),
        allowMissingColumns=True,
    )
    return apply_ordered_scan(
        versions, ["gamepk"], ["delivered", *ARRIVAL_ORDER], _build_version_history
    )


def _build_version_history(versions: DataFrame, scan: Scan) -> DataFrame:
    incoming_date = F.col("gamedate")
    existing_date = F.col("held_gamedate")
    action = (
        F.when(F.col("first").isNull(), "inserted")
        .when(incoming_date.isNull() | existing_date.isNull(), "ignored_undated")
        .when(incoming_date > existing_date, "replaced")
        .when(incoming_date == existing_date, "ignored_equal")
        .otherwise("ignored_older")
    )
    actions_df = (
        scan.add(
            versions,
            first=min_before(F.struct(*scan.order, incoming_date)),
            latest=max_before(incoming_date),
        )
        .withColumn(
            "held_gamedate",
            F.when(F.col("first.gamedate").isNotNull(), F.col("latest")),
        )
        .withColumn("action", action)
    )
    replacing_file = F.when(F.col("action") == "replaced", F.col("file_seq"))
    was_applied = F.col("action").isin("inserted", "replaced")
    return (
        scan.backwards()
        .add(actions_df.filter("delivered"), next_file=last_before(replacing_file))
        .select(
            *ARRIVAL_ORDER,
            "gamepk",
            "gamedate",
            "held_gamedate",
            "action",
            F.when(was_applied, F.col("next_file")).alias("superseded_by"),
            (was_applied & F.col("next_file").isNull()).alias("is_current"),
        )
    )


def rescheduled_games(game: DataFrame, game_feed: DataFrame) -> DataFrame:
    """Return games with multiple dates across all versions, including versions a load ignores."""
    versions = game.unionByName(
        game_feed.filter(F.col("gamepk").isNotNull()).drop(*ARRIVAL_ORDER)
    )
    state = F.col("codedgamestate")
    first_date = F.min("gamedate")
    last_date = F.max("gamedate")
    return (
        versions.groupBy("gamepk")
        .agg(
            F.count_distinct("gamedate").alias("num_dates"),
            first_date.alias("first_gamedate"),
            last_date.alias("last_gamedate"),
            F.datediff(last_date.cast("date"), first_date.cast("date")).alias(
                "days_moved"
            ),
            F.bool_or(state.eqNullSafe(POSTPONED)).alias("was_postponed"),
            F.bool_or(state.eqNullSafe(SUSPENDED)).alias("was_suspended"),
        )
        .filter(F.col("num_dates") > 1)
    )
