"""Recover valid games from files rejected by strict loads.

A strict load rejects an entire file for one invalid record and skips the rest of that feed. It also
rejects any archive with a missing ZIP central directory. Salvage applies the same validation to
each game in those files individually.

Games are never partially recovered. An invalid record that matches neither adjacent game, such as
the last record of a truncated file, could belong to either, so both are dropped. Nothing is
recovered from a file that fails its checksum. Unknown columns are ignored, and an unclosed quote
invalidates only the game on that line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.concurrency import side_by_side
from pressbox.ingest import loads
from pressbox.ingest.admission import LOADED
from pressbox.operators.sequences import Scan, following, apply_ordered_scan, previous
from pressbox.operators.skew import aggregate_by_group, union_all, with_group_aggregates
from pressbox.schemas import ARRIVAL_ORDER, GAME
from pressbox.sources import archives, csv_records, tables, zip_io
from pressbox.sources.warehouse import Warehouse

RECOVERED, DROPPED = "recovered", "dropped"
TRUNCATED_ARCHIVE = "cut_off"
ADJACENT_TO_CORRUPT_RECORD = "next to a record that cannot be placed"

_FILE_GAME_KEY = ["file_seq", "gamepk"]


def salvage(archives_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge valid games from rejected files into `warehouse` and report every game's outcome.

    The report has one row per file and game. `origin` is why the file was not loaded (`rejected`,
    `skipped` or `cut_off`), `status` is whether the game was `recovered` or `dropped`, and `problem`
    is why it was dropped. Pass a separate warehouse to inspect the rows before they are used.
    """
    spark = warehouse.spark
    with scratch.scope(spark):
        members_df = archives.list_members(archives_df, recover=True).filter(
            ~archives.is_unreadable()
        )
        reports = side_by_side(
            spark, lambda feed: _salvage(members_df, feed, warehouse), loads.FEEDS
        )
        return tables.save(union_all(reports), warehouse.root, "salvage_report")


def _salvage(
    members_df: DataFrame, feed: loads.Feed, warehouse: Warehouse
) -> DataFrame:
    validation = loads.check_feed(members_df, feed)
    origin = F.when(F.col("is_recovered"), TRUNCATED_ARCHIVE).otherwise(F.col("status"))
    rejected_files_df = validation.outcomes.select(
        "file_seq",
        "archive_id",
        "member_no",
        "member_name",
        "feed",
        origin.alias("origin"),
    ).filter(F.col("origin") != LOADED)
    rejected_members_df = members_df.join(rejected_files_df, "file_seq", "left_semi")
    rows_df = scratch.materialize(
        loads.read_rows(rejected_members_df, feed, lenient=True), "refused-rows"
    )
    game_status_df = scratch.materialize(_classify_games(rows_df, feed), "verdicts")

    valid_df = rows_df.join(
        game_status_df.filter(F.col("status") == RECOVERED), _FILE_GAME_KEY, "left_semi"
    )
    table = warehouse.table(feed.table)
    table.publish(
        feed.merge(table, valid_df.select(*ARRIVAL_ORDER, *feed.table.columns))
    )
    return rejected_files_df.join(game_status_df, "file_seq").drop("file_seq")


def _classify_games(rows_df: DataFrame, feed: loads.Feed) -> DataFrame:
    findings = rows_df.select(*ARRIVAL_ORDER, "gamepk", "num_records", "problem")
    if feed.table.key != GAME.key:
        findings = apply_ordered_scan(
            findings, ["file_seq"], ["row_no"], _flag_adjacent_games
        )
    games_df = aggregate_by_group(
        findings,
        _FILE_GAME_KEY,
        num_records=F.sum("num_records"),
        problem=F.min_by(
            "problem", F.when(F.col("problem").isNotNull(), F.col("row_no"))
        ),
        damage=F.max(F.when(F.col("problem") == zip_io.CORRUPTED, F.col("problem"))),
    )
    problem = F.coalesce("file_damage", "problem")
    return with_group_aggregates(
        games_df, ["file_seq"], file_damage=F.max("damage")
    ).select(
        *_FILE_GAME_KEY,
        F.when(problem.isNull(), RECOVERED).otherwise(DROPPED).alias("status"),
        "num_records",
        problem.alias("problem"),
    )


def _flag_adjacent_games(findings: DataFrame, scan: Scan) -> DataFrame:
    """Flag the games before and after an invalid record that matches neither of them.

    The record's own `gamepk` is set to null if its fields may be misaligned. Fields that precede an
    unclosed quote are still correctly aligned.
    """
    game_key = F.col("gamepk")
    problem = F.col("problem")
    with_adjacent_df = scan.add(
        findings, game_before=previous(game_key), game_after=following(game_key)
    )
    adjacent_keys = F.array_compact(F.array("game_before", "game_after"))
    has_intact_key = (problem == zip_io.UNCLOSED_QUOTE) & game_key.isNotNull()
    has_known_game = (
        F.array_contains(adjacent_keys, game_key) | has_intact_key
    ).eqNullSafe(True)
    resolved_key = F.when(
        csv_records.is_misshapen(problem) & ~has_known_game, None
    ).otherwise(game_key)
    adjacent_errors_df = with_adjacent_df.filter(
        problem.isNotNull() & ~has_known_game
    ).select(
        *ARRIVAL_ORDER,
        F.explode(adjacent_keys).alias("gamepk"),
        F.lit(0).alias("num_records"),
        F.lit(ADJACENT_TO_CORRUPT_RECORD).alias("problem"),
    )
    return (
        with_adjacent_df.withColumn("gamepk", resolved_key)
        .select(findings.columns)
        .unionByName(adjacent_errors_df)
    )
