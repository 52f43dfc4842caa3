"""Collapse each segment (consecutive records for the same runner and play) into one row.

The rules are logically a fold over the records, but are implemented as running aggregates read at
each segment's last record. A segment is never held in memory, however many duplicates it contains:

- The first record, an out and a run each *reset* the runner's base. A later safe record can only
  advance the runner. The end base is therefore the farthest one since the last reset, and the
  movement reason comes from the latest record with that base.
- The reached base is the runner's position after the last safe record.
- A record overwrites the event type unless its start base is beyond the previous record's.

Bases are compared as strings, which sort in order: empty, 1B, 2B, 3B, 4B, HM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import baserunning, text
from pressbox.functions.baserunning import BATTER, HOME
from pressbox.functions.columns import all_not_null, alias_columns
from pressbox.operators.merge import select_new_rows, filter_to_incoming_keys
from pressbox.operators.sequences import (
    Scan,
    count_before,
    forward_fill,
    running_max,
    previous,
)
from pressbox.operators.stretches import scan_key_runs, mark_stretches
from pressbox.schemas import ARRIVAL_ORDER, RUNNER_PLAY
from pressbox.sources import csv_records, layouts

KEY = RUNNER_PLAY.key

# Feed values for home plate: as the end base of a safe movement, and as the base of an out.
SCORED, OUT_AT_HOME = "score", "4B"

# Schema for loads from unvalidated feeds: rows track their source file.
RUNNER_PLAY_WITH_LINEAGE = RUNNER_PLAY.with_columns(file_seq="bigint")

_TEXT_FIELDS = (
    "playid",
    "runnerfullname",
    "originbase",
    "move_start",
    "move_end",
    "outbase",
    "isout",
    "eventtype",
    "movementreason",
)
_OUTCOME_COLUMNS = (
    "startbase",
    "endbase",
    "reachedbase",
    "is_out",
    "eventtype",
    "movementreason",
)


def is_usable() -> Column:
    """Match feed records whose runner and play key columns are all non-null."""
    return all_not_null(KEY)


def get_valid_movements(runner_feed: DataFrame) -> DataFrame:
    """Select the fields a load needs from records with valid keys. Null strings become empty."""
    fields = {name: text.null_to_empty(name) for name in _TEXT_FIELDS}
    return runner_feed.filter(is_usable()).select(
        *ARRIVAL_ORDER, *KEY, *alias_columns(fields)
    )


def collapse_movements(runner_feed: DataFrame) -> DataFrame:
    """Return one row per segment of consecutive records for the same runner and play."""
    segments_df = scan_key_runs(
        get_valid_movements(runner_feed), KEY, _collapse_segments
    )
    first_row = F.col("row_no").alias("first_row")
    return segments_df.select(
        "file_seq", first_row, *KEY, *_OUTCOME_COLUMNS, "num_records"
    )


def get_new_runner_plays(runner_play: DataFrame, runner_feed: DataFrame) -> DataFrame:
    """Return the first segment for each runner and play not in the table, dropping later ones."""
    existing_df = filter_to_incoming_keys(runner_play, runner_feed, "gamepk")
    segments_df = scan_key_runs(
        get_valid_movements(runner_feed), KEY, _collapse_segments
    )
    segments_df = scratch.materialize(
        segments_df.drop("num_records", "last_row"), "stretches"
    )
    return RUNNER_PLAY_WITH_LINEAGE.conform(
        _derive_table_columns(
            select_new_rows(existing_df, segments_df, KEY, ARRIVAL_ORDER)
        )
    )


def parse(blocks: DataFrame) -> DataFrame:
    """Parse blocks of runners files into typed records, with validation errors in `problem`."""
    records = csv_records.read_by_header(blocks, layouts.RUNNERS)
    typed_df = csv_records.require_types(
        records, {name: RUNNER_PLAY.columns[name] for name in KEY}
    )
    return typed_df.select(*ARRIVAL_ORDER, *KEY, *_TEXT_FIELDS, "problem")


def to_table_rows(records: DataFrame, scan: Scan) -> DataFrame:
    """Convert parsed records to table rows. Set `problem` if a non-empty `playid` is not a UUID.

    For an invalid row, `row_no` identifies the record that caused the error.
    """
    # Give each invalid record its own segment so its error is not lost when records are collapsed.
    flagged_df = records.withColumn(
        "bad_row", F.when(F.col("problem").isNotNull(), F.col("row_no"))
    )
    segments_df = _collapse_segments(
        flagged_df, scan, (*KEY, "bad_row"), carried=["problem"]
    )
    playid_error = F.when(
        F.col("has_playid") & F.col("playid").isNull(), "bad value in playid"
    )
    problem = F.coalesce("problem", playid_error)
    row_no = (
        F.when(problem.isNull(), F.col("row_no"))
        .otherwise(F.col("last_row"))
        .alias("row_no")
    )
    plays_df = _derive_table_columns(
        segments_df.withColumn("has_playid", F.col("playid") != "")
    )
    return plays_df.select(
        "file_seq",
        row_no,
        *RUNNER_PLAY.columns,
        problem.alias("problem"),
        "num_records",
    )


def _derive_table_columns(segments_df: DataFrame) -> DataFrame:
    return segments_df.withColumns(
        {
            "playid": text.to_uuid(F.col("playid")),
            "is_risp": baserunning.is_risp(),
            "is_firsttothird": baserunning.is_first_to_third(),
            "is_secondtohome": baserunning.is_second_to_home(),
        }
    )


def _collapse_segments(
    records: DataFrame,
    scan: Scan,
    key: Sequence[str] = KEY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per segment, with its first `row_no` and its last record's `carried` columns."""
    is_segment_start = F.col("opens")
    is_out = text.parse_flag(F.col("isout"))
    has_scored = F.col("move_end") == SCORED
    resets_base = is_segment_start | is_out | has_scored
    base = (
        # An out at home maps to HM only on a segment's first record; on later records it stays 4B.
        F.when(is_out & is_segment_start & (F.col("outbase") == OUT_AT_HOME), HOME)
        .when(is_out, F.col("outbase"))
        .when(has_scored, HOME)
        .otherwise(F.col("move_end"))
    )
    records = mark_stretches(
        records,
        scan,
        key,
        with_ends=True,
        start_before=previous(F.col("move_start")),
        place=count_before(F.lit(True)),
    ).withColumn("base", base)

    sets_event = is_segment_start | (F.col("start_before") >= F.col("move_start"))
    records = scan.add(
        records,
        first_row=forward_fill(F.when(is_segment_start, F.col("row_no"))),
        first_place=forward_fill(F.when(is_segment_start, F.col("place"))),
        origin=forward_fill(F.when(is_segment_start, F.col("originbase"))),
        event=forward_fill(F.when(sets_event, F.col("eventtype"))),
        is_out=forward_fill(F.when(is_segment_start | is_out, is_out)),
        fixed_row=forward_fill(F.when(resets_base, F.col("row_no"))),
        fixed_base=forward_fill(F.when(resets_base, F.col("base"))),
    )

    # The structs sort first by `fixed_row`, which never decreases, so each reset restarts the maxima.
    runner_position = F.struct(
        "fixed_row", F.greatest("base", "fixed_base").alias("base")
    )
    records = scan.add(
        records,
        farthest=running_max(F.struct("fixed_row", "base", "row_no", "movementreason")),
        last_safe=running_max(F.when(~is_out, runner_position)),
    )

    was_safe = F.col("last_safe.fixed_row") >= F.col("first_row")
    return records.filter("closes").select(
        "file_seq",
        F.col("first_row").alias("row_no"),
        F.col("row_no").alias("last_row"),
        *key,
        *carried,
        "playid",
        "runnerfullname",
        F.coalesce(text.empty_to_null(F.col("origin")), F.lit(BATTER)).alias(
            "startbase"
        ),
        F.col("farthest.base").alias("endbase"),
        F.when(was_safe, F.col("last_safe.base")).alias("reachedbase"),
        "is_out",
        F.col("event").alias("eventtype"),
        "farthest.movementreason",
        (F.col("place") - F.col("first_place") + 1).alias("num_records"),
    )
