"""Validate the order of half-innings and compute the score at the start of each.

Both steps operate on segments: consecutive records for one game within a file. State resets when a
game reappears later or in another file. Scores are computed before deduplication, so a resent game
inserts its missing half-innings with scores from the new file and never updates existing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import text
from pressbox.functions.columns import all_not_null
from pressbox.functions.games import BOTTOM, TOP, has_known_half
from pressbox.operators.merge import (
    first_per_key,
    select_new_rows,
    filter_to_incoming_keys,
)
from pressbox.operators.sequences import (
    RunningAggregate,
    Scan,
    running_count,
    apply_ordered_scan,
    forward_fill,
    previous,
    sum_before,
)
from pressbox.operators.skew import distinct_groups, with_group_aggregates
from pressbox.operators.stretches import scan_key_runs, mark_stretches
from pressbox.schemas import ARRIVAL_ORDER, LINE_COUNTS, LINESCORE
from pressbox.sources import csv_records, layouts

SCORE_COLUMNS = ("battingteam_score", "battingteam_score_diff")

# Schema for loads from unvalidated feeds: scores widen to bigint and rows track their source file.
LINESCORE_WITH_LINEAGE = LINESCORE.with_columns(
    **dict.fromkeys((*SCORE_COLUMNS, "file_seq"), "bigint")
)


def has_valid_key() -> Column:
    """Match feed records with non-null key columns and a valid `half`."""
    return all_not_null(LINESCORE.key) & has_known_half()


def parse_counts(linescore_feed: DataFrame) -> DataFrame:
    """Parse the four count columns as integers. Invalid values become null."""
    return linescore_feed.withColumns(
        {name: text.to_integer(F.col(name)) for name in LINE_COUNTS}
    )


def prior_run_totals() -> dict[str, RunningAggregate]:
    """Return `away_runs` and `home_runs` aggregates that sum runs over the preceding rows."""
    return {
        "away_runs": sum_before(F.when(F.col("half") == TOP, F.col("runs"))),
        "home_runs": sum_before(F.when(F.col("half") == BOTTOM, F.col("runs"))),
    }


def score_and_lead(away_runs: Column, home_runs: Column) -> tuple[Column, Column]:
    """Return the batting team's score and lead."""
    is_top = F.col("half") == TOP
    return (
        F.when(is_top, away_runs).otherwise(home_runs),
        F.when(is_top, away_runs - home_runs).otherwise(home_runs - away_runs),
    )


def annotate_segments(records: DataFrame) -> DataFrame:
    """Add the two score columns, `previous_inning` and the violated sequence `rule`, if any."""
    return scan_key_runs(records, ["gamepk"], _annotate_segments).drop("stretch_no")


def _annotate_segments(records: DataFrame, scan: Scan) -> DataFrame:
    segmented_df = mark_stretches(
        records,
        scan,
        ["gamepk"],
        inning_before=previous(F.col("inning")),
        **prior_run_totals(),
    )
    with_offsets_df = scan.add(
        segmented_df,
        stretch_no=running_count(F.col("opens")),
        away_at_start=forward_fill(F.when(F.col("opens"), F.col("away_runs"))),
        home_at_start=forward_fill(F.when(F.col("opens"), F.col("home_runs"))),
    )
    scores = score_and_lead(
        F.col("away_runs") - F.col("away_at_start"),
        F.col("home_runs") - F.col("home_at_start"),
    )
    return with_offsets_df.select(
        *records.columns,
        "stretch_no",
        *(score.alias(name) for name, score in zip(SCORE_COLUMNS, scores)),
        F.when(~F.col("opens"), F.col("inning_before")).alias("previous_inning"),
        _violated_sequence_rule().alias("rule"),
    )


def _violated_sequence_rule() -> Column:
    """Return the first violated sequence rule, or null if there is none.

    The previous record's half is not checked, so a missing or duplicate bottom half passes.
    """
    inning, half = F.col("inning"), F.col("half")
    expected_inning = F.col("inning_before") + (half == TOP).cast("bigint")

    def check_rule(condition: Column, rule: str) -> Column:
        return F.when(condition, None).otherwise(rule)

    return F.coalesce(
        check_rule(has_known_half(), "bad_half"),
        F.when(F.col("opens"), check_rule((inning == 1) & (half == TOP), "bad_start")),
        F.when(~F.col("opens"), check_rule(inning == expected_inning, "bad_step")),
    )


def find_sequence_violations(linescore_feed: DataFrame) -> DataFrame:
    """Return records that are out of inning order, each with the first rule it violates."""
    return (
        annotate_segments(parse_counts(linescore_feed))
        .filter(F.col("rule").isNotNull())
        .select(*ARRIVAL_ORDER, *LINESCORE.key, "previous_inning", "rule")
    )


def get_valid_half_innings(linescore_feed: DataFrame) -> DataFrame:
    return parse_counts(linescore_feed.filter(has_valid_key()))


def running_scores(linescore_feed: DataFrame) -> DataFrame:
    """Compute the batting team's score and lead before each half-inning with a valid key."""
    records = get_valid_half_innings(linescore_feed)
    scored_df = scan_key_runs(
        records, ["gamepk"], _annotate_segments, counter="stretch_no"
    )
    return scored_df.select(
        *ARRIVAL_ORDER, "stretch_no", *LINESCORE.key, "runs", *SCORE_COLUMNS
    )


def get_new_half_innings(linescore: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Return the first record received for each half-inning not already in the table."""
    existing_df = filter_to_incoming_keys(linescore, linescore_feed, "gamepk")
    scored_df = annotate_segments(get_valid_half_innings(linescore_feed)).select(
        *ARRIVAL_ORDER, *LINESCORE.columns
    )
    scored_df = scratch.materialize(scored_df, "scored-halves")
    return LINESCORE_WITH_LINEAGE.conform(
        select_new_rows(existing_df, scored_df, LINESCORE.key, ARRIVAL_ORDER)
    )


def replace_games(linescore: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Return the table with each game in the feed fully replaced by its latest segment."""
    records = get_valid_half_innings(linescore_feed)
    segment_key = F.struct("file_seq", "first_row")
    latest_df = with_group_aggregates(
        scan_key_runs(records, ["gamepk"], _with_first_row),
        ["gamepk"],
        last=F.max(segment_key),
    ).filter(segment_key == F.col("last"))
    deduplicated_df = first_per_key(
        latest_df.select(*records.columns), LINESCORE.key, ["row_no"]
    )
    deduplicated_df = scratch.materialize(deduplicated_df, "restated")
    rescored_df = apply_ordered_scan(
        deduplicated_df, ["gamepk"], ["inning", "half"], _score_in_inning_order
    )
    unchanged_df = linescore.join(
        distinct_groups(deduplicated_df, ["gamepk"]), "gamepk", "left_anti"
    )
    return rescored_df.unionByName(unchanged_df, allowMissingColumns=True)


def _with_first_row(records: DataFrame, scan: Scan) -> DataFrame:
    first_row = forward_fill(F.when(F.col("opens"), F.col("row_no")))
    return scan.add(mark_stretches(records, scan, ["gamepk"]), first_row=first_row)


def _score_in_inning_order(halves: DataFrame, scan: Scan) -> DataFrame:
    scores = score_and_lead(F.col("away_runs"), F.col("home_runs"))
    scored_df = scan.add(halves, **prior_run_totals()).withColumns(
        dict(zip(SCORE_COLUMNS, scores))
    )
    return LINESCORE_WITH_LINEAGE.conform(scored_df)


def parse(blocks: DataFrame) -> DataFrame:
    """Parse blocks of linescores files into typed records, with validation errors in `problem`."""
    fields = layouts.LINESCORES.fields
    records = csv_records.read_by_header(blocks, layouts.LINESCORES)
    return csv_records.require_types(
        records.withColumn("runs", text.empty_to_null(F.col("runs"))),
        {name: LINESCORE.columns[name] for name in fields},
    ).select(*ARRIVAL_ORDER, *fields, "problem")


def to_table_rows(records: DataFrame, scan: Scan) -> DataFrame:
    """Convert parsed records to table rows with scores. Set `problem` for out-of-order innings."""
    problem = F.coalesce(
        "problem",
        F.concat(F.lit("innings out of order: "), "rule"),
        F.when(~all_not_null(SCORE_COLUMNS), "the running score is too large"),
    )
    return (
        _annotate_segments(records, scan)
        .withColumns(
            {
                name: F.col(name).try_cast(LINESCORE.columns[name])
                for name in SCORE_COLUMNS
            }
        )
        .select(*ARRIVAL_ORDER, *LINESCORE.columns, problem.alias("problem"))
        .withColumn("num_records", F.lit(1))
    )
