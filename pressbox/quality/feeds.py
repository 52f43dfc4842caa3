"""Data quality audits for the feeds: duplicates, data loss on load, schema drift and latency."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions import text
from pressbox.functions.columns import all_not_null
from pressbox.ingest import linescores, runners
from pressbox.operators.constraints import find_duplicate_keys
from pressbox.operators.merge import filter_to_incoming_keys
from pressbox.operators.ranking import count_by
from pressbox.operators.sequences import Scan, apply_ordered_scan, previous
from pressbox.operators.skew import aggregate_by_group, union_all
from pressbox.operators.stretches import scan_key_runs, mark_stretches
from pressbox.schemas import ARRIVAL_ORDER, GAME, LINE_COUNTS, LINESCORE
from pressbox.sources import archives, csv_records, layouts, zip_io

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def repeated_feed_keys(game_feed: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Find duplicate table keys in the feeds and report whether their records match."""
    return _summarize_duplicates(
        layouts.LINESCORES.feed, linescore_feed, LINESCORE.key
    ).unionByName(
        _summarize_duplicates(layouts.GAMES.feed, game_feed, GAME.key),
        allowMissingColumns=True,
    )


def _summarize_duplicates(
    feed: str, records: DataFrame, key: Sequence[str]
) -> DataFrame:
    records = records.filter(all_not_null(key))
    payload = F.struct(
        *(name for name in records.columns if name not in (*ARRIVAL_ORDER, *key))
    )
    duplicates = records.join(find_duplicate_keys(records, key), list(key), "left_semi")
    duplicates = scratch.materialize(duplicates, "copies")
    version_counts = duplicates.groupBy(*key).agg(
        F.count_distinct(payload).alias("num_versions")
    )
    return (
        count_by(duplicates, [*key, "file_seq"], "in_file")
        .groupBy(*key)
        .agg(
            F.sum("in_file").alias("num_records"),
            F.count("*").alias("num_files"),
            F.max("in_file").alias("most_in_one_file"),
            F.min("file_seq").alias("first_file"),
            F.max("file_seq").alias("last_file"),
        )
        .join(version_counts, list(key))
        .select(
            F.lit(feed).alias("feed"),
            *key,
            "num_records",
            "num_files",
            "most_in_one_file",
            "num_versions",
            "first_file",
            "last_file",
        )
    )


def ignored_corrections(linescore: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Find corrections discarded by first-write-wins: one row per re-sent count that differs."""
    key = list(LINESCORE.key)
    records = linescore_feed.filter(all_not_null(key))
    stored = filter_to_incoming_keys(linescore, records, "gamepk")
    # Duplicate keys are rare, and finding them requires only the key columns.
    duplicate_keys = find_duplicate_keys(
        records.select(*key).union(stored.select(*key)), key
    )
    incoming = linescores.parse_counts(records.join(duplicate_keys, key, "left_semi"))
    incoming = scratch.materialize(incoming, "copies")
    versions = incoming.unionByName(stored, allowMissingColumns=True)
    # Stored rows have null arrival-order columns, so they sort before all incoming rows.
    first_versions = aggregate_by_group(
        versions, key, kept=F.min(F.struct(*ARRIVAL_ORDER, *LINE_COUNTS))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("kept")[name].alias("kept_value"),
            F.col(name).alias("sent_value"),
        )
        for name in LINE_COUNTS
    ]
    return (
        incoming.join(first_versions, key)
        .select(
            "*",
            F.col("kept.file_seq").alias("kept_file"),
            F.inline(F.array(*comparisons)),
        )
        .filter(~F.equal_null("kept_value", "sent_value"))
        .select(
            *ARRIVAL_ORDER, "column_name", *key, "kept_file", "kept_value", "sent_value"
        )
    )


def movement_chain_breaks(runner_feed: DataFrame) -> DataFrame:
    """Find movements a load would drop or misread: split, repeated, after an out or after a gap."""
    records = runners.get_valid_movements(runner_feed).select(
        *ARRIVAL_ORDER,
        *runners.KEY,
        F.struct("move_start", "move_end", "outbase", "isout").alias("move"),
    )
    with_run_boundaries = scan_key_runs(
        records, runners.KEY, partial(mark_stretches, key=runners.KEY)
    )
    return apply_ordered_scan(
        with_run_boundaries,
        ["file_seq", "gamepk"],
        ["row_no"],
        _find_chain_breaks,
        sized_by=records,
    )


def _find_chain_breaks(records: DataFrame, scan: Scan) -> DataFrame:
    movement = F.col("move")
    with_previous = scan.within("atbatindex", "playindex", "runnerid").add(
        records, previous_row=previous(F.col("row_no")), earlier=previous(movement)
    )
    problem = (
        F.when(F.col("previous_row").isNotNull() & F.col("opens"), "split")
        .when(F.col("earlier") == movement, "repeated")
        .when(text.parse_flag(F.col("earlier.isout")), "after_out")
        .when(F.col("earlier.move_end") != F.col("move.move_start"), "gap")
    )
    breaks = with_previous.select(
        *ARRIVAL_ORDER, *runners.KEY, "previous_row", problem.alias("problem")
    )
    return breaks.filter(F.col("problem").isNotNull())


def header_drift(members: DataFrame) -> DataFrame:
    """List header variants in the two header-mapped feeds, with unknown and missing columns."""
    return union_all(
        _summarize_headers(members, layout)
        for layout in (layouts.LINESCORES, layouts.RUNNERS)
    )


def _summarize_headers(members: DataFrame, layout: layouts.FeedLayout) -> DataFrame:
    members = members.filter(F.col("feed") == layout.feed)
    read_errors = F.lit([zip_io.NOT_UTF8, zip_io.TRUNCATED, zip_io.CORRUPTED])
    headers = (
        archives.read_blocks(members)
        .groupBy("file_seq", "header")
        .agg(F.count_if(F.arrays_overlap("faults", read_errors)).alias("bad_blocks"))
        .filter(F.col("bad_blocks") == 0)
        .join(members, "file_seq")
    )
    column_names = csv_records.header_names(F.col("header"))
    unknown_columns = csv_records.unknown_names(column_names, layout)
    missing_required = csv_records.absent_names(column_names, layout.required)
    return headers.groupBy(
        "feed",
        F.array_join(csv_records.split_fields(F.col("header")), ",").alias("header"),
        F.array_join(unknown_columns, ",").alias("unknown_columns"),
        F.array_join(csv_records.absent_names(column_names, layout.fields), ",").alias(
            "missing_columns"
        ),
        (F.size(unknown_columns) + F.size(missing_required) == 0).alias("is_loadable"),
    ).agg(
        F.count("*").alias("num_members"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def frequent_runners(runner_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter runner ids, such as placeholders, in one pass with a fixed-size sketch.

    Reports every id with at least `min_share` of the records, and none below `min_share / 2`.
    """
    threshold = 0.75 * min_share
    # Tracking this many ids bounds the error in each estimated share by `min_share / 20`.
    k = math.ceil(1 / threshold)
    max_items_tracked = math.ceil(100 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("runnerid"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        runner_feed.filter(F.col("runnerid").isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_records"))
        .select(F.inline("top").alias("runnerid", "est_records"), "total_records")
        .filter(F.col("est_records") >= threshold * F.col("total_records"))
    )


def delivery_lag(game_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Compute monthly percentile and maximum lag, in seconds, from game start to record arrival."""
    percentiles = (50, 90, 99)
    lag = (F.col("arrived_at") - F.col("gamedate")).cast("bigint")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        game_feed.filter(F.col("gamedate").isNotNull())
        .join(feed_files, "file_seq")
        .groupBy(
            F.trunc(F.col("arrived_at").cast("date"), "month").alias("arrival_month")
        )
        .agg(
            F.count("*").alias("num_records"),
            *(
                quantiles[index].alias(f"p{p}_lag")
                for index, p in enumerate(percentiles)
            ),
            F.max(lag).alias("max_lag"),
        )
    )
