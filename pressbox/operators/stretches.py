"""Gaps-and-islands operators for key runs (stretches): consecutive rows with the same key.

A key that reappears later starts a new run. A computation that resets on every run needs no state
across a large file, so the file can be split at key changes into independently processed chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions.columns import null_to_zero
from pressbox.operators.sequences import (
    AdjacentValue,
    RunningAggregate,
    Scan,
    following,
    apply_ordered_scan,
    last_before,
    previous,
    sum_before,
)
from pressbox.operators.skew import (
    compute_group_sizes,
    split_by_size,
    estimate_num_partitions,
)

FILE, ROW = "file_seq", "row_no"
FILE_SCAN = Scan((FILE,), (ROW,))

# Many small chunks fill the shuffle partitions more evenly than a few large ones.
CHUNK_ROWS = 20_000

_CHUNK_COLUMN = "_piece"
_MAX_RANGE_WIDTH = 2**62


def mark_stretches(
    rows: DataFrame,
    scan: Scan,
    key: Sequence[str],
    *,
    with_ends: bool = False,
    **values: RunningAggregate | AdjacentValue,
) -> DataFrame:
    """Flag the first row of each key run with `opens` and, if `with_ends`, the last with `closes`.

    Key comparison is null-safe. Any extra `values` are added in the same pass.
    """
    # The literal distinguishes an adjacent row with a null key from no adjacent row at all.
    key_parts = [F.lit(True), *map(F.col, key)]
    offset_fns = (
        {"opens": previous, "closes": following} if with_ends else {"opens": previous}
    )
    adjacent_values, flags = {}, {}
    for flag, offset_fn in offset_fns.items():
        key_columns = {f"_{flag}_{index}": part for index, part in enumerate(key_parts)}
        adjacent_values |= {name: offset_fn(part) for name, part in key_columns.items()}
        flags[flag] = ~reduce(
            and_, (F.equal_null(name, part) for name, part in key_columns.items())
        )
    return (
        scan.add(rows, **adjacent_values, **values)
        .withColumns(flags)
        .drop(*adjacent_values)
    )


def scan_key_runs(
    records: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    counter: str | None = None,
) -> DataFrame:
    """Apply `transform` to each file in record order.

    `transform` must process each run of `key` independently. The only exception is `counter`, a
    running count column that `transform` adds and that spans the whole file.
    """
    sizes = compute_group_sizes(records, [FILE])
    _, oversized = split_by_size(records, [FILE], sizes=sizes, can_spill=True)
    if oversized is None:
        num_partitions = estimate_num_partitions(records.sparkSession, sizes.total)
        return transform(
            records.repartition(num_partitions, FILE) if num_partitions else records,
            FILE_SCAN,
        )

    assign_chunks = _build_chunk_assigner(oversized, key)

    def scan_chunks(rows: DataFrame) -> DataFrame:
        return apply_ordered_scan(
            assign_chunks(rows), [FILE, _CHUNK_COLUMN], [ROW], transform
        ).drop(_CHUNK_COLUMN)

    result = scan_chunks(records)
    if counter is None:
        return result
    grouped_chunks = assign_chunks(scan_chunks(oversized)).groupBy(FILE, _CHUNK_COLUMN)
    chunk_offset = sum_before(F.max(counter)).over(
        Window.partitionBy(FILE).orderBy(_CHUNK_COLUMN)
    )
    offsets = scratch.materialize(
        grouped_chunks.agg(chunk_offset.alias("_earlier")), "offsets"
    )
    return (
        assign_chunks(result)
        .join(offsets, [FILE, _CHUNK_COLUMN], "left")
        .withColumn(counter, F.col(counter) + null_to_zero("_earlier"))
        .select(*result.columns)
    )


def _build_chunk_assigner(
    oversized: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Find one boundary per row number range and return a function that assigns rows to chunks.

    One bit of the key's hash divides a range's rows into two buckets. The first row of whichever
    bucket appears second must differ in key from the previous row, and is found without a sort.
    """
    row_spacing = (F.max(ROW).cast("double") - F.min(ROW) + 1) / F.count("*")
    spacing_by_file = oversized.groupBy(FILE).agg(row_spacing.alias("spacing"))
    max_spacing = spacing_by_file.agg(F.max("spacing")).first()[0]
    chunk_rows = min(CHUNK_ROWS, settings.max_group_rows(oversized.sparkSession))
    range_width = min(math.ceil(max_spacing * chunk_rows), _MAX_RANGE_WIDTH)
    row_range = F.expr(f"{ROW} div {range_width}").alias("_range")

    bucket = F.pmod(F.xxhash64(*key), 2)
    bucket_starts = [F.min(F.when(bucket == value, F.col(ROW))) for value in (0, 1)]
    boundary = F.when(F.min(bucket) < F.max(bucket), F.greatest(*bucket_starts))
    previous_boundary = last_before(F.col("_cut")).over(
        Window.partitionBy(FILE).orderBy("_range")
    )
    boundaries = oversized.groupBy(FILE, row_range).agg(boundary.alias("_cut"))
    boundaries = scratch.materialize(
        boundaries.withColumn("_cut_before", previous_boundary), "cuts"
    )

    def assign_chunks(rows: DataFrame) -> DataFrame:
        chunk_id = F.when(F.col(ROW) >= F.col("_cut"), F.col("_cut")).otherwise(
            F.col("_cut_before")
        )
        joined = rows.select("*", row_range).join(boundaries, [FILE, "_range"], "left")
        return joined.select(*rows.columns, chunk_id.alias(_CHUNK_COLUMN))

    return assign_chunks
