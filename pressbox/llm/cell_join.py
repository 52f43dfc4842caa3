"""Join the vectors in an index's cells with the queries that probe those cells.

Adjacent cells are packed into blocks, and a query is shuffled once to each block it probes. Skewed
blocks are salted: by `part` if they have too many members, and by `lane` if they have too many
queries. This bounds both sides per task, even when a third of all vectors fall into one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.arrays import iter_slices, lengths_to_offsets, runs
from pressbox.schemas import TableSpec

BLOCK_ROWS = 4096

# Queries per lane, as a multiple of the block size. Lanes are larger than blocks because members
# are replicated to every lane.
_BLOCKS_PER_LANE = 8
_QUERY_BATCH_SIZE = 512


def count_rows_per_cell(members: DataFrame, n_cells: int) -> np.ndarray:
    """Count rows per `cell`. Safe to collect: the number of cells is bounded at any data size."""
    counts = members.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return cell_sizes


def map_in_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], *added_columns: str
) -> DataFrame:
    """Apply `func` to small batches of rows. `added_columns` is the DDL of the columns it appends."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk])
                for chunk in iter_slices(len(batch), _QUERY_BATCH_SIZE)
            )

    return df.mapInArrow(
        map_partition, ", ".join([TableSpec.like("rows", df).ddl, *added_columns])
    )


def join_on_cells(
    members: DataFrame,
    cell_sizes: np.ndarray,
    queries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: pa.Schema,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `func(members, queries)`, pairing each query with each member of its cells once.

    Both inputs must be materialized tables with a `vec_id`. A member has a `cell`, and a query has
    a list of `cells`, of which `func` receives only those in the current block.
    """
    spark = members.sparkSession
    n_cells = len(cell_sizes)
    block_ids, n_parts = _assign_blocks(cell_sizes, block_rows)
    layout = pa.table(
        {"cell": np.arange(n_cells), "block": block_ids, "parts": n_parts[block_ids]}
    )

    def explode_by_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = pc.list_parent_indices(batch["cells"]).to_numpy()
        cells = batch["cells"].flatten().to_numpy()
        rows, cells = np.divmod(
            np.sort((rows * n_cells + cells)[cell_sizes[cells] > 0]), n_cells
        )
        _, starts = np.unique(rows * n_cells + block_ids[cells], return_index=True)
        blocks = block_ids[cells[starts]]
        cell_lists = pa.ListArray.from_arrays(
            np.append(starts, len(cells)), cells.astype(np.int32)
        )
        col_index = batch.schema.get_field_index("cells")
        exploded = (
            batch.drop_columns("cells")
            .take(rows[starts])
            .add_column(col_index, "cells", cell_lists)
        )
        return exploded.append_column("block", blocks).append_column(
            "parts", n_parts[blocks]
        )

    probes, probe_keys = (
        map_in_batches(df, explode_by_block, "block long", "parts long")
        for df in (queries, queries.select("cells"))
    )
    n_lanes = F.ceil(F.count("*") / (_BLOCKS_PER_LANE * block_rows)).alias("lanes")
    lane_counts = F.broadcast(probe_keys.groupBy("block").agg(n_lanes))
    layout = F.broadcast(spark.createDataFrame(layout))

    salted_members = (
        members.join(layout, "cell")
        .join(lane_counts, "block")
        .select(
            *members.columns,
            "block",
            _hash_salt("parts", "part"),
            _explode_salts("lanes", "lane"),
        )
    )
    salted_queries = probes.join(lane_counts, "block").select(
        *queries.columns,
        "block",
        _explode_salts("parts", "part"),
        _hash_salt("lanes", "lane"),
    )

    def apply_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            func(left, right)
            if len(left) and len(right)
            else output_schema.empty_table()
        )

    keys = ["block", "part", "lane"]
    schema = spark.createDataFrame(output_schema.empty_table()).schema
    return (
        salted_members.groupBy(keys)
        .cogroup(salted_queries.groupBy(keys))
        .applyInArrow(apply_cogroup, schema)
    )


def iter_cell_matches(
    members: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield (query row indices, member slice) per cell. `members` must be sorted by `cell`."""
    cells = members["cell"].to_numpy()
    cell_lists = queries["cells"].combine_chunks()
    order = np.argsort(cell_lists.flatten().to_numpy(), kind="stable")
    probed_cells = cell_lists.flatten().to_numpy()[order]
    query_rows = pc.list_parent_indices(cell_lists).to_numpy()[order]
    for run in runs(probed_cells):
        start, stop = np.searchsorted(
            cells, [probed_cells[run.start], probed_cells[run.start] + 1]
        )
        if start < stop:
            yield query_rows[run], slice(start, stop)


def _assign_blocks(
    cell_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's block id and each block's part count. Oversized cells get their own block."""
    buckets = lengths_to_offsets(cell_sizes)[:-1] // block_rows
    block_ids = np.cumsum(
        np.append(False, np.diff(buckets) > 0) | (cell_sizes > block_rows)
    )
    return block_ids, np.maximum(
        np.bincount(block_ids, cell_sizes).astype(np.int64) // block_rows, 1
    )


def _hash_salt(count_col: str, salt_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count_col)).alias(salt_col)


def _explode_salts(count_col: str, salt_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1)).alias(salt_col)
