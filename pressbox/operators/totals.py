"""Subtotals and grand totals over aggregated data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.columns import alias_columns


def roll_up(cells: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate by all `keys` (`level` 0), then by each shorter prefix, down to a grand total.

    Keys must be non-null. Unlike `DataFrame.rollup`, this returns a grand total even for empty
    input. It does so by appending one all-null row, which the `aggregates` must ignore.
    """
    null_row = cells.sparkSession.range(1, numPartitions=1).drop("id")
    padded = cells.unionByName(null_row, allowMissingColumns=True)
    return (
        padded.rollup(*keys)
        .agg(F.bit_count(F.grouping_id()).alias("level"), *alias_columns(aggregates))
        .filter(F.col(keys[0]).isNotNull() | (F.col("level") == len(keys)))
        .select("level", *keys, *aggregates)
    )
