"""Data skew utilities that keep a hot key from overloading a single task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions.columns import alias_columns


class SizeSplit(NamedTuple):
    """Rows split by group size. `oversized` is None if no group exceeds the limit."""

    ordinary: DataFrame
    oversized: DataFrame | None


class GroupSizes(NamedTuple):
    """The row `count` per group, the largest group size, and the total row count."""

    counts: DataFrame
    largest: int
    total: int


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def aggregate_by_group(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by `group`, for joining back to rows that may be skewed.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain aggregate is already partitioned by its key and would not be shuffled again;
    grouping by a struct of the key forces that shuffle.
    """
    return (
        rows.groupBy(F.struct(*group).alias("_group"))
        .agg(*alias_columns(aggregates))
        .select("_group.*", *aggregates)
    )


def distinct_groups(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the distinct values of `group`, suited to skewed joins like `aggregate_by_group`."""
    return rows.select(F.struct(*group).alias("_group")).distinct().select("_group.*")


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, without moving each group to one task as a window does.

    `rows` is read twice, so materialize it first if it is expensive to compute. Neither side is
    broadcast: Spark estimates size from compressed files and could treat millions of rows as small.
    """
    return join_null_safe(
        rows, aggregate_by_group(rows, group, **aggregates).hint("merge"), group
    )


def compute_group_sizes(rows: DataFrame, group: Sequence[str]) -> GroupSizes:
    counts = rows.groupBy(*group).count()
    max_group_size, total_rows = counts.agg(F.max("count"), F.sum("count")).first()
    return GroupSizes(counts, max_group_size or 0, total_rows or 0)


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return a shuffle partition count for `num_rows`, or None if small enough to leave to Spark.

    AQE sizes partitions by compressed bytes. Narrow rows compress so well that a task would get
    millions of them, and need many times their compressed size in memory to aggregate and sort.
    """
    required_partitions = math.ceil(num_rows / settings.task_rows(spark))
    shuffle_partitions = settings.shuffle_partitions(spark)
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(required_partitions, shuffle_partitions)


def split_by_size(
    rows: DataFrame,
    group: Sequence[str],
    *,
    sizes: GroupSizes | None = None,
    can_spill: bool = False,
) -> SizeSplit:
    """Separate groups that fit in one task from those that must be distributed.

    The limit is `spark.pressbox.maxGroupRows` rows per group. With `can_spill`, a group may also
    be as large as an average shuffle partition, up to `spark.pressbox.taskRows`. `sizes` may be
    precomputed from `rows` or from a table with at least as many rows in every group.
    """
    spark = rows.sparkSession
    counts, max_group_size, total_rows = sizes or compute_group_sizes(rows, group)
    limit = settings.max_group_rows(spark)
    if can_spill:
        avg_partition_rows = total_rows // settings.shuffle_partitions(spark)
        limit = max(limit, min(avg_partition_rows, settings.task_rows(spark)))
    if max_group_size <= limit:
        return SizeSplit(rows, None)
    hot_keys = scratch.materialize(
        counts.filter(F.col("count") > limit).drop("count"), "hot-groups"
    )
    return SizeSplit(
        join_null_safe(rows, hot_keys, group, "left_anti"),
        join_null_safe(rows, hot_keys, group, "left_semi"),
    )
