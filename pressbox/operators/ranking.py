"""Counting, ordering and ranking with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.operators.skew import with_group_aggregates


def count_by(df: DataFrame, keys: Sequence[str | Column], output_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def order_by_metric_desc(metric: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [F.desc(metric), *map(F.asc_nulls_last, tiebreakers)]


def order_by_metric_asc(metric: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in (metric, *tiebreakers)]


def leaderboard(
    df: DataFrame, order: Sequence[Column], n: int | None = None
) -> DataFrame:
    """Sort `df`. If `n` is given, return only the top `n`, which Spark finds without a full sort."""
    sorted_df = df.orderBy(*order)
    return sorted_df if n is None else sorted_df.limit(n)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `position`.

    Spark applies the limit in every task before the shuffle, so no task gets a whole large group.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_rank(df: DataFrame, metric: str, group: Sequence[str] = ()) -> DataFrame:
    """Add `rank` by `metric` descending and an `is_tied` flag. Tied rows share a rank.

    Only the distinct values of the metric are sorted. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, so the window stays small even for large inputs.
    """
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(F.desc(metric))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = count_by(df, [*group, metric], "_holders").select(
        *group,
        metric,
        (F.coalesce(F.sum("_holders").over(preceding_window), F.lit(0)) + 1).alias(
            "rank"
        ),
        (F.col("_holders") > 1).alias("is_tied"),
    )
    return df.join(ranks, [*group, metric]).select(*df.columns, "rank", "is_tied")


def with_high_cardinality_rank(
    df: DataFrame, metric: str, keys: Sequence[str]
) -> DataFrame:
    """Add `rank` by a metric that may be unique per row. `keys` spread tied rows across tasks."""
    numbered = with_position(df.orderBy(*order_by_metric_desc(metric, keys)))
    return with_group_aggregates(numbered, [metric], rank=F.min("position")).drop(
        "position"
    )


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based `position` to a sorted DataFrame without moving it to a single partition."""
    indexed = sorted_df.withColumns(
        {"_part": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    indexed = scratch.materialize(indexed, "ordered")
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_part"))
    # Row IDs are consecutive within a partition, so one offset per partition gives the positions.
    offsets = indexed.groupBy("_part").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    position = F.col("_serial") + F.col("_shift")
    return indexed.join(F.broadcast(offsets), "_part").select(
        position.alias("position"), *sorted_df.columns
    )
