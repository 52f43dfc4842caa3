"""Running aggregates over ordered groups, such as the plays of a game or the games of a team.

A window function sends each group to one task, which stalls a job when a single key holds a third
of the rows. `apply_ordered_scan` uses plain windows only for groups of ordinary size. It splits
oversized groups into consecutive blocks, evaluates the window within each block, and merges in the
carry-over from preceding blocks. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions.columns import alias_columns, null_to_zero
from pressbox.operators.skew import (
    compute_group_sizes,
    distinct_groups,
    join_null_safe,
    split_by_size,
    estimate_num_partitions,
    with_group_aggregates,
)

# Use more blocks than partitions so that hash partitioning distributes them evenly.
BLOCKS_PER_PARTITION = 4

_last_value = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a group's preceding rows, optionally including the current row.

    `merge` combines the partial aggregates of a later and an earlier range of rows. `initial` is
    the default when there is no value yet.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = False
    initial: int | None = None

    def over(self, window: WindowSpec) -> Column:
        frame_end = Window.currentRow if self.includes_row else -1
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        result = self.aggregate(self.value).over(frame)
        return (
            result if self.initial is None else F.coalesce(result, F.lit(self.initial))
        )


@dataclass(frozen=True)
class AdjacentValue:
    """The `value` of the previous (lag) or next (lead) row; null at the group boundary."""

    value: Column
    is_ahead: bool

    def over(self, window: WindowSpec) -> Column:
        return (F.lead if self.is_ahead else F.lag)(self.value).over(window)


def previous(value: Column) -> AdjacentValue:
    return AdjacentValue(value, is_ahead=False)


def following(value: Column) -> AdjacentValue:
    return AdjacentValue(value, is_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows. Nulls and an empty frame count as 0."""
    return RunningAggregate(
        value, F.sum, lambda later, earlier: later + null_to_zero(earlier), initial=0
    )


def running_sum(value: Column) -> RunningAggregate:
    return replace(sum_before(value), includes_row=True)


def count_before(condition: Column) -> RunningAggregate:
    return sum_before(condition.cast("int"))


def running_count(condition: Column) -> RunningAggregate:
    return running_sum(condition.cast("int"))


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value among the preceding rows."""
    return RunningAggregate(value, _last_value, F.coalesce)


def forward_fill(value: Column) -> RunningAggregate:
    return replace(last_before(value), includes_row=True)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_max(value: Column) -> RunningAggregate:
    return replace(max_before(value), includes_row=True)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class Scan:
    """A window-based scan of groups that fit in one task. `order` must be unique within a group.

    `tasks` is the number of shuffle partitions, or None to let Spark choose.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    tasks: int | None = None

    def within(self, *columns: str) -> Self:
        """Return a copy of this scan that also partitions by `columns`."""
        return replace(self, group=(*self.group, *columns))

    def backwards(self) -> Self:
        """Return a copy of this scan with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition so that an aggregation within groups and the next scan share one shuffle."""
        if self.tasks:
            return rows.repartition(self.tasks, *self.group)
        return rows.repartition(*self.group)

    def add(
        self, rows: DataFrame, **expressions: RunningAggregate | AdjacentValue
    ) -> DataFrame:
        """Add running aggregates and lag/lead values as new columns."""
        window = self._window(self.group, self.order)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in expressions.items()}
        )

    def add_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the whole group as new columns."""
        window = Window.partitionBy(*self.group)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner join `rows` to `lookup_df` on the group key, dropping unmatched groups.

        A sort-merge join sends each task only the lookup rows for its own groups, whereas a
        broadcast would send all of them.
        """
        return rows.join(lookup_df.hint("merge"), list(self.group))

    def _window(self, group: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*group).orderBy(*map(direction, order))


class BlockScan(Scan):
    """A scan of groups of any size, distributed across tasks in blocks of consecutive rows."""

    def gather(self, rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(self.tasks, *self.group, *self.order)
            if self.tasks
            else rows
        )

    def add(
        self, rows: DataFrame, **expressions: RunningAggregate | AdjacentValue
    ) -> DataFrame:
        if self._block not in rows.columns:
            rows = self._cut(rows)
        scan_specs = {name: self._as_walk(expr) for name, expr in expressions.items()}
        block_key = (*self.group, self._block)
        columns = {}
        for name, (scan, running_agg) in scan_specs.items():
            block_value = running_agg.over(scan._window(block_key, [self._place]))
            merged = running_agg.merge(block_value, F.col("_carried")[name])
            columns[name] = (
                merged["boxed"]
                if isinstance(expressions[name], AdjacentValue)
                else merged
            )
        # Safe to broadcast: only groups crossing a block boundary carry over, at most two per block.
        carry_over = F.broadcast(self._carried(rows, scan_specs))
        joined = join_null_safe(rows, carry_over, block_key, "left")
        return joined.withColumns(columns).drop("_carried")

    def add_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return with_group_aggregates(rows, self.group, **aggregates)

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join `lookup_df`, filtered to the few oversized groups so that Spark can broadcast it."""
        groups = distinct_groups(rows, self.group)
        filtered_lookup = lookup_df.join(groups, list(self.group), "left_semi")
        return rows.join(
            scratch.materialize(filtered_lookup, "details"), list(self.group)
        )

    def _as_walk(
        self, expr: RunningAggregate | AdjacentValue
    ) -> tuple[BlockScan, RunningAggregate]:
        """Convert `expr` to a scan and a running aggregate.

        A lag is the last preceding value, and a lead is the same in reverse order. Wrapping the
        value in a struct preserves nulls.
        """
        if isinstance(expr, RunningAggregate):
            return self, expr
        scan = self.backwards() if expr.is_ahead else self
        return scan, last_before(F.struct(expr.value.alias("boxed")))

    @property
    def _block(self) -> str:
        return "_".join(("_block", *self.group))

    @property
    def _place(self) -> str:
        return "_".join(("_place", *self.group))

    def _cut(self, rows: DataFrame) -> DataFrame:
        """Assign block and row IDs. Range bounds are sampled, so the IDs are materialized."""
        num_partitions = self.tasks or settings.shuffle_partitions(rows.sparkSession)
        num_blocks = BLOCKS_PER_PARTITION * num_partitions
        id_columns = {
            self._block: F.spark_partition_id(),
            self._place: F.monotonically_increasing_id(),
        }
        sort_keys = (*self.group, *self.order)
        sorted_df = rows.repartitionByRange(
            num_blocks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        indexed = scratch.materialize(sorted_df.withColumns(id_columns), "blocks")
        return (
            indexed.repartitionById(self.tasks, self._block) if self.tasks else indexed
        )

    def _carried(
        self, rows: DataFrame, scan_specs: dict[str, tuple[BlockScan, RunningAggregate]]
    ) -> DataFrame:
        """Return the aggregates carried into each block, for groups that span multiple blocks."""
        block_aggregates, carry_columns = {}, {}
        for name, (scan, running_agg) in scan_specs.items():
            block_aggregates[name] = scan._summary(running_agg)
            prefix_agg = replace(running_agg, value=F.col(name), includes_row=False)
            carry_columns[name] = prefix_agg.over(
                scan._window(self.group, [self._block])
            )
        carry_over = (
            rows.groupBy(*self.group, self._block)
            .agg(*alias_columns(block_aggregates))
            .withColumn("_carried", F.struct(*alias_columns(carry_columns)))
            .withColumn("_blocks", F.count("*").over(Window.partitionBy(*self.group)))
            .filter(F.col("_blocks") > 1)
        )
        return scratch.materialize(
            carry_over.select(*self.group, self._block, "_carried"), "carried"
        )

    def _summary(self, running_agg: RunningAggregate) -> Column:
        """Aggregate a whole block without relying on physical row order."""
        if running_agg.aggregate is not _last_value:
            return running_agg.aggregate(running_agg.value)
        last_by = F.min_by if self.descending else F.max_by
        return last_by(
            running_agg.value, F.when(running_agg.value.isNotNull(), F.col(self._place))
        )


def apply_ordered_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to all groups, passing it the `Scan` implementation suited to their size.

    `transform` must process each group independently. Group sizes are computed first; pass
    `sized_by` if it is cheaper to count than `rows`.
    """
    group, order = tuple(group), tuple(order)
    sizes = compute_group_sizes(rows if sized_by is None else sized_by, group)
    ordinary, oversized = split_by_size(rows, group, sizes=sizes, can_spill=True)
    num_partitions = estimate_num_partitions(rows.sparkSession, sizes.total)
    result = transform(ordinary, Scan(group, order, tasks=num_partitions))
    if oversized is None:
        return result
    oversized_result = transform(
        oversized, BlockScan(group, order, tasks=num_partitions)
    )
    return result.union(oversized_result.select(*result.columns))
