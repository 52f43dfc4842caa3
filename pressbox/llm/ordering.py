"""Global ordering utilities that avoid shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.functions.columns import alias_columns, null_to_zero
from pressbox.llm.texts import select_id_and_text

MIN_SHARD_BYTES = 2 << 20
_SAMPLED_IDS_PER_SHARD = 64


def sample_by_hash(
    df: DataFrame, columns: Sequence[str], n_rows: int, sample_size: int
) -> DataFrame:
    """Deterministically sample close to, but at most, `sample_size` of the `n_rows` input rows.

    Each task emits only its share of the sample, regardless of the number of tasks.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*columns), 12) / 2.0**52
    return (
        df.filter(uniform_hash * n_rows < 1.1 * sample_size + 30)
        .orderBy(uniform_hash)
        .limit(sample_size)
    )


def shard_by_id(docs: DataFrame, min_shard_bytes: int = MIN_SHARD_BYTES) -> DataFrame:
    """Return `doc_id` and `text`, range-partitioned by id and sorted within each partition.

    Uses the session's shuffle partition count, or fewer partitions if their average size would be
    below `min_shard_bytes`. Unlike `repartitionByRange`, the partitioning is deterministic.
    Null ids sort first, and rows with the same id are ordered by text.
    """
    docs = select_id_and_text(docs)
    total_bytes, n_ids = docs.agg(
        null_to_zero(F.sum(F.octet_length("text"))), F.count("doc_id")
    ).first()
    n_shards = min(
        total_bytes // min_shard_bytes, settings.shuffle_partitions(docs.sparkSession)
    )
    boundaries = (
        _compute_shard_boundaries(docs, n_ids, n_shards) if n_shards > 1 else []
    )
    shard_id = _count_at_most(boundaries, F.col("doc_id")) if boundaries else F.lit(0)
    return docs.repartitionById(len(boundaries) + 1, shard_id).sortWithinPartitions(
        "doc_id", "text"
    )


def _compute_shard_boundaries(docs: DataFrame, n_ids: int, n_shards: int) -> list[int]:
    ids_df = docs.select("doc_id").dropna()
    sample_df = sample_by_hash(
        ids_df, ["doc_id"], n_ids, n_shards * _SAMPLED_IDS_PER_SHARD
    )
    sample = sorted(row.doc_id for row in sample_df.collect())
    return sorted(
        {sample[len(sample) * n // n_shards] for n in range(1, n_shards) if sample}
    )


def _count_at_most(sorted_values: list[int], value: Column) -> Column:
    """Count the entries of `sorted_values` that are <= `value`, using binary search."""
    values_array = F.lit(sorted_values).cast("array<long>")
    steps = F.lit(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(values_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `values`, ordered by `order_by`.

    Rows are range-partitioned on the full sort key, so a skewed leading column is spread across
    many tasks. Only the partition totals, one row each, are shuffled to a single partition.
    """
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged_df = scratch.materialize(ranged_df, "ranges")
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        name: F.sum(F.sum(value)).over(preceding_ranges)
        for name, value in values.items()
    }
    offsets_df = ranged_df.groupBy("_range").agg(
        F.struct(*alias_columns(offsets)).alias("_carried")
    )

    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: null_to_zero(F.col("_carried")[name])
        + null_to_zero(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    repartitioned_df = ranged_df.repartitionById(
        settings.shuffle_partitions(df.sparkSession), "_range"
    )
    return repartitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, *alias_columns(prefix_sums)
    )
