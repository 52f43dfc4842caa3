"""Conflict rules for rows that share a key.

The rules are stated as aggregates, so copies of a key shrink to one row per task before they are
shuffled, and the outcome depends on the arrival columns only, never on physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions.columns import alias_columns
from pressbox.operators.skew import distinct_groups

# The most rows, of two longs each, in the filter that is broadcast to find contested keys.
FILTER_SLOTS = 1 << 20
_SLOT_BITS = 64


def _payload(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in key))


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], chosen: Column, **aggregates: Column
) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(chosen.alias("_chosen"), *alias_columns(aggregates))
        .select(
            *(name if name in key else f"_chosen.{name}" for name in rows.columns),
            *aggregates,
        )
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(
        rows, key, F.min_by(_payload(rows, key), F.struct(*order))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return _deduplicate_by_key(
        rows, key, F.max_by(_payload(rows, key), F.struct(*order))
    )


def filter_to_incoming_keys(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """The stored rows whose `column` occurs in `incoming`.

    A small delivery is thus broadcast to the scan of a large table, which is then not shuffled.
    """
    return stored.join(distinct_groups(incoming, [column]), column, "left_semi")


def select_new_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """The rows to append when the first write wins: the first arrival of each new key.

    Few keys come twice, and they are found from the key columns alone, which hold no nulls. Only
    rows that may have such a key are shuffled, and only once; all others pass straight through.
    `incoming` is read several times, so it should be stored.
    """
    key = list(key)
    keys = incoming.select(*key, F.lit(True).alias("_is_new")).union(
        stored.select(*key, F.lit(False))
    )
    counted = keys.groupBy(*key).agg(
        F.count("*").alias("_rows"), F.min("_is_new").alias("_is_new")
    )
    contested = scratch.materialize(counted.filter("_rows > 1"), "contested-keys")
    alone, suspects = _split_by_bloom_filter(incoming, contested.select(*key))
    held = contested.filter(~F.col("_is_new")).drop("_rows")
    rivals = suspects.withColumn("_is_new", F.lit(True)).unionByName(
        held, allowMissingColumns=True
    )
    winners = first_per_key(rivals, key, ["_is_new", *arrival]).filter("_is_new")
    columns = [*key, *(name for name in incoming.columns if name not in key)]
    return alone.select(*columns).union(winners.select(*columns))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Without shuffling `rows`: those that surely have none of `keys`, and those that may have one.

    A key's first column picks a slot, and the whole key a bit in it. The filter's size is thus
    bounded however many keys there are; a fuller one only puts more rows under suspicion.
    """
    key = [F.col(field.name).cast(field.dataType) for field in keys.schema]
    slot = F.pmod(F.xxhash64(key[0]), FILTER_SLOTS)
    place = F.pmod(F.xxhash64(*key), _SLOT_BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    slots = F.broadcast(
        keys.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    )
    is_marked = (slot == F.col("_slot")) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(slots, is_marked, "left_anti"), rows.join(
        slots, is_marked, "left_semi"
    )


def get_latest_versions(
    rows: DataFrame,
    key: Sequence[str],
    version: str,
    arrival: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """The row held for each key after all rows are applied in order of the integers `arrival`.

    A row replaces the held one only if its `version` is strictly greater. A null version never
    replaces, and is never replaced when it comes first. This works on streams too.
    """
    payload = _payload(rows, key)
    first = F.min_by(payload, F.struct(*arrival))
    newest = F.max_by(payload, F.struct(version, *map(F.bitwise_not, arrival)))
    held = F.when(first[version].isNull(), first).otherwise(newest)
    return _deduplicate_by_key(rows, key, held, **aggregates)


def select_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: str,
    arrival: Sequence[str],
) -> DataFrame:
    """The incoming rows to upsert under the rule of `latest_versions`; stored rows come first.

    `is_new` tells an insert from the replacement of a stored row.
    """
    versions = incoming.withColumn("_incoming", F.lit(1)).unionByName(
        stored.select(*key, version, F.lit(0).alias("_incoming")),
        allowMissingColumns=True,
    )
    held = get_latest_versions(
        versions, key, version, ["_incoming", *arrival], is_new=F.min("_incoming") == 1
    )
    return held.filter(F.col("_incoming") == 1).drop("_incoming")
