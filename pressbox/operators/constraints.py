"""Checks for violations of unique-key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.columns import all_not_null
from pressbox.operators.skew import aggregate_by_group
from pressbox.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised when a write would violate a table's unique-key or not-null constraints."""


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of `key` that occur in more than one row."""
    return (
        aggregate_by_group(df, key, copies=F.count("*"))
        .filter(F.col("copies") > 1)
        .select(*key)
    )


def enforce_constraints(spec: TableSpec, df: DataFrame) -> None:
    """Raise `ConstraintError`, naming one offending key, if `df` violates `spec`'s constraints."""
    is_complete = all_not_null(spec.required) if spec.required else F.lit(True)
    violation = (
        df.groupBy(*spec.key)
        .agg(F.count("*").alias("copies"), F.bool_and(is_complete).alias("is_complete"))
        .filter((F.col("copies") > 1) | ~F.col("is_complete"))
        .agg(F.first(F.struct("*")))
        .first()[0]
    )
    if violation:
        reason = (
            "repeated key" if violation.is_complete else "null in a required column"
        )
        key = ", ".join(f"{name}={violation[name]}" for name in spec.key)
        raise ConstraintError(f"{spec.name}: {reason} at {key}")
