"""Small helpers for building column lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(column_names: Iterable[str]) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
