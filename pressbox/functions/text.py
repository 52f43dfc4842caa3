"""Strict parsers for feed text. Invalid values become null and never fail a job.

Spark's casts are more lenient than the feed formats allow: they accept `2024-5` as a date and
`true` as a boolean. Each parser therefore validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the accepted format of each type.
INTEGER = r" *[+-]?[0-9]+ *"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

_LOCAL_TIME_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces. Return null on overflow."""
    return F.when(matches_pattern(text, INTEGER), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    return F.when(matches_pattern(text, DATE), text.try_cast("date"))


def to_timestamp(text: Column) -> Column:
    """Parse a local timestamp, dropping any time zone suffix without converting the time."""
    local_time = F.substring(text, 1, _LOCAL_TIME_LENGTH)
    return F.when(
        matches_pattern(text, TIMESTAMP), local_time.try_cast("timestamp_ntz")
    )


def to_uuid(text: Column) -> Column:
    """Validate a UUID and normalize it to lowercase."""
    return F.when(matches_pattern(text, UUID), F.lower(text))


def to_type(text: Column, data_type: str) -> Column:
    """Parse text as one of the data types used in the table schemas."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return to_integer(text, data_type)
        case "date":
            return to_date(text)
        case "timestamp_ntz":
            return to_timestamp(text)
    raise ValueError(f"feed text cannot be read as {data_type}")


def parse_flag(text: Column) -> Column:
    """Return true for the exact string `True` and false for anything else, including null."""
    return text.eqNullSafe("True")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
