from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pressbox.functions import text

EVENING_TIMESTAMP = datetime(2025, 4, 1, 19, 5)
UUID = "0123abcd-0000-4000-a000-00000000000f"


def read(spark, parser, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("sent"))
    return dict(df.select("sent", parser(F.col("sent"))).collect())


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {" 7 ": 7, "+07": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["", " ", "+", "1.0", "1e3", "1 2", "7\n", "\t7", "٣", "2147483648", None],
        ),
        (
            "bigint",
            {"2147483648": 2**31, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "5L"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02",
                "0000-01-01",
                " 2024-02-29",
                "2024-02-29T00",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2025-04-01T19:05:00Z": EVENING_TIMESTAMP,
                "2025-04-01 19:05:00": EVENING_TIMESTAMP,
                "2025-04-01T19:05:00-04:00": EVENING_TIMESTAMP,
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2025-04-01",
                "2025-04-01T19:05",
                "2025-04-01T24:00:00",
                "2025-04-31T19:05:00",
                "now",
            ],
        ),
    ],
)
def test_to_type_casts_valid_values_and_nulls_invalid_ones(
    spark, kind, accepted, refused
):
    expected = accepted | dict.fromkeys(refused)
    assert read(spark, lambda column: text.to_type(column, kind), expected) == expected


def test_to_uuid_validates_and_lowercases(spark):
    expected = {UUID.upper(): UUID} | dict.fromkeys(
        ["", UUID[1:], UUID + "\n", "g" + UUID[1:]]
    )
    assert read(spark, text.to_uuid, expected) == expected


def test_parse_flag_is_true_only_for_exact_match(spark):
    expected = {"True": True} | dict.fromkeys(
        ["true", "TRUE", "True ", "1", "", None], False
    )
    assert read(spark, text.parse_flag, expected) == expected
