"""Read raw records from zipped feed files, for inspection before or after a load.

Each row keeps its `archive_id`, `member_no` and `row_no`. A malformed file produces no rows and
does not affect other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.columns import null_to_zero
from pressbox.schemas import GAME
from pressbox.sources import archives, csv_records, layouts


def read_games(members: DataFrame) -> DataFrame:
    """Read the games files as typed rows. Values that fail to cast are nulled and counted."""
    blocks = archives.read_blocks(members.filter(F.col("feed") == layouts.GAMES.feed))
    records = csv_records.read_by_position(blocks, layouts.GAMES)
    typed = csv_records.apply_types(records, GAME.columns)
    with_counts = typed.withColumn(
        "num_bad_values", null_to_zero(F.array_size("bad_columns"))
    )
    return csv_records.of_well_formed_files(with_counts.drop("bad_columns"))


def read_text(members: DataFrame, layout: layouts.FeedLayout) -> DataFrame:
    """Read a feed whose columns are mapped by header, leaving every value as a string."""
    blocks = archives.read_blocks(members.filter(F.col("feed") == layout.feed))
    return csv_records.of_well_formed_files(csv_records.read_by_header(blocks, layout))
