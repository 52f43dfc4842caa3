"""Load feeds that are already parsed into records.

Unlike the archive loads, these never reject a file. Records without a valid key are quarantined in
the table `<name>_set_aside`, and all other records are merged. Every load is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.ingest import games, linescores, runners
from pressbox.schemas import ARRIVAL_ORDER, GAME, TableSpec
from pressbox.sources import tables
from pressbox.sources.tables import Table


def get_or_create_lineage_table(
    seed_df: DataFrame, spec: TableSpec, target: str
) -> Table:
    """Return the table `spec` in `target`. If new, seed it with `seed_df` and a null `file_seq`."""
    table = Table(seed_df.sparkSession, target, spec)
    if not table.exists():
        table.append(seed_df.withColumn("file_seq", F.lit(None)))
    return table


def merge_games(game: DataFrame, game_feed: DataFrame, target: str) -> DataFrame:
    """Write the merged game table to `target` and return the saved table."""
    _set_aside(game_feed.filter(F.col("gamepk").isNull()), target, GAME)
    return tables.save(games.merge_versions(game, game_feed), target, GAME.name)


def append_half_innings(table: Table, linescore_feed: DataFrame) -> DataFrame:
    """Append and return the half-innings that are not yet in the table."""
    _set_aside(
        linescore_feed.filter(~linescores.has_valid_key()), table.root, table.spec
    )
    return table.append(linescores.get_new_half_innings(table.read(), linescore_feed))


def append_runner_plays(table: Table, runner_feed: DataFrame) -> DataFrame:
    """Append and return the runner rows that are not yet in the table."""
    _set_aside(runner_feed.filter(~runners.is_usable()), table.root, table.spec)
    return table.append(runners.get_new_runner_plays(table.read(), runner_feed))


def overwrite_games(table: Table, linescore_feed: DataFrame) -> DataFrame:
    """Overwrite the feed's games in a single write, so no game mixes old and new half-innings."""
    _set_aside(
        linescore_feed.filter(~linescores.has_valid_key()), table.root, table.spec
    )
    return table.replace(linescores.replace_games(table.read(), linescore_feed))


def _set_aside(records: DataFrame, root: str, spec: TableSpec) -> None:
    quarantine_spec = TableSpec.like(f"{spec.name}_set_aside", records, ARRIVAL_ORDER)
    Table(records.sparkSession, root, quarantine_spec).upsert(records)
