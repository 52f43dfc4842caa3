"""Roll back archives from the warehouse, as if they had never been loaded.

Stored rows carry no lineage, and rows discarded during conflict resolution were never stored. Every
game affected by a withdrawn archive is therefore rebuilt from the warehouse's seed rows and the
remaining loaded archives. All other games are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.concurrency import side_by_side
from pressbox.ingest import loads
from pressbox.operators.merge import filter_to_incoming_keys
from pressbox.operators.skew import union_all
from pressbox.schemas import TableSource, TableSpec
from pressbox.sources import archives, tables
from pressbox.sources.warehouse import Warehouse


def withdraw(
    archive_ids: DataFrame,
    listing: DataFrame,
    warehouse: Warehouse,
    seed: TableSource | None,
    feeds: Sequence[loads.Feed] = loads.FEEDS,
) -> DataFrame:
    """Withdraw the archives in `archive_ids` and return a report of the changed games.

    `listing` must contain every loaded archive, and `seed` the tables' initial rows, if any. The
    ids are recorded first so that later loads skip them; after a failure, rerun the same
    withdrawal. The result is the same whether archives are withdrawn together, separately or twice.
    """
    spark = warehouse.spark
    with scratch.scope(spark):
        requested_ids = scratch.materialize(
            loads.WITHDRAWN.conform(archive_ids).distinct(), "named"
        )
        listing = scratch.materialize(listing, "listed")
        withdrawal_log = warehouse.table(loads.WITHDRAWN)
        withdrawn_ids = withdrawal_log.read().union(requested_ids)
        _require_all_loaded_archives(listing, warehouse, feeds)
        withdrawal_log.append(
            requested_ids.join(withdrawal_log.read(), "archive_id", "left_anti")
        )
        members = archives.list_members(listing)

        def roll_back_feed(feed: loads.Feed) -> DataFrame:
            loaded = members.join(warehouse.read(feed.log), "archive_id", "left_semi")
            rows = loads.check_feed(loaded, feed).admitted
            affected = rows.join(
                members.join(requested_ids, "archive_id"), "file_seq", "left_semi"
            )
            games = scratch.materialize(affected.select("gamepk").distinct(), "games")
            retained = rows.join(
                members.join(withdrawn_ids, "archive_id"), "file_seq", "left_anti"
            )
            return _rebuild_games(games, retained, warehouse, seed, feed)

        changes = union_all(side_by_side(spark, roll_back_feed, feeds))
        return tables.save(changes, warehouse.root, "withdrawal_report")


def _require_all_loaded_archives(
    listing: DataFrame, warehouse: Warehouse, feeds: Sequence[loads.Feed]
) -> None:
    """Raise if a loaded archive is missing, as rebuilding without it would silently drop rows."""
    loaded = loads.load_report(warehouse, feeds).filter(F.col("num_records") > 0)
    known_ids = listing.select("archive_id").union(warehouse.read(loads.WITHDRAWN))
    if missing := loaded.join(known_ids, "archive_id", "left_anti").first():
        raise FileNotFoundError(
            f"the loaded archive {missing.archive_id} is no longer there"
        )


def _rebuild_games(
    games: DataFrame,
    feed_rows: DataFrame,
    warehouse: Warehouse,
    seed: TableSource | None,
    feed: loads.Feed,
) -> DataFrame:
    """Reload the given games into a staging table, then swap them in with a single write."""
    spark, spec = warehouse.spark, feed.table
    staging = Warehouse(spark, scratch.new_folder(spark, "rebuilt")).table(spec)
    if seed:
        staging.append(filter_to_incoming_keys(seed.read(spec), games, "gamepk"))
    staging.publish(
        feed.merge(staging, filter_to_incoming_keys(feed_rows, games, "gamepk"))
    )

    table = warehouse.table(spec)
    before = table.read()
    after = table.replace(
        before.join(games, "gamepk", "left_anti").unionByName(staging.read())
    )
    return _summarize_changes(
        spec,
        filter_to_incoming_keys(before, games, "gamepk"),
        filter_to_incoming_keys(after, games, "gamepk"),
    )


def _summarize_changes(
    spec: TableSpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    joined = before.select(*spec.key, F.struct("*").alias("old")).join(
        after.select(*spec.key, F.struct("*").alias("new")), list(spec.key), "left"
    )
    return (
        joined.groupBy(F.lit(spec.name).alias("table_name"), "gamepk")
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(new.isNull()).alias("rows_removed"),
            F.count_if(old != new).alias("rows_changed"),
        )
        .filter("rows_removed + rows_changed > 0")
    )
