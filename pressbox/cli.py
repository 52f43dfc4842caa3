"""Load zipped baseball feeds and report on them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pressbox import scratch, settings
from pressbox.ingest import loads, refresh, salvage, withdrawal
from pressbox.plans import audits, feeds, models, reports, streams
from pressbox.plans import loads as load_plans
from pressbox.schemas import STORED_TABLES
from pressbox.session import build_session
from pressbox.settings import Settings
from pressbox.sources import archives
from pressbox.sources.database import Database
from pressbox.sources.dataset import Dataset
from pressbox.sources.warehouse import Warehouse
from pressbox.streaming import deliveries

Job = Callable[[SparkSession, str], DataFrame]

# Options that are short for Spark properties.
_SETTING_OPTIONS = {
    "archives": (settings.ARCHIVE_DIR, "folder in which the ZIP files arrive"),
    "warehouse": (settings.WAREHOUSE_DIR, "folder that holds the tables"),
    "seed": (
        settings.SEED_DIR,
        "folder of Parquet tables whose rows new tables start with",
    ),
    "database": (settings.DATABASE_URL, "JDBC URL of a relational database"),
}


def get_jobs() -> dict[str, Job]:
    """The ready-to-run jobs by name."""
    return {
        name: job
        for module in (reports, audits, feeds, load_plans, models, streams)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, settings.required(spark, settings.WAREHOUSE_DIR))


def _refresh(spark: SparkSession, _args: argparse.Namespace) -> DataFrame:
    """load the new archives and publish the six headline reports"""
    return refresh.refresh(spark, Settings.from_session(spark)).orderBy(
        "report", "position"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the new archives and show every file's outcome, refused files first"""
    chosen = [feed for feed in loads.FEEDS if not args.feed or feed.name in args.feed]
    given = Settings.from_session(spark)
    report = loads.load_folder(
        given.archive_dir, refresh.open_warehouse(spark, given), chosen
    )
    return report.orderBy(report.num_records.isNotNull(), "archive_id", "member_no")


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """keep loading archives as they arrive"""
    given = Settings.from_session(spark)
    job = deliveries.archive_ingest(
        given.archive_dir, refresh.open_warehouse(spark, given)
    )
    if args.once:
        job.catch_up()
    else:
        job.start(processingTime=args.every).awaitTermination()
    return job.result()


def _salvage(spark: SparkSession, _args: argparse.Namespace) -> DataFrame:
    """merge the sound games of refused files and cut-off archives into the warehouse"""
    listed = archives.list_archives(
        spark, settings.required(spark, settings.ARCHIVE_DIR)
    )
    return salvage.salvage(listed, _get_warehouse(spark))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """take archives back out of the tables; give the same --seed as when they were created"""
    given = Settings.from_session(spark)
    ids = loads.WITHDRAWN.from_rows(
        spark, [(archive_id,) for archive_id in args.archive_id]
    )
    seed = Dataset(spark, given.seed_dir) if given.seed_dir else None
    listed = archives.list_archives(spark, given.archive_dir)
    return withdrawal.withdraw(ids, listed, _get_warehouse(spark), seed)


def _export(spark: SparkSession, _args: argparse.Namespace) -> None:
    """bring the three tables of a relational database up to date"""
    Database.from_settings(spark).export(_get_warehouse(spark))


def _import(spark: SparkSession, _args: argparse.Namespace) -> None:
    """create the missing tables of the warehouse from those of a relational database"""
    _get_warehouse(spark).create_tables(Database.from_settings(spark))


def _compact(spark: SparkSession, _args: argparse.Namespace) -> None:
    """rewrite each table as one folder, and list the folders that are no longer needed"""
    for spec in (*STORED_TABLES, *(feed.log for feed in loads.FEEDS)):
        table = _get_warehouse(spark).table(spec)
        if table.exists():
            table.compact()
        for folder in table.unused_folders():
            print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run the query in a SQL file on the tables game, linescore and runner_play"""
    _get_warehouse(spark).create_views()
    return spark.sql(args.file.read_text(encoding="utf-8"))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a job by name on a warehouse or on a folder of Parquet tables"""
    return get_jobs()[args.job](spark, args.folder)


def _property(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    for option, (setting, meaning) in _SETTING_OPTIONS.items():
        shared.add_argument(f"--{option}", help=f"{meaning} ({setting})")
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_property,
        help="Spark property as NAME=VALUE",
    )
    shared.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shared.add_argument(
        "--show", type=int, default=60, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="pressbox", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], parents=[shared], help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(_refresh)
    command(_load).add_argument(
        "--feed", action="append", choices=[f.name for f in loads.FEEDS]
    )
    watch = command(_watch)
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when the backlog is loaded"
    )
    command(_salvage)
    command(_withdraw).add_argument("archive_id", type=int, nargs="+")
    command(_export)
    command(_import)
    command(_compact)
    command(_sql).add_argument("file", type=Path)
    run = command(_run)
    run.add_argument(
        "job", choices=sorted(get_jobs()), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pressbox").setLevel(logging.INFO)
    spark = build_session(conf=dict(args.conf))
    for option, (setting, _) in _SETTING_OPTIONS.items():
        if value := getattr(args, option):
            spark.conf.set(setting, value)
    with scratch.scope(spark):
        result = args.action(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=60)
    return 0
