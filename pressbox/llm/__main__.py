"""Run a training-data job on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pressbox import scratch
from pressbox.llm.jobs import JOBS
from pressbox.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pressbox.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("folder", help="folder that holds <table>.parquet")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pressbox").setLevel(logging.INFO)
    spark = build_session()
    with scratch.scope(spark):
        args.job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
