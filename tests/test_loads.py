"""Test ingestion of real ZIP files from a landing directory. Malformed records are synthetic."""

import os
import zipfile
from dataclasses import replace

import pytest
from pressbox.ingest import salvage
from pressbox.quality.feeds import header_drift
from pressbox.schemas import GAME, LINESCORE
from pressbox.sources import archives
from pressbox.streaming import deliveries
from tests.support.deliveries import (
    GAMES_HEADER,
    make_csv_bytes,
    deliver,
    line_records,
    make_zip_bytes,
)
from tests.support.frames import collect_tuples


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "día 100% #1"
    landing_dir.mkdir()
    return landing_dir


def make_games_csv(*records):
    return make_csv_bytes(GAMES_HEADER, *records)


def test_header_drift_skips_files_with_invalid_encoding_after_unclosed_quote(
    spark, landing
):
    members = [
        ("a/linescores.csv", b'kept\n"open\nfine'),
        ("b/linescores.csv", b'no\n"open\n\xff'),
    ]
    deliver(landing, 1, make_zip_bytes(members))
    members_df = archives.list_members(archives.list_archives(spark, str(landing)))
    assert collect_tuples(header_drift(members_df), "header") == [("kept",)]
