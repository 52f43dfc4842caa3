"""Test the tables written by the unpacked-feed jobs, in addition to the rows they return."""

import pytest

from pressbox.ingest import linescores, runners, unpacked
from pressbox.schemas import (
    GAME,
    GAME_FEED,
    LINESCORE,
    LINESCORE_FEED,
    RUNNER_FEED,
    RUNNER_PLAY,
    TableSpec,
)
from pressbox.sources.dataset import Dataset
from pressbox.sources.tables import Table
from tests.support.frames import assert_same_rows, read_rows, collect_dicts


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def read_output_rows(spark, root, name, spec):
    return collect_dicts(
        Table(spark, str(root), TableSpec(name, spec.columns, spec.key)).read()
    )


def read_invalid_records(folder, feed, key):
    return [
        record
        for record in read_rows(folder, feed.name)
        if any(record[name] is None for name in key)
        or record.get("half", 0) not in (0, 1)
    ]


@pytest.mark.parametrize(
    ("append", "traced", "stored", "feed"),
    [
        (
            unpacked.append_half_innings,
            linescores.LINESCORE_WITH_LINEAGE,
            LINESCORE,
            LINESCORE_FEED,
        ),
        (
            unpacked.append_runner_plays,
            runners.RUNNER_PLAY_WITH_LINEAGE,
            RUNNER_PLAY,
            RUNNER_FEED,
        ),
    ],
)
def test_append_is_idempotent(spark, data, tmp_path, append, traced, stored, feed):
    def run_append():
        table = unpacked.get_or_create_lineage_table(
            data.read(stored), traced, str(tmp_path)
        )
        return collect_dicts(append(table, data.read(feed)))

    appended_rows = run_append()
    assert appended_rows
    assert run_append() == []
    existing_rows = [
        row | {"file_seq": None} for row in read_rows(data.folder, stored.name)
    ]
    assert_same_rows(
        read_output_rows(spark, tmp_path, stored.name, traced),
        existing_rows + appended_rows,
    )
    quarantined_rows = read_output_rows(
        spark, tmp_path, f"{stored.name}_set_aside", feed
    )
    assert_same_rows(
        quarantined_rows, read_invalid_records(data.folder, feed, stored.key)
    )


def test_merge_games_is_idempotent(spark, data, tmp_path):
    merged_df = GAME.conform(
        unpacked.merge_games(data.game, data.game_feed, str(tmp_path))
    )
    rerun_df = unpacked.merge_games(merged_df, data.game_feed, str(tmp_path))
    expected_rows = [
        row | {"action": "unchanged", "file_seq": None}
        for row in collect_dicts(merged_df)
    ]
    assert_same_rows(collect_dicts(rerun_df), expected_rows)
    quarantined_rows = read_output_rows(spark, tmp_path, "game_set_aside", GAME_FEED)
    assert_same_rows(
        quarantined_rows, read_invalid_records(data.folder, GAME_FEED, GAME.key)
    )


def test_overwrite_games_is_idempotent(data, tmp_path):
    table = unpacked.get_or_create_lineage_table(
        data.linescore, linescores.LINESCORE_WITH_LINEAGE, str(tmp_path)
    )
    first_run_rows = collect_dicts(unpacked.overwrite_games(table, data.linescore_feed))
    unpacked.overwrite_games(table, data.linescore_feed)
    assert_same_rows(collect_dicts(table.read()), first_run_rows)
