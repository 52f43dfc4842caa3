import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.operators.constraints import ConstraintError
from pressbox.schemas import GAME, TableSpec
from pressbox.sources import tables
from pressbox.sources.tables import Table
from tests.support.frames import create_df, collect_tuples

SPEC = TableSpec(
    "notes", {"id": "bigint", "note": "string"}, key=("id",), required=("note",)
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SPEC)


@pytest.fixture
def notes(spark):
    return lambda *rows: SPEC.from_rows(spark, rows)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == list(SPEC.columns.items())
    assert table.read().isEmpty()


def test_columns_are_matched_by_name(spark, table):
    table.insert(spark.sql("SELECT 'a' AS note, true AS extra, 1 AS ID"))
    assert collect_tuples(table.read()) == [(1, "a")]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(2, "b"), (2, "b")], "repeated key at id=2"),
        ([(2, "b"), (1, "stored already")], "repeated key at id=1"),
        ([(2, "b"), (3, None)], "null in a required column at id=3"),
    ],
)
def test_constraint_violation_rejects_entire_write(table, notes, rows, message):
    table.insert(notes((1, "")))
    with pytest.raises(ConstraintError, match=message):
        table.insert(notes(*rows))
    assert collect_tuples(table.read()) == [(1, "")]


def test_failed_write_leaves_table_unchanged(spark, table, notes):
    table.append(notes((1, "a")))
    failing_col = F.when(F.col("id") < 900, "b").otherwise(
        F.raise_error("executor lost")
    )
    with pytest.raises(PySparkException, match="executor lost"):
        table.append(spark.range(2, 1000).withColumn("note", failing_col))
    table.draft(notes((3, "never published")), "replace")
    assert collect_tuples(table.read()) == [(1, "a")]
    table.append(notes((2, "b")))
    assert sorted(collect_tuples(table.read())) == [(1, "a"), (2, "b")]


def test_latest_upsert_wins_with_snapshot_isolation(table, notes):
    table.replace(notes((1, "a"), (2, "b"), (None, "c")))
    snapshot_df = table.read()
    table.upsert(notes((2, "z"), (3, "y")))
    table.append(notes((4, "d")))
    table.upsert(notes((2, "x"), (None, "w")))
    expected = [(1, "a"), (2, "x"), (3, "y"), (4, "d"), (None, "w")]
    assert sorted(collect_tuples(table.read()), key=str) == expected
    assert dict(collect_tuples(snapshot_df)) == {1: "a", 2: "b", None: "c"}


def test_write_from_stale_snapshot_is_rejected(spark, table, notes):
    table.read()
    Table(spark, table.root, SPEC).append(notes((1, "quicker")))
    with pytest.raises(tables.ConcurrentWriteError):
        table.append(notes((1, "slower")))
    assert collect_tuples(table.read()) == [(1, "quicker")]


def test_superseded_draft_is_rejected(spark, table, notes):
    draft = table.draft(notes((1, "given up for dead")), "append")
    Table(spark, table.root, SPEC).draft(notes((1, "restarted")), "append")
    with pytest.raises(tables.ConcurrentWriteError):
        table.publish(draft)


def test_upserts_are_compacted_without_deleting_old_directories(
    table, notes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_WRITES", 2)
    for note in "abc":
        table.upsert(notes((1, note), (ord(note), note)))
    assert sorted(collect_tuples(table.read())) == [
        (1, "c"),
        (97, "a"),
        (98, "b"),
        (99, "c"),
    ]
    assert [Path(path).is_dir() for path in table.unused_folders()] == [True] * 4


def create_large_notes_df(spark):
    return spark.range(100, 5100).withColumn("note", F.md5(F.col("id").cast("string")))


def test_compaction_limits_active_directories_and_skips_large_write(
    spark, table, notes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_WRITES", 4)
    expected = dict(collect_tuples(table.append(create_large_notes_df(spark))))
    for batch_id in range(9):
        rows = (
            {batch_id: "new"}
            if batch_id % 3
            else {100: f"changed {batch_id}", 1: "changed"}
        )
        (table.append if batch_id % 3 and batch_id > 1 else table.upsert)(
            notes(*rows.items())
        )
        expected |= rows
        active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
        assert len(active_dirs) < 4 and "0000000001-append" in active_dirs
    assert sorted(collect_tuples(table.read())) == sorted(expected.items())


def test_small_batch_lookup_prunes_buckets(spark, table, notes, configure, capsys):
    configure({settings.BUCKET_BYTES: 20_000})
    table.append(create_large_notes_df(spark))
    table.prepare_lookups()
    table.upsert(notes((101, "changed")))
    pruned_df = table.read_around(notes((101, "")))
    pruned_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*key_bucket", capsys.readouterr().out)
    assert pruned_df.count() < 1000 and collect_tuples(
        pruned_df.filter("id = 101")
    ) == [(101, "changed")]
    assert spark.read.parquet(table.compact()).columns == list(SPEC.columns)
    assert table.read().count() == 5000


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scope(spark):
        scoped_file = scratch.materialize(spark.range(3), "dropped").inputFiles()[0]
        assert spark.conf.get(scratch.CHECKPOINT_DIR) in scoped_file
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert unscoped_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(mock_spark)
