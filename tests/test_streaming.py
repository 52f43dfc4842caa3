"""Test that streaming results are unaffected by micro-batch boundaries, replays and failures."""

import pytest
from pyspark.errors import StreamingQueryException

from pressbox import expected_sql, settings
from pressbox.session import DEFAULTS
from pressbox.sources.dataset import Dataset
from pressbox.sources.tables import Table
from pressbox.streaming import deliveries, games, runners
from pressbox.streaming.replay import Replay
from tests.support.frames import assert_same_rows, query_duckdb, collect_dicts

# Job name -> (builder, streaming tables, ordering column if required, static tables).
STREAMS = {
    "stream_game_upserts": (games.game_upserts, ["game_feed"], None, []),
    "stream_team_wins": (games.team_wins, ["game_feed"], "file_seq", ["game"]),
    "stream_live_scores": (games.live_scores, ["linescore_feed"], None, []),
    "stream_comeback_alerts": (games.comeback_alerts, ["game", "linescore"], None, []),
    "stream_first_movements": (
        runners.first_movements,
        ["runner_feed"],
        "file_seq",
        [],
    ),
    "stream_runner_totals": (runners.runner_totals, ["runner_play"], None, ["game"]),
    "stream_delivery_windows": (deliveries.delivery_windows, ["feed_files"], None, []),
}


def set_up_stream(spark, data_dir, work_dir, job_name):
    build_job, streaming_tables, order_col, static_tables = STREAMS[job_name]
    dataset = Dataset(spark, data_dir)
    replays = [
        Replay(getattr(dataset, table), f"{work_dir}/{table}", order_col, 2)
        for table in streaming_tables
    ]
    inputs = [replay.stream for replay in replays] + [
        getattr(dataset, table) for table in static_tables
    ]
    return replays, lambda: build_job(*inputs, f"{work_dir}/job")


def test_uses_rocksdb_state_store_without_session_defaults(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set(settings.STATE_PARTITIONS, 3)
    original_conf = session.conf.getAll
    assert not original_conf.keys() & DEFAULTS.keys()
    [replay], create_job = set_up_stream(
        session, awkward_dir, tmp_path, "stream_game_upserts"
    )
    replay.deliver(0)
    query = create_job().start(availableNow=True)
    assert session.conf.getAll == original_conf
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)


def test_team_wins_recovers_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    [replay], create_job = set_up_stream(
        spark, awkward_dir, tmp_path, "stream_team_wins"
    )
    original_upsert = Table.upsert

    def fail_on_game_upsert(table, df):
        if table.spec.name == "game":
            raise OSError("storage is gone")
        return original_upsert(table, df)

    replay.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Table, "upsert", fail_on_game_upsert)
        create_job().catch_up()
    replay.deliver(1)
    job = create_job()
    job.catch_up()
    expected = query_duckdb(
        awkward_dir, expected_sql.load_statements()["stream_team_wins"]
    )
    assert_same_rows(collect_dicts(job.result()), expected)


def test_replay_writes_partitions_concurrently_without_sorting(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": 1000})
    Replay(spark.range(30_000, numPartitions=1), str(tmp_path))
    partition_dirs = list((tmp_path / "waiting").glob("delivery=*"))
    mtimes = [
        [file.stat().st_mtime_ns for file in path.glob("part-*")]
        for path in partition_dirs
    ]
    # A sort-based write would finish each delivery partition before starting the next.
    assert len(mtimes) == 3 and max(map(min, mtimes)) < min(map(max, mtimes))
    rows = collect_dicts(spark.read.parquet(*map(str, partition_dirs)))
    assert sorted(row["id"] for row in rows) == list(range(30_000))
