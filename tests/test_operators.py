import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from pressbox import settings
from pressbox.operators import merge, ranking, sequences, skew, stretches
from pressbox.operators.components import connected_components
from pressbox.operators.sequences import BlockScan, Scan
from pressbox.schemas import TableSpec
from tests.support.frames import collect_dicts, collect_tuples


def numbers(spark, column_names, rows):
    return TableSpec(
        "numbers", dict.fromkeys(column_names.split(), "bigint"), ()
    ).from_rows(spark, rows)


@pytest.mark.parametrize("kind", [Scan, BlockScan])
@pytest.mark.parametrize("descending", [False, True])
def test_scan_computes_running_aggregates_lag_and_lead(spark, kind, descending):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            position**3,
            rng.choice([None, None, None, -4, 1, position]),
        )
        for position in range(-40, 60)
    ]
    value_col = F.col("value")
    result_df = kind(("group",), ("place",), descending).add(
        numbers(spark, "group place value", rng.sample(rows, len(rows))),
        total=sequences.sum_before(value_col),
        last=sequences.last_before(value_col),
        least=sequences.min_before(value_col),
        total_now=sequences.running_sum(value_col),
        greatest_now=sequences.running_max(value_col),
        before=sequences.previous(value_col),
        after=sequences.following(value_col),
    )
    actual = collect_dicts(result_df)
    assert len(actual) == len(rows)
    for row in actual:
        group_rows = sorted(
            (r[1:] for r in rows if r[0] == row["group"]), reverse=descending
        )
        values = [None, *(value for _, value in group_rows), None]
        index = group_rows.index((row["place"], row["value"])) + 1
        preceding, inclusive = (
            [v for v in values[:end] if v is not None] for end in (index, index + 1)
        )
        assert (row["total"], row["total_now"]) == (sum(preceding), sum(inclusive))
        assert row["last"] == [None, *preceding][-1]
        assert row["least"] == min(preceding, default=None)
        assert row["greatest_now"] == max(inclusive, default=None)
        assert (row["before"], row["after"]) == (values[index - 1], values[index + 1])


def test_skewed_group_is_split_across_tasks(spark, configure):
    configure({settings.MAX_GROUP_ROWS: 100})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(20_000).withColumn(
        "group", F.greatest(F.col("id") - 18_000, F.lit(0))
    )

    def add_position_and_partition_id(subset_df, scan):
        numbered_df = scan.add(subset_df, place=sequences.count_before(F.lit(True)))
        return numbered_df.withColumn("task", F.spark_partition_id())

    skewed_df = sequences.apply_ordered_scan(
        df, ["group"], ["id"], add_position_and_partition_id
    ).where("group = 0")
    task_stats = collect_tuples(
        skewed_df.groupBy("task").agg(
            F.count("*"), F.bool_and(skewed_df.place == skewed_df.id)
        )
    )
    assert sum(count for _, count, _ in task_stats) == 18_001
    assert all(
        count < 10_000 and positions_match for _, count, positions_match in task_stats
    )


@pytest.mark.parametrize("kind", [Scan, BlockScan])
def test_leading_and_trailing_nulls_form_key_runs(spark, kind):
    df = numbers(spark, "place key", enumerate([None, None, 1, 2, 2, 1, None]))
    marked_df = stretches.mark_stretches(
        df, kind((), ("place",)), ["key"], with_ends=True
    )
    boundary_flags = sorted(collect_tuples(marked_df, "place", "opens", "closes"))
    assert [position for position, is_start, _ in boundary_flags if is_start] == [
        0,
        2,
        3,
        5,
        6,
    ]
    assert [position for position, _, is_end in boundary_flags if is_end] == [
        1,
        2,
        4,
        5,
        6,
    ]


def test_oversized_file_is_chunked_without_splitting_key_runs(spark, configure):
    configure({settings.MAX_GROUP_ROWS: 100})
    exprs = "1L AS file_seq", "9 * id - 50 AS row_no", "id div 7 AS k"
    df = spark.range(7000).selectExpr(*exprs)

    def add_row_counts(subset_df, scan):
        counted_df = scan.add_totals(subset_df, piece_rows=F.count("*"))
        return scan.within("k").add_totals(counted_df, stretch_rows=F.count("*"))

    result_pdf = stretches.scan_key_runs(df, ["k"], add_row_counts).toPandas()
    assert len(result_pdf) == 7000
    assert (result_pdf.stretch_rows == 7).all()
    assert result_pdf.piece_rows.max() <= 300


def test_task_size_is_bounded_for_many_small_files(spark, configure):
    configure({settings.TASK_ROWS: 1000})
    df = spark.range(20_000).selectExpr(
        "id div 10 AS file_seq", "id % 10 AS row_no", "0 AS k"
    )

    def add_position_and_partition_id(subset_df, scan):
        numbered_df = scan.add(subset_df, place=sequences.count_before(F.lit(True)))
        return numbered_df.withColumn("task", F.spark_partition_id())

    result_pdf = stretches.scan_key_runs(
        df, ["k"], add_position_and_partition_id
    ).toPandas()
    assert len(result_pdf) == 20_000
    assert (result_pdf.place == result_pdf.row_no).all()
    assert result_pdf.task.value_counts().max() <= 1500


def test_group_aggregates_support_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000).withColumn("key", F.when(F.col("id") < 100, F.col("id")))
    counted_df = skew.with_group_aggregates(df, ["key"], size=F.count("*"))
    group_sizes = {(row.key is None, row.size) for row in counted_df.collect()}
    assert group_sizes == {(True, 49_900), (False, 1)}
    assert "skew=true" in counted_df._jdf.queryExecution().executedPlan().toString()


def test_group_aggregates_do_not_broadcast_highly_compressed_input(
    spark, tmp_path, capsys
):
    df = spark.range(50_000).selectExpr("id div 10 AS key", "id % 10 AS n")
    df.write.parquet(f"{tmp_path}/t")
    with_max_df = skew.with_group_aggregates(
        spark.read.parquet(f"{tmp_path}/t"), ["key"], last=F.max("n")
    )
    latest_df = with_max_df.where("n = last")
    latest_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(collect_tuples(latest_df)) == [(key, 9, 9) for key in range(5000)]


def test_ties_share_rank_and_leave_gaps(spark):
    wins_df = numbers(spark, "team wins", enumerate([97, 96, 94, 94, 93]))
    ranked_df = ranking.with_rank(wins_df, "wins").orderBy("team")
    expected = [(1, False), (2, False), (3, True), (3, True), (5, False)]
    assert collect_tuples(ranked_df, "rank", "is_tied") == expected


def test_nearly_equal_scores_get_distinct_ranks(spark):
    scores_df = spark.createDataFrame(
        enumerate([1.0, 1.0000001, 1.0, 0.5]), "id long, score double"
    )
    ranked_df = ranking.with_high_cardinality_rank(scores_df, "score", ["id"])
    assert sorted(collect_tuples(ranked_df, "id", "rank")) == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 4),
    ]


def test_select_new_rows_sorts_only_duplicate_keys(spark, capsys):
    rows = [(1, 9, "held"), (2, 8, "late"), (2, 7, "first"), (3, 6, "alone")]
    incoming_df = spark.createDataFrame(rows, "id long, arrival long, note string")
    new_df = merge.select_new_rows(spark.range(2), incoming_df, ["id"], ["arrival"])
    new_df.explain()
    unique_keys_plan = capsys.readouterr().out.split("+- Project")[0]
    assert "LeftAnti" in unique_keys_plan and "Sort" not in unique_keys_plan
    assert sorted(collect_tuples(new_df)) == [(2, 7, "first"), (3, 6, "alone")]


def test_select_new_rows_shuffles_once_with_many_duplicate_keys(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    incoming_df = spark.range(3000).selectExpr("id % 2000 AS play", "id AS arrival")
    new_df = merge.select_new_rows(
        spark.range(500).toDF("play"), incoming_df, ["play"], ["arrival"]
    )
    new_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(play") == 1
    assert sorted(collect_tuples(new_df)) == [(play, play) for play in range(500, 2000)]


@pytest.mark.parametrize("slots", [1, 7, 1 << 20])
def test_first_write_wins_regardless_of_filter_saturation(spark, monkeypatch, slots):
    monkeypatch.setattr(merge, "FILTER_SLOTS", slots)
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(60), arrival) for arrival in range(1500)]
    existing_keys = {(rng.randrange(40), rng.randrange(60)) for _ in range(200)}
    incoming_df = numbers(spark, "game play arrival", rng.sample(rows, len(rows)))
    int_key_df = incoming_df.withColumn("play", F.col("play").cast("int"))
    existing_df = numbers(spark, "game play", existing_keys)
    deduplicated_df = merge.select_new_rows(
        existing_df, int_key_df.union(int_key_df), ["game", "play"], ["arrival"]
    )
    baseline_df = merge.select_new_rows(
        existing_df, int_key_df, ["game", "play"], ["arrival"]
    )
    first_by_key = {
        row[:2]: row for row in reversed(rows) if row[:2] not in existing_keys
    }
    assert (
        sorted(collect_tuples(deduplicated_df))
        == sorted(collect_tuples(baseline_df))
        == sorted(first_by_key.values())
    )


def test_positions_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = ranking.with_position(spark.range(1000).orderBy(F.desc("id")))
    assert sorted(collect_tuples(numbered_df)) == [
        (position, 1000 - position) for position in range(1, 1001)
    ]


def test_select_upserts_is_idempotent(spark):
    rng = random.Random(2)
    versions = [
        (rng.randrange(12), rng.choice([None, 1, 2, 3]), arrival)
        for arrival in range(60)
    ]
    incoming_df = numbers(spark, "key version arrival", versions)
    existing_df = merge.select_upserts(
        incoming_df.limit(0), incoming_df, ["key"], "version", ["arrival"]
    )
    assert existing_df.count() == len({key for key, _, _ in versions})
    assert merge.select_upserts(
        existing_df, incoming_df, ["key"], "version", ["arrival"]
    ).isEmpty()


@pytest.mark.parametrize("limit", [1000, 5])
def test_connected_components(spark, configure, limit):
    configure({settings.MAX_GROUP_ROWS: limit})
    path_nodes = random.Random(3).sample(range(-20, 40), 60)
    edges = [(1, src, dst) for src, dst in pairwise(path_nodes)]
    edges += [(1, 200, leaf) for leaf in range(100, 130)] * 2
    edges += [(1, 300, 300), (2, 100, 300), (2, 7, 7)]
    components_df = connected_components(
        numbers(spark, "graph a b", edges), ["graph"], "a", "b"
    )
    expected = [(1, node, -20) for node in path_nodes] + [
        (1, node, 100) for node in [*range(100, 130), 200]
    ]
    expected += [(1, 300, 300), (2, 100, 100), (2, 300, 100), (2, 7, 7)]
    assert sorted(collect_tuples(components_df)) == sorted(expected)
