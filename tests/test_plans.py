"""Test the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from pressbox import cli, settings
from pressbox.models import run_values
from pressbox.operators import skew
from pressbox.plans import audits, reports
from pressbox.reports import base_out
from pressbox.sources.dataset import Dataset
from tests.support.frames import assert_same_rows, collect_dicts, collect_tuples

JOBS = cli.get_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in (reports.__name__, audits.__name__)
]


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain_job(job_name):
        JOBS[job_name](spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_reports_avoid_python_udfs_and_non_equi_joins(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan(name)
    )


def test_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("stolen_base_leaders")
    assert (
        "In(eventtype, [stolen_base_2b,stolen_base_3b,stolen_base_home])" in plan_text
    )
    assert "EqualTo(gametype,R)" in plan_text
    assert "ReadSchema: struct<gamepk:bigint,gametype:string>" in plan_text


def test_top_n_limits_are_pushed_down(plan):
    assert "TakeOrderedAndProject" in plan("aggressive_runners")
    assert re.search(r"row_number\(\), 10, Partial", plan("season_runner_leaders"))


@pytest.mark.parametrize(
    "name", ["collapse_movements", "running_scores", "base_out_states", "runner_trips"]
)
def test_ordered_scans_use_one_shuffle_and_one_sort(plan, name):
    operators = re.findall(r"^\(\d+\) (\w+)", plan(name), re.MULTILINE)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.parametrize("num_rows", [10_000, 40_000])
def test_task_size_stays_bounded_as_play_count_grows(spark, configure, num_rows):
    configure({settings.TASK_ROWS: 1000})
    play_key_exprs = "id div 10 AS gamepk", "id % 10 AS atbatindex", "0 AS playindex"
    batter_out_exprs = "'B' AS startbase", "'1B' AS endbase", "true AS is_out"
    plays_pdf = base_out.scan_plays(
        spark.range(num_rows).selectExpr(*play_key_exprs, *batter_out_exprs),
        lambda df, _: df.withColumn("task", F.spark_partition_id()),
    ).toPandas()
    assert len(plays_pdf) == num_rows
    assert (plays_pdf.outs_before == plays_pdf.atbatindex % 3).all()
    assert plays_pdf.task.value_counts().max() <= 1500


@pytest.mark.parametrize(
    "name",
    [
        "run_expectancy",
        "markov_run_expectancy",
        "base_out_states",
        "team_baserunning",
    ],
)
def test_state_reports_scale_partitions_with_row_count(
    spark, awkward_dir, configure, capsys, name
):
    expected = collect_dicts(JOBS[name](spark, awkward_dir))
    configure(
        {settings.TASK_ROWS: Dataset(spark, awkward_dir).runner_play.count() // 9}
    )
    result_df = JOBS[name](spark, awkward_dir)
    result_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(gamepk#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) >= 9
    assert_same_rows(collect_dicts(result_df), expected)


def make_one_run_half_innings(spark, num_rows, long_game_rows):
    """Build half-innings that each consist of a home run and three outs.

    Game 0 has the first `long_game_rows` rows; all other games have one half-inning each.
    """
    return spark.range(num_rows).selectExpr(
        f"IF(id < {long_game_rows}, 0, id div 4) AS gamepk",
        "id AS atbatindex",
        "0 AS playindex",
        "'B' AS startbase",
        "'HM' AS endbase",
        "id % 4 > 0 AS is_out",
    )


def test_oversized_game_is_split_regardless_of_total_row_count(spark, configure):
    configure({settings.TASK_ROWS: 2000, settings.MAX_GROUP_ROWS: 2000})
    runner_play_df = make_one_run_half_innings(spark, 20_000, long_game_rows=4000)
    _, oversized_df = skew.split_by_size(runner_play_df, ["gamepk"], can_spill=True)
    assert oversized_df is not None
    assert collect_tuples(oversized_df.groupBy("gamepk").count()) == [(0, 4000)]
    assert sorted(collect_tuples(base_out.run_expectancy(runner_play_df))) == [
        (0, 0, 10_000, 0.5, 0.5),
        (1, 0, 5000, 0.0, 0.0),
        (2, 0, 5000, 0.0, 0.0),
    ]


@pytest.mark.parametrize("name", ["markov_run_expectancy", "team_baserunning"])
def test_game_join_is_copartitioned_instead_of_broadcast(plan, name):
    plan_text = plan(name)
    assert "Broadcast" not in plan_text
    assert len(re.findall(r"hashpartitioning\(gamepk#", plan_text)) == 2


def test_oversized_and_small_games_are_assigned_to_correct_season(spark, configure):
    configure({settings.TASK_ROWS: 100, settings.MAX_GROUP_ROWS: 100})
    game_df = spark.range(150).selectExpr(
        "id AS gamepk",
        "'R' AS gametype",
        "make_date(IF(id = 0, 2023, 2024), 7, 1) AS officialdate",
    )
    runner_play_df = make_one_run_half_innings(spark, 800, long_game_rows=400)
    result_df = run_values.markov_run_expectancy(runner_play_df, game_df)
    assert sorted(
        collect_tuples(
            result_df.withColumn("expected_runs", F.round("expected_runs", 9))
        )
    ) == [
        (2023, 0, 0, 200, 1.0),
        (2023, 1, 0, 100, 0.0),
        (2023, 2, 0, 100, 0.0),
        (2024, 0, 0, 100, 1.0),
        (2024, 1, 0, 50, 0.0),
        (2024, 2, 0, 50, 0.0),
    ]


def test_task_size_is_bounded_for_oversized_game(spark, configure):
    configure({settings.TASK_ROWS: 1000, settings.MAX_GROUP_ROWS: 1000})
    states_df = base_out.base_out_states(
        make_one_run_half_innings(spark, 12_000, long_game_rows=12_000)
    )
    plays_pdf = states_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(plays_pdf.atbatindex) == list(range(12_000))
    assert (plays_pdf.half_no == plays_pdf.atbatindex // 4 + 1).all()
    assert (plays_pdf.outs_before == (plays_pdf.atbatindex % 4 - 1).clip(lower=0)).all()
    assert plays_pdf.task.value_counts().max() <= 1500
