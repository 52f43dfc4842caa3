"""Compare every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from pressbox import cli, expected_sql
from pressbox.schemas import LINESCORE_FEED, RUNNER_FEED, RUNNER_PLAY, STORED_TABLES
from tests.support import awkward
from tests.support.frames import (
    assert_same_rows,
    query_duckdb,
    read_rows,
    collect_dicts,
)

JOBS = cli.get_jobs()
STATEMENTS = expected_sql.load_statements()

HEADLINE_REPORTS = [
    "top_teams_by_wins",
    "stolen_base_leaders",
    "extra_bases_taken",
    "largest_comeback",
    "comeback_wins",
    "aggressive_runners",
]

ORDER_DEPENDENT_JOBS = [
    "base_out_states",
    "collapse_movements",
    "game_lead_changes",
    "game_version_history",
    "game_win_swings",
    "inning_sequence_violations",
    "movement_chain_breaks",
    "restate_linescores",
    "rolling_team_form",
    "run_expectancy",
    "runner_trips",
    "running_score_audit",
    "running_scores",
    "win_streaks",
    "winner_half_innings",
]


def assert_job_matches_sql(spark, folder, job_name):
    expected = query_duckdb(folder, STATEMENTS[job_name])
    result_df = JOBS[job_name](spark, folder)
    assert expected, "the tables give this job nothing to find"
    assert result_df.columns == list(expected[0])
    assert_same_rows(collect_dicts(result_df), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_job_matches_sql(spark, awkward_dir, name)


def test_rollup_returns_grand_total_for_empty_input(spark, tmp_path):
    for spec in STORED_TABLES:
        awkward.write_table(tmp_path, spec, [])
    assert_job_matches_sql(spark, str(tmp_path), "inning_scoring_rollup")
