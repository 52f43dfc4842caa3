"""Check reports and audits against hand-calculated results for a small synthetic league.

Ants (1) at Bees (2): game 1 goes 2-0, 2-1, 2-1, 2-3, and game 2 ends 1-0 after one inning. The
Bees, renamed the Wasps, then win game 3 away, 4-0. Game 4 is a tie between Ants (1) and another
team named Ants (3). Only game 1 has plays.
"""

from datetime import date, datetime

import pytest

from pressbox import cli, schemas
from tests.support import awkward
from tests.support.frames import assert_same_rows, rows_to_dicts, collect_dicts

JOBS = cli.get_jobs()


def april_date(day):
    return date(2024, 4, day)


def april_noon(day):
    return datetime(2024, 4, day, 12)


GAMES = rows_to_dicts(
    "gamepk gamedate awayteamid awayteamname awayteamscore hometeamid hometeamname hometeamscore",
    (1, april_noon(1), 1, "Ants", 2, 2, "Bees", 3),
    (2, april_noon(2), 1, "Ants", 1, 2, "Bees", 0),
    (3, april_noon(5), 2, "Wasps", 4, 1, "Ants", 0),
    (4, april_noon(6), 3, "Ants", 1, 1, "Ants", 1),
)
HALF_INNINGS = rows_to_dicts(
    "gamepk inning half battingteamid runs hits battingteam_score battingteam_score_diff",
    (1, 1, 0, 1, 2, 2, 0, 0),
    (1, 1, 1, 2, 1, 1, 0, -2),
    (1, 2, 0, 1, 0, 1, 2, 1),
    (1, 2, 1, 2, 2, None, 1, -1),
    (2, 1, 0, 1, 1, 1, 0, 0),
    (2, 1, 1, 9, None, None, 5, -1),
)
PLAYS = rows_to_dicts(
    "atbatindex playindex runnerid runnerfullname startbase endbase is_out eventtype",
    (0, 0, 10, "Ana", "B", "1B", False, "single"),
    (1, 0, 10, "Ana", "1B", "2B", False, "stolen_base_2b"),
    (1, 1, 10, "ANA", "2B", "HM", False, "single"),
    (1, 1, 11, "Bo", "B", "1B", False, "single"),
    (2, 0, 11, "Bo", "1B", "2B", True, "caught_stealing_2b"),
    (2, 1, 12, "Cy", "B", "1B", True, "field_out"),
    (3, 0, 10, "Ana", "B", "1B", True, "field_out"),
    (4, 0, 20, "Di", "2B", "3B", False, "stolen_base_2b"),
    (4, 1, 21, "Ed", "2B", "4B", True, "single"),
)
GAME_VERSIONS = rows_to_dicts(
    "file_seq row_no gamepk gamedate officialdate codedgamestate",
    (1, 1, 2, april_noon(2), april_date(2), "D"),
    (1, 2, 2, april_noon(4), april_date(4), "F"),
    (2, 1, 2, april_noon(3), april_date(3), "F"),
    (2, 2, 8, None, date(2025, 4, 1), "F"),
)
RAW_HALF_INNINGS = rows_to_dicts(
    "file_seq row_no gamepk inning half runs hits",
    (3, 1, 1, 1, 0, "2", "3"),
    (3, 2, 8, 1, 0, "0", "0"),
    (4, 1, 8, 1, 0, "", "0"),
)
MOVEMENTS = rows_to_dicts(
    "file_seq row_no gamepk runnerid originbase move_start move_end isout rbi earned "
    "responsiblepitcherid",
    (5, 1, 8, 10, "2B", "2B", "3B", "False", "False", "False", None),
    (5, 2, 8, 11, "", "", "1B", "False", "False", "False", None),
    (5, 3, 8, 10, "2B", "3B", "score", "False", "True", "True", 30),
    (5, 4, 8, 10, "2B", "3B", "score", "False", "True", "False", 31),
    (5, 5, 8, 12, "1B", "1B", "", "True", "False", "False", None),
    (5, 6, 8, 12, "1B", "3B", "score", "True", "True", "True", 30),
    (6, 1, 99, 12, "1B", "1B", "2B", "False", "False", "False", None),
    (6, 2, 99, 12, "1B", "3B", "score", "False", "True", "False", None),
)

# The six plays of the only complete half-inning start in (outs, bases) states (0, 0), (0, 1),
# (0, 2), (0, 1), (1, 0) and (2, 0). Its run scores on the third play, so the run expectancy with
# a runner on first is 0.5.
EXPECTED_ROWS = {
    "base_out_states": [
        (1, 0, 0, 1, 0, 0, 0, 0),
        (1, 1, 0, 1, 0, 1, 0, 0),
        (1, 1, 1, 1, 0, 2, 0, 1),
        (1, 2, 0, 1, 0, 1, 1, 0),
        (1, 2, 1, 1, 1, 0, 1, 0),
        (1, 3, 0, 1, 2, 0, 1, 0),
        (1, 4, 0, 2, 0, 0, 0, 0),
        (1, 4, 1, 2, 0, 4, 1, 0),
    ],
    "run_expectancy": [
        (0, 0, 1, 1.0, 1.0),
        (0, 1, 2, 0.5, 0.5),
        (0, 2, 1, 1.0, 1.0),
        (1, 0, 1, 0.0, 0.0),
        (2, 0, 1, 0.0, 0.0),
    ],
    "baserunning_run_values": [(10, 1, 0.5, 0.0), (11, 1, 0.0, 0.5)],
    "doubtful_runner_credits": [(20, 0, 1, 0), (21, 0, 0, 1)],
    "runner_trips": [
        (1, 10, 1, 0, "single", "HM", 3, 1, "scored"),
        (1, 10, 2, 3, "field_out", "1B", 1, 0, "out"),
        (1, 11, 1, 1, "single", "2B", 2, 0, "out"),
        (1, 12, 1, 2, "field_out", "1B", 1, 0, "out"),
        (1, 20, 1, 4, "stolen_base_2b", "3B", 1, 1, "left"),
        (1, 21, 1, 4, "single", "4B", 1, 0, "out"),
    ],
    "season_steal_race": [
        (10, april_date(1), 2024, 1, 1, 0, False),
        (20, april_date(1), 2024, 1, 1, 0, False),
    ],
    "team_baserunning": [(2024, 1, 1, 1, 1, 3, 1), (2024, 2, 1, 1, 0, 1, 0)],
    "steal_success_rates": [
        (2024, 10, 1, 0, 0, 1.0, 2 / 3),
        (2024, 11, 0, 1, 0, 0.0, 2 / 3),
        (2024, 20, 1, 0, 0, 1.0, 2 / 3),
    ],
    "extra_base_rates": [(10, 1, 1, 1, 0, 1.0, 1.0), (21, 1, 0, 0, 0, 0.0, None)],
    "scoring_position_splits": [
        (2024, 10, 4, 1, 1, 0, 0, 1, 0),
        (2024, 11, 2, 0, 0, 0, 0, 0, 0),
        (2024, 12, 1, 0, 0, 0, 0, 0, 0),
        (2024, 20, 1, 1, 0, 0, 0, 0, 0),
        (2024, 21, 1, 1, 0, 0, 0, 0, 0),
    ],
    "base_transitions": [
        ("single", "B", "1B", 2, 2, 1.0),
        ("single", "2B", "HM", 1, 1, 0.5),
        ("single", "2B", "OUT", 1, 1, 0.5),
        ("stolen_base_2b", "1B", "2B", 1, 1, 1.0),
        ("stolen_base_2b", "2B", "3B", 1, 1, 1.0),
        ("caught_stealing_2b", "1B", "OUT", 1, 1, 1.0),
        ("field_out", "B", "OUT", 2, 2, 1.0),
    ],
    "season_runner_leaders": [
        (2024, "R", "steals", 1, 10, 1),
        (2024, "R", "steals", 2, 20, 1),
        (2024, "R", "extra_bases", 1, 10, 1),
        (2024, "R", "aggressive", 1, 10, 2),
        (2024, "R", "aggressive", 2, 11, 1),
        (2024, "R", "aggressive", 3, 20, 1),
    ],
    "runner_name_variants": [
        (10, "Ana", 3, 1, 0.75, "Ana"),
        (10, "ANA", 1, 1, 0.25, "Ana"),
    ],
    "team_standings": [
        (2024, 1, 4, 1, 2, 1, 0, 4, 8, 1 / 3, 2),
        (2024, 2, 3, 2, 1, 0, 1, 7, 3, 2 / 3, 1),
        (2024, 3, 1, 0, 0, 1, 0, 1, 1, None, 3),
    ],
    "head_to_head": [(1, 2, 3, 1, 2, 0, -4, 3, 2), (1, 3, 1, 0, 0, 1, 0, 4, None)],
    "win_streaks": [
        (2024, 1, 1, 1, "L", 1, april_date(1), april_date(1)),
        (2024, 1, 2, 2, "W", 1, april_date(2), april_date(2)),
        (2024, 1, 3, 3, "L", 1, april_date(5), april_date(5)),
        (2024, 2, 1, 1, "W", 1, april_date(1), april_date(1)),
        (2024, 2, 2, 2, "L", 1, april_date(2), april_date(2)),
        (2024, 2, 3, 3, "W", 1, april_date(5), april_date(5)),
    ],
    "rolling_team_form": [
        (1, 1, 2024, 1, 0, 0, 0, None),
        (2, 1, 2024, 2, 1, 0, -1, 1),
        (3, 1, 2024, 3, 2, 1, 0, 3),
        (4, 1, 2024, 4, 3, 1, -4, 1),
        (1, 2, 2024, 1, 0, 0, 0, None),
        (2, 2, 2024, 2, 1, 1, 1, 1),
        (3, 2, 2024, 3, 2, 1, 0, 3),
        (4, 3, 2024, 1, 0, 0, 0, None),
    ],
    "comeback_rates": [(2024, 1, 2, 0, 2, 0, 1, None), (2024, 2, 2, 2, 0, 1, 0, 0.5)],
    "park_factors": [
        (2024, 1, 1, 2, 2, 3.0, 3.0, 1.0),
        (2024, 2, 2, 2, 1, 3.0, 4.0, 0.75),
    ],
    "team_name_history": [
        (1, "Ants", 4, april_date(1), april_date(6), True, True),
        (2, "Bees", 2, april_date(1), april_date(2), False, False),
        (2, "Wasps", 1, april_date(5), april_date(5), True, False),
        (3, "Ants", 1, april_date(6), april_date(6), True, True),
    ],
    "box_scores": [
        (1, 0, "Ants", "2 0", 2, 2, 3, None, None),
        (1, 1, "Bees", "1 2", 2, 3, 1, None, None),
        (2, 0, "Ants", "1", 1, 1, 1, None, None),
        (2, 1, "Bees", "x", 1, None, None, None, None),
    ],
    "game_lead_changes": [(1, 2, 1, 1, 1, 2, True), (2, 1, -1, 0, 0, 1, False)],
    "win_expectancy": [
        (1, 0, 0, 2, 1, 0.5),
        (1, 1, -2, 1, 1, 1.0),
        (1, 1, -1, 1, 0, 0.0),
        (2, 0, 1, 1, 0, 0.0),
        (2, 1, -1, 1, 1, 1.0),
    ],
    "game_win_swings": [(1, 4, 0.5, 0.5, 0.5), (2, 2, 0.5, 0.5, 0.5)],
    "winner_half_innings": [
        (1, 1, 1, 2, "Bees", "Ants", -2, -2, True),
        (1, 2, 1, 2, "Bees", "Ants", -1, -2, False),
        (2, 1, 0, 1, "Ants", "Bees", 0, 0, False),
    ],
    "inning_scoring_rollup": [
        (0, 2024, "R", 1, 2, 3, 4, 2, 0, 4 / 3),
        (0, 2024, "R", 2, 1, 2, 2, 2, 1, 1.0),
        (1, 2024, "R", None, 2, 5, 6, 2, 1, 1.2),
        (2, 2024, None, None, 2, 5, 6, 2, 1, 1.2),
        (3, None, None, None, 2, 5, 6, 2, 1, 1.2),
    ],
    "ranked_leaderboards": [
        *(
            ("top_teams_by_wins", None, x, 1, 1, True)
            for x in ("Ants", "Bees", "Wasps", "TIE")
        ),
        ("stolen_base_leaders", 10, "Ana", 1, 1, True),
        ("stolen_base_leaders", 20, "Di", 1, 1, True),
        ("extra_bases_taken", 10, "ANA", 1, 1, False),
        ("comeback_wins", 2, "Bees", 1, 1, False),
        ("aggressive_runners", 10, "Ana", 1, 1, True),
        ("aggressive_runners", 10, "ANA", 1, 1, True),
        ("aggressive_runners", 11, "Bo", 1, 1, True),
        ("aggressive_runners", 20, "Di", 1, 1, True),
    ],
    "running_score_audit": [(2, 1, 1, 5, -1, 0, -1)],
    "game_coverage_gaps": [
        (2, "wrong_team", 1),
        *((gamepk, "no_lines", 0) for gamepk in (3, 4)),
        *((gamepk, "no_plays", 0) for gamepk in (2, 3, 4)),
    ],
    "score_reconciliation": [
        (1, 2, 3, 2, 3, 1, True, False),
        (2, 1, 0, 1, 0, None, True, None),
        (3, 4, 0, None, None, None, None, None),
        (4, 1, 1, None, None, None, None, None),
    ],
    "rescheduled_games": [(2, 3, april_noon(2), april_noon(4), 2, True, False)],
    "game_version_history": [
        (1, 1, 2, april_noon(2), april_noon(2), "ignored_equal", None, False),
        (1, 2, 2, april_noon(4), april_noon(2), "replaced", None, True),
        (2, 1, 2, april_noon(3), april_noon(4), "ignored_older", None, False),
        (2, 2, 8, None, None, "inserted", None, True),
    ],
    "repeated_feed_keys": [
        ("games", 2, None, None, 3, 2, 2, 3, 1, 2),
        ("linescores", 8, 1, 0, 2, 2, 1, 2, 3, 4),
    ],
    "ignored_linescore_corrections": [
        (3, 1, "hits", 1, 1, 0, None, 2, 3),
        (4, 1, "runs", 8, 1, 0, 3, 0, None),
    ],
    "movement_chain_breaks": [
        (5, 3, 8, 0, 0, 10, 1, "split"),
        (5, 4, 8, 0, 0, 10, 3, "repeated"),
        (5, 6, 8, 0, 0, 12, 5, "after_out"),
        (6, 2, 99, 0, 0, 12, 1, "gap"),
    ],
    "player_run_credits": [
        (2025, 10, 1, 0, 0, 0),
        (2025, 11, 0, 1, 0, 0),
        (2025, 30, 0, 0, 1, 1),
        (None, 12, 1, 0, 0, 0),
        (None, None, 0, 1, 1, 0),
    ],
}


def game_row(game):
    overrides = {"gametype": "R", "codedgamestate": "F", "venueid": game["hometeamid"]}
    return game | overrides | {"officialdate": game["gamedate"].date()}


def play_row(play):
    return {
        "gamepk": 1,
        "is_risp": play["startbase"] == "2B",
        "is_firsttothird": False,
        "is_secondtohome": play["endbase"] == "HM",
    } | play


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    folder = tmp_path_factory.mktemp("league")
    for spec, rows in [
        (schemas.GAME, map(game_row, GAMES)),
        (schemas.LINESCORE, HALF_INNINGS),
        (schemas.RUNNER_PLAY, map(play_row, PLAYS)),
        (schemas.GAME_FEED, GAME_VERSIONS),
        (schemas.LINESCORE_FEED, RAW_HALF_INNINGS),
        (
            schemas.RUNNER_FEED,
            (row | {"atbatindex": 0, "playindex": 0} for row in MOVEMENTS),
        ),
    ]:
        awkward.write_table(folder, spec, list(rows))
    return str(folder)


def assert_result_matches(result_df, expected):
    assert_same_rows(
        collect_dicts(result_df), rows_to_dicts(" ".join(result_df.columns), *expected)
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_matches_hand_calculated_results(spark, league, name):
    assert_result_matches(JOBS[name](spark, league), EXPECTED_ROWS[name])


def test_season_steal_race_tracks_lead_changes(spark, tmp_path):
    steals = {(1, 10): 34, (1, 11): 2, (2, 11): 36, (3, 10): 2, (4, 10): 5}
    plays = [
        play_row(
            PLAYS[1] | {"gamepk": gamepk, "runnerid": runnerid, "atbatindex": index}
        )
        for (gamepk, runnerid), count in steals.items()
        for index in range(count)
    ]
    awkward.write_table(tmp_path, schemas.GAME, list(map(game_row, GAMES)))
    awkward.write_table(tmp_path, schemas.RUNNER_PLAY, plays)
    expected = [
        (10, april_date(1), 2024, 34, 34, 0, False),
        (11, april_date(1), 2024, 2, 2, 32, False),
        (11, april_date(2), 2024, 36, 38, 0, True),
        (10, april_date(5), 2024, 2, 36, 2, True),
        (10, april_date(6), 2024, 5, 41, 0, False),
    ]
    assert_result_matches(JOBS["season_steal_race"](spark, str(tmp_path)), expected)
