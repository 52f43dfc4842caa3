"""Small test cases with manually computed results. Each row covers one rule."""

from datetime import datetime

import pytest

from pressbox.ingest import games, linescores, runners
from pressbox.reports import leaderboards
from pressbox.schemas import (
    GAME,
    GAME_FEED,
    LINESCORE,
    LINESCORE_FEED,
    RUNNER_FEED,
    RUNNER_PLAY,
)
from tests.support.frames import rows_to_dicts, create_df, collect_tuples

TEAM_NAMES = {1: "Ants", 2: "Bees", 3: "Cats"}

GAME_VERSIONS = rows_to_dicts(
    "file_seq gamepk day gametype awayteamid awayteamscore hometeamid hometeamscore",
    (0, 1, 1, "R", 1, None, 2, None),
    (0, 2, 2, "R", 3, 4, 1, 3),
    (0, 3, None, "R", 2, None, 3, None),
    (0, 4, 4, "S", 1, 0, 2, 1),
    (1, 1, 3, "R", 1, 3, 2, 4),  # Later date: overwrites the existing row
    (1, 2, 2, "R", 3, 0, 1, 9),  # Same date: ignored
    (1, 3, 5, "R", 2, 5, 3, 1),  # An existing row with a null date is never overwritten
    (1, 4, 2, "S", 1, 7, 2, 0),  # Earlier date: ignored
    (1, 5, 6, "R", 3, 2, 2, 2),
)

HALF_INNINGS = rows_to_dicts(
    "file_seq gamepk inning half battingteamid runs score lead",
    (0, 1, 1, 0, 1, "3", 0, 0),
    (0, 1, 1, 1, 2, "0", 0, -3),
    (0, 2, 1, 0, 3, "0", 0, 0),
    (0, 2, 1, 1, 1, "2", 0, 0),
    (0, 2, 2, 0, 3, "4", 0, -2),
    (0, 2, 2, 1, 1, "1", 2, -2),
    (0, 4, 1, 0, 1, "0", 0, 0),
    (0, 4, 1, 1, 2, "1", 0, 0),
    (0, 4, 2, 0, 1, "0", 0, -1),
    (0, 4, 2, 1, 2, "", 1, 1),
    (1, 1, 1, 0, 1, "3", 0, 0),
    (
        1,
        1,
        1,
        1,
        2,
        "1",
        0,
        -3,
    ),  # Correction: only affects the scores of later half-innings
    (1, 1, 2, 0, 1, "0", 3, 2),
    (1, 1, 2, 1, 2, "3", 1, -2),
)

MOVEMENTS = rows_to_dicts(
    "atbatindex runnerid originbase move_start move_end outbase isout eventtype movementreason",
    (1, 10, "", "", "1B", "", "False", "single", ""),
    (2, 10, "1B", "1B", "2B", "", "False", "single", "force"),
    (2, 10, "1B", "2B", "3B", "", "False", "error", "throw"),
    (3, 11, "2B", "2B", "", "4B", "True", "single", "thrown_out"),
    (4, 11, "2B", "2B", "3B", "", "False", "single", "play"),
    (4, 11, "2B", "3B", "", "4B", "True", "other_out", "thrown_out"),
    (5, 11, "2B", "2B", "score", "", "False", "home_run", "play"),
    (6, 10, "1B", "2B", "3B", "", "False", "error", "throw"),
    (6, 10, "1B", "1B", "2B", "", "False", "single", "force"),
    (7, 12, "", "", "", "", "", "strikeout", ""),
    (8, 12, "1B", "1B", "", "3B", "True", "single", "thrown_out"),
    (8, 12, "1B", "1B", "2B", "", "False", "error", "force"),
    (9, 10, "1B", "1B", "2B", "", "False", "stolen_base_2b", "steal"),
    (9, 12, "3B", "3B", "score", "", "False", "stolen_base_2b", "throw"),
    (
        9,
        10,
        "1B",
        "2B",
        "3B",
        "",
        "False",
        "error",
        "throw",
    ),  # Dropped: not adjacent to the runner's first record
    (10, 10, "1B", "1B", "3B", "", "False", "double", "play"),
    (10, 10, "1B", "3B", "score", "", "False", "double", "throw"),
    (11, 12, "1B", "1B", "2B", "", "False", "single", "force"),
    (11, 12, "1B", "3B", "score", "", "False", "error", "throw"),
    (11, 12, "1B", "2B", "3B", "", "False", "wild_pitch", "play"),
    (12, 11, "1B", "1B", "", "2B", "True", "caught_stealing_2b", "caught"),
)


def add_row_numbers(rows):
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows)]


@pytest.fixture(scope="module")
def game(spark):
    versions = [
        row
        | {
            "gamedate": row["day"] and datetime(2025, 4, row["day"], 17),
            "awayteamname": TEAM_NAMES[row["awayteamid"]],
            "hometeamname": TEAM_NAMES[row["hometeamid"]],
        }
        for row in add_row_numbers(GAME_VERSIONS)
    ]
    merged_df = games.merge_versions(
        create_df(spark, GAME, []), create_df(spark, GAME_FEED, versions)
    )
    return merged_df.checkpoint()


@pytest.fixture(scope="module")
def linescore(spark):
    feed_df = create_df(spark, LINESCORE_FEED, add_row_numbers(HALF_INNINGS))
    return linescores.get_new_half_innings(
        create_df(spark, LINESCORE, []), feed_df
    ).checkpoint()


@pytest.fixture(scope="module")
def runner_play(spark):
    feed_df = create_df(
        spark,
        RUNNER_FEED,
        add_row_numbers(MOVEMENTS),
        file_seq=0,
        gamepk=1,
        playindex=0,
    )
    return runners.get_new_runner_plays(
        create_df(spark, RUNNER_PLAY, []), feed_df
    ).checkpoint()


def test_game_is_updated_only_by_strictly_later_date(game):
    assert dict(collect_tuples(game, "gamepk", "file_seq")) == {
        1: 1,
        2: 0,
        3: 0,
        4: 0,
        5: 1,
    }


def test_running_scores_are_computed_per_file_and_first_write_wins(linescore):
    expected = [
        (
            row["gamepk"],
            row["inning"],
            row["half"],
            row["file_seq"],
            row["score"],
            row["lead"],
        )
        for row in HALF_INNINGS[:10] + HALF_INNINGS[12:]
    ]
    actual = collect_tuples(
        linescore, *LINESCORE.key, "file_seq", *linescores.SCORE_COLUMNS
    )
    assert sorted(actual) == sorted(expected)


def test_detects_inning_sequence_violations(spark):
    # Each case is one file. The three digits of each step are the game, inning and half.
    cases = {
        "110 111 120 121": None,
        "111 120": "bad_start",
        "120 121": "bad_start",
        "110 111 130": "bad_step",
        "110 111 121": "bad_step",
        "110 110": "bad_step",
        "110 111 110": "bad_step",
        "110 112": "bad_half",
        "110 120": None,
        "110 111 111": None,
        "110 210 110": None,
    }
    records = [
        dict(zip(LINESCORE.key, map(int, step))) | {"file_seq": file_seq}
        for file_seq, steps in enumerate(cases)
        for step in steps.split()
    ]
    violations_df = linescores.find_sequence_violations(
        create_df(spark, LINESCORE_FEED, add_row_numbers(records))
    )
    expected = [
        (file_seq, rule) for file_seq, rule in enumerate(cases.values()) if rule
    ]
    assert sorted(collect_tuples(violations_df, "file_seq", "rule")) == expected


def test_movements_aggregate_to_one_row_per_runner_and_play(runner_play):
    columns = "atbatindex runnerid startbase endbase reachedbase is_out eventtype movementreason"
    assert sorted(collect_tuples(runner_play, *columns.split())) == [
        (1, 10, "B", "1B", "1B", False, "single", ""),
        (2, 10, "1B", "3B", "3B", False, "single", "throw"),
        (3, 11, "2B", "HM", None, True, "single", "thrown_out"),
        (4, 11, "2B", "4B", "3B", True, "single", "thrown_out"),
        (5, 11, "2B", "HM", "HM", False, "home_run", "play"),
        (6, 10, "1B", "3B", "3B", False, "single", "throw"),
        (7, 12, "B", "", "", False, "strikeout", ""),
        (8, 12, "1B", "3B", "3B", True, "error", "thrown_out"),
        (9, 10, "1B", "2B", "2B", False, "stolen_base_2b", "steal"),
        (9, 12, "3B", "HM", "HM", False, "stolen_base_2b", "throw"),
        (10, 10, "1B", "HM", "HM", False, "double", "throw"),
        (11, 12, "1B", "HM", "HM", False, "wild_pitch", "throw"),
        (12, 11, "1B", "2B", None, True, "caught_stealing_2b", "caught"),
    ]


@pytest.mark.parametrize(
    ("flag", "at_bats"),
    [
        ("is_risp", {3, 4, 5, 9}),
        ("is_firsttothird", {2, 6, 8}),
        ("is_secondtohome", {3}),
    ],
)
def test_flags_ignore_outs_but_not_home_runs(runner_play, flag, at_bats):
    assert {row.atbatindex for row in runner_play.filter(flag).collect()} == at_bats


def test_tied_and_null_score_games_count_as_ties(game):
    assert collect_tuples(leaderboards.top_teams_by_wins(game)) == [
        ("TIE", 2),
        ("Bees", 1),
        ("Cats", 1),
    ]
    assert collect_tuples(
        leaderboards.top_teams_by_wins(game, game_types=None, n=1)
    ) == [("Bees", 2)]


def test_every_runner_on_a_steal_is_credited(runner_play, game):
    assert leaderboards.stolen_base_leaders(runner_play, game).isEmpty()
    leaders_df = leaderboards.stolen_base_leaders(runner_play, game, min_count=1)
    assert collect_tuples(leaders_df, "runnerid", "num_stolen_bases") == [
        (10, 1),
        (12, 1),
    ]


def test_extra_bases_and_aggressive_runner_leaderboards(runner_play):
    assert collect_tuples(leaderboards.extra_bases_taken(runner_play)) == [(10, "", 3)]
    aggressive_df = leaderboards.aggressive_runners(runner_play)
    assert collect_tuples(aggressive_df) == [(10, "", 4), (11, "", 2), (12, "", 1)]


def test_comebacks(linescore, game):
    assert collect_tuples(leaderboards.largest_comeback(linescore, game)) == [
        (1, 2, "Bees", "Ants", -3)
    ]
    assert collect_tuples(leaderboards.comeback_wins(linescore, game)) == [
        (2, "Bees", 1),
        (3, "Cats", 1),
    ]


def test_largest_comeback_returns_row_when_no_winner_trailed(linescore, game):
    result_df = leaderboards.largest_comeback(linescore, game.filter("gamepk = 4"))
    assert collect_tuples(result_df) == [(4, 2, "Bees", "Ants", 0)]
