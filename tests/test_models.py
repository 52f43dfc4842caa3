"""Test ratings against brute-force implementations and trained models on holdout seasons."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox import settings
from pressbox.functions.baserunning import (
    CAUGHT_EVENTS,
    HIT_EVENTS,
    PICKOFF_EVENTS,
    STEAL_EVENTS,
)
from pressbox.models import (
    colley,
    elo,
    runner_styles,
    steal_success,
    unusual_games,
    win_probability,
)
from pressbox.plans import models, reports
from pressbox.schemas import GAME, RUNNER_PLAY
from pressbox.sources.dataset import Dataset
from tests.support.frames import (
    assert_same_rows,
    rows_to_dicts,
    create_df,
    query_duckdb,
    read_rows,
    collect_dicts,
    collect_tuples,
)

# 2024 has a three-team league with a doubleheader and two two-team leagues. The last four rows are invalid.
SCHEDULE = rows_to_dicts(
    "officialdate awayteamid awayteamscore hometeamid hometeamscore",
    (date(2023, 9, 1), 1, 0, 2, 5),
    (date(2024, 4, 1), 1, 3, 2, 1),
    (date(2024, 4, 1), 1, 2, 2, 0),
    (date(2024, 4, 1), 3, 4, 1, 4),
    (date(2024, 4, 2), 2, 7, 1, 0),
    (date(2024, 12, 31), 3, 1, 2, 0),
    (date(2024, 4, 1), 10, 1, 11, 0),
    (date(2024, 4, 2), 10, 0, 11, 1),
    (date(2024, 4, 1), 2**40, 2, 21, 2),
    (date(2024, 4, 3), 1, 9, 1, 0),
    (date(2024, 4, 3), 1, None, 10, 0),
    (date(2024, 4, 3), None, 1, 10, 0),
    (None, 1, 9, 2, 0),
)


@pytest.fixture(params=["sample in tasks", "schedule across the cluster"])
def games(request, spark, sample_dir, configure):
    """Return a game DataFrame and its games eligible for ratings, grouped by season."""
    game_df = Dataset(spark, sample_dir).game
    if "cluster" in request.param:
        configure({settings.MAX_GROUP_ROWS: 4})
        game_df = create_df(spark, GAME, SCHEDULE, gametype="R")
    games_by_season = defaultdict(list)
    for row in collect_dicts(game_df):
        game_date, away, away_runs, home, home_runs = values = [
            row[column] for column in SCHEDULE[0]
        ]
        if row["gametype"] == "R" and None not in values and away != home:
            games_by_season[game_date.year].append(
                (game_date, home, away, np.sign(home_runs - away_runs))
            )
    return game_df, games_by_season


def test_elo_ratings(games):
    game_df, games_by_season = games
    expected = []
    for season, season_games in games_by_season.items():
        history = defaultdict(lambda: [1500.0])
        for _, daily_games in groupby(sorted(season_games), lambda game: game[0]):
            deltas = Counter()
            for _, home, away, sign in daily_games:
                expected_score = 1 / (
                    1 + 10 ** ((history[away][-1] - history[home][-1]) / 400)
                )
                deltas[home] += 8 * ((sign + 1) / 2 - expected_score)
                deltas[away] -= 8 * ((sign + 1) / 2 - expected_score)
            for team, delta in deltas.items():
                history[team].append(history[team][-1] + delta)
        expected += [
            (
                season,
                team,
                sum(team in game[1:3] for game in season_games),
                ratings[-1],
                max(ratings),
            )
            for team, ratings in history.items()
        ]
    expected = rows_to_dicts("season teamid games rating peak_rating", *expected)
    assert_same_rows(collect_dicts(elo.compute_elo_ratings(game_df)), expected)


def test_schedule_adjusted_ratings(games):
    game_df, games_by_season = games
    expected = []
    for season, season_games in games_by_season.items():
        teams = sorted({team for game in season_games for team in game[1:3]})
        matchup_matrix, win_matrix = np.zeros((2, len(teams), len(teams)), dtype=int)
        for _, home, away, sign in season_games:
            pair = [teams.index(home), teams.index(away)]
            matchup_matrix[pair, pair[::-1]] += 1
            win_matrix[pair, pair[::-1]] += [sign > 0, sign < 0]
        num_games, wins, losses = (
            matchup_matrix.sum(1),
            win_matrix.sum(1),
            win_matrix.sum(0),
        )
        ratings = np.linalg.solve(
            np.diag(2 + num_games) - matchup_matrix, 1 + (wins - losses) / 2
        )
        columns = (
            x.tolist()
            for x in (
                num_games,
                wins,
                losses,
                ratings,
                matchup_matrix @ ratings / num_games,
            )
        )
        expected += [(season, *row) for row in zip(teams, *columns)]
    expected = rows_to_dicts(
        "season teamid games wins losses rating schedule_strength", *expected
    )
    assert_same_rows(collect_dicts(colley.compute_adjusted_ratings(game_df)), expected)


def test_schedule_components(spark, awkward_dir):
    expected = query_duckdb(
        awkward_dir,
        """WITH RECURSIVE met AS (
            SELECT year(officialdate) AS season, gametype,
                unnest([awayteamid, hometeamid]) AS teamid,
                unnest([hometeamid, awayteamid]) AS other
            FROM game WHERE COLUMNS('officialdate|gametype|teamid') IS NOT NULL
        ), linked AS (
            FROM met UNION
            SELECT season, gametype, linked.teamid, met.other
            FROM linked JOIN met USING (season, gametype) WHERE linked.other = met.teamid
        )
        SELECT season, gametype, teamid, min(other) AS component, count(*) AS num_teams
        FROM linked GROUP BY ALL""",
    )
    assert_same_rows(
        collect_dicts(models.schedule_components(spark, awkward_dir)), expected
    )


def test_markov_run_expectancy_satisfies_bellman_equations(spark, awkward_dir):
    actual = collect_dicts(models.markov_run_expectancy(spark, awkward_dir))
    state_values = {
        (r["season"], r["outs_before"], r["bases_before"]): r["expected_runs"]
        for r in actual
    }
    game_dates = {
        row["gamepk"]: row["officialdate"] for row in read_rows(awkward_dir, "game")
    }
    plays = sorted(reports.base_out_states(spark, awkward_dir).collect(), reverse=True)
    outcomes = defaultdict(list)
    for (gamepk, _), half_inning_plays in groupby(
        plays, lambda play: (play.gamepk, play.half_no)
    ):
        next_state_value = 0
        for play in half_inning_plays if game_dates.get(gamepk) else []:
            state = game_dates[gamepk].year, play.outs_before, play.bases_before
            outcomes[state].append(play.runs + next_state_value)
            next_state_value = state_values[state]
    expected = [
        (*state, len(values), np.mean(values)) for state, values in outcomes.items()
    ]
    expected = rows_to_dicts(
        "season outs_before bases_before plays expected_runs", *expected
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_event_weights_match_ridge_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_game = defaultdict(lambda: Counter(intercept=1))
    for row in read_rows(data_dir, "runner_play"):
        event = row["eventtype"]
        event_counts = counts_by_game[row["gamepk"]]
        event_counts[event] += row["startbase"] == "B"
        event_counts.update(
            steal=event in STEAL_EVENTS, caught=event in CAUGHT_EVENTS + PICKOFF_EVENTS
        )
    features = [*HIT_EVENTS, "walk", "steal", "caught", "intercept"]
    examples = np.array(
        [
            [counts_by_game[game["gamepk"]][feature] for feature in features]
            + [sum(scores)]
            for game in read_rows(data_dir, "game")
            if None not in (scores := (game["awayteamscore"], game["hometeamscore"]))
            and game["gamepk"] in counts_by_game
        ]
    )
    augmented = np.vstack([examples, np.eye(8, 9)])
    weights = np.linalg.lstsq(augmented[:, :8], augmented[:, 8])[0]
    expected = rows_to_dicts(
        "feature total weight", *zip(features, examples.sum(0).tolist(), weights)
    )
    assert_same_rows(collect_dicts(models.event_run_weights(spark, data_dir)), expected)


def read_saved_metrics(spark, model_dir):
    return spark.read.parquet(f"{model_dir}/metrics/*").first()


def test_win_model_beats_chance_baseline_on_holdout_season(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    predictions_pdf = win_probability.train_and_test(
        dataset.linescore, dataset.game, str(tmp_path)
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    brier_score = ((test_pdf.win_probability - test_pdf.won) ** 2).mean()
    assert predictions_pdf.win_probability.between(0, 1).all()
    assert brier_score < 0.8 * 0.25
    assert read_saved_metrics(spark, tmp_path) == pytest.approx(
        (len(test_pdf), brier_score, 0.25)
    )

    model = win_probability.WinProbabilityModel.load(spark, str(tmp_path))
    game_states_df = spark.sql(
        "SELECT *, 0 AS half, NULL AS scheduledinnings "
        "FROM VALUES (9, -2), (2, -2), (2, 2), (9, 2) AS t(inning, battingteam_score_diff)"
    )
    win_probs = [
        prob for (prob,) in collect_tuples(game_states_df, model.probability())
    ]
    assert 0 < win_probs[0] < win_probs[1] < 0.5 < win_probs[2] < win_probs[3] < 1


def test_steal_model_beats_base_rate_on_holdout_season(spark, data_root, tmp_path):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    predictions_pdf = steal_success.train_and_test(
        dataset.runner_play, dataset.game, str(tmp_path)
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    base_rate = predictions_pdf[~predictions_pdf.is_test].succeeded.mean()
    brier_score = ((test_pdf.success_probability - test_pdf.succeeded) ** 2).mean()
    baseline_score = ((base_rate - test_pdf.succeeded) ** 2).mean()
    assert brier_score < baseline_score
    assert read_saved_metrics(spark, tmp_path) == pytest.approx(
        (len(test_pdf), brier_score, baseline_score)
    )

    unseen_runner_df = spark.sql("SELECT -1L AS runnerid, 'nowhere' AS startbase")
    prediction = (
        steal_success.StealModel.load(spark, str(tmp_path))
        .predict(unseen_runner_df)
        .first()
    )
    assert prediction.success_probability == pytest.approx(base_rate)


@pytest.mark.parametrize(
    ("module", "facts"),
    [(win_probability, "linescore"), (steal_success, "runner_play")],
)
def test_no_data_leakage_from_holdout_season(
    spark, awkward_dir, tmp_path, module, facts
):
    dataset = Dataset(spark, awkward_dir)

    def fit_predict(game_filter):
        result_df = module.train_and_test(
            getattr(dataset, facts), dataset.game.where(game_filter), str(tmp_path)
        )
        return {row[:-1]: row[-1] for row in collect_tuples(result_df)}

    all_predictions = fit_predict("true")
    subset_predictions = fit_predict("officialdate < '2024-02-01'")
    assert len(subset_predictions) < len(all_predictions)
    assert subset_predictions == pytest.approx(
        {key: all_predictions[key] for key in subset_predictions}
    )
    assert set(fit_predict("year(officialdate) = 2024").values()) == {0.5}
    assert fit_predict("false") == {}


def test_runner_style_clusters_are_compact(spark, sample_dir):
    styles_pdf = models.runner_style_clusters(spark, sample_dir).toPandas()
    rates = styles_pdf[["steal_rate", "caught_rate", "extra_base_rate"]]
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = z_scores.groupby(styles_pdf.cluster).mean()
    sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == styles_pdf.cluster).mean() >= 0.95
    assert (
        sq_distances[styles_pdf.index, styles_pdf.cluster].sum()
        <= 0.55 * (z_scores**2).to_numpy().sum()
    )


@pytest.mark.parametrize("steals", [[], [3, 3], [0, 0, 5], [0] * 60 + [1, 2, 20]])
def test_one_cluster_per_distinct_point_when_points_are_few(spark, steals):
    events = [
        {
            "runnerid": runner_id,
            "eventtype": STEAL_EVENTS[0] if play_index < num_steals else "walk",
        }
        for runner_id, num_steals in enumerate(steals)
        for play_index in range(20)
    ]
    events += [{"runnerid": -1, "eventtype": "walk"}] * 19
    runner_play_df = create_df(spark, RUNNER_PLAY, events, startbase="1B")
    styles = runner_styles.cluster_runner_styles(runner_play_df).collect()
    assert [row.steal_rate * row.plays for row in sorted(styles)] == steals
    assert len({row.cluster for row in styles}) == len(set(steals))
    assert len({(row.cluster, row.steal_rate) for row in styles}) == len(set(steals))


def test_corrupted_games_rank_as_top_anomalies(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    baseline_df = models.unusual_game_detection(spark, sample_dir)
    inliers = baseline_df.orderBy("score", "gamepk").take(3)
    has_wrong_score, is_truncated, has_wrong_team = (
        F.col("gamepk") == row.gamepk for row in inliers
    )

    # Corrupt the three least anomalous games in ways that ingestion checks would not detect.
    def add_offset(column, condition):
        return {column: F.col(column) + F.when(condition, 20).otherwise(0)}

    ranked_df = unusual_games.rank_unusual_games(
        dataset.game.withColumns(add_offset("hometeamscore", has_wrong_score)),
        dataset.linescore.withColumns(add_offset("battingteamid", has_wrong_team)),
        dataset.runner_play.where(~is_truncated | (F.col("atbatindex") < 30)),
        str(tmp_path),
    )
    rows_by_game = {row.gamepk: row for row in ranked_df.collect()}
    assert all(
        rows_by_game[row.gamepk].rank <= len(rows_by_game) / 20 for row in inliers
    )
    assert rows_by_game[inliers[0].gamepk].main_reason.startswith("final_score")
    assert rows_by_game[inliers[2].gamepk].main_reason == "halves_of_wrong_team"
