"""Test ratings against exact solutions, and models against their baselines on held-out matches."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import create_df, collect_rows, collect_sorted
from touchline.operators.forecasts.goals import GoalsModel
from touchline.operators.forecasts.in_play import InPlayModel, match_states
from touchline.operators.forecasts.qualifying import sample_scorelines
from touchline.operators.forecasts.ratings import elo_ratings, opponent_adjusted_ratings
from touchline.plans import training
from touchline.queries import forecasts

RESULTS_SCHEMA = (
    "match_id string, match_date date, home_team_id string, away_team_id string,"
    " home_score int, away_score int, outcome string"
)
STATES_SCHEMA = "at_minute int, goal_lead long, player_lead long, home_won boolean"


def _make_result_row(
    match_no, year, home_team_id, away_team_id, home_score, away_score
):
    outcome = (
        "home"
        if home_score > away_score
        else "draw" if home_score == away_score else "away"
    )
    return (
        f"H-{match_no}",
        date(year, 6, 1),
        home_team_id,
        away_team_id,
        home_score,
        away_score,
        outcome,
    )


def _make_season_results():
    """Build results with a high-volume team, inactive years for some teams, rematches and an isolated pair of teams."""
    rng = Random(6)
    pairs = [
        ("busy", rng.choice("abcd")) if n % 2 else rng.sample("abcdefg", 2)
        for n in range(70)
    ]
    rows = [
        _make_result_row(
            n,
            rng.choice([2015, 2015, 2018, 2021]),
            *pair,
            rng.randint(0, 3),
            rng.randint(0, 2),
        )
        for n, pair in enumerate(pairs)
    ]
    return [
        *rows,
        _make_result_row(98, 2015, "x", "y", 1, 0),
        _make_result_row(99, 2021, "y", "x", 0, 0),
    ]


def _sides(rows):
    """Yield (year, team, opponent, result) for both teams in each match; result is 1 (win), 0 (draw) or -1 (loss)."""
    for _, match_date, home, away, home_score, away_score, _ in rows:
        yield match_date.year, home, away, np.sign(home_score - away_score)
        yield match_date.year, away, home, np.sign(away_score - home_score)


def test_elo_ratings_match_year_by_year_reference(spark):
    rows = _make_season_results()
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year in (2015, 2018, 2021):
        residuals_by_team = defaultdict(list)
        for _, team, opponent, result in (
            side for side in _sides(rows) if side[0] == year
        ):
            residuals_by_team[team].append(
                (result + 1) / 2
                - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, residuals in residuals_by_team.items():
            ratings[team] += 32 * sum(residuals) / max(1, len(residuals) / 10)
            expected[team, year, len(residuals)] = ratings[team]
    actual = collect_rows(elo_ratings(create_df(spark, RESULTS_SCHEMA, rows)))
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_adjusted_ratings_match_direct_linear_solution(spark):
    rows = _make_season_results()
    teams = sorted({side[1] for side in _sides(rows)})
    pair_counts = np.zeros((len(teams), len(teams)))
    net_wins = np.zeros(len(teams))
    for _, team, opponent, result in _sides(rows):
        pair_counts[teams.index(team), teams.index(opponent)] += 1
        net_wins[teams.index(team)] += result
    matches_played = pair_counts.sum(axis=1)
    expected = np.linalg.solve(
        np.diag(matches_played + 2) - pair_counts, 3000 + 400 * net_wins
    )
    team_ids, match_counts, ratings, opponent_ratings = zip(
        *collect_sorted(
            opponent_adjusted_ratings(create_df(spark, RESULTS_SCHEMA, rows))
        )
    )
    assert (list(team_ids), list(match_counts)) == (teams, list(matches_played))
    assert ratings == pytest.approx(expected, abs=1e-6)
    assert opponent_ratings == pytest.approx(
        pair_counts @ expected / matches_played, abs=1e-6
    )


def test_teams_with_only_draws_get_average_rating(spark):
    draws_df = create_df(
        spark, RESULTS_SCHEMA, [_make_result_row(1, 2015, "a", "b", 1, 1)]
    )
    assert collect_sorted(opponent_adjusted_ratings(draws_df), "rating") == [
        1500.0,
        1500.0,
    ]


def test_goals_model_beats_baseline_deviance_by_10_percent(spark, medium_dir, outputs):
    predictions = forecasts.expected_goals_model(
        spark, medium_dir, outputs.root
    ).toPandas()
    goals = predictions.goals.to_numpy()
    expected_goals = predictions.expected_goals.to_numpy()
    deviance = 2 * np.mean(
        goals * np.log(np.maximum(goals, 1e-12) / expected_goals)
        - goals
        + expected_goals
    )
    report = outputs.read("goal_prediction_report").first()
    assert expected_goals.min() > 0
    assert report.model_deviance == pytest.approx(deviance)
    assert deviance < 0.9 * report.baseline_deviance


def test_outcome_model_beats_baseline_log_loss_by_5_percent(spark, medium_dir, outputs):
    predictions = forecasts.match_outcome_model(
        spark, medium_dir, outputs.root
    ).collect()
    probabilities = np.array(
        [(row.p_home, row.p_draw, row.p_away) for row in predictions]
    )
    log_loss = -np.mean(np.log([row[f"p_{row.outcome}"] for row in predictions]))
    report = outputs.read("outcome_prediction_report").first()
    assert probabilities.min() > 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert report.model_log_loss == pytest.approx(log_loss)
    assert log_loss < 0.95 * report.baseline_log_loss


def test_holdout_scores_do_not_leak_into_predictions(spark, outputs):
    results_df = create_df(
        spark,
        RESULTS_SCHEMA,
        [*_make_season_results(), _make_result_row(100, 2021, "new", "newer", 2, 2)],
    )
    modified_df = results_df.withColumn(
        "home_score", expr("if(year(match_date) >= 2020, 9, home_score)")
    )
    original_predictions, modified_predictions = (
        collect_sorted(
            training.forecast_goals(df, date(2020, 1, 1), outputs),
            "match_id",
            "team_id",
            "expected_goals",
        )
        for df in (results_df, modified_df)
    )
    assert original_predictions == modified_predictions
    assert {"new", "newer"} <= {row[1] for row in original_predictions}


def test_goals_model_fit_on_empty_data_gives_neutral_predictions(spark):
    model = GoalsModel.fit(create_df(spark, RESULTS_SCHEMA, []))
    match_df = create_df(
        spark, RESULTS_SCHEMA, [_make_result_row(1, 2021, "a", "b", 1, 0)]
    )
    assert collect_rows(model.expected_goals(match_df), "expected_goals") == [1.0, 1.0]
    assert collect_rows(
        model.outcome_probabilities(match_df), "p_home", "p_draw", "p_away"
    ) == [(1 / 3, 1 / 3, 1 / 3)]


def test_extreme_scores_give_valid_probabilities(spark):
    matches_df = create_df(
        spark,
        RESULTS_SCHEMA,
        [_make_result_row(n, 2015, "a", "b", 2**31 - 1, 0) for n in range(5)],
    )
    probabilities = collect_rows(
        GoalsModel.fit(matches_df).outcome_probabilities(matches_df),
        "p_home",
        "p_draw",
        "p_away",
    )
    assert all(0 < p < 1 for row in probabilities for p in row)


def test_outcome_probabilities_match_brute_force_poisson_sum(spark):
    means = [
        (1e-8, 1e-8),
        (1.4, 1.1),
        (0.2, 7.0),
        (20.0, 10.0),
        (310.0, 300.0),
        (400.0, 1.0),
    ]
    strengths = [
        (f"{side}{n}", mean, 1.0)
        for n, pair in enumerate(means)
        for side, mean in zip("ha", pair)
    ]
    model = GoalsModel(
        create_df(spark, "team_id string, attack double, defence double", strengths),
        create_df(
            spark,
            "matches long, home_mean double, away_mean double",
            [(10**6, 1.0, 1.0)],
        ),
    )
    matches_df = create_df(
        spark,
        RESULTS_SCHEMA,
        [_make_result_row(n, 2021, f"h{n}", f"a{n}", 0, 0) for n in range(len(means))],
    )
    actual = collect_sorted(
        model.outcome_probabilities(matches_df),
        "match_id",
        "p_home",
        "p_draw",
        "p_away",
    )
    for pair, (_, *probabilities) in zip(means, actual):
        joint_pmf = np.outer(
            *(
                [
                    math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
                    for k in range(700)
                ]
                for mean in pair
            )
        )
        exact = np.array(
            [
                np.tril(joint_pmf, -1).sum(),
                joint_pmf.trace(),
                np.triu(joint_pmf, 1).sum(),
            ]
        )
        assert probabilities == pytest.approx(0.999 * exact + 0.001 / 3, abs=1e-9)


def test_goals_model_fit_converges(spark):
    results_df = create_df(spark, RESULTS_SCHEMA, _make_season_results())
    model = GoalsModel.fit(results_df, tolerance=1e-5)
    conceded_df = (
        model.expected_goals(results_df)
        .groupBy(col("opponent_id").alias("team_id"))
        .sum("scored", "expected_goals")
    )
    for _, goals, expected_goals, _, defence in collect_rows(
        conceded_df.join(model.strengths, "team_id")
    ):
        assert expected_goals + 8 * defence == pytest.approx(goals + 8, rel=1e-4)


def test_in_play_model_beats_home_win_rate_baseline(spark, medium_dir, outputs):
    predictions = forecasts.in_play_win_model(
        spark, medium_dir, outputs.root
    ).toPandas()
    log_loss = -np.mean(
        np.log(
            np.where(
                predictions.home_won, predictions.p_home_win, 1 - predictions.p_home_win
            )
        )
    )
    report = outputs.read("in_play_prediction_report").first()
    assert set(predictions.groupby("match_id").size()) == {5}
    assert report.model_log_loss == pytest.approx(log_loss)
    assert log_loss < 0.85 * report.baseline_log_loss


def test_match_state_includes_only_events_up_to_its_minute(spark):
    schema = "event_type string, event_minute int, team_id string, home_score int, away_score int, event_time timestamp"
    goal_events = [
        ("GOAL_SCORED", minute, team, None, None, None)
        for minute, team in [(30, "B"), (31, "A"), (None, "A")]
    ]
    finish_event = ("MATCH_FINISHED", 90, None, 2, 1, datetime(2026, 6, 1, tzinfo=UTC))
    events_df = create_df(
        spark,
        schema,
        [*goal_events, ("RED_CARD", 70, "B", None, None, None), finish_event],
    ).selectExpr(
        "*",
        "'M-1' AS match_id",
        "'A' AS home_team_id",
        "'B' AS away_team_id",
        "1 AS record_no",
    )
    assert collect_sorted(
        match_states(events_df), "at_minute", "goal_lead", "player_lead", "home_won"
    ) == [
        (15, 0, 0, True),
        (30, -1, 0, True),
        (45, 0, 0, True),
        (60, 0, 0, True),
        (75, 0, 1, True),
    ]


def test_in_play_probabilities_do_not_saturate_with_empty_or_single_class_training_data(
    spark,
):
    large_lead_df = create_df(spark, STATES_SCHEMA, [(75, 500, 0, True)])
    assert collect_rows(
        InPlayModel.fit(create_df(spark, STATES_SCHEMA, [])).predict(large_lead_df),
        "p_home_win",
    ) == [0.5]
    single_class_model = InPlayModel.fit(
        create_df(spark, STATES_SCHEMA, [(75, 1, 0, True)] * 20)
    )
    assert 0.5 < single_class_model.predict(large_lead_df).first().p_home_win < 1


@pytest.mark.parametrize("meetings", [50, 10_000_000])
def test_sample_scorelines_draws_poisson_goals_in_bounded_steps(meetings):
    samples = list(
        sample_scorelines(np.random.default_rng(0), [1.5, 0.4], meetings, trials=4000)
    )
    assert len(samples) < 500
    assert np.all(sum(counts for _, counts in samples) == meetings)
    for side, mean in enumerate([1.5, 0.4]):
        totals = sum(goals[side] * counts for goals, counts in samples)
        assert totals.mean() == pytest.approx(
            mean * meetings, abs=0.1 * math.sqrt(meetings)
        )
        assert totals.var() == pytest.approx(mean * meetings, rel=0.1)
