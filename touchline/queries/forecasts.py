"""Queries that rate teams and predict matches."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.feeds import archive
from touchline.operators.forecasts import qualifying, ratings
from touchline.operators.forecasts.goals import DEFAULT_TOLERANCE
from touchline.plans import stages, training
from touchline.queries import feeds
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import read_table


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.clean_results(read_table(spark, data_dir, "archive_matches"))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating by year."""
    return ratings.elo_ratings(_results(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a common scale, adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(_results(spark, data_dir))


def expected_goals_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2020, 1, 1),
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Fit attack and defence strengths on results before ``cutoff``, and predict team goals for the holdout set."""
    outputs = OutputFolder(spark, output_dir)
    predictions = training.forecast_goals(
        _results(spark, data_dir), cutoff, outputs, tolerance
    )
    return predictions.selectExpr(
        "match_id",
        "team_id",
        "is_home",
        "CAST(scored AS INT) AS goals",
        "expected_goals",
    )


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2020, 1, 1),
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Train on results before ``cutoff``, and predict home win, draw and away win probabilities for the holdout set."""
    outputs = OutputFolder(spark, output_dir)
    predictions = training.forecast_outcomes(
        _results(spark, data_dir), cutoff, outputs, tolerance
    )
    return predictions.select("match_id", "outcome", "p_home", "p_draw", "p_away")


def in_play_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on live matches finished before ``cutoff``; predict in-play home win probabilities for the holdout set."""
    events = feeds.current_match_events(spark, data_dir)
    predictions = training.forecast_in_play(
        events, cutoff, OutputFolder(spark, output_dir)
    )
    return predictions.select(
        "match_id", "at_minute", "goal_lead", "home_won", "p_home_win"
    )


def qualification_chances(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    prior_goals: float = 5.0,
    prior_matches: float = 4.0,
) -> DataFrame:
    """Compute each team's probability of winning its group and of qualifying, given the remaining matches."""
    tables = stages.replay_log(read_table(spark, data_dir, "event_log"), rules)
    standings = tables["state_group_standings"]
    matches = tables["fact_match"]
    return qualifying.qualification_probabilities(
        standings, matches, rules, prior_goals=prior_goals, prior_matches=prior_matches
    )
