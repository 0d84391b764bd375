"""Training jobs. Each fits on historical data, saves and reloads the model, and evaluates it on a holdout set."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.operators.forecasts.goals import DEFAULT_TOLERANCE, GoalsModel
from touchline.operators.forecasts.in_play import InPlayModel, match_states
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import checkpoint


def forecast_goals(
    results: DataFrame,
    cutoff: date,
    outputs: OutputFolder,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Predict each team's expected goals for matches on or after ``cutoff``."""
    model, holdout_df = _train_goals_model(results, cutoff, outputs, tolerance)
    predictions = outputs.write("goal_predictions", model.expected_goals(holdout_df))
    outputs.write("goal_prediction_report", model.goal_deviance(predictions))
    return predictions


def forecast_outcomes(
    results: DataFrame,
    cutoff: date,
    outputs: OutputFolder,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after ``cutoff``."""
    model, holdout_df = _train_goals_model(results, cutoff, outputs, tolerance)
    predictions = outputs.write(
        "outcome_predictions", model.outcome_probabilities(holdout_df)
    )
    outputs.write("outcome_prediction_report", model.outcome_log_loss(predictions))
    return predictions


def _train_goals_model(
    results: DataFrame, cutoff: date, outputs: OutputFolder, tolerance: float
) -> tuple[GoalsModel, DataFrame]:
    results = checkpoint(results)
    is_training = col("match_date") < cutoff
    GoalsModel.fit(results.filter(is_training), tolerance=tolerance).save(outputs)
    return GoalsModel.load(outputs), results.filter(~is_training)


def forecast_in_play(
    current_events: DataFrame, cutoff: datetime, outputs: OutputFolder
) -> DataFrame:
    """Predict the home win probability at 15-minute intervals for matches that finished at or after ``cutoff``."""
    states = checkpoint(match_states(checkpoint(current_events)))
    is_training = col("finished_at") < cutoff
    InPlayModel.fit(states.filter(is_training)).save(outputs)
    model = InPlayModel.load(outputs)
    predictions = outputs.write(
        "in_play_predictions", model.predict(states.filter(~is_training))
    )
    outputs.write("in_play_prediction_report", model.log_loss(predictions))
    return predictions
