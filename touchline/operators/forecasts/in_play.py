"""A logistic regression model that predicts the home win probability from the state of a match in progress."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from touchline.operators.analytics.live import (
    is_away_event,
    is_home_event,
    score_reconciliation,
)
from touchline.operators.core.relational import literal_rows
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import checkpoint

CHECKPOINT_MINUTES = (15, 30, 45, 60, 75)

# Approximate match length, including stoppage time.
_MATCH_MINUTES = 95
_STATE_COLUMNS = ("at_minute", "goal_lead", "player_lead")
_DECIMALS = 6
_MIN_PROBABILITY = 1e-6


def match_states(
    events: DataFrame, minutes: Sequence[int] = CHECKPOINT_MINUTES
) -> DataFrame:
    """Compute the home team's goal and player lead at each of ``minutes`` for every finished match.

    ``events`` is the output of ``current_match_events``. Rows include the ``home_won`` label and ``finished_at``.
    Matches with missing teams, score or finish time are excluded.
    """

    def event_count_diff(event_type: str, minute: int) -> Column:
        has_occurred = col("event_minute") <= minute
        return count_if(is_home_event(event_type) & has_occurred) - count_if(
            is_away_event(event_type) & has_occurred
        )

    snapshots = [
        struct(
            lit(minute).alias("at_minute"),
            event_count_diff("GOAL_SCORED", minute).alias("goal_lead"),
            (-event_count_diff("RED_CARD", minute)).alias("player_lead"),
        )
        for minute in minutes
    ]
    outcomes = (
        score_reconciliation(events)
        .filter("verdict IN ('agrees', 'differs') AND finished_at IS NOT NULL")
        .selectExpr(
            "match_id", "reported_home > reported_away AS home_won", "finished_at"
        )
    )
    states = events.groupBy("match_id").agg(array(*snapshots).alias("snapshots"))
    return states.join(outcomes, "match_id").select(
        "match_id", inline("snapshots"), "home_won", "finished_at"
    )


def _features() -> dict[str, Column]:
    """Build the feature columns.

    The goal lead is scaled by the standard deviation of the remaining goals, which is proportional to the square root
    of the time left, so a late lead carries more weight.
    """
    time_left = sqrt(
        greatest(_MATCH_MINUTES - col("at_minute"), lit(1)) / _MATCH_MINUTES
    )
    return {
        "time_left": time_left,
        "goal_edge": col("goal_lead") / time_left,
        "player_edge": col("player_lead") * time_left,
    }


@dataclass(frozen=True)
class InPlayModel:
    """``parameters`` is one row holding the intercept, the feature weights and the training home win rate."""

    parameters: DataFrame

    @classmethod
    def fit(cls, states: DataFrame) -> InPlayModel:
        """Fit on distinct states weighted by count, so only the aggregation scales with the number of matches.

        Two pseudo-observations are added at a tied kickoff state: one win and one non-win. They keep the coefficients
        finite when all matches have the same label, and give a probability of 0.5 when there are no matches.
        """
        state_counts = states.groupBy(*_STATE_COLUMNS, "home_won").count()
        pseudo_observations = [
            {**dict.fromkeys(_STATE_COLUMNS, 0), "home_won": won, "count": 1}
            for won in (True, False)
        ]
        training_df = checkpoint(
            state_counts.unionByName(
                literal_rows(
                    states.sparkSession, pseudo_observations, state_counts.schema
                )
            )
            .withColumns(_features())
            .withColumn("label", col("home_won").cast("double"))
        )
        assembled_df = VectorAssembler(
            inputCols=list(_features()), outputCol="features"
        ).transform(training_df)
        lr_model = LogisticRegression(weightCol="count", regParam=1e-3).fit(
            assembled_df
        )
        weights = {
            "intercept": lr_model.intercept,
            **dict(zip(_features(), lr_model.coefficients.toArray(), strict=True)),
        }
        return cls(
            training_df.agg(
                *[
                    lit(round(float(weight), _DECIMALS)).alias(name)
                    for name, weight in weights.items()
                ],
                expr("sum(label * count) / sum(count) AS home_share"),
            )
        )

    def save(self, outputs: OutputFolder) -> None:
        outputs.write("in_play_model", self.parameters)

    @classmethod
    def load(cls, outputs: OutputFolder) -> InPlayModel:
        return cls(outputs.read("in_play_model"))

    def predict(self, states: DataFrame) -> DataFrame:
        """Add ``p_home_win``, clipped to lie strictly between 0 and 1."""
        weights = self.parameters.first()
        log_odds = sum(
            (weights[name] * feature for name, feature in _features().items()),
            lit(weights.intercept),
        )
        probability = 1 / (1 + exp(-log_odds))
        return states.withColumn(
            "p_home_win",
            least(
                greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
            ),
        )

    def log_loss(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean log loss of the predictions and of a baseline that predicts the training home win rate."""

        def mean_log_loss(probability: Column) -> Column:
            return avg(
                -log(when(col("home_won"), probability).otherwise(1 - probability))
            )

        return predictions.agg(
            count("*").alias("predictions"),
            mean_log_loss(col("p_home_win")).alias("model_log_loss"),
            mean_log_loss(lit(self.parameters.first().home_share)).alias(
                "baseline_log_loss"
            ),
        )
