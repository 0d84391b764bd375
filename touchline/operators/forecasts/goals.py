"""A Poisson goals model and the match outcome probabilities derived from it.

Based on Maher, "Modelling association football scores" (1982): a team's expected goals are the product of the home or
away mean, its attack factor and the opponent's defence factor (higher means more goals conceded).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pi,
    sequence,
    signum,
    sin,
    sqrt,
    tan,
    when,
)

from touchline.operators.core.relational import skew_aware_join
from touchline.operators.model.matches import explode_match_sides
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import Workspace, checkpoint, materialize

OUTCOMES = ("home", "draw", "away")

# The last digits of a floating-point sum depend on summation order. Rounding makes refits reproducible.
_DECIMALS = 8

# Beyond this many standard deviations, a tail probability is zero at double precision.
_CERTAINTY_THRESHOLD = 12
_QUADRATURE_POINTS = 64

DEFAULT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class GoalsModel:
    """``strengths`` holds per-team ``attack`` and ``defence`` factors; ``league`` is one row of overall statistics."""

    strengths: DataFrame
    league: DataFrame

    @classmethod
    def fit(
        cls,
        results: DataFrame,
        prior_goals: float = 8.0,
        tolerance: float = DEFAULT_TOLERANCE,
    ) -> GoalsModel:
        """Alternately fit attack and defence, each as the ratio of observed to expected goals with the other fixed.

        ``prior_goals`` is added to the numerator and denominator, shrinking teams with few matches toward the average
        factor of 1. The fit converges when an iteration's RMS relative change in the factors is below ``tolerance``.
        """
        pairings = materialize(
            explode_match_sides(results)
            .groupBy("team_id", "opponent_id", "is_home")
            .agg(
                count("*").alias("matches"),
                F.sum("scored").alias("goals"),
                *[
                    count_if(col("outcome") == outcome).alias(f"{outcome}_results")
                    for outcome in OUTCOMES
                ],
            )
        )
        league = checkpoint(_league_stats(pairings))
        pairings = pairings.withColumn("par", col("matches") * _venue_mean(league))

        def fit_factors(
            group_key: str, fixed_factors: DataFrame, join_key: str
        ) -> DataFrame:
            factor = (F.sum("goals") + prior_goals) / (
                F.sum(col("par") * col("factor")) + prior_goals
            )
            fixed_factors = fixed_factors.selectExpr(f"team_id AS {join_key}", "factor")
            by_team = skew_aware_join(
                pairings, fixed_factors, [join_key], "inner"
            ).groupBy(col(group_key).alias("team_id"))
            return by_team.agg(factor.alias("factor"))

        with Workspace(results.sparkSession) as workspace:
            defence = workspace.store(
                pairings.select("team_id", lit(1.0).alias("factor")).distinct()
            )
            rms_change = math.inf
            while rms_change >= tolerance:
                previous_defence = defence
                updated_defence = fit_factors(
                    "opponent_id",
                    fit_factors("team_id", previous_defence, "opponent_id"),
                    "team_id",
                )
                defence = workspace.store(
                    updated_defence.join(
                        previous_defence.selectExpr("team_id", "factor AS earlier"),
                        "team_id",
                    )
                )
                workspace.drop(previous_defence)
                rms_change = (
                    defence.selectExpr(
                        "sqrt(avg(pow(ln(factor / earlier), 2)))"
                    ).first()[0]
                    or 0.0
                )
            rounded_factor = greatest(
                F.round("factor", _DECIMALS), lit(10.0**-_DECIMALS)
            )
            attack = fit_factors("team_id", defence, "opponent_id").select(
                "team_id", rounded_factor.alias("attack")
            )
            return cls(
                materialize(
                    attack.join(
                        defence.select("team_id", rounded_factor.alias("defence")),
                        "team_id",
                    )
                ),
                league,
            )

    def save(self, outputs: OutputFolder) -> None:
        outputs.write("goals_model/strengths", self.strengths)
        outputs.write("goals_model/league", self.league)

    @classmethod
    def load(cls, outputs: OutputFolder) -> GoalsModel:
        return cls(
            outputs.read("goals_model/strengths"), outputs.read("goals_model/league")
        )

    def expected_goals(self, matches: DataFrame) -> DataFrame:
        """Return one row per match and side, with ``expected_goals``. Unseen teams get the average factor of 1."""
        sides = skew_aware_join(
            explode_match_sides(matches),
            self.strengths.select("team_id", "attack"),
            ["team_id"],
        )
        sides = skew_aware_join(
            sides,
            self.strengths.selectExpr("team_id AS opponent_id", "defence"),
            ["opponent_id"],
        )
        expected = _venue_mean(self.league) * expr(
            "coalesce(attack, 1) * coalesce(defence, 1)"
        )
        return sides.withColumn("expected_goals", expected).drop("attack", "defence")

    def outcome_probabilities(self, matches: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away`` to each match.

        The Poisson probabilities are smoothed with a uniform distribution. Its weight is 1 for a model with no training
        matches and has a small positive floor, so no probability is ever exactly 0 or 1.
        """
        uniform_weight = max(
            len(OUTCOMES) / (self.league.first().matches + len(OUTCOMES)), 0.001
        )
        means = (
            self.expected_goals(matches)
            .groupBy(*matches.columns)
            .agg(
                expr("max_by(expected_goals, is_home) AS home_mean"),
                expr("min_by(expected_goals, is_home) AS away_mean"),
            )
        )
        probabilities = _with_outcome_probabilities(means)
        smoothed = [
            (
                (1 - uniform_weight) * col(f"p_{name}") + uniform_weight / len(OUTCOMES)
            ).alias(f"p_{name}")
            for name in OUTCOMES
        ]
        return probabilities.select(*matches.columns, *smoothed)

    def goal_deviance(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean Poisson deviance of ``expected_goals`` rows and of a training-mean baseline."""
        league = self.league.first()

        def deviance(expected: Column) -> Column:
            scored = col("scored")
            return avg(
                2
                * (
                    when(scored > 0, scored * log(scored / expected)).otherwise(0.0)
                    - scored
                    + expected
                )
            )

        return predictions.agg(
            count("*").alias("predictions"),
            deviance(col("expected_goals")).alias("model_deviance"),
            deviance(lit((league.home_mean + league.away_mean) / 2)).alias(
                "baseline_deviance"
            ),
        )

    def outcome_log_loss(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean log loss of ``outcome_probabilities`` rows and of a training-frequency baseline."""
        league = self.league.first()

        def log_loss(probabilities: list[Column]) -> Column:
            observed_probs = [
                when(col("outcome") == name, prob)
                for name, prob in zip(OUTCOMES, probabilities, strict=True)
            ]
            return avg(-log(coalesce(*observed_probs)))

        return predictions.agg(
            count("*").alias("predictions"),
            log_loss([col(f"p_{outcome}") for outcome in OUTCOMES]).alias(
                "model_log_loss"
            ),
            log_loss([lit(league[f"{outcome}_share"]) for outcome in OUTCOMES]).alias(
                "baseline_log_loss"
            ),
        )


def _league_stats(pairings: DataFrame) -> DataFrame:
    """Compute mean goals by venue and outcome frequencies. Add-one smoothing keeps them nonzero even on empty input."""

    def sum_where(column: str, condition: str = "is_home") -> Column:
        return expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")

    match_count = sum_where("matches")
    return pairings.agg(
        match_count.alias("matches"),
        ((sum_where("goals") + 1) / (match_count + 1)).alias("home_mean"),
        ((sum_where("goals", "NOT is_home") + 1) / (match_count + 1)).alias(
            "away_mean"
        ),
        *[
            ((sum_where(f"{name}_results") + 1) / (match_count + len(OUTCOMES))).alias(
                f"{name}_share"
            )
            for name in OUTCOMES
        ],
    )


def _venue_mean(league: DataFrame) -> Column:
    stats = league.first()
    return when(col("is_home"), stats.home_mean).otherwise(stats.away_mean)


def _with_outcome_probabilities(means: DataFrame) -> DataFrame:
    """Add home win, draw and away win probabilities, given each side's Poisson goal mean.

    Inverts the characteristic function of the goal difference (a Skellam distribution) using the midpoint rule, over
    the angles where it is not negligible. Unlike summing over scorelines, this needs a small, fixed number of terms
    however large the means are.
    """
    mean_diff = expr("home_mean - away_mean")
    variance = expr("home_mean + away_mean")
    step = least(pi(), _CERTAINTY_THRESHOLD / sqrt(variance)) / _QUADRATURE_POINTS

    def integrate(kernel: Callable[[Column, Column], Column]) -> Column:
        def add_term(acc: Column, index: Column) -> Column:
            angle = (index - 0.5) * step
            return acc + exp(-2 * variance * sin(angle / 2) ** 2) * kernel(
                mean_diff * sin(angle), angle
            )

        return (
            aggregate(sequence(lit(1), lit(_QUADRATURE_POINTS)), lit(0.0), add_term)
            * step
            / pi()
        )

    is_uncertain = F.abs(mean_diff) < _CERTAINTY_THRESHOLD * sqrt(variance)
    win_prob_diff = when(
        is_uncertain, integrate(lambda phase, angle: sin(phase) / tan(angle / 2))
    ).otherwise(signum(mean_diff))
    draw_prob = when(is_uncertain, integrate(lambda phase, _: cos(phase))).otherwise(
        0.0
    )
    return means.withColumns({"lead": win_prob_diff, "p_draw": draw_prob}).selectExpr(
        "*", "(1 - p_draw + lead) / 2 AS p_home", "(1 - p_draw - lead) / 2 AS p_away"
    )
