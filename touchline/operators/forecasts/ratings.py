"""Team ratings computed from the cleaned historical results.

Both methods pre-aggregate matches by team pair, so each iteration processes one row per pairing, not one per match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.operators.model.matches import explode_match_sides
from touchline.session import SHUFFLE_PARTITIONS_KEY
from touchline.sources.scratch import Workspace, cached, materialize, new_temporary_path

AVERAGE_RATING = 1500.0

# A team rated this much higher than its opponent has ten times the expected score.
_ELO_SCALE = 400.0

# The yearly rating change is scaled down to this many matches when a team plays more.
_FULL_YEAR_MATCHES = 10

# Regularization: every team is credited with this many draws against an average opponent.
_PRIOR_MATCHES = 2

# Approximate size of the salt buckets for each opponent's pairings, so that a hot key does not skew a single task.
_PAIRINGS_PER_SALT_BUCKET = 50_000


def _result_sign() -> Column:
    """Return 1 for a win, 0 for a draw and -1 for a loss."""
    return signum(col("scored") - col("conceded"))


def elo_ratings(results: DataFrame, k_factor: float = 32.0) -> DataFrame:
    """Compute each team's Elo rating at the end of every year in which it played.

    All matches in a year use the start-of-year ratings. Years must therefore run sequentially, but each is a single
    parallel pass over its own partition of the pairings. A rating is written once, tagged with the next year in
    which the team plays, and is read only by that year's pass.
    """
    pairings = materialize(
        explode_match_sides(results)
        .groupBy(F.year("match_date").alias("rating_year"), "team_id", "opponent_id")
        .agg(
            count("*").alias("matches_played"),
            F.sum((_result_sign() + 1) / 2).alias("score"),
        )
    )
    next_year = lead("rating_year").over(
        Window.partitionBy("team_id").orderBy("rating_year")
    )
    team_years = (
        pairings.select("team_id", "rating_year")
        .distinct()
        .withColumn("next_year", next_year)
    )
    pairings = skew_aware_join(
        pairings, team_years, ["team_id", "rating_year"], "inner"
    )
    pairings = materialize(
        pairings.hint("rebalance", "rating_year"), partition_by=["rating_year"]
    )

    path = new_temporary_path(results.sparkSession)
    empty_df = pairings.selectExpr(
        "team_id", "rating_year", "matches_played", "score AS rating", "next_year"
    ).limit(0)
    empty_df.write.parquet(path)
    reader = results.sparkSession.read.schema(empty_df.schema)
    # Safe to collect: at most one row per four-digit year.
    for year in sorted(
        row.rating_year for row in pairings.select("rating_year").distinct().collect()
    ):
        prior_ratings = reader.parquet(path).filter(f"next_year = {year}")
        new_ratings = _update_ratings_for_year(
            pairings.filter(f"rating_year = {year}"), prior_ratings, k_factor
        )
        new_ratings.sortWithinPartitions("next_year").write.mode("append").parquet(path)
    return reader.parquet(path).drop("next_year")


def _update_ratings_for_year(
    pairings: DataFrame, ratings: DataFrame, k_factor: float
) -> DataFrame:
    """Compute year-end ratings for the teams in one year's pairings. New teams start at ``AVERAGE_RATING``."""
    team_ratings = ratings.selectExpr("team_id", "rating")
    opponent_ratings = ratings.selectExpr(
        "team_id AS opponent_id", "rating AS opponent_rating"
    )
    rating_diff = f"coalesce(opponent_rating, {AVERAGE_RATING}) - coalesce(rating, {AVERAGE_RATING})"
    score_over_expected = (
        f"score - matches_played / (1 + power(10, ({rating_diff}) / {_ELO_SCALE}))"
    )
    rating_change = f"{k_factor} * sum({score_over_expected}) / greatest(1, sum(matches_played) / {_FULL_YEAR_MATCHES})"
    return (
        skew_aware_join(
            skew_aware_join(pairings, team_ratings, ["team_id"]),
            opponent_ratings,
            ["opponent_id"],
        )
        .groupBy("team_id", "rating_year", "next_year")
        .agg(
            expr("sum(matches_played) AS matches_played"),
            expr(
                f"coalesce(max(rating), {AVERAGE_RATING}) + {rating_change} AS rating"
            ),
        )
    )


def opponent_adjusted_ratings(results: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Solve for all ratings jointly, so that each is the team's mean performance against its opponents' ratings.

    A match's performance rating is the opponent's rating, plus 400 for a win or minus 400 for a loss. The linear
    system is symmetric and diagonally dominant, and is solved by the conjugate gradient method (Hestenes and Stiefel,
    1952) with a Jacobi preconditioner, which needs about the square root of the passes that fixed-point iteration
    would. Every rating is within ``tolerance`` of the exact solution.
    """
    pairings = materialize(
        explode_match_sides(results)
        .groupBy("team_id", "opponent_id")
        .agg(count("*").alias("matches"), F.sum(_result_sign()).alias("net_wins"))
    )
    state = (
        pairings.groupBy("team_id")
        .agg(
            (F.sum("matches") + _PRIOR_MATCHES).alias("weight"),
            (F.sum("net_wins") * _ELO_SCALE).alias("residual"),
        )
        .withColumns(
            {"rating": lit(AVERAGE_RATING), "direction": expr("residual / weight")}
        )
    )
    with Workspace(results.sparkSession) as workspace, cached(
        _partition_by_opponent(pairings, state)
    ) as partitioned:
        solved = _solve_conjugate_gradient(
            state, partitioned, tolerance, workspace
        ).select("team_id", "weight", "rating")
        ratings = _with_opponent_sum(solved, partitioned, "rating").selectExpr(
            "team_id",
            f"weight - {_PRIOR_MATCHES} AS matches_played",
            "rating",
            f"opponent_sum / (weight - {_PRIOR_MATCHES}) AS opponent_rating",
        )
        return materialize(ratings)


def _salt_bucket_count() -> Column:
    return ceil(col("weight") / _PAIRINGS_PER_SALT_BUCKET)


def _partition_by_opponent(pairings: DataFrame, state: DataFrame) -> DataFrame:
    """Salt the pairings and partition them by join key. Once cached, each join shuffles only the per-team values."""
    weights = state.selectExpr("team_id AS opponent_id", "weight")
    salt = pmod(xxhash64("team_id"), _salt_bucket_count()).alias("piece")
    salted = skew_aware_join(pairings, weights, ["opponent_id"], "inner").select(
        "opponent_id", salt, "team_id", "matches"
    )
    num_partitions = int(pairings.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    return salted.repartition(
        num_partitions, "opponent_id", "piece"
    ).sortWithinPartitions("opponent_id", "piece")


def _solve_conjugate_gradient(
    state: DataFrame, pairings: DataFrame, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Iterate until convergence. Each iteration is checkpointed, then the previous checkpoint is deleted."""
    previous_checkpoints: list[DataFrame] = []
    while True:
        checkpointed = workspace.store(_with_opponent_sum(state, pairings, "direction"))
        workspace.drop(*previous_checkpoints)
        previous_checkpoints = [checkpointed]
        state = checkpointed.withColumn(
            "effect", expr("weight * direction - opponent_sum")
        )
        stats = state.selectExpr(
            "coalesce(max(abs(residual)), 0) AS worst",
            "sum(residual * residual / weight) AS size",
            "sum(direction * effect) AS curvature",
            "sum(residual * effect / weight) AS overlap",
            "sum(effect * effect / weight) AS effect_size",
        ).first()
        # Every row is diagonally dominant by a margin of the prior, so the error is at most max residual / prior.
        if stats.worst <= tolerance * _PRIOR_MATCHES:
            return state
        step_size = stats.size / stats.curvature
        next_squared_norm = (
            stats.size
            - 2 * step_size * stats.overlap
            + step_size**2 * stats.effect_size
        )
        state = _conjugate_gradient_step(
            state, step_size, momentum=max(next_squared_norm, 0.0) / stats.size
        )


def _conjugate_gradient_step(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    """Update the ratings along the search direction, then compute the next direction from the new residual."""
    residual = f"(residual - {step_size!r}D * effect)"
    return state.selectExpr(
        "team_id",
        "weight",
        f"{residual} AS residual",
        f"rating + {step_size!r}D * direction AS rating",
        f"{residual} / weight + {momentum!r}D * direction AS direction",
    )


def _with_opponent_sum(state: DataFrame, pairings: DataFrame, column: str) -> DataFrame:
    """Add ``opponent_sum`` to each team's row: its opponents' values of ``column``, summed over its matches."""
    salt = explode(sequence(lit(0), _salt_bucket_count() - 1))
    opponent_values = state.select("team_id", salt, column).toDF(
        "opponent_id", "piece", "value"
    )
    contributions = pairings.join(opponent_values, ["opponent_id", "piece"]).selectExpr(
        "team_id", "matches * value AS share"
    )
    state_aggs = [
        expr(f"max({name}) AS {name}") for name in state.columns if name != "team_id"
    ]
    return (
        union_all([state, contributions])
        .groupBy("team_id")
        .agg(*state_aggs, F.sum("share").alias("opponent_sum"))
    )
