"""Data marts for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from touchline.operators.core.relational import skew_aware_join
from touchline.operators.model.standings import STANDINGS_METRICS, TOURNAMENT_KEY


def match_center(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return all matches with null team names filled from the team dimension. Existing names are never overwritten."""
    for side in ("home", "away"):
        id_column = f"{side}_team_id"
        name_column = f"{side}_team_name"
        team_names = teams.select(
            col("team_id").alias(id_column), col("team_name").alias("registered_name")
        )
        joined = skew_aware_join(matches, team_names, [id_column])
        matches = joined.withColumn(
            name_column, coalesce(name_column, "registered_name")
        ).drop("registered_name")
    return matches


def team_performance(standings: DataFrame) -> DataFrame:
    """Aggregate each team's group-stage record per tournament, across all groups it played in."""
    return standings.groupBy(*TOURNAMENT_KEY, "team_id", "team_name").agg(
        count("group_id").alias("groups_played"),
        *[F.sum(name).alias(name) for name in STANDINGS_METRICS],
        F.min("rank_in_group").alias("best_rank_in_group"),
    )
