"""Validation of each group's fixtures against the single round-robin format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.operators.model.standings import (
    GROUP_KEY,
    STANDING_KEY,
    TOURNAMENT_KEY,
    explode_group_match_sides,
)
from touchline.sources.scratch import checkpoint


def find_schedule_violations(matches: DataFrame, group_size: int = 4) -> DataFrame:
    """Find missing, duplicate or misassigned group matches, whether or not they have been played.

    Returns one row per ``check_name`` and violating entity. Key columns that do not apply to a check are null.

    * ``group_size``: a group with the wrong number of teams. ``found`` is the actual number.
    * ``opponents_missing``: a team with no match against ``found`` of the other teams in its group.
    * ``pair_repeated``: two teams that meet ``found`` times in one group. ``team_id`` is the smaller id.
    * ``team_in_several_groups``: a team that plays in ``found`` groups of one tournament.

    A match between a team and itself adds no opponent. Missing pairs are counted rather than enumerated, so the cost
    scales with the number of matches even if thousands of teams are assigned to one group.
    """
    pair_counts = checkpoint(
        explode_group_match_sides(matches)
        .groupBy(*STANDING_KEY, "opponent_id")
        .agg(count("*").alias("found"))
    )
    group_teams = checkpoint(
        pair_counts.groupBy(*STANDING_KEY).agg(
            expr("count_if(opponent_id <> team_id) AS n_met")
        )
    )
    group_sizes = group_teams.groupBy(*GROUP_KEY).agg(count("*").alias("found"))
    missing_opponents = skew_aware_join(
        group_teams, group_sizes, GROUP_KEY, "inner"
    ).withColumn("found", expr("found - 1 - n_met"))
    groups_per_team = group_teams.groupBy(*TOURNAMENT_KEY, "team_id").agg(
        count("*").alias("found")
    )
    violations_by_check = {
        "group_size": group_sizes.filter(col("found") != group_size),
        "opponents_missing": missing_opponents.filter("found > 0"),
        "pair_repeated": pair_counts.filter("team_id < opponent_id AND found > 1"),
        "team_in_several_groups": groups_per_team.filter("found > 1"),
    }
    violations = union_all(
        df.withColumn("check_name", lit(name))
        for name, df in violations_by_check.items()
    )
    return violations.select("check_name", *STANDING_KEY, "opponent_id", "found")
