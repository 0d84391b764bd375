"""Group standings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    lower,
    regexp_substr,
    row_number,
    struct,
    when,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import points_earned
from touchline.functions.text import normalize_code, strip
from touchline.operators.core.relational import salted_join, skew_aware_join
from touchline.operators.model.matches import explode_match_sides
from touchline.schemas import GROUP_STANDINGS
from touchline.sources.scratch import checkpoint
from touchline.vocabulary import FINISHED_STATUSES, NO_GROUP_LABELS

TOURNAMENT_KEY = ("tournament_id", "competition_year")
GROUP_KEY = (*TOURNAMENT_KEY, "group_id")
STANDING_KEY = (*GROUP_KEY, "team_id")
STANDINGS_METRICS = (
    "matches_played",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)


def is_in_group() -> Column:
    """Return whether a match's ``group_id`` is set and is not a placeholder label; never null."""
    return col("group_id").isNotNull() & ~lower(strip("group_id")).isin(
        *NO_GROUP_LABELS
    )


def is_played() -> Column:
    """Return whether a match is finished and has both scores; never null."""
    has_scores = expr("home_score IS NOT NULL AND away_score IS NOT NULL")
    return coalesce(
        normalize_code("status").isin(*FINISHED_STATUSES) & has_scores, lit(False)
    )


def is_cancelled() -> Column:
    """Return whether a match is cancelled; never null."""
    return normalize_code("status").eqNullSafe("CANCELLED")


def filter_group_matches(matches: DataFrame) -> DataFrame:
    """Keep matches with a valid group and both team ids. ``played`` flags the finished ones with both scores."""
    return (
        matches.dropna(subset=[*GROUP_KEY, "home_team_id", "away_team_id"])
        .filter(is_in_group())
        .withColumn("played", is_played())
    )


def explode_group_match_sides(matches: DataFrame) -> DataFrame:
    """Return one row per side of each group match. Goals are null unless the match was played."""
    scores = {
        name: when(col("played"), col(name)) for name in ("home_score", "away_score")
    }
    return explode_match_sides(filter_group_matches(matches).withColumns(scores))


def standings_aggregates(rules: Rules) -> list[Column]:
    """Return the aggregates that compute ``STANDINGS_METRICS`` from match sides. Rows with null goals are ignored."""
    return [
        expr("count(scored) AS matches_played"),
        expr("count_if(scored > conceded) AS wins"),
        expr("count_if(scored = conceded) AS draws"),
        expr("count_if(scored < conceded) AS losses"),
        expr("coalesce(sum(scored), 0) AS goals_for"),
        expr("coalesce(sum(conceded), 0) AS goals_against"),
        expr("coalesce(sum(scored - conceded), 0) AS goal_difference"),
        coalesce(F.sum(points_earned(rules)), lit(0)).alias("points"),
    ]


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add each team's registered name, even if it is null. Unregistered teams fall back to their id."""
    team_names = teams.select("team_id", "team_name", lit(True).alias("registered"))
    resolved_name = expr("if(registered, team_name, team_id)")
    return (
        skew_aware_join(df, team_names, ["team_id"])
        .withColumn("team_name", resolved_name)
        .drop("registered")
    )


def standings_sort_order() -> list[Column]:
    """Return the sort order: points, goal difference and goals scored, then name and id to make ranks unique."""
    metric_order = [desc(name) for name in ("points", "goal_difference", "goals_for")]
    return [*metric_order, asc_nulls_last("team_name"), asc("team_id")]


def group_standings(
    matches: DataFrame, teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ranked standings for every group with a played match. Teams yet to play get a row of zeros.

    Matches are scanned once and pre-aggregated before the shuffle, so ranking sees one narrow row per group and team.
    """
    team_totals = (
        explode_group_match_sides(matches)
        .groupBy(*STANDING_KEY)
        .agg(*standings_aggregates(rules))
    )
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(*standings_sort_order())
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_team_names(team_totals, teams)
        .withColumns(
            {
                "rank_in_group": row_number().over(rank_window).cast("long"),
                "under_way": F.max("matches_played").over(group_window) > 0,
            }
        )
        .filter("under_way")
        .select(*GROUP_STANDINGS.names)
    )


def qualification_status(
    standings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Mark teams currently in a qualifying place QUALIFIED, even in an unfinished group, and the rest IN_CONTENTION."""
    status = when(
        col("rank_in_group") <= rules.qualifying_places, "QUALIFIED"
    ).otherwise("IN_CONTENTION")
    return standings.select(
        *STANDING_KEY, "team_name", status.alias("qualification_status")
    )


def compute_standings_by_match_day(
    matches: DataFrame, teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a snapshot of each group's full standings at the end of every day on which it had a played match."""
    metrics = ("matches_played", "goals_for", "goal_difference", "points")
    day = when(col("played"), regexp_substr("match_date", lit(r"^\d{4}-\d{2}-\d{2}")))
    daily = checkpoint(
        explode_group_match_sides(matches)
        .groupBy(*STANDING_KEY, day.alias("match_day"))
        .agg(*standings_aggregates(rules))
    )
    group_teams = checkpoint(
        with_team_names(daily.select(*STANDING_KEY).distinct(), teams)
    )
    match_days = daily.select(*GROUP_KEY, "match_day").dropna().distinct()
    # One row per team and match day of its group, which is exactly the grain of the output.
    team_days = skew_aware_join(
        salted_join(group_teams, match_days, GROUP_KEY),
        daily,
        [*STANDING_KEY, "match_day"],
    )
    cumulative_window = Window.partitionBy(*STANDING_KEY).orderBy("match_day")
    rank_window = Window.partitionBy(*GROUP_KEY, "match_day").orderBy(
        *standings_sort_order()
    )
    return (
        team_days.withColumns(
            {
                name: coalesce(F.sum(name).over(cumulative_window), lit(0))
                for name in metrics
            }
        )
        .withColumn("rank_in_group", row_number().over(rank_window).cast("long"))
        .select(*STANDING_KEY, "match_day", *metrics, "rank_in_group")
    )


def diff_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the standings rows that were added, removed or changed, with the ``old`` and ``new`` values as structs."""
    values = struct(
        *[name for name in GROUP_STANDINGS.names if name not in STANDING_KEY]
    )
    before = old.select(*STANDING_KEY, values.alias("old"))
    after = new.select(*STANDING_KEY, values.alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, list(STANDING_KEY), "full")
        .filter("NOT old <=> new")
        .withColumn("change", change_type)
    )
