"""Group-stage qualification: full tiebreakers, qualification outlook and ranking of third-placed teams."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    nth_value,
    row_number,
    struct,
    when,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import points_earned
from touchline.operators.core.relational import skew_aware_join
from touchline.operators.model.standings import (
    GROUP_KEY,
    STANDING_KEY,
    TOURNAMENT_KEY,
    filter_group_matches,
    explode_group_match_sides,
    is_cancelled,
    standings_sort_order,
)

_PRIMARY_RANK_COLUMNS = ("points", "goal_difference", "goals_for")
_TIE_BREAKERS = ("head_to_head_points", "fair_play_points")


def rank_with_tiebreakers(
    standings: DataFrame,
    matches: DataFrame,
    match_events: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Re-rank each group, breaking ties by head-to-head points and then by fair play points."""
    rank_window = Window.partitionBy(*GROUP_KEY).orderBy(
        *map(desc, _PRIMARY_RANK_COLUMNS + _TIE_BREAKERS), "rank_in_group"
    )
    return (
        standings.join(
            _compute_head_to_head_points(standings, matches, rules),
            list(STANDING_KEY),
            "left",
        )
        .join(
            _compute_fair_play_points(matches, match_events, rules),
            list(STANDING_KEY),
            "left",
        )
        .fillna(0, list(_TIE_BREAKERS))
        .select(
            *STANDING_KEY,
            col("rank_in_group").alias("basic_rank"),
            *_TIE_BREAKERS,
            row_number().over(rank_window).cast("long").alias("full_rank"),
        )
    )


def _compute_head_to_head_points(
    standings: DataFrame, matches: DataFrame, rules: Rules
) -> DataFrame:
    """Sum the points earned against tied teams. Starts from played pairings to avoid a self-join of tied teams."""
    pairings = (
        explode_group_match_sides(matches)
        .filter("played AND team_id <> opponent_id")
        .groupBy(*STANDING_KEY, "opponent_id")
        .agg(F.sum(points_earned(rules)).alias("earned"))
    )
    team_records = standings.select(
        *STANDING_KEY, struct(*_PRIMARY_RANK_COLUMNS).alias("record")
    )
    opponent_records = team_records.withColumnsRenamed(
        {"team_id": "opponent_id", "record": "opponent_record"}
    )
    return (
        skew_aware_join(
            skew_aware_join(pairings, team_records, STANDING_KEY),
            opponent_records,
            [*GROUP_KEY, "opponent_id"],
        )
        .filter("record = opponent_record")
        .groupBy(*STANDING_KEY)
        .agg(F.sum("earned").alias("head_to_head_points"))
    )


def _compute_fair_play_points(
    matches: DataFrame, match_events: DataFrame, rules: Rules
) -> DataFrame:
    penalty = when(col("event_type") == "RED_CARD", rules.red_card_penalty).otherwise(
        rules.yellow_card_penalty
    )
    penalties = (
        match_events.filter(col("event_type").isin("YELLOW_CARD", "RED_CARD"))
        .select("event_id", "event_type", "match_id", "team_id")
        .distinct()
        .groupBy("match_id", "team_id")
        .agg(F.sum(penalty).alias("penalty"))
    )
    played_matches = (
        filter_group_matches(matches).filter("played").select("match_id", *GROUP_KEY)
    )
    return (
        skew_aware_join(penalties, played_matches, ["match_id"], "inner")
        .groupBy(*STANDING_KEY)
        .agg((-F.sum("penalty")).alias("fair_play_points"))
    )


def count_remaining_matches(matches: DataFrame) -> DataFrame:
    """Count each team's unplayed group matches, excluding cancelled ones. Teams with none left are omitted."""
    return (
        explode_group_match_sides(matches)
        .filter(~col("played") & ~is_cancelled())
        .filter("is_home OR team_id <> opponent_id")
        .groupBy(*STANDING_KEY)
        .agg(count("*").alias("matches_left"))
    )


def compute_qualification_outlook(
    standings: DataFrame, matches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each team as QUALIFIED, ELIMINATED or IN_CONTENTION.

    Completed groups are decided by rank. Other groups use only lower and upper bounds on points, checked against two
    thresholds per group to avoid comparing every pair of teams.
    """
    places = rules.qualifying_places
    with_max_points = (
        standings.join(count_remaining_matches(matches), list(STANDING_KEY), "left")
        .fillna(0, ["matches_left"])
        .withColumn(
            "max_points", col("points") + col("matches_left") * rules.points_for_win
        )
    )
    is_group_complete = F.max("matches_left").over(Window.partitionBy(*GROUP_KEY)) == 0
    # Use places + 1 because the team itself always counts among those that can reach its points.
    can_be_caught = coalesce(
        _nth_highest("max_points", places + 1) >= col("points"), lit(False)
    )
    outlook = (
        when(
            is_group_complete,
            when(col("rank_in_group") <= places, "QUALIFIED").otherwise("ELIMINATED"),
        )
        .when(~can_be_caught, "QUALIFIED")
        .when(_nth_highest("points", places) > col("max_points"), "ELIMINATED")
        .otherwise("IN_CONTENTION")
    )
    return with_max_points.select(
        *STANDING_KEY, "points", "matches_left", "max_points", outlook.alias("outlook")
    )


def _nth_highest(column: str, n: int) -> Column:
    group_window = Window.partitionBy(*GROUP_KEY).orderBy(desc(column))
    return nth_value(column, n).over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def rank_third_place_teams(
    standings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the teams just outside the qualifying places against each other, within each tournament.

    The top-ranked teams advance until the knockout bracket size reaches a power of two.
    """
    places = rules.qualifying_places
    num_qualifiers = col("groups") * places
    bracket_size = expr(
        f"if(groups * {places} = 1, 1L, shiftleft(1L, length(bin(groups * {places} - 1))))"
    )
    tournament_window = Window.partitionBy(*TOURNAMENT_KEY)
    return (
        # Count groups by their first-placed teams, since not every group has a third team.
        standings.filter(col("rank_in_group").isin(1, places + 1))
        .withColumn(
            "groups", count_if(col("rank_in_group") == 1).over(tournament_window)
        )
        .filter(col("rank_in_group") == places + 1)
        .select(
            *STANDING_KEY,
            *_PRIMARY_RANK_COLUMNS,
            row_number()
            .over(tournament_window.orderBy(*standings_sort_order(), "group_id"))
            .cast("long")
            .alias("third_rank"),
            (bracket_size - num_qualifiers).alias("open_places"),
        )
        .withColumn("advances", col("third_rank") <= col("open_places"))
    )
