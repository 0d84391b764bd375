"""Live feed analytics. Unless noted otherwise, functions take the output of ``current_match_events``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    rank,
    struct,
    unix_seconds,
    when,
)

from touchline.functions.text import normalize_code
from touchline.functions.times import parse_instant
from touchline.operators.core import running
from touchline.operators.core.relational import skew_aware_join
from touchline.operators.feeds.archive import latest_records
from touchline.operators.feeds.live_feed import current_fixtures
from touchline.vocabulary import IN_MATCH_TYPES

_MATCH_COLUMNS = ("match_id", "home_team_id", "away_team_id")


def is_home_event(event_type: str) -> Column:
    """Return whether an event has the given type and belongs to the home side. Never null."""
    return expr(f"(event_type = '{event_type}' AND team_id = home_team_id) IS TRUE")


def is_away_event(event_type: str) -> Column:
    """Return whether an event has the given type and belongs to the away side. Never null.

    If both sides have the same team id, its events count for the home side only.
    """
    return expr(
        f"(event_type = '{event_type}' AND team_id = away_team_id AND NOT team_id <=> home_team_id) IS TRUE"
    )


def _count_events(event_type: str) -> Column:
    return count_if(col("event_type") == event_type)


def match_timeline(events: DataFrame) -> DataFrame:
    """Return each match's events, numbered in order of minute, with the running score after each event."""
    event_columns = ("event_type", "event_minute", "team_id")
    in_match_events = events.filter(col("event_type").isin(*IN_MATCH_TYPES)).select(
        "source_event_id",
        "match_id",
        *event_columns,
        is_home_event("GOAL_SCORED").cast("int").alias("home_goal"),
        is_away_event("GOAL_SCORED").cast("int").alias("away_goal"),
    )
    measures = {
        "sequence_no": running.total(lit(1)),
        "home_goals": running.total(col("home_goal")),
        "away_goals": running.total(col("away_goal")),
    }
    order_by = [asc_nulls_last("event_minute"), "source_event_id"]
    timeline = running.with_running(
        in_match_events, ["match_id"], order_by, measures, include_current=True
    )
    return timeline.select(
        "source_event_id",
        "match_id",
        "sequence_no",
        *event_columns,
        "home_goals",
        "away_goals",
    )


def scoreboard(events: DataFrame) -> DataFrame:
    """Return each match's status, goals, cards and latest minute."""
    return events.groupBy(*_MATCH_COLUMNS).agg(
        when(_count_events("MATCH_FINISHED") > 0, "FINISHED")
        .otherwise("LIVE")
        .alias("status"),
        count_if(is_home_event("GOAL_SCORED")).alias("home_goals"),
        count_if(is_away_event("GOAL_SCORED")).alias("away_goals"),
        _count_events("YELLOW_CARD").alias("yellow_cards"),
        _count_events("RED_CARD").alias("red_cards"),
        F.max("event_minute").alias("last_minute"),
    )


def score_reconciliation(events: DataFrame) -> DataFrame:
    """Reconcile each finished match's last reported score with its goal events, with a verdict and ``finished_at``."""
    score_report = struct("record_no", "home_score", "away_score", "event_time")
    goal_counts = (
        events.filter(col("event_type").isin("GOAL_SCORED", "MATCH_FINISHED"))
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            F.max(when(col("event_type") == "MATCH_FINISHED", score_report)).alias(
                "finish"
            ),
            count_if(is_home_event("GOAL_SCORED")).alias("counted_home"),
            count_if(is_away_event("GOAL_SCORED")).alias("counted_away"),
            _count_events("GOAL_SCORED").alias("goals"),
        )
    )
    verdict = expr(
        """CASE WHEN home_team_id IS NULL OR away_team_id IS NULL THEN 'no_teams'
                WHEN reported_home IS NULL OR reported_away IS NULL THEN 'no_score'
                WHEN counted_home = reported_home AND counted_away = reported_away AND unassigned_goals = 0
                    THEN 'agrees'
                ELSE 'differs' END"""
    )
    return (
        goal_counts.filter("finish IS NOT NULL")
        .selectExpr(
            *_MATCH_COLUMNS,
            "finish.home_score AS reported_home",
            "finish.away_score AS reported_away",
            "counted_home",
            "counted_away",
            "goals - counted_home - counted_away AS unassigned_goals",
            "finish.event_time AS finished_at",
        )
        .withColumn("verdict", verdict)
        .drop("home_team_id", "away_team_id")
    )


def top_scorers(
    events: DataFrame, archive_players: DataFrame, places: int = 3
) -> DataFrame:
    """Return each tournament's top scorers, ranked by goals and then assists, including ties."""
    contributions = expr(
        "stack(2, player_id, 1, 0, related_player_id, 0, 1) AS (player_id, goals, assists)"
    )
    rank_window = Window.partitionBy("tournament_id").orderBy(
        desc("goals"), desc("assists")
    )
    ranked = (
        events.filter("event_type = 'GOAL_SCORED' AND tournament_id IS NOT NULL")
        .select("tournament_id", contributions)
        .filter("player_id IS NOT NULL")
        .groupBy("tournament_id", "player_id")
        .agg(F.sum("goals").alias("goals"), F.sum("assists").alias("assists"))
        .filter("goals > 0")
        .withColumn("scorer_rank", rank().over(rank_window))
        .filter(col("scorer_rank") <= places)
    )
    player_names = latest_records(archive_players, "player_id").select(
        "player_id", "family_name"
    )
    return skew_aware_join(ranked, player_names, ["player_id"]).select(
        "tournament_id",
        "player_id",
        "family_name",
        "goals",
        "assists",
        col("scorer_rank").cast("long"),
    )


def find_rest_violations(fixtures: DataFrame, min_rest_hours: int = 72) -> DataFrame:
    """Find fixtures in the raw fixture feed that start too soon after a team's previous one in the same tournament."""
    appearances = (
        current_fixtures(fixtures)
        .filter(
            col("status").isNull()
            | ~normalize_code("status").isin("POSTPONED", "CANCELLED")
        )
        .select(
            explode(array_distinct(array("home_team_id", "away_team_id"))).alias(
                "team_id"
            ),
            "match_id",
            "tournament_id",
            unix_seconds(parse_instant("match_date")).alias("kick_off"),
        )
        .filter("team_id <> '' AND tournament_id IS NOT NULL AND kick_off IS NOT NULL")
    )
    measures = {"before": running.last_n(struct("match_id", "kick_off"), 1)}
    return (
        running.with_running(
            appearances,
            ["team_id", "tournament_id"],
            ["kick_off", "match_id"],
            measures,
            include_current=False,
        )
        .selectExpr(
            "team_id",
            "match_id",
            "tournament_id",
            "get(before, 0).match_id AS previous_match_id",
            "(kick_off - get(before, 0).kick_off) div 60 AS rest_minutes",
        )
        .filter(col("rest_minutes") < min_rest_hours * 60)
    )
