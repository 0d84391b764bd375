"""Historical team records, computed from the archive's cleaned results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
    max_by,
    struct,
    when,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import points_earned
from touchline.functions.text import empty_to_null
from touchline.operators.core import running
from touchline.operators.feeds.archive import latest_records
from touchline.operators.model.matches import explode_match_sides
from touchline.operators.model.standings import STANDINGS_METRICS, standings_aggregates

_FORM_MATCHES = 5


def all_time_table(
    results: DataFrame, archive_teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up results from all stages at three levels: ``team``, ``confederation`` and ``all``."""
    confederations = latest_records(archive_teams, "team_id").select(
        "team_id", empty_to_null("confederation_code").alias("confederation")
    )
    level = (
        when(grouping("confederation") == 1, "all")
        .when(grouping("team_id") == 1, "confederation")
        .otherwise("team")
    )
    return (
        explode_match_sides(results)
        .groupBy("team_id")
        .agg(*standings_aggregates(rules))
        .join(confederations, "team_id", "left")
        .fillna({"confederation": "UNKNOWN"})
        .rollup("confederation", "team_id")
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in STANDINGS_METRICS]
        )
        .select("level", "confederation", "team_id", *STANDINGS_METRICS)
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of teams that have met, with the smaller id as ``team_a``."""
    scored = col("scored")
    conceded = col("conceded")
    return (
        explode_match_sides(results)
        .filter("team_id < opponent_id")
        .groupBy(col("team_id").alias("team_a"), col("opponent_id").alias("team_b"))
        .agg(
            count("*").alias("meetings"),
            count_if(scored > conceded).alias("a_wins"),
            count_if(scored == conceded).alias("draws"),
            count_if(scored < conceded).alias("b_wins"),
            F.sum(scored).alias("a_goals"),
            F.sum(conceded).alias("b_goals"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            max_by("match_id", struct("match_date", "match_id")).alias("last_match_id"),
        )
    )


def team_form(results: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each team's form going into each match, using only its earlier matches, across tournaments."""
    sides = explode_match_sides(results).select(
        "team_id",
        "match_id",
        "match_date",
        points_earned(rules).alias("points"),
        expr("scored - conceded AS margin"),
    )
    measures = {
        "earlier_matches": running.total(lit(1)),
        "recent": running.last_n(
            struct("match_date", "points", "margin"), _FORM_MATCHES
        ),
        "unbeaten_run": running.streak(col("margin") >= 0),
    }
    form = running.with_running(
        sides, ["team_id"], ["match_date", "match_id"], measures, include_current=False
    )
    return form.selectExpr(
        "team_id",
        "match_id",
        "earlier_matches",
        "aggregate(recent.points, 0L, (total, points) -> total + points) AS points_last_5",
        "aggregate(recent.margin, 0L, (total, margin) -> total + margin) AS goal_difference_last_5",
        "datediff(match_date, try_element_at(recent, -1).match_date) AS rest_days",
        "unbeaten_run",
    )
