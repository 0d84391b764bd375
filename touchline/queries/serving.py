"""Serving queries computed directly from the stored event log.

Every call replays the log. Applications that query frequently should read a completed build via ``plans.lookups``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators import serving
from touchline.operators.model import marts, standings
from touchline.operators.serving import FilterValue
from touchline.plans.lookups import FILTER_COLUMNS
from touchline.queries import model
from touchline.sources.scratch import checkpoint


def tournament_catalog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tournament with its source, match counts, date range and groups."""
    return serving.build_tournament_catalog(model.fact_match(spark, data_dir, rules))


def tournament_options(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tournaments that a user can select, newest first."""
    return serving.tournament_options(model.fact_match(spark, data_dir, rules))


def tournament_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the standings rows, groups and teams of each tournament that has standings."""
    return serving.tournament_summary(model.group_standings(spark, data_dir, rules))


def tournament_overview(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the matches, standings rows, groups and teams of every tournament."""
    matches = checkpoint(model.fact_match(spark, data_dir, rules))
    standings_df = standings.group_standings(
        matches, model.dim_team(spark, data_dir, rules), rules
    )
    return serving.build_tournament_overview(matches, standings_df)


def matches_by_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count matches by tournament and status."""
    return serving.matches_by_status(model.fact_match(spark, data_dir, rules))


def standings_listing(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    **filters: FilterValue
) -> DataFrame:
    """List standings, optionally filtered by columns such as ``tournament_id``, ``competition_year`` or ``group_id``."""
    return serving.standings_listing(
        model.group_standings(spark, data_dir, rules), **filters
    )


def match_listing(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    team_id: str | None = None,
    **filters: FilterValue
) -> DataFrame:
    """List matches with optional filters. ``team_id`` filters on either the home or the away team."""
    return serving.match_listing(
        model.mart_match_center(spark, data_dir, rules), team_id, **filters
    )


def match_detail(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, *, match_id: str
) -> DataFrame:
    """Look up a single match by ID."""
    return serving.get_match_detail(
        model.mart_match_center(spark, data_dir, rules), match_id
    )


def team_listing(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    **filters: FilterValue
) -> DataFrame:
    """List each team's performance per tournament, with its metadata and leaderboard rank."""
    teams = checkpoint(model.dim_team(spark, data_dir, rules))
    standings_df = standings.group_standings(
        model.fact_match(spark, data_dir, rules), teams, rules
    )
    return serving.list_teams(marts.team_performance(standings_df), teams, **filters)


def team_leaderboard(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    **filters: FilterValue
) -> DataFrame:
    """Rank each tournament's teams by group-stage performance, best first."""
    return serving.build_team_leaderboard(
        model.mart_team_performance(spark, data_dir, rules), **filters
    )


def team_detail(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    team_id: str | None = None,
) -> DataFrame:
    """Return the match count and per-tournament performance of every registered team, or only ``team_id`` if given."""
    teams = checkpoint(model.dim_team(spark, data_dir, rules))
    matches = checkpoint(model.fact_match(spark, data_dir, rules))
    performance = marts.team_performance(
        standings.group_standings(matches, teams, rules)
    )
    return serving.get_team_detail(teams, performance, matches, team_id)


def filter_options(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = FILTER_COLUMNS,
) -> DataFrame:
    """Return the available filter values per tournament. Teams are joined only if a team name column is requested."""
    match_query = (
        model.mart_match_center
        if {"home_team_name", "away_team_name"} & set(columns)
        else model.fact_match
    )
    return serving.filter_options(match_query(spark, data_dir, rules), columns)
