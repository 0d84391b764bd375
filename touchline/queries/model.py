"""Queries that build the data model by replaying the stored event log."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from touchline.config import DEFAULT_RULES, Batch, Rules
from touchline.operators.core.relational import union_all
from touchline.operators.model import (
    marts,
    matches,
    players,
    qualification,
    standings,
    teams,
)
from touchline.operators.model.derived_events import qualification_events
from touchline.operators.model.standings import STANDING_KEY, TOURNAMENT_KEY
from touchline.plans import stages
from touchline.plans.incremental import IncrementalModel, update_standings
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import checkpoint
from touchline.sources.tables import read_table

_CANONICAL_KEYS = {
    "dim_team": "team_id",
    "dim_player": "player_id",
    "fact_match": "match_id",
    "fact_match_event": "event_id",
}
_MART_GOAL_EXPRS = {
    "mart_group_standings": "goals_for",
    "mart_match_center": "coalesce(home_score, 0L) + coalesce(away_score, 0L)",
    "mart_team_performance": "goals_for",
}


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _compute_standings_from_log(event_log: DataFrame, rules: Rules) -> DataFrame:
    return standings.group_standings(
        matches.fact_match(event_log, rules), teams.dim_team(event_log, rules), rules
    )


def dim_team(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per team, taken from its highest-priority registration."""
    return teams.dim_team(_log(spark, data_dir), rules)


def dim_team_history(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every version of each team record with its validity period (SCD Type 2)."""
    return teams.build_dim_team_history(_log(spark, data_dir), rules)


def dim_player(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per player, including unregistered players who only appear in match events."""
    return players.dim_player(_log(spark, data_dir), rules)


def fact_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per match, merged column by column from all sources."""
    return matches.fact_match(_log(spark, data_dir), rules)


def fact_match_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's in-match events as a typed table in timeline order, and return it."""
    return stages.write_match_events(
        _log(spark, data_dir), OutputFolder(spark, output_dir)
    )


def group_stage_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the matches used to compute standings, with a flag for whether each counts as played."""
    return standings.filter_group_matches(fact_match(spark, data_dir, rules))


def group_standings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ranked standings for every group in every tournament."""
    return _compute_standings_from_log(_log(spark, data_dir), rules)


def mart_match_center(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all matches enriched with team names."""
    return marts.match_center(
        fact_match(spark, data_dir, rules), dim_team(spark, data_dir, rules)
    )


def mart_team_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each team's group-stage performance per tournament."""
    return marts.team_performance(group_standings(spark, data_dir, rules))


def standings_by_match_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each group's cumulative standings after every match day."""
    return standings.compute_standings_by_match_day(
        fact_match(spark, data_dir, rules), dim_team(spark, data_dir, rules), rules
    )


def standings_full_tiebreak(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each group using head-to-head results and fair-play points as additional tiebreakers."""
    group_matches = checkpoint(group_stage_matches(spark, data_dir, rules))
    standings_df = checkpoint(
        standings.group_standings(
            group_matches, dim_team(spark, data_dir, rules), rules
        )
    )
    return qualification.rank_with_tiebreakers(
        standings_df,
        group_matches,
        matches.fact_match_event(_log(spark, data_dir)),
        rules,
    )


def third_place_ranking(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each tournament's third-placed teams and flag those that advance to the knockout stage."""
    return qualification.rank_third_place_teams(
        group_standings(spark, data_dir, rules), rules
    )


def qualification_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify teams as qualified, eliminated or in contention, and write an event for each decided outcome."""
    group_matches = checkpoint(group_stage_matches(spark, data_dir, rules))
    standings_df = standings.group_standings(
        group_matches, dim_team(spark, data_dir, rules), rules
    )
    outlook = checkpoint(
        qualification.compute_qualification_outlook(standings_df, group_matches, rules)
    )
    OutputFolder(spark, output_dir).write(
        "qualification_events", qualification_events(outlook, Batch.now())
    )
    return outlook


def standings_change_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    since: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Store standings from events ingested before ``since``, update them from the full log, and return the changes."""
    event_log = _log(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    standings_table = KeyedTable(
        spark, outputs.path("replayed_standings"), STANDING_KEY
    )
    standings_table.replace(
        _compute_standings_from_log(
            event_log.filter(col("ingestion_timestamp") < since), rules
        )
    )
    return update_standings(
        standings_table,
        _compute_standings_from_log(event_log, rules),
        outputs,
        Batch.now(),
    ).selectExpr(
        *STANDING_KEY,
        "change",
        "old.points AS old_points",
        "old.rank_in_group AS old_rank",
        "new.points AS new_points",
        "new.rank_in_group AS new_rank",
    )


def fact_match_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cutoffs: Sequence[datetime] = (
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(2025, 7, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Incrementally merge the event log into a stored match table, one period at a time, and return the table."""
    model = IncrementalModel(OutputFolder(spark, output_dir), rules)
    model.merge_matches_by_period(_log(spark, data_dir), cutoffs)
    return model.matches.read().drop("evidence")


def build_canonical_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the four canonical tables and return row and distinct key counts by table and source."""
    outputs = OutputFolder(spark, output_dir, {"event_log": _log(spark, data_dir)})
    stages.build_canonical_model(outputs, rules)
    keys_df = union_all(
        outputs.read(table_name).select(
            lit(table_name).alias("table_name"),
            "source_name",
            col(key_col).alias("key"),
        )
        for table_name, key_col in _CANONICAL_KEYS.items()
    )
    return keys_df.groupBy("table_name", "source_name").agg(
        count("*").alias("row_count"), count_distinct("key").alias("distinct_keys")
    )


def build_tournament_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the standings and the qualification status, and return the status."""
    inputs = {
        "fact_match": fact_match(spark, data_dir, rules),
        "dim_team": dim_team(spark, data_dir, rules),
    }
    outputs = OutputFolder(spark, output_dir, inputs)
    stages.build_tournament_state(outputs, rules)
    return outputs.read("state_qualification_status")


def build_analytics_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the three marts and return row counts and goal totals by mart and tournament."""
    outputs = OutputFolder(
        spark, output_dir, stages.replay_log(_log(spark, data_dir), rules)
    )
    stages.build_marts(outputs)
    goals_df = union_all(
        outputs.read(mart_name).select(
            lit(mart_name).alias("mart_name"),
            *TOURNAMENT_KEY,
            expr(goals_expr).alias("goals"),
        )
        for mart_name, goals_expr in _MART_GOAL_EXPRS.items()
    )
    return goals_df.groupBy("mart_name", *TOURNAMENT_KEY).agg(
        count("*").alias("row_count"), F.sum("goals").alias("goals")
    )
