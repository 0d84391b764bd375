"""Data quality checks on the log and the model. Each returns its violations, so a passing check returns no rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.text import ColumnOrName, has_text, strip
from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.operators.feeds.envelope import event_id
from touchline.operators.model.payloads import with_readable_flag
from touchline.operators.model.standings import STANDING_KEY, explode_group_match_sides
from touchline.operators.quality.profiles import compute_event_counts
from touchline.vocabulary import (
    CANONICAL_STATUSES,
    EVENT_TYPES,
    IN_MATCH_TYPES,
    NORMALIZATION_STEPS,
    PROVIDERS,
    id_prefix,
)

LOG_CHECKS = (
    "event_id_unique",
    "event_type_valid",
    "match_id_present_for_match_events",
    "team_id_exists_when_needed",
)
MODEL_CHECKS = (
    "match_has_two_different_teams",
    "scores_non_negative",
    "points_formula_correct",
    "goal_difference_correct",
    "finished_group_match_contributes_two_team_rows",
    "group_not_mixed_across_tournament_years",
)
PROVIDER_CHECKS = (
    "api_matches_have_source_name",
    "api_matches_have_source_entity_id",
    "api_matches_have_canonical_status",
    "api_finished_matches_have_non_negative_scores",
    "api_team_ids_are_source_prefixed",
    "api_match_ids_are_source_prefixed",
)
RUN_CHECK = "api_normalization_did_not_fail_pipeline"


def _apply_row_checks(
    df: DataFrame, failure_conditions: Mapping[str, Column], *id_columns: ColumnOrName
) -> DataFrame:
    """Apply several row-level checks in one scan, returning one row per input row and failed check."""
    failed_checks = array(
        *[when(condition, name) for name, condition in failure_conditions.items()]
    )
    return df.select(explode(failed_checks).alias("check_name"), *id_columns).filter(
        "check_name IS NOT NULL"
    )


def _with_check_name(check_name: str, violations: DataFrame) -> DataFrame:
    return violations.select(lit(check_name).alias("check_name"), "*")


def _count_by_offender(df: DataFrame, key_column: str) -> DataFrame:
    return df.groupBy(col(key_column).alias("offender")).agg(
        count("*").alias("row_count")
    )


def _has_negative_score() -> Column:
    return expr(
        "home_score IS NOT NULL AND away_score IS NOT NULL AND least(home_score, away_score) < 0"
    )


def find_log_violations(
    log: DataFrame,
    match_events: DataFrame,
    teams: DataFrame,
    event_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the violations of ``LOG_CHECKS``, each with its number of affected rows.

    ``event_counts`` is the output of ``compute_event_counts`` for the log, if already computed.
    """
    duplicates = (
        compute_event_counts(log) if event_counts is None else event_counts
    ).filter("is_repeated")
    referenced_teams = _count_by_offender(
        match_events.filter("team_id IS NOT NULL"), "team_id"
    )
    known_teams = teams.select(col("team_id").alias("offender"))
    violations_by_check = {
        "event_id_unique": duplicates.select(
            col("repeated_id").alias("offender"), "row_count"
        ),
        "event_type_valid": _count_by_offender(
            log.filter(_is_null_or_not_in("event_type", EVENT_TYPES)), "event_type"
        ),
        "match_id_present_for_match_events": _count_by_offender(
            match_events.filter("match_id IS NULL"), "event_id"
        ),
        "team_id_exists_when_needed": referenced_teams.join(
            known_teams, "offender", "left_anti"
        ),
    }
    return union_all(
        _with_check_name(name, violations)
        for name, violations in violations_by_check.items()
    )


def _is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed)


def find_model_violations(
    matches: DataFrame, standings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the matches, standings rows and groups that fail ``MODEL_CHECKS``. Inapplicable key columns are null."""
    match_failure_conditions = {
        "match_has_two_different_teams": col("home_team_id") == col("away_team_id"),
        "scores_non_negative": _has_negative_score(),
    }
    expected_points = (
        col("wins") * rules.points_for_win
        + col("draws") * rules.points_for_draw
        + col("losses") * rules.points_for_loss
    )
    standing_failure_conditions = {
        "points_formula_correct": ~col("points").eqNullSafe(expected_points),
        "goal_difference_correct": expr(
            "NOT goal_difference <=> goals_for - goals_against"
        ),
    }
    standing_keys = standings.select(*STANDING_KEY, lit(True).alias("listed"))
    uncounted_matches = (
        skew_aware_join(
            explode_group_match_sides(matches).filter("played"),
            standing_keys,
            STANDING_KEY,
        )
        .filter("listed IS NULL OR team_id = opponent_id")
        .select("match_id")
        .distinct()
    )
    multi_year_groups = (
        standings.groupBy("tournament_id", "group_id")
        .agg((F.min("competition_year") < F.max("competition_year")).alias("mixed"))
        .filter("mixed")
        .drop("mixed")
    )
    return union_all(
        [
            _apply_row_checks(matches, match_failure_conditions, "match_id"),
            _apply_row_checks(standings, standing_failure_conditions, *STANDING_KEY),
            _with_check_name(
                "finished_group_match_contributes_two_team_rows", uncounted_matches
            ),
            _with_check_name(
                "group_not_mixed_across_tournament_years", multi_year_groups
            ),
        ]
    )


def find_provider_violations(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the matches and teams that fail ``PROVIDER_CHECKS``, with their source and, for matches, their status."""
    source = col("source_name")
    from_provider = source.isin(*PROVIDERS)
    match_id_provider = _provider_from_id_prefix("match_id", "MATCH")
    match_failure_conditions = {
        "api_matches_have_source_name": match_id_provider.isNotNull()
        & ~match_id_provider.eqNullSafe(source),
        "api_matches_have_source_entity_id": from_provider
        & ~has_text(strip("source_entity_id")),
        "api_matches_have_canonical_status": from_provider
        & _is_null_or_not_in("status", CANONICAL_STATUSES),
        "api_finished_matches_have_non_negative_scores": (
            from_provider & (col("status") == "FINISHED") & _has_negative_score()
        ),
        "api_match_ids_are_source_prefixed": from_provider
        & ~match_id_provider.eqNullSafe(source),
    }
    team_failure_conditions = {
        "api_team_ids_are_source_prefixed": from_provider
        & ~_provider_from_id_prefix("team_id", "TEAM").eqNullSafe(source)
    }
    return union_all(
        [
            _apply_row_checks(
                matches,
                match_failure_conditions,
                col("match_id").alias("entity_id"),
                "source_name",
                "status",
            ),
            _apply_row_checks(
                teams,
                team_failure_conditions,
                col("team_id").alias("entity_id"),
                "source_name",
            ),
        ]
    )


def _provider_from_id_prefix(id_column: str, entity_type: str) -> Column:
    """Return the provider whose prefix matches the id, or null if none does."""
    return coalesce(
        *[
            when(col(id_column).startswith(id_prefix(name, entity_type)), name)
            for name in PROVIDERS
        ]
    )


def check_normalization_runs(runs: DataFrame) -> DataFrame:
    """Check that each batch recorded both normalization steps with no failed attempts, even ones later retried."""
    required_steps = list(NORMALIZATION_STEPS.values())
    is_required_step = col("source_name").isin(required_steps)
    return (
        runs.groupBy("batch_id")
        .agg(
            count_distinct(when(is_required_step, col("source_name"))).alias(
                "steps_recorded"
            ),
            count_if(is_required_step & (col("status") == "failed")).alias(
                "failed_attempts"
            ),
        )
        .withColumn(
            "passed",
            (col("steps_recorded") == len(required_steps))
            & (col("failed_attempts") == 0),
        )
    )


def validated_log(log: DataFrame, teams: DataFrame) -> DataFrame:
    """Recompute ``is_valid`` and ``error_reason`` for every log row. Duplicates are not treated as errors."""
    is_match_event = col("event_type").isin(*IN_MATCH_TYPES)
    expected_id = event_id(col("source_name"), col("event_type"), col("entity_id"))
    error_reason = (
        when(~col("readable"), "bad_payload")
        .when(_is_null_or_not_in("event_type", EVENT_TYPES), "bad_event_type")
        .when(col("event_id") != expected_id, "bad_event_id")
        .when(is_match_event & col("match_id").isNull(), "missing_match_id")
        .when(
            is_match_event & col("team_id").isNotNull() & col("registered").isNull(),
            "unknown_team",
        )
    )
    return (
        skew_aware_join(
            with_readable_flag(log),
            teams.select("team_id", lit(True).alias("registered")),
            ["team_id"],
        )
        .withColumn("error_reason", error_reason)
        .withColumn("is_valid", col("error_reason").isNull())
        .select(*log.columns)
    )
