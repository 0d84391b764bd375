"""Queries for live matches, historical records, team identity resolution and brackets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, Batch, Rules
from touchline.operators.analytics import brackets, identity, live, records, seeding
from touchline.operators.core.relational import union_all
from touchline.operators.feeds import archive
from touchline.operators.model.derived_events import bracket_events
from touchline.queries import feeds, model
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import read_table, read_tables

_EVENT_AND_KNOCKOUT_LOGS = ("event_log", "knockout_log")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.clean_results(read_table(spark, data_dir, "archive_matches"))


def _load_bracket_matches(
    spark: SparkSession, data_dir: str, logs: Sequence[str], rules: Rules
) -> DataFrame:
    event_log = union_all(read_tables(spark, data_dir, *logs))
    return brackets.bracket_matches(
        event_log, read_table(spark, data_dir, "landed_documents"), rules
    )


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's live events in order, with the running score."""
    return live.match_timeline(feeds.current_match_events(spark, data_dir))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported final score against the match's goal events."""
    return live.score_reconciliation(feeds.current_match_events(spark, data_dir)).drop(
        "finished_at"
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament's top three scorers, with their assists and names."""
    return live.top_scorers(
        feeds.current_match_events(spark, data_dir),
        read_table(spark, data_dir, "archive_players"),
    )


def fixture_rest_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures that give a team less than three days of rest."""
    return live.find_rest_violations(read_table(spark, data_dir, "feed_fixtures"))


def all_time_table(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all-time records per team, with confederation subtotals and a grand total."""
    return records.all_time_table(
        _results(spark, data_dir), read_table(spark, data_dir, "archive_teams"), rules
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return records.head_to_head(_results(spark, data_dir))


def team_form(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each team's recent points, rest period and unbeaten streak before each match."""
    return records.team_form(_results(spark, data_dir), rules)


def team_identity_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mapping from source team ids to canonical team ids."""
    identity_map = identity.build_identity_map(read_table(spark, data_dir, "event_log"))
    return OutputFolder(spark, output_dir).write("team_identity_map", identity_map)


def similar_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ only by a typo or an accent."""
    return identity.find_similar_names(read_table(spark, data_dir, "event_log"))


def cross_source_match_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Link matches that two sources list under different ids, and flag whether their scores agree."""
    identity_map = identity.build_identity_map(read_table(spark, data_dir, "event_log"))
    return identity.match_links(model.fact_match(spark, data_dir, rules), identity_map)


def unified_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return matches deduplicated across sources, with canonical team ids and the source match ids."""
    identity_map = identity.build_identity_map(read_table(spark, data_dir, "event_log"))
    unified_df = identity.unify_matches(
        model.fact_match(spark, data_dir, rules), identity_map, rules
    )
    return OutputFolder(spark, output_dir).write("unified_matches", unified_df)


def bracket_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all later knockout matches reachable by the winner of each scheduled match."""
    return brackets.winner_paths(feeds.schedule_match_events(spark, data_dir))


def bracket_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tournament's numbered fixtures and all known results from the logs, schedules and providers."""
    return _load_bracket_matches(spark, data_dir, _EVENT_AND_KNOCKOUT_LOGS, rules).drop(
        "stage", "match_date"
    )


def knockout_seeding(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign group qualifiers to knockout slots. A third-placed team can only fill a slot that lists its group."""
    matches = _load_bracket_matches(spark, data_dir, _EVENT_AND_KNOCKOUT_LOGS, rules)
    return seeding.knockout_seeding(
        matches, model.dim_team(spark, data_dir, rules), rules
    )


def bracket_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    logs: Sequence[str] = ("event_log",),
) -> DataFrame:
    """Write and return each knockout slot with its qualified team, and write a BRACKET_UPDATED event per filled slot.

    Covers the tournaments in the tables named in ``logs`` and in the landed documents.
    """
    matches = _load_bracket_matches(spark, data_dir, logs, rules)
    slots = brackets.bracket_state(
        matches, model.dim_team(spark, data_dir, rules), rules
    )
    outputs = OutputFolder(spark, output_dir)
    stored_slots = outputs.write("bracket_state", slots)
    outputs.write("bracket_events", bracket_events(stored_slots, Batch.now()))
    return stored_slots


def knockout_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``bracket_state`` including the knockout log, whose numbered fixtures propagate winners to the final."""
    return bracket_state(spark, data_dir, output_dir, rules, _EVENT_AND_KNOCKOUT_LOGS)


def tournament_honours(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    final_stages: Sequence[str] = brackets.FINAL_STAGES,
    third_place_stages: Sequence[str] = brackets.THIRD_PLACE_STAGES,
) -> DataFrame:
    """Return each tournament's top four placings, where determined by its final and third-place match."""
    matches = _load_bracket_matches(spark, data_dir, _EVENT_AND_KNOCKOUT_LOGS, rules)
    teams = model.dim_team(spark, data_dir, rules)
    return brackets.honours(matches, teams, rules, final_stages, third_place_stages)
