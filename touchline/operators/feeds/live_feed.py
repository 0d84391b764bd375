"""Normalize the live feed's team registrations, fixtures and match events, including duplicates and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.json_values import (
    merge_json_objects,
    to_payload,
    explode_json_members,
)
from touchline.functions.text import has_text, translate_values, tidy_id
from touchline.functions.times import parse_instant
from touchline.operators.core.relational import (
    first_per_key,
    skew_aware_join,
    union_all,
)
from touchline.operators.feeds.envelope import wrap_in_envelope
from touchline.schemas import FEED_FIXTURES, FEED_MATCH_EVENTS, FEED_TEAMS, WHOLE_RECORD
from touchline.vocabulary import LIVE_FEED

_DELIVERY_COLUMNS = ("record_no", "received_at")
# Maps each entity type to its feed name and declared schema.
_FEEDS = {
    "TEAM": ("feed_teams", FEED_TEAMS),
    "MATCH": ("feed_fixtures", FEED_FIXTURES),
    "MATCH_EVENT": ("feed_match_events", FEED_MATCH_EVENTS),
}


def feed_events(
    teams: DataFrame,
    fixtures: DataFrame,
    match_events: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *extra_columns: str
) -> DataFrame:
    """Return one event per record of the three feeds, with its ``record_no``. Records without an id are included.

    ``extra_columns`` lists additional record columns to pass through.
    """
    if rules.fixture_defaults:
        fixtures = fixtures.fillna(dict(rules.fixture_defaults))
    return union_all(
        [
            _to_events(teams, "TEAM_REGISTERED", "TEAM", "team_id", *extra_columns),
            _to_events(
                fixtures, "MATCH_SCHEDULED", "MATCH", "match_id", *extra_columns
            ),
            in_match_events(match_events, *extra_columns),
        ]
    )


def in_match_events(match_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert only the match-event feed to events. The input may be a streaming DataFrame."""
    return _to_events(
        match_events,
        col("event_type"),
        "MATCH_EVENT",
        "source_event_id",
        *extra_columns,
    )


def _to_events(
    records: DataFrame,
    event_type: Column | str,
    entity_type: str,
    id_column: str,
    *extra_columns: str
) -> DataFrame:
    """Wrap records in the event envelope. The payload holds all declared fields plus any others in the raw record."""
    records = records.withColumn("source_name", lit(LIVE_FEED))
    payload = to_payload(
        name
        for name in records.columns
        if name not in (*_DELIVERY_COLUMNS, WHOLE_RECORD)
    )
    if WHOLE_RECORD in records.columns:
        merged_payload = merge_json_objects(
            payload, col(WHOLE_RECORD), ignoring=(*_DELIVERY_COLUMNS, "source_name")
        )
        payload = when(isnull(WHOLE_RECORD), payload).otherwise(merged_payload)
    return wrap_in_envelope(
        records,
        event_type=event_type,
        entity_type=entity_type,
        entity_id=col(id_column),
        payload=payload,
        source_time="source_timestamp",
        keep=["record_no", *extra_columns],
    )


def undeclared_fields(event_log: DataFrame) -> DataFrame:
    """Detect schema drift: return one row per logged feed record and top-level field that its schema does not declare.

    ``field_value`` is populated only for strings, integers and booleans.
    """
    feed_name = translate_values(
        col("entity_type"), {entity: name for entity, (name, _) in _FEEDS.items()}
    )
    declared_checks = [
        when(
            col("entity_type") == entity, col("key").isin("source_name", *schema.names)
        )
        for entity, (_, schema) in _FEEDS.items()
    ]
    include_value = col("value_type").isin("string", "boolean") | col("value").rlike(
        r"^-?\d+\z"
    )
    undeclared = explode_json_members(
        event_log.filter(col("source_name") == LIVE_FEED), "payload_json"
    ).filter(~coalesce(*declared_checks))
    return undeclared.select(
        feed_name.alias("feed_name"),
        "event_id",
        col("key").alias("field_name"),
        "value_type",
        when(include_value, col("value")).alias("field_value"),
    )


def current_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return the latest version of each fixture."""
    return first_per_key(
        fixtures.filter("match_id IS NOT NULL"), ["match_id"], desc("record_no")
    )


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Return each match's tournament, home team and away team ids from its latest fixture."""
    return current_fixtures(fixtures).select(
        "match_id", "tournament_id", "home_team_id", "away_team_id"
    )


def latest_versions(match_events: DataFrame) -> DataFrame:
    """Deduplicate match events, keeping each one's latest record unchanged so corrections supersede older versions."""
    return first_per_key(
        match_events.filter(has_text("source_event_id")),
        ["source_event_id"],
        desc("record_no"),
    )


def with_fixture_sides(latest_events: DataFrame, sides: DataFrame) -> DataFrame:
    """Normalize the ids of the latest event versions, parse their timestamps, and join to ``fixture_sides``."""
    normalized_ids = {
        name: tidy_id(name)
        for name in ("match_id", "team_id", "player_id", "related_player_id")
    }
    return skew_aware_join(
        latest_events.withColumns(normalized_ids).filter("match_id IS NOT NULL"),
        sides,
        ["match_id"],
    ).select(
        "source_event_id",
        "record_no",
        *sides.columns,
        "event_type",
        "event_minute",
        "team_id",
        "player_id",
        "related_player_id",
        "home_score",
        "away_score",
        parse_instant("source_timestamp").alias("event_time"),
    )


def current_match_events(match_events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the latest version of each match event with its fixture ids, dropping it if it has no match id."""
    return with_fixture_sides(latest_versions(match_events), fixture_sides(fixtures))
