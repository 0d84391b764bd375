"""Explicit schemas for the inputs and the model. No job relies on schema inference from text."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Extra column on file-based feeds. Holds a record's full JSON when it has data that the declared columns do not capture.
WHOLE_RECORD = "whole_record"


def make_struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


FEED_TEAMS = make_struct(
    record_no=LONG,
    team_id=STRING,
    team_name=STRING,
    country_code=STRING,
    confederation=STRING,
    group_id=STRING,
    is_host=BOOLEAN,
    source_timestamp=STRING,
    received_at=TIMESTAMP,
)

FEED_FIXTURES = make_struct(
    record_no=LONG,
    match_id=STRING,
    tournament_id=STRING,
    competition_name=STRING,
    competition_year=INT,
    home_team_id=STRING,
    away_team_id=STRING,
    stadium=STRING,
    host_city=STRING,
    stage=STRING,
    group_id=STRING,
    match_date=STRING,
    status=STRING,
    source_timestamp=STRING,
    received_at=TIMESTAMP,
)

FEED_MATCH_EVENTS = make_struct(
    record_no=LONG,
    source_event_id=STRING,
    match_id=STRING,
    event_type=STRING,
    event_minute=INT,
    team_id=STRING,
    player_id=STRING,
    related_player_id=STRING,
    event_detail=STRING,
    home_score=INT,
    away_score=INT,
    winner_team_id=STRING,
    source_timestamp=STRING,
    received_at=TIMESTAMP,
)

LANDED_DOCUMENTS = make_struct(
    doc_id=LONG,
    source_name=STRING,
    dataset=STRING,
    doc_kind=STRING,
    file_path=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

ARCHIVE_TEAMS = make_struct(
    key_id=LONG,
    team_id=STRING,
    team_name=STRING,
    team_code=STRING,
    federation_name=STRING,
    confederation_code=STRING,
)

ARCHIVE_PLAYERS = make_struct(
    key_id=LONG,
    player_id=STRING,
    given_name=STRING,
    family_name=STRING,
    birth_date=STRING,
    goal_keeper=INT,
    defender=INT,
    midfielder=INT,
    forward=INT,
)

ARCHIVE_MATCHES = make_struct(
    key_id=LONG,
    match_id=STRING,
    tournament_id=STRING,
    tournament_name=STRING,
    stage_name=STRING,
    group_name=STRING,
    match_date=STRING,
    stadium_name=STRING,
    city_name=STRING,
    home_team_id=STRING,
    home_team_code=STRING,
    away_team_id=STRING,
    away_team_code=STRING,
    score=STRING,
    home_team_score=INT,
    away_team_score=INT,
)

EVENT_LOG = make_struct(
    event_id=STRING,
    source_name=STRING,
    event_type=STRING,
    entity_type=STRING,
    entity_id=STRING,
    match_id=STRING,
    team_id=STRING,
    player_id=STRING,
    payload_json=STRING,
    source_timestamp=STRING,
    ingestion_timestamp=TIMESTAMP,
    batch_id=STRING,
    schema_version=STRING,
    is_valid=BOOLEAN,
    error_reason=STRING,
)

INGESTION_RUNS = make_struct(
    run_id=STRING,
    batch_id=STRING,
    source_name=STRING,
    status=STRING,
    record_count=LONG,
    output_path=STRING,
    detail=STRING,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
)

DIM_TEAM = make_struct(
    team_id=STRING,
    team_name=STRING,
    country_code=STRING,
    confederation=STRING,
    group_id=STRING,
    is_host=BOOLEAN,
    source_name=STRING,
    source_entity_id=STRING,
)

DIM_PLAYER = make_struct(
    player_id=STRING,
    player_name=STRING,
    team_id=STRING,
    position=STRING,
    shirt_number=INT,
    birth_date=STRING,
    club=STRING,
    source_name=STRING,
    source_entity_id=STRING,
)

FACT_MATCH = make_struct(
    match_id=STRING,
    tournament_id=STRING,
    competition_name=STRING,
    competition_year=INT,
    home_team_id=STRING,
    away_team_id=STRING,
    home_team_name=STRING,
    away_team_name=STRING,
    stadium=STRING,
    host_city=STRING,
    stage=STRING,
    group_id=STRING,
    match_date=STRING,
    status=STRING,
    home_score=INT,
    away_score=INT,
    winner_team_id=STRING,
    source_name=STRING,
    source_entity_id=STRING,
)

FACT_MATCH_EVENT = make_struct(
    event_id=STRING,
    match_id=STRING,
    event_minute=INT,
    event_type=STRING,
    team_id=STRING,
    player_id=STRING,
    player_name=STRING,
    related_player_id=STRING,
    related_player_name=STRING,
    event_detail=STRING,
    source_name=STRING,
    source_entity_id=STRING,
)

GROUP_STANDINGS = make_struct(
    tournament_id=STRING,
    competition_year=INT,
    group_id=STRING,
    team_id=STRING,
    team_name=STRING,
    matches_played=LONG,
    wins=LONG,
    draws=LONG,
    losses=LONG,
    goals_for=LONG,
    goals_against=LONG,
    goal_difference=LONG,
    points=LONG,
    rank_in_group=LONG,
)

SOURCE_CONTRIBUTION = make_struct(
    source_name=STRING,
    teams_count=LONG,
    matches_count=LONG,
    match_events_count=LONG,
    finished_matches_count=LONG,
    scheduled_matches_count=LONG,
    live_matches_count=LONG,
    event_log_count=LONG,
)
