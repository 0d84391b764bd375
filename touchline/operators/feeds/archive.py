"""Normalize teams, players and matches from the historical archive. Empty strings are treated as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    inline,
    least,
    lit,
    struct,
    when,
)

from touchline.functions.football import winner_by_score
from touchline.functions.json_values import to_payload
from touchline.functions.text import empty_to_null, null_text, strip
from touchline.functions.times import first_year, parse_date
from touchline.operators.core.relational import first_per_key, union_all
from touchline.operators.feeds.envelope import wrap_in_envelope, event_id
from touchline.vocabulary import ARCHIVE

# Position flag columns mapped to position names. The first flag that is set takes precedence.
_POSITIONS = {
    "goal_keeper": "Goalkeeper",
    "defender": "Defender",
    "midfielder": "Midfielder",
    "forward": "Forward",
}

# Match event fields: MATCH_SCHEDULED only, shared by both events, and MATCH_FINISHED only, respectively.
_FIXTURE_FIELDS = (
    "tournament_id",
    "competition_name",
    "competition_year",
    "home_team_id",
    "away_team_id",
    "stadium",
    "host_city",
    "stage",
    "group_id",
    "match_date",
    "status",
)
_RESULT_FIELDS = ("home_score", "away_score", "winner_team_id")
_FULL_TIME_FIELDS = ("event_minute", "event_detail")
_FULL_TIME_MINUTE = 90


def _nullify_empty_strings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def _team_records(teams_df: DataFrame) -> DataFrame:
    return _nullify_empty_strings(teams_df).select(
        "key_id",
        "team_id",
        "team_name",
        col("team_code").alias("country_code"),
        col("confederation_code").alias("confederation"),
    )


def _player_records(players_df: DataFrame) -> DataFrame:
    return _nullify_empty_strings(players_df).select(
        "key_id",
        "player_id",
        strip(concat_ws(" ", "given_name", "family_name")).alias("player_name"),
        coalesce(
            *[when(col(flag) == 1, position) for flag, position in _POSITIONS.items()]
        ).alias("position"),
        "birth_date",
    )


def _match_records(matches_df: DataFrame) -> DataFrame:
    """Explode each match into a scheduled and a finished event row, using a single scan."""
    match_id = col("match_id")
    scheduled_event = _event_kind("MATCH_SCHEDULED", "MATCH", match_id)
    finished_event = _event_kind(
        "MATCH_FINISHED", "MATCH_EVENT", concat(match_id, lit("-finished"))
    )
    return (
        _nullify_empty_strings(matches_df)
        .withColumnsRenamed(
            {
                "tournament_name": "competition_name",
                "stage_name": "stage",
                "group_name": "group_id",
                "stadium_name": "stadium",
                "city_name": "host_city",
                "score": "event_detail",
                "home_team_score": "home_score",
                "away_team_score": "away_score",
            }
        )
        .withColumns(
            {
                "competition_year": first_year("competition_name", "tournament_id"),
                "home_team_id": coalesce("home_team_code", "home_team_id"),
                "away_team_id": coalesce("away_team_code", "away_team_id"),
                "status": lit("FINISHED"),
                "event_minute": lit(_FULL_TIME_MINUTE),
            }
        )
        .select(
            "*",
            winner_by_score().alias("winner_team_id"),
            inline(array(scheduled_event, finished_event)),
        )
    )


def _event_kind(event_type: str, entity_type: str, entity_id: Column) -> Column:
    return struct(
        lit(event_type).alias("event_type"),
        lit(entity_type).alias("entity_type"),
        entity_id.alias("entity_id"),
    )


def registration_events(teams_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return a registration event, as typed columns, for each team and player that has an id."""

    def to_registrations(
        records_df: DataFrame, entity_type: str, id_col: str
    ) -> DataFrame:
        return records_df.dropna(subset=[id_col]).select(
            lit(entity_type).alias("entity_type"),
            "key_id",
            event_id(ARCHIVE, f"{entity_type}_REGISTERED", col(id_col)).alias(
                "event_id"
            ),
            *records_df.drop("key_id").columns,
        )

    return union_all(
        [
            to_registrations(_team_records(teams_df), "TEAM", "team_id"),
            to_registrations(_player_records(players_df), "PLAYER", "player_id"),
        ]
    )


def match_events(matches_df: DataFrame) -> DataFrame:
    """Return the scheduled and finished events, as typed columns, for each match that has an id."""
    is_scheduled = col("event_type") == "MATCH_SCHEDULED"
    return _match_records(matches_df.filter("match_id <> ''")).select(
        "key_id",
        "event_type",
        event_id(ARCHIVE, col("event_type"), col("entity_id")).alias("event_id"),
        "entity_type",
        "match_id",
        *[when(is_scheduled, col(name)).alias(name) for name in _FIXTURE_FIELDS],
        *_RESULT_FIELDS,
        *[when(~is_scheduled, col(name)).alias(name) for name in _FULL_TIME_FIELDS],
    )


def archive_events(
    teams_df: DataFrame, players_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return all archive events in the envelope schema, including rows without an id."""
    team_records_df = _team_records(teams_df).withColumns(
        {"group_id": null_text(), "is_host": lit(False)}
    )
    player_records_df = _player_records(players_df).withColumns(
        dict.fromkeys(("team_id", "shirt_number", "club"), null_text())
    )
    shared_fields = ("match_id", "source_name", *_RESULT_FIELDS)
    is_scheduled = col("event_type") == "MATCH_SCHEDULED"
    match_events_df = wrap_in_envelope(
        _match_records(matches_df).withColumn("source_name", lit(ARCHIVE)),
        event_type=col("event_type"),
        entity_type=col("entity_type"),
        entity_id=col("entity_id"),
        payload=when(
            is_scheduled, to_payload(shared_fields + _FIXTURE_FIELDS)
        ).otherwise(to_payload(shared_fields + _FULL_TIME_FIELDS)),
        source_time="match_date",
    )
    return union_all(
        [
            _build_registration_events(team_records_df, "TEAM", "team_id"),
            _build_registration_events(player_records_df, "PLAYER", "player_id"),
            match_events_df,
        ]
    )


def _build_registration_events(
    df: DataFrame, entity_type: str, id_col: str
) -> DataFrame:
    records_df = df.drop("key_id").withColumn("source_name", lit(ARCHIVE))
    return wrap_in_envelope(
        records_df,
        event_type=f"{entity_type}_REGISTERED",
        entity_type=entity_type,
        entity_id=col(id_col),
        payload=to_payload(records_df.columns),
        source_time="birth_date",
    )


def validate_results(matches_df: DataFrame) -> DataFrame:
    """Return the latest record per match and all rows without an id, with a rejection ``reason`` on invalid rows.

    Deduplication runs before validation, so an older record never replaces an invalid newer one.
    """
    latest_df = first_per_key(
        matches_df.filter("match_id <> ''"), ["match_id"], desc("key_id")
    )
    missing_id_df = matches_df.filter("match_id IS NULL OR match_id = ''")
    home_score = col("home_team_score")
    away_score = col("away_team_score")
    reason = (
        when(col("match_id").isNull(), "missing_match_id")
        .when(
            col("home_team_id").isNull() | col("away_team_id").isNull(), "missing_team"
        )
        .when(col("home_team_id") == col("away_team_id"), "same_team")
        .when(home_score.isNull() | away_score.isNull(), "missing_score")
        .when(least(home_score, away_score) < 0, "negative_score")
        .when(parse_date("match_date").isNull(), "bad_date")
    )
    return _nullify_empty_strings(latest_df.unionByName(missing_id_df)).withColumn(
        "reason", reason
    )


def valid_results(validated_df: DataFrame) -> DataFrame:
    """Select the valid rows from the output of ``validate_results`` as typed match results."""
    home_score = col("home_team_score")
    away_score = col("away_team_score")
    return validated_df.filter("match_id IS NOT NULL AND reason IS NULL").select(
        "match_id",
        "tournament_id",
        parse_date("match_date").alias("match_date"),
        "home_team_id",
        "away_team_id",
        home_score.alias("home_score"),
        away_score.alias("away_score"),
        when(home_score > away_score, "home")
        .when(home_score == away_score, "draw")
        .otherwise("away")
        .alias("outcome"),
    )


def clean_results(matches_df: DataFrame) -> DataFrame:
    """Deduplicate and validate archived matches, returning one typed result per valid match."""
    return valid_results(validate_results(matches_df))


def latest_records(df: DataFrame, id_col: str) -> DataFrame:
    """Return the latest record for each archived team or player."""
    return first_per_key(df.dropna(subset=[id_col]), [id_col], desc("key_id"))
