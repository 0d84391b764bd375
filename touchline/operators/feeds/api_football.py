"""Normalize the ``api_football`` provider's team, standings, fixture and event documents into standard records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, posexplode, when

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import (
    group_of_label,
    in_match_event_type,
    provider_id,
    stage_of_label,
)
from touchline.functions.json_values import get_array_elements
from touchline.operators.feeds.documents import (
    explode_list_items,
    with_integer_columns,
    with_text_columns,
)
from touchline.operators.feeds.records import (
    PROVENANCE_COLUMNS,
    latest_team_groups,
    match_records,
    team_records,
)
from touchline.schemas import FACT_MATCH_EVENT
from touchline.vocabulary import API_FOOTBALL

# JSON path of the required id for each document kind. Elements without it are rejected.
ID_PATHS = {"teams": "$.team.id", "fixtures": "$.fixture.id", "events": "$.fixture.id"}

# Column names mapped to JSON paths within a list element.
EVENT_TYPE_PATHS = {"type": "$.type", "detail": "$.detail"}
_TEAM_TEXT_PATHS = {
    "source_entity_id": ID_PATHS["teams"],
    "team_name": "$.team.name",
    "country_code": "$.team.code",
    "confederation": "$.team.country",
}
_MATCH_TEXT_PATHS = {
    "source_entity_id": ID_PATHS["fixtures"],
    "match_date": "$.fixture.date",
    "first_code": "$.fixture.status.short",
    "second_code": "$.fixture.status.long",
    "stadium": "$.fixture.venue.name",
    "host_city": "$.fixture.venue.city",
    "competition_id": "$.league.id",
    "competition_name": "$.league.name",
    "round_label": "$.league.round",
    "home_team_id": "$.teams.home.id",
    "home_team_name": "$.teams.home.name",
    "away_team_id": "$.teams.away.id",
    "away_team_name": "$.teams.away.name",
}
_MATCH_INTEGER_PATHS = {
    "competition_year": "$.league.season",
    "home_goals": "$.goals.home",
    "away_goals": "$.goals.away",
    "home_fulltime": "$.score.fulltime.home",
    "away_fulltime": "$.score.fulltime.away",
}
_EVENT_TEXT_PATHS = {
    **EVENT_TYPE_PATHS,
    "own_id": "$.id",
    "elapsed": "$.elapsed",
    "match_id": ID_PATHS["events"],
    "team_id": "$.team.id",
    "player_id": "$.player.id",
    "player_name": "$.player.name",
    "related_player_id": "$.assist.id",
    "related_player_name": "$.assist.name",
}


def team_groups(documents_df: DataFrame) -> DataFrame:
    """Extract each team's group per dataset from the nested tables in the standings documents."""
    entries_df = (
        explode_list_items(documents_df, API_FOOTBALL, "standings")
        .select(
            "*",
            posexplode(get_array_elements("item", "$.league.standings")).alias(
                "table_no", "table"
            ),
        )
        .drop("item")
        .select(
            "*", posexplode(get_array_elements("table", "$")).alias("entry_no", "item")
        )
    )
    memberships_df = with_text_columns(
        entries_df, {"source_entity_id": "$.team.id", "group_id": "$.group"}
    )
    return latest_team_groups(memberships_df, "table_no", "entry_no")


def teams(documents_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one team record per listed team that has an id."""
    fields_df = with_text_columns(
        explode_list_items(documents_df, API_FOOTBALL, "teams"), _TEAM_TEXT_PATHS
    )
    return team_records(fields_df, team_groups(documents_df), API_FOOTBALL, rules)


def match_fields(documents_df: DataFrame) -> DataFrame:
    """Extract the cleaned fields of each fixture that has an id, without mapping provider-specific values."""
    fields_df = with_integer_columns(
        with_text_columns(
            explode_list_items(documents_df, API_FOOTBALL, "fixtures"),
            _MATCH_TEXT_PATHS,
        ),
        _MATCH_INTEGER_PATHS,
    )
    return fields_df.filter("source_entity_id IS NOT NULL")


def matches(documents_df: DataFrame) -> DataFrame:
    """Return one match record per listed fixture.

    Falls back to the full-time score only when both goal counts are null, so a result never mixes the two.
    """
    goals_missing = col("home_goals").isNull() & col("away_goals").isNull()
    fields_df = match_fields(documents_df).withColumns(
        {
            "stage": stage_of_label("round_label"),
            "group_id": group_of_label("round_label"),
            "home_score": when(goals_missing, col("home_fulltime")).otherwise(
                col("home_goals")
            ),
            "away_score": when(goals_missing, col("away_fulltime")).otherwise(
                col("away_goals")
            ),
        }
    )
    return match_records(fields_df, API_FOOTBALL)


def match_events(documents_df: DataFrame) -> DataFrame:
    """Return one record per goal, card or substitution that has a fixture id.

    The provider's event ids are often missing, so the generated id also includes the dataset and the row number among
    the document's valid events. The window partition size is bounded because each document is a single input row.
    """
    fields_df = with_text_columns(
        explode_list_items(documents_df, API_FOOTBALL, "events"), _EVENT_TEXT_PATHS
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item_no"))
    return (
        with_integer_columns(fields_df, {"event_minute": "$.elapsed"})
        .withColumn("event_type", in_match_event_type("type", "detail"))
        .dropna(subset=["event_type", "match_id"])
        .withColumn("source_entity_id", coalesce("own_id", "elapsed", lit("unknown")))
        .withColumns(
            {
                "event_id": provider_id(
                    API_FOOTBALL,
                    "EVENT",
                    concat_ws("_", "dataset", "source_entity_id", row_number),
                ),
                "match_id": provider_id(API_FOOTBALL, "MATCH", "match_id"),
                "team_id": provider_id(API_FOOTBALL, "TEAM", "team_id"),
                "player_id": provider_id(API_FOOTBALL, "PLAYER", "player_id"),
                "related_player_id": provider_id(
                    API_FOOTBALL, "PLAYER", "related_player_id"
                ),
                "event_detail": coalesce("detail", "type"),
            }
        )
        .select(*PROVENANCE_COLUMNS, *FACT_MATCH_EVENT.names)
    )
