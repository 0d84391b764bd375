"""Normalize the ``football_data`` provider's team, standings and match documents into standard records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, posexplode

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.json_values import get_array_elements
from touchline.functions.text import clean_text, null_text
from touchline.functions.times import first_year
from touchline.operators.feeds.documents import (
    explode_list_items,
    with_integer_columns,
    with_text_columns,
)
from touchline.operators.feeds.records import (
    latest_team_groups,
    match_records,
    team_records,
)
from touchline.vocabulary import FOOTBALL_DATA

# JSON path of the required id for each document kind. Elements without it are rejected.
ID_PATHS = {"teams": "$.id", "matches": "$.id"}

# Column names mapped to JSON paths within the document or a list element.
_COMPETITION_TEXT_PATHS = {
    "competition_id": "$.competition.id",
    "competition_name": "$.competition.name",
}
_TEAM_TEXT_PATHS = {
    "source_entity_id": ID_PATHS["teams"],
    "team_name": "$.name",
    "abbreviation": "$.tla",
    "confederation": "$.area.name",
    "area_code": "$.area.code",
}
_MATCH_TEXT_PATHS = {
    "source_entity_id": ID_PATHS["matches"],
    "match_date": "$.utcDate",
    "first_code": "$.status",
    "stage": "$.stage",
    "group_id": "$.group",
    "season_start": "$.season.startDate",
    "home_team_id": "$.homeTeam.id",
    "home_team_name": "$.homeTeam.name",
    "away_team_id": "$.awayTeam.id",
    "away_team_name": "$.awayTeam.name",
}
_MATCH_INTEGER_PATHS = {
    "home_score": "$.score.fullTime.home",
    "away_score": "$.score.fullTime.away",
}


def team_groups(documents_df: DataFrame) -> DataFrame:
    """Extract each team's group per dataset. Each entry inherits the group of its standings table."""
    entries_df = (
        with_text_columns(
            explode_list_items(documents_df, FOOTBALL_DATA, "standings"),
            {"group_id": "$.group"},
        )
        .withColumnRenamed("item", "standing")
        .select(
            "*",
            posexplode(get_array_elements("standing", "$.table")).alias(
                "entry_no", "item"
            ),
        )
    )
    return latest_team_groups(
        with_text_columns(entries_df, {"source_entity_id": "$.team.id"}), "entry_no"
    )


def teams(documents_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one team record per listed team that has an id."""
    fields_df = with_text_columns(
        explode_list_items(documents_df, FOOTBALL_DATA, "teams"), _TEAM_TEXT_PATHS
    )
    fields_df = fields_df.withColumn(
        "country_code", coalesce("abbreviation", "area_code")
    )
    return team_records(fields_df, team_groups(documents_df), FOOTBALL_DATA, rules)


def match_fields(documents_df: DataFrame) -> DataFrame:
    """Extract the cleaned fields of each match that has an id, without mapping provider-specific values."""
    items_df = explode_list_items(
        documents_df, FOOTBALL_DATA, "matches", **_COMPETITION_TEXT_PATHS
    )
    return (
        with_integer_columns(
            with_text_columns(items_df, _MATCH_TEXT_PATHS), _MATCH_INTEGER_PATHS
        )
        .withColumns({name: clean_text(name) for name in _COMPETITION_TEXT_PATHS})
        .withColumns(
            dict.fromkeys(("second_code", "stadium", "host_city"), null_text())
        )
        .filter("source_entity_id IS NOT NULL")
    )


def matches(documents_df: DataFrame) -> DataFrame:
    """Return one match record per listed match. This provider does not supply venue data."""
    fields_df = match_fields(documents_df).withColumn(
        "competition_year", first_year("season_start", "match_date")
    )
    return match_records(fields_df, FOOTBALL_DATA)
