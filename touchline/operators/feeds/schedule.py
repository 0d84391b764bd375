"""Parse the public schedule's team and match lists. Match ids derive from list position, and text is not trimmed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, replace

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import is_host
from touchline.functions.json_values import is_object, get_variant_text, to_payload
from touchline.functions.text import empty_to_null
from touchline.functions.times import first_year
from touchline.operators.core.relational import skew_aware_join, without_broadcast
from touchline.operators.feeds.documents import ITEM_KEY, explode_list_items
from touchline.operators.feeds.envelope import wrap_in_envelope, event_id
from touchline.sources.scratch import checkpoint
from touchline.vocabulary import SCHEDULE

MATCH_ID_PREFIX = "OF-"


def dataset_tournament_id() -> Column:
    """Build the tournament id from a schedule row's ``dataset`` column."""
    return concat(lit("OPENFOOTBALL-"), "dataset")


def teams(
    documents: DataFrame, rules: Rules = DEFAULT_RULES, *document_columns: str
) -> DataFrame:
    """Return one row per team list element. ``team_id`` is the country code, falling back to the name, then null."""
    team_items = explode_list_items(documents, SCHEDULE, "teams").withColumns(
        {
            "team_name": get_variant_text("item", "$.name"),
            "country_code": get_variant_text("item", "$.fifa_code"),
        }
    )
    team_id = coalesce(empty_to_null("country_code"), empty_to_null("team_name"))
    return team_items.select(
        *ITEM_KEY,
        *document_columns,
        event_id(SCHEDULE, "TEAM_REGISTERED", team_id).alias("event_id"),
        team_id.alias("team_id"),
        "team_name",
        "country_code",
        get_variant_text("item", "$.confed").alias("confederation"),
        _group_id(),
        is_host("team_name", rules).alias("is_host"),
    )


def matches(documents: DataFrame, *document_columns: str) -> DataFrame:
    """Return one row per listed match. Team ids are team names, or bracket slots such as ``1A`` and ``W13``."""
    match_id = format_string(f"{MATCH_ID_PREFIX}%s-%03d", "dataset", "item_no")
    venue = get_variant_text("item", "$.ground")
    return (
        explode_list_items(documents, SCHEDULE, "matches", competition_name="$.name")
        .filter(is_object("item"))
        .select(
            *ITEM_KEY,
            *document_columns,
            event_id(SCHEDULE, "MATCH_SCHEDULED", match_id).alias("event_id"),
            match_id.alias("match_id"),
            dataset_tournament_id().alias("tournament_id"),
            "competition_name",
            first_year("competition_name").alias("competition_year"),
            get_variant_text("item", "$.team1").alias("home_team_id"),
            get_variant_text("item", "$.team2").alias("away_team_id"),
            venue.alias("stadium"),
            venue.alias("host_city"),
            get_variant_text("item", "$.round").alias("stage"),
            _group_id(),
            get_variant_text("item", "$.date").alias("match_date"),
            lit("SCHEDULED").alias("status"),
        )
    )


def _group_id() -> Column:
    return empty_to_null(
        replace(get_variant_text("item", "$.group"), lit("Group "))
    ).alias("group_id")


def schedule_events(
    documents: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Return a registration event per team and a schedule event per match, with the documents' ``extra_columns``."""
    registrations = _to_events(
        teams(documents, rules, *extra_columns),
        "TEAM_REGISTERED",
        "TEAM",
        "team_id",
        *extra_columns,
    )
    return registrations.unionByName(
        _to_events(
            matches(documents, *extra_columns),
            "MATCH_SCHEDULED",
            "MATCH",
            "match_id",
            *extra_columns,
        )
    )


def latest_match_events(documents: DataFrame) -> DataFrame:
    """Return schedule events from each dataset's latest document with matches, using fetch time as ingestion time."""
    all_matches = checkpoint(
        matches(documents, "fetched_at").withColumnRenamed(
            "fetched_at", "ingestion_timestamp"
        )
    )
    latest_docs = all_matches.groupBy("tournament_id").agg(
        F.max("doc_id").alias("doc_id")
    )
    latest_matches = skew_aware_join(
        all_matches,
        without_broadcast(latest_docs.select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    return _to_events(
        latest_matches, "MATCH_SCHEDULED", "MATCH", "match_id", "ingestion_timestamp"
    )


def _to_events(
    df: DataFrame,
    event_type: str,
    entity_type: str,
    id_column: str,
    *extra_columns: str,
) -> DataFrame:
    records = df.drop(*ITEM_KEY, "event_id").withColumn("source_name", lit(SCHEDULE))
    return wrap_in_envelope(
        records,
        event_type=event_type,
        entity_type=entity_type,
        entity_id=col(id_column),
        payload=to_payload(
            name for name in records.columns if name not in extra_columns
        ),
        source_time="match_date",
        keep=extra_columns,
    )
