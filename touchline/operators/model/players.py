"""The player dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.text import empty_to_null, has_text
from touchline.operators.core.relational import first_per_key
from touchline.operators.model.payloads import (
    decode_valid_payloads,
    precedence_sort_key,
)
from touchline.schemas import DIM_PLAYER, STRING, make_struct, drop_fields
from touchline.vocabulary import IN_MATCH_TYPES

_PAYLOAD_SCHEMA = make_struct(
    drop_fields(DIM_PLAYER, "source_name"),
    related_player_id=STRING,
    related_player_name=STRING,
)
_REGISTRATION_ONLY_COLUMNS = ("position", "shirt_number", "birth_date", "club")


def extract_player_candidates(
    log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract candidate player records from registrations and from the main and related players of match events."""
    is_registration = col("event_type") == "PLAYER_REGISTERED"
    events = decode_valid_payloads(
        log.filter(col("event_type").isin("PLAYER_REGISTERED", *IN_MATCH_TYPES)),
        _PAYLOAD_SCHEMA,
        "source_name",
        "event_type",
        precedence_sort_key(rules, preference="event_type <> 'PLAYER_REGISTERED'"),
    )
    main_player = _player_struct(col("player_id"), col("player_name"), is_related=False)
    related_name = coalesce(empty_to_null("related_player_name"), "related_player_id")
    related_player = _player_struct(
        col("related_player_id"), related_name, is_related=True
    )
    return events.select(
        inline(
            when(is_registration, array(main_player)).otherwise(
                array(main_player, related_player)
            )
        ),
        "team_id",
        *[
            when(is_registration, col(name)).alias(name)
            for name in _REGISTRATION_ONLY_COLUMNS
        ],
        "source_name",
        "source_entity_id",
        "event_type",
        "precedence",
    ).filter(is_registration | has_text("player_id"))


def _player_struct(player_id: Column, name: Column, *, is_related: bool) -> Column:
    return struct(
        player_id.alias("player_id"),
        name.alias("player_name"),
        lit(is_related).alias("is_related"),
    )


def winning_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the highest-precedence candidate per player. Can be reapplied to its output plus later candidates."""
    return first_per_key(candidates, ["player_id"], "precedence", "is_related")


def dim_player(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per player from a single candidate, chosen by source priority, then preferring registrations."""
    return winning_candidates(extract_player_candidates(log, rules)).select(
        *DIM_PLAYER.names
    )
