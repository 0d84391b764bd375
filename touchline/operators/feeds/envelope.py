"""The common envelope schema for all events in the event log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, current_timestamp, expr, lit, when

from touchline.config import Batch
from touchline.functions.text import null_text, tidy_id
from touchline.functions.times import format_utc

SCHEMA_VERSION = "1.0"


def wrap_in_envelope(
    records_df: DataFrame,
    *,
    event_type: Column | str,
    entity_type: Column | str,
    entity_id: Column,
    payload: Column,
    source_time: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert records with a ``source_name`` column into events. Ingestion metadata is added separately.

    ``event_type`` and ``entity_type`` are string literals or column expressions. The match, team and player ids are
    cleaned copies of the input columns of the same name. ``source_time`` names the source timestamp column, and
    ``keep`` lists columns to pass through.
    """

    def clean_or_null(name: str | None) -> Column:
        return tidy_id(name) if name in records_df.columns else null_text()

    return records_df.select(
        *keep,
        event_id(col("source_name"), event_type, entity_id).alias("event_id"),
        "source_name",
        lit(event_type).alias("event_type"),
        lit(entity_type).alias("entity_type"),
        entity_id.alias("entity_id"),
        *[
            clean_or_null(name).alias(name)
            for name in ("match_id", "team_id", "player_id")
        ],
        payload.alias("payload_json"),
        clean_or_null(source_time).alias("source_timestamp"),
    )


def event_id(
    source_name: Column | str, event_type: Column | str, entity_id: Column
) -> Column:
    """Build a deterministic ``source:type:entity`` id, which stays the same when a source resends an event."""
    return concat_ws(":", lit(source_name), lit(event_type), entity_id)


def stamp(events_df: DataFrame, batch: Batch) -> DataFrame:
    """Add ingestion metadata to events, using the batch's start time and id."""
    return stamp_events(events_df, lit(batch.started_at), lit(batch.batch_id))


def stamp_stream_events(events_df: DataFrame) -> DataFrame:
    """Add ingestion metadata to streaming events, using the micro-batch timestamp, which is preserved on replay."""
    now = current_timestamp()
    return stamp_events(events_df, now, format_utc(now, "'batch-'yyyyMMddHHmmss"))


def stamp_events(
    events_df: DataFrame, ingestion_time: Column, batch_id: Column
) -> DataFrame:
    """Add ingestion metadata to events. The timestamp and batch id may vary by row."""
    return events_df.withColumns(
        {
            "ingestion_timestamp": ingestion_time,
            "batch_id": batch_id,
            "schema_version": lit(SCHEMA_VERSION),
            "is_valid": lit(True),
            "error_reason": null_text(),
        }
    )


def has_id_and_type() -> Column:
    """Return a non-null predicate that checks for the entity id and event type required to build an event id."""
    return expr("coalesce(entity_id <> '' AND event_type <> '', false)")


def flag_unidentified(events_df: DataFrame) -> DataFrame:
    """Mark events with a missing entity id or event type as invalid. Apply after adding ingestion metadata."""
    reason = when(~has_id_and_type(), "missing_id_or_type")
    return events_df.withColumns(
        {"is_valid": has_id_and_type(), "error_reason": reason}
    )
