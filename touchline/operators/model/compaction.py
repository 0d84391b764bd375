"""Compaction of the append-only log to one current row per event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    sha2,
    unhex,
)

from touchline.operators.core.relational import first_per_key
from touchline.operators.model.payloads import with_readable_flag
from touchline.schemas import EVENT_LOG, drop_fields

_FINAL_TIEBREAK_COLUMNS = drop_fields(
    EVENT_LOG, "event_id", "ingestion_timestamp", "payload_json", "batch_id"
).names


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return the latest row for each event id, always preferring a valid payload over a malformed one."""
    sort_order = [
        desc("readable"),
        desc("ingestion_timestamp"),
        "payload_json",
        desc("batch_id"),
    ]
    latest = first_per_key(
        with_readable_flag(log),
        ["event_id"],
        *sort_order,
        *map(asc_nulls_last, _FINAL_TIEBREAK_COLUMNS)
    )
    return latest.drop("readable")


def compact(log: DataFrame) -> DataFrame:
    """Deduplicate the log, adding each event's first ingestion time, row count and number of distinct payloads."""
    event_stats = log.groupBy("event_id").agg(
        F.min("ingestion_timestamp").alias("first_ingested"),
        count("*").alias("copies"),
        # Count SHA-256 digests instead of full payloads to reduce the shuffle size.
        count_distinct(unhex(sha2("payload_json", 256))).alias("versions"),
    )
    return deduplicate_events(log).join(event_stats, "event_id")
