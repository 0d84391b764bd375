"""Queries that compact, upsert into, validate and export the stored event log."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, Batch, Rules
from touchline.operators.feeds.live_feed import feed_events
from touchline.operators.model.compaction import compact, deduplicate_events
from touchline.plans import maintenance
from touchline.schemas import EVENT_LOG
from touchline.sources.files import read_csv_export, write_csv
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import read_table, read_tables


def event_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log compacted to one current row per event, and return each event with its copy and version counts."""
    log_table = maintenance.get_current_log_table(OutputFolder(spark, output_dir))
    log_table.replace(compact(read_table(spark, data_dir, "event_log")))
    return log_table.read().select(
        "event_id",
        "payload_json",
        "ingestion_timestamp",
        "batch_id",
        "first_ingested",
        "copies",
        "versions",
    )


def event_log_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the live feed into the compacted log, and report whether each event was inserted, updated or kept."""
    log_table = maintenance.get_current_log_table(OutputFolder(spark, output_dir))
    log_table.replace(deduplicate_events(read_table(spark, data_dir, "event_log")))
    events = feed_events(
        *read_tables(
            spark, data_dir, "feed_teams", "feed_fixtures", "feed_match_events"
        ),
        rules
    )
    return maintenance.upsert_feed_events(log_table, events, Batch.now()).select(
        "event_id",
        "action",
        "event_type",
        "match_id",
        "team_id",
        "player_id",
        "source_timestamp",
    )


def event_log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into valid and invalid rows, and return the invalid rows with their error reason."""
    invalid_df = maintenance.quarantine_invalid_events(
        read_table(spark, data_dir, "event_log"), OutputFolder(spark, output_dir)
    )
    return invalid_df.select("event_id", "source_name", "batch_id", "error_reason")


def export_log_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log as CSV and return the data read back from the export."""
    path = OutputFolder(spark, output_dir).path("exports/event_log.csv")
    write_csv(read_table(spark, data_dir, "event_log"), path)
    return read_csv_export(spark, path, EVENT_LOG)
