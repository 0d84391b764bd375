"""Queries that normalize the five sources."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, DEFAULT_SOURCES, Batch, Rules, SourceLayout
from touchline.operators.feeds import (
    api_football,
    archive,
    football_data,
    live_feed,
    providers,
    rejects,
    schedule,
)
from touchline.operators.feeds.audit import audit_files, file_audit_runs
from touchline.operators.feeds.documents import prepare_documents
from touchline.operators.feeds.envelope import has_id_and_type, stamp
from touchline.plans import stages
from touchline.sources.outputs import OutputFolder
from touchline.sources.raw import RawTables
from touchline.sources.scratch import checkpoint, materialize
from touchline.sources.tables import read_table, read_tables
from touchline.vocabulary import PROVIDERS


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_documents")


def _drop_document_metadata(records: DataFrame) -> DataFrame:
    return records.drop("dataset", "file_path", "fetched_at")


def api_football_teams(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Normalize API-Football teams to standard records, with groups from the provider's standings documents."""
    return _drop_document_metadata(
        api_football.teams(_read_documents(spark, data_dir), rules)
    )


def api_football_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize API-Football fixtures to standard match records."""
    return _drop_document_metadata(
        api_football.matches(_read_documents(spark, data_dir))
    )


def api_football_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize API-Football goals, cards and substitutions to standard match events."""
    return _drop_document_metadata(
        api_football.match_events(_read_documents(spark, data_dir))
    )


def football_data_teams(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Normalize football-data teams to standard records, with groups from the provider's standings documents."""
    return _drop_document_metadata(
        football_data.teams(_read_documents(spark, data_dir), rules)
    )


def football_data_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize football-data matches to standard match records."""
    return _drop_document_metadata(
        football_data.matches(_read_documents(spark, data_dir))
    )


def provider_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest group per provider, dataset and team, including teams that have no team record."""
    documents = _read_documents(spark, data_dir)
    return api_football.team_groups(documents).unionByName(
        football_data.team_groups(documents)
    )


def provider_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the status codes used by providers to their canonical statuses."""
    return providers.status_codes(_read_documents(spark, data_dir))


def provider_round_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each API-Football round label into a stage and a group."""
    return providers.round_labels(_read_documents(spark, data_dir))


def normalization_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid provider documents and elements, and return them with the rejection reason."""
    rejected_df = rejects.provider_rejects(
        rejects.inspect_documents(_read_documents(spark, data_dir))
    )
    return (
        OutputFolder(spark, output_dir)
        .write("provider_rejects", rejected_df)
        .drop("file_path", "raw_text")
    )


def provider_events(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert both providers' records to registration, lifecycle and in-match events."""
    documents = _read_documents(spark, data_dir)
    parsed_documents = prepare_documents(
        documents.filter(documents.source_name.isin(*PROVIDERS))
    )
    events = providers.provider_events(
        materialize(parsed_documents, ["source_name", "doc_kind"]), rules
    )
    return events.select(*events.drop("payload_json").columns, "payload_json")


def live_feed_events(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the live feed's teams, fixtures and match events to event log rows for a new batch."""
    feed_tables = read_tables(
        spark, data_dir, "feed_teams", "feed_fixtures", "feed_match_events"
    )
    return stamp(
        live_feed.feed_events(*feed_tables, rules).filter(has_id_and_type()),
        Batch.now(),
    ).drop("record_no")


def current_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each live match event, with its fixture and parsed timestamp."""
    return live_feed.current_match_events(
        *read_tables(spark, data_dir, "feed_match_events", "feed_fixtures")
    )


def schedule_team_events(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract team registrations from the public schedule's team lists."""
    return schedule.teams(_read_documents(spark, data_dir), rules).filter(
        "team_id IS NOT NULL"
    )


def schedule_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scheduled matches from the public schedule's match lists, with ids derived from list position."""
    return schedule.matches(_read_documents(spark, data_dir))


def archive_registration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration events for the archive's teams and players."""
    return archive.registration_events(
        *read_tables(spark, data_dir, "archive_teams", "archive_players")
    )


def archive_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a schedule event and a finish event for each archived match."""
    return archive.match_events(read_table(spark, data_dir, "archive_matches"))


def archive_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the archive's valid results, and quarantine invalid rows with a rejection reason."""
    validated_df = checkpoint(
        archive.validate_results(read_table(spark, data_dir, "archive_matches"))
    )
    outputs = OutputFolder(spark, output_dir)
    stages.write_concurrently(
        outputs,
        archive_results=lambda: archive.valid_results(validated_df),
        archive_rejects=lambda: validated_df.filter("reason IS NOT NULL"),
    )
    return outputs.read("archive_results")


def build_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the event log for all five sources, along with the run log and rejects, and return the event log."""
    raw = RawTables.from_tables(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    parsed_documents = stages.write_parsed_documents(raw.landed_documents, outputs)
    return stages.build_audited_log(
        replace(raw, landed_documents=parsed_documents), outputs, rules
    )


def landed_file_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: SourceLayout = DEFAULT_SOURCES,
) -> DataFrame:
    """Classify each landed file as read, unreadable or ignored, and write a run log with per-source counts."""
    outputs = OutputFolder(spark, output_dir)
    audit = outputs.write(
        "landed_file_audit", audit_files(_read_documents(spark, data_dir), sources)
    )
    outputs.write(
        "landed_file_runs",
        file_audit_runs(audit, Batch.now(), outputs.path("landed_file_audit")),
    )
    return audit
