"""Build stages. Each reads persisted upstream outputs and overwrites its own, so it can run independently."""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from touchline.config import DEFAULT_RULES, DEFAULT_SOURCES, Batch, Rules, SourceLayout
from touchline.operators.feeds.audit import build_run_log
from touchline.operators.feeds.documents import prepare_documents
from touchline.operators.feeds.event_log import all_events
from touchline.operators.feeds.rejects import inspect_documents, provider_rejects
from touchline.operators.model.marts import match_center, team_performance
from touchline.operators.model.matches import fact_match, fact_match_event
from touchline.operators.model.players import dim_player
from touchline.operators.model.standings import group_standings, qualification_status
from touchline.operators.model.teams import dim_team
from touchline.operators.quality.profiles import (
    compute_event_counts,
    compute_source_contribution,
)
from touchline.operators.quality.report import (
    CHECKED_TABLES,
    find_all_violations,
    summarize_violations,
    build_nested_report,
    with_declared_columns,
)
from touchline.plans.concurrency import run_concurrently
from touchline.session import (
    MAX_PARTITION_BYTES_KEY,
    session_settings,
    get_max_partition_bytes,
)
from touchline.sources.files import list_data_files, write_csv, write_json
from touchline.sources.layouts import SMALL_ROW_GROUP_BYTES
from touchline.sources.outputs import OutputFolder
from touchline.sources.raw import ARCHIVE_TABLES, RawTables, read_source
from touchline.sources.scratch import Workspace, cached, checkpoint, materialize
from touchline.vocabulary import ARCHIVE, NORMALIZATION_STEPS, PROVIDERS, SCHEDULE

# Raw output location for each ingestion step in the run log.
RAW_OUTPUTS = {
    "sample_teams": "raw/feed_teams",
    "sample_fixtures": "raw/feed_fixtures",
    "sample_match_events": "raw/feed_match_events",
    ARCHIVE: "raw",
    **dict.fromkeys((SCHEDULE, *PROVIDERS), "raw/landed_documents"),
}


def _reduced_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the scan split size to a quarter of its current value, but not below one row group.

    Spark sizes splits by compressed bytes. A task that writes or replays the log sorts all its rows with their JSON
    payloads, which are many times larger uncompressed. The setting is session-wide, so it also affects concurrent jobs.
    """
    current_bytes = get_max_partition_bytes(spark)
    return session_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: str(
                max(current_bytes // 4, min(current_bytes, SMALL_ROW_GROUP_BYTES))
            )
        },
    )


def write_raw_tables(
    input_dir: str, outputs: OutputFolder, sources: SourceLayout = DEFAULT_SOURCES
) -> RawTables:
    """Write the source files as raw tables, so that files are read and documents are parsed only once."""

    def write_raw_table(name: str) -> None:
        raw_df = outputs.write(
            f"raw/{name}", read_source(outputs.spark, input_dir, name, sources)
        )
        if name == "landed_documents":
            write_parsed_documents(raw_df, outputs)

    def write_archive_file_list() -> None:
        paths = [sources.path(input_dir, name) for name in ARCHIVE_TABLES]
        outputs.write("raw/archive_files", list_data_files(outputs.spark, *paths))

    run_concurrently(
        outputs.spark,
        write_archive_file_list,
        *[partial(write_raw_table, name) for name in RawTables.names()],
    )
    return read_raw_tables(outputs)


def write_parsed_documents(documents: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Parse the documents and write them partitioned by source and kind, so each normalizer can prune partitions."""
    return outputs.write(
        "raw/parsed_documents",
        prepare_documents(documents),
        ["source_name", "doc_kind"],
    )


def ingest(
    input_dir: str,
    outputs: OutputFolder,
    batch: Batch,
    sources: SourceLayout = DEFAULT_SOURCES,
) -> DataFrame:
    """Ingest the source files into raw tables and return a new run log."""
    return audit_sources(
        write_raw_tables(input_dir, outputs, sources), outputs, batch, RAW_OUTPUTS
    )


def read_raw_tables(outputs: OutputFolder) -> RawTables:
    """Read the raw tables written by ``write_raw_tables``, with the documents already parsed."""
    raw = RawTables(**{name: outputs.read(f"raw/{name}") for name in RawTables.names()})
    return replace(raw, landed_documents=outputs.read("raw/parsed_documents"))


def audit_sources(
    raw: RawTables,
    outputs: OutputFolder,
    batch: Batch,
    stored_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Quarantine provider data that cannot be normalized, and overwrite the run log with this batch's rows."""
    inspected = materialize(inspect_documents(raw.landed_documents))
    output_names = {
        **(stored_as or {}),
        **dict.fromkeys(NORMALIZATION_STEPS.values(), "provider_rejects"),
    }
    paths = {step: outputs.path(name) for step, name in output_names.items()}
    archive_files = outputs.read("raw/archive_files") if stored_as else None
    write_concurrently(
        outputs,
        provider_rejects=lambda: provider_rejects(inspected),
        ingestion_runs=lambda: build_run_log(
            raw, inspected, batch, paths, archive_files
        ),
    )
    return outputs.read("ingestion_runs")


def build_event_log(
    raw: RawTables, outputs: OutputFolder, batch: Batch, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the event log for all five sources, quarantining records without an id in the same pass."""
    # Readers filter on event_type. It is unvalidated text, so sort row groups by it instead of partitioning by it.
    events = all_events(raw, batch, rules)
    with _reduced_split_size(outputs.spark):
        outputs.write_split(
            "event_log", "unidentified_records", events, col("is_valid"), "event_type"
        )
    return outputs.read("event_log")


def build_audited_log(
    raw: RawTables,
    outputs: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    stored_as: Mapping[str, str] | None = None,
) -> DataFrame:
    """Start a batch, write its event log and run log concurrently, and return the event log."""
    batch = Batch.now()
    event_log, _ = run_concurrently(
        outputs.spark,
        partial(build_event_log, raw, outputs, batch, rules),
        partial(audit_sources, raw, outputs, batch, stored_as),
    )
    return event_log


def build_canonical_model(outputs: OutputFolder, rules: Rules = DEFAULT_RULES) -> None:
    """Replay the event log to build the team, player, match and match event tables."""
    builders = _build_teams_and_matches, _build_players_and_events
    with _reduced_split_size(outputs.spark):
        run_concurrently(
            outputs.spark, *[partial(builder, outputs, rules) for builder in builders]
        )


def _build_teams_and_matches(outputs: OutputFolder, rules: Rules) -> None:
    event_log = outputs.read("event_log")
    write_concurrently(
        outputs,
        dim_team=lambda: dim_team(event_log, rules),
        fact_match=lambda: fact_match(event_log, rules),
    )


def _build_players_and_events(outputs: OutputFolder, rules: Rules) -> None:
    event_log = outputs.read("event_log")
    run_concurrently(
        outputs.spark,
        lambda: outputs.write("dim_player", dim_player(event_log, rules)),
        lambda: write_match_events(event_log, outputs),
    )


def write_match_events(event_log: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the match events sorted by match and minute, so that reading one match scans few files.

    A global sort reads its input twice, first for sampling. Materializing the events avoids decoding them twice.
    """
    sort_columns = map(asc_nulls_last, ("match_id", "event_minute", "event_id"))
    with Workspace(outputs.spark) as workspace:
        return outputs.write(
            "fact_match_event",
            workspace.store(fact_match_event(event_log)).orderBy(*sort_columns),
        )


def build_tournament_state(outputs: OutputFolder, rules: Rules = DEFAULT_RULES) -> None:
    """Write the group standings and each team's qualification status."""
    standings = group_standings(
        outputs.read("fact_match"), outputs.read("dim_team"), rules
    )
    stored_standings = outputs.write("state_group_standings", standings)
    outputs.write(
        "state_qualification_status", qualification_status(stored_standings, rules)
    )


def build_marts(outputs: OutputFolder) -> None:
    """Write the three consumer marts."""
    standings = outputs.read("state_group_standings")
    write_concurrently(
        outputs,
        mart_group_standings=lambda: standings,
        mart_match_center=lambda: match_center(
            outputs.read("fact_match"), outputs.read("dim_team")
        ),
        mart_team_performance=lambda: team_performance(standings),
    )


def build_contribution_report(
    outputs: OutputFolder, tallies: DataFrame | None = None
) -> DataFrame:
    """Write the source contribution report as a table and as CSV. ``tallies`` are optional precomputed event counts."""
    report = outputs.write(
        "source_contribution_report",
        _compute_stored_source_contribution(outputs, tallies),
    )
    write_csv(report, outputs.path("reports/source_contribution_report.csv"))
    return report


def _compute_stored_source_contribution(
    outputs: OutputFolder, tallies: DataFrame | None
) -> DataFrame:
    return compute_source_contribution(
        *map(outputs.read, ("event_log", "dim_team", "fact_match")), tallies=tallies
    )


def build_reports(outputs: OutputFolder, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the contribution report, run all quality checks, write the violations and return the quality report.

    The quality report is saved as a table and as JSON, pass or fail. Both reports share one shuffle of the event ids.
    """
    contribution_table = "source_contribution_report"
    tables = {
        name: outputs.read(name)
        for name in CHECKED_TABLES
        if name != contribution_table
    }

    def write_violations(tallies: DataFrame) -> DataFrame:
        # Only the contribution report's schema is checked, so there is no need to wait for it to be written.
        tables_to_check = tables | {
            contribution_table: _compute_stored_source_contribution(outputs, tallies)
        }
        violations = find_all_violations(
            tables_to_check, outputs.read("ingestion_runs"), rules, tallies
        )
        return outputs.write("quality_violations", violations)

    with cached(
        compute_event_counts(with_declared_columns(tables, "event_log"))
    ) as event_counts:
        violations, _ = run_concurrently(
            outputs.spark,
            partial(write_violations, event_counts),
            partial(build_contribution_report, outputs, event_counts),
        )
    row_counts = {
        name: n_rows
        for name in CHECKED_TABLES
        if (n_rows := outputs.row_count(name)) is not None
    }
    report = outputs.write(
        "quality_report",
        build_nested_report(summarize_violations(violations), tables | row_counts),
    )
    write_json(report, outputs.path("reports/quality_report.json"))
    return report


def build_marts_and_reports(
    outputs: OutputFolder, rules: Rules = DEFAULT_RULES
) -> None:
    run_concurrently(
        outputs.spark,
        partial(build_marts, outputs),
        partial(build_reports, outputs, rules),
    )


def build_from_log(outputs: OutputFolder, rules: Rules = DEFAULT_RULES) -> None:
    """Run all stages downstream of the event log and run log. Standings do not wait for players and match events."""

    def build_teams_matches_and_state() -> None:
        _build_teams_and_matches(outputs, rules)
        build_tournament_state(outputs, rules)

    with _reduced_split_size(outputs.spark):
        run_concurrently(
            outputs.spark,
            build_teams_matches_and_state,
            partial(_build_players_and_events, outputs, rules),
        )
    build_marts_and_reports(outputs, rules)


def build_all(
    input_dir: str,
    outputs: OutputFolder,
    rules: Rules = DEFAULT_RULES,
    sources: SourceLayout = DEFAULT_SOURCES,
) -> None:
    """Run all stages, from ingestion to reporting, as one batch."""
    build_audited_log(
        write_raw_tables(input_dir, outputs, sources), outputs, rules, RAW_OUTPUTS
    )
    build_from_log(outputs, rules)


def replay_log(
    event_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Derive the inputs of the mart and report stages directly from an event log, without writing the model tables."""
    teams, matches = run_concurrently(
        event_log.sparkSession,
        lambda: checkpoint(dim_team(event_log, rules)),
        lambda: checkpoint(fact_match(event_log, rules)),
    )
    return {
        "event_log": event_log,
        "dim_team": teams,
        "fact_match": matches,
        "fact_match_event": fact_match_event(event_log),
        "state_group_standings": checkpoint(group_standings(matches, teams, rules)),
    }


def write_concurrently(
    outputs: OutputFolder, **tables: Callable[[], DataFrame]
) -> None:
    """Plan and write independent tables concurrently."""

    def write_table(name: str) -> None:
        outputs.write(name, tables[name]())

    run_concurrently(outputs.spark, *[partial(write_table, name) for name in tables])
