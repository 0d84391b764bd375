"""Build the run log, with one audit row per ingested feed and per normalization step."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    format_string,
    lit,
    when,
)

from touchline.config import DEFAULT_SOURCES, Batch, SourceLayout
from touchline.functions.json_values import get_array_elements
from touchline.functions.paths import (
    file_format,
    infer_document_kind,
    infer_source_name,
)
from touchline.functions.text import translate_values
from touchline.operators.core.relational import (
    combine_counts,
    first_per_key,
    literal_keys,
)
from touchline.operators.feeds.documents import list_path, parse_bodies
from touchline.schemas import INGESTION_RUNS
from touchline.sources.raw import RawTables
from touchline.vocabulary import ARCHIVE, NORMALIZATION_STEPS, PROVIDERS, SCHEDULE

STEPS = (
    "sample_teams",
    "sample_fixtures",
    "sample_match_events",
    SCHEDULE,
    ARCHIVE,
    *PROVIDERS,
    *NORMALIZATION_STEPS.values(),
)


def build_run_log(
    raw: RawTables,
    inspected_df: DataFrame,
    batch: Batch,
    output_paths: Mapping[str, str],
    archive_files_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per step, with its ``error_count``. ``inspected_df`` is the output of ``inspect_documents``.

    A provider with no documents is marked skipped. A normalization step is marked failed if any document is not JSON.
    """
    step = col("source_name")
    record_count = col("record_count")
    error_count = col("error_count")
    status = (
        when(step.isin(*PROVIDERS) & (record_count == 0), "skipped")
        .when(col("unparseable") > 0, "failed")
        .otherwise("completed")
    )
    normalization_detail = format_string(
        "%d events, %d rejects, %d of them unparseable",
        record_count,
        error_count,
        "unparseable",
    )
    detail = (
        when(
            step.isin(*PROVIDERS),
            format_string(
                "%d documents kept as received; %s", record_count, _files_detail()
            ),
        )
        .when(
            step == SCHEDULE,
            format_string("%d records read; %s", record_count, _files_detail()),
        )
        .when(
            col("data_files") > 0,
            format_string(
                "%d records read; %d files found", record_count, "data_files"
            ),
        )
        .when(step.isin(*NORMALIZATION_STEPS.values()), normalization_detail)
        .otherwise(format_string("%d records read", record_count))
    )
    return _to_run_log_rows(
        _step_counts(raw, inspected_df, archive_files_df),
        batch,
        status,
        translate_values(step, output_paths),
        detail,
    )


def audit_files(
    files_df: DataFrame, sources: SourceLayout = DEFAULT_SOURCES
) -> DataFrame:
    """Classify each landed file as ``read``, ``unreadable`` or ``ignored``, using only its path and ``body``.

    A file is ignored if its name is not recognized for its source. It is read if it is valid JSON with a list at the
    expected path for its document kind. Files are deduplicated by path, keeping the highest ``doc_id``.
    """
    classified_df = files_df.select(
        "doc_id",
        "file_path",
        infer_source_name(sources).alias("source_name"),
        infer_document_kind(sources).alias("doc_kind"),
        "body",
    )
    parsed_df = parse_bodies(
        classified_df.withColumn("body", when(col("doc_kind").isNotNull(), col("body")))
    )
    record_counts_df = parsed_df.withColumn(
        "records", array_size(get_array_elements("json", list_path()))
    ).drop("body", "json")
    return first_per_key(record_counts_df, ["file_path"], desc("doc_id")).selectExpr(
        *("file_path", "source_name", "doc_kind"),
        "CASE WHEN doc_kind IS NULL THEN 'ignored' WHEN records IS NULL THEN 'unreadable' ELSE 'read' END AS outcome",
        "bigint(coalesce(records, 0)) AS record_count",
    )


def file_audit_runs(audit_df: DataFrame, batch: Batch, output_path: str) -> DataFrame:
    """Aggregate ``audit_files`` output into one run log row per top-level folder, even if it matches no source."""
    outcome = col("outcome")
    counts_df = audit_df.groupBy(
        coalesce("source_name", lit("(no folder)")).alias("source_name")
    ).agg(
        F.sum("record_count").alias("record_count"),
        count_if(outcome == "unreadable").alias("error_count"),
        count("doc_kind").alias("recognized"),
        *_file_counts(outcome == "ignored"),
    )
    status = when(col("recognized") > 0, "completed").otherwise("skipped")
    detail = format_string(
        "%d records read, %d files unreadable; %s",
        "record_count",
        "error_count",
        _files_detail(),
    )
    return _to_run_log_rows(counts_df, batch, status, lit(output_path), detail)


def _file_counts(is_ignored: Column) -> list[Column]:
    return [
        count_if(file_format() != "").alias("data_files"),
        count_if(is_ignored).alias("ignored"),
        count_if(is_ignored & (file_format() == "json")).alias("ignored_json"),
    ]


def _files_detail() -> Column:
    template = (
        "%d CSV and JSON files found; %d files ignored for their names, %d of them JSON"
    )
    return format_string(template, "data_files", "ignored", "ignored_json")


def _to_run_log_rows(
    counts_df: DataFrame,
    batch: Batch,
    status: Column,
    output_path: Column,
    detail: Column,
) -> DataFrame:
    columns = {
        "run_id": concat("source_name", lit(f"-{batch.stamp}")),
        "batch_id": lit(batch.batch_id),
        "status": status,
        "output_path": output_path,
        "detail": detail,
        "started_at": lit(batch.started_at),
        "completed_at": current_timestamp(),
    }
    return counts_df.withColumns(columns).select(*INGESTION_RUNS.names, "error_count")


def _step_counts(
    raw: RawTables, inspected_df: DataFrame, archive_files_df: DataFrame | None
) -> DataFrame:
    source = col("source_name")
    record_count = count("*").alias("record_count")
    step_inputs = [
        ("sample_teams", raw.feed_teams),
        ("sample_fixtures", raw.feed_fixtures),
        ("sample_match_events", raw.feed_match_events),
        (ARCHIVE, raw.archive_teams),
        (ARCHIVE, raw.archive_players),
        (ARCHIVE, raw.archive_matches),
        (SCHEDULE, inspected_df.filter((source == SCHEDULE) & (col("item_no") > 0))),
    ]
    is_ignored = col("doc_kind") == "other"
    file_counts_df = (
        raw.landed_documents.filter(source.isin(SCHEDULE, *PROVIDERS))
        .groupBy("source_name")
        .agg(
            count_if(source.isin(*PROVIDERS) & ~is_ignored).alias("record_count"),
            *_file_counts(is_ignored),
        )
    )
    normalization_counts_df = (
        inspected_df.filter(source.isin(*PROVIDERS))
        .groupBy(translate_values(source, NORMALIZATION_STEPS).alias("source_name"))
        .agg(
            expr(
                "count_if(reason IS NULL AND doc_kind <> 'standings') AS record_count"
            ),
            expr("count(reason) AS error_count"),
            expr("count_if(reason = 'unparseable') AS unparseable"),
        )
    )
    all_steps_df = literal_keys(inspected_df.sparkSession, "source_name", STEPS)
    count_dfs = [
        df.agg(lit(step).alias("source_name"), record_count) for step, df in step_inputs
    ]
    if archive_files_df is not None:
        count_dfs.append(
            archive_files_df.agg(
                lit(ARCHIVE).alias("source_name"), count("*").alias("data_files")
            )
        )
    return combine_counts(
        [all_steps_df, *count_dfs, file_counts_df, normalization_counts_df],
        ["source_name"],
    )
