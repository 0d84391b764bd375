"""Combine data from both providers: events, latest match records, and the status codes and round labels in use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, upper

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import (
    canonical_status,
    group_of_label,
    stage_of_label,
)
from touchline.functions.json_values import to_payload
from touchline.functions.text import translate_values
from touchline.operators.core.relational import (
    first_per_key,
    union_all,
    union_all_parallel,
)
from touchline.operators.feeds import api_football, football_data
from touchline.operators.feeds.documents import ITEM_KEY
from touchline.operators.feeds.envelope import wrap_in_envelope
from touchline.operators.feeds.records import PROVENANCE_COLUMNS


def provider_matches(documents: DataFrame) -> DataFrame:
    """Union both providers' match records across all fetches."""
    return api_football.matches(documents).unionByName(football_data.matches(documents))


def latest_matches(records: DataFrame) -> DataFrame:
    """Return each match's full record from the most recently fetched document that contains it."""
    return first_per_key(
        records, ["match_id"], desc("fetched_at"), desc("doc_id"), desc("item_no")
    )


def provider_events(
    documents: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Return one event per normalized record, with its ``doc_id`` and ``item_no``.

    A match's event type is derived from its status. ``extra_columns`` lists additional ``PROVENANCE_COLUMNS`` to pass
    through.
    """
    status_event_type = translate_values(
        col("status"), {"LIVE": "MATCH_STARTED", "FINISHED": "MATCH_FINISHED"}
    )
    lifecycle_event_type = coalesce(status_event_type, lit("MATCH_SCHEDULED"))
    return union_all_parallel(
        lambda: _to_events(
            api_football.teams(documents, rules),
            "TEAM_REGISTERED",
            "TEAM",
            "team_id",
            *extra_columns
        ),
        lambda: _to_events(
            football_data.teams(documents, rules),
            "TEAM_REGISTERED",
            "TEAM",
            "team_id",
            *extra_columns
        ),
        lambda: _to_events(
            api_football.matches(documents),
            lifecycle_event_type,
            "MATCH",
            "match_id",
            *extra_columns
        ),
        lambda: _to_events(
            football_data.matches(documents),
            lifecycle_event_type,
            "MATCH",
            "match_id",
            *extra_columns
        ),
        lambda: _to_events(
            api_football.match_events(documents),
            col("event_type"),
            "MATCH_EVENT",
            "event_id",
            *extra_columns
        ),
    )


def _to_events(
    records: DataFrame,
    event_type: Column | str,
    entity_type: str,
    id_column: str,
    *extra_columns: str
) -> DataFrame:
    records = records.withColumnRenamed("file_path", "raw_source_file")
    return wrap_in_envelope(
        records,
        event_type=event_type,
        entity_type=entity_type,
        entity_id=col(id_column),
        payload=to_payload(
            name for name in records.columns if name not in PROVENANCE_COLUMNS
        ),
        source_time="match_date",
        keep=[*ITEM_KEY, *extra_columns],
    )


def status_codes(documents: DataFrame) -> DataFrame:
    """Count each combination of status codes, with its canonical status. UNKNOWN rows are codes that need mapping."""
    code_columns = [upper(name).alias(name) for name in ("first_code", "second_code")]
    observed_codes = union_all(
        provider.match_fields(documents).select("source_name", *code_columns)
        for provider in (api_football, football_data)
    )
    return observed_codes.groupBy("source_name", "first_code", "second_code").agg(
        canonical_status("first_code", "second_code").alias("status"),
        count("*").alias("item_count"),
    )


def round_labels(documents: DataFrame) -> DataFrame:
    """Count each round label, such as ``Group B - 2``, with the stage and group parsed from it."""
    return (
        api_football.match_fields(documents)
        .groupBy("round_label")
        .agg(
            stage_of_label("round_label").alias("stage"),
            group_of_label("round_label").alias("group_id"),
            count("*").alias("item_count"),
        )
    )
