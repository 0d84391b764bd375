"""Tests that tasks sorting event log rows read small input splits. All test data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from tests.support import (
    event_log,
    make_log_row,
    make_match_row,
    make_team_row,
    collect_sorted,
)
from touchline.plans import stages
from touchline.session import MAX_PARTITION_BYTES_KEY, session_settings
from touchline.sources.outputs import OutputFolder

MB = 1 << 20


def _capture_replay_split_sizes(
    spark, monkeypatch, stage, default_split_size: str
) -> set[str]:
    """Return the split sizes a stage uses to read the event log, and assert that it restores the session setting."""
    split_sizes = set()
    for builder_name in ("_build_teams_and_matches", "_build_players_and_events"):
        monkeypatch.setattr(
            stages,
            builder_name,
            lambda *_: split_sizes.add(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
        )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: default_split_size}):
        stage(OutputFolder(spark))
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == default_split_size
    return split_sizes


def test_large_raw_and_event_log_files_have_multiple_row_groups(spark, outputs):
    df = spark.range(200_000, numPartitions=1).select(
        sha2(F.hex("id"), 256).alias("text")
    )
    outputs.write("raw/feed_teams", df)
    outputs.write_split(
        "event_log", "unidentified_records", df, col("text").isNotNull()
    )
    for name in ("raw/feed_teams", "event_log"):
        [file] = outputs.read(name).inputFiles()
        metadata = pq.read_metadata(file.removeprefix("file://"))
        assert metadata.num_rows == 200_000
        assert metadata.num_row_groups >= 3


@pytest.mark.parametrize(
    ("usual", "smaller"), [("128m", 32 * MB), ("8m", 4 * MB), ("1m", MB)]
)
def test_canonical_model_replay_uses_smaller_splits(spark, monkeypatch, usual, smaller):
    assert _capture_replay_split_sizes(
        spark, monkeypatch, stages.build_canonical_model, usual
    ) == {str(smaller)}


def test_full_build_uses_smaller_splits_for_replay_and_default_for_reports(
    spark, monkeypatch
):
    report_split_sizes = []
    monkeypatch.setattr(stages, "build_tournament_state", lambda *_: None)
    monkeypatch.setattr(
        stages,
        "build_marts_and_reports",
        lambda *_: report_split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY)),
    )
    assert _capture_replay_split_sizes(
        spark, monkeypatch, stages.build_from_log, "128m"
    ) == {str(32 * MB)}
    assert report_split_sizes == ["128m"]


def test_stored_log_replay_handles_duplicates_nulls_and_malformed_rows(spark, outputs):
    duplicate_rows = [
        make_match_row("M-1", "A", "B", (2, 1)),
        make_team_row("A", None),
    ] * 2
    malformed_rows = [
        make_log_row("MATCH_SCHEDULED", "?"),
        make_log_row("MATCH_FINISHED", "M-1", text="{"),
    ]
    log_df = event_log(spark, duplicate_rows + malformed_rows).coalesce(1)
    outputs.write_split(
        "event_log", "unidentified_records", log_df, col("is_valid"), "event_type"
    )
    stages.build_canonical_model(outputs)
    assert set(
        collect_sorted(outputs.read("fact_match"), "match_id", "home_score")
    ) == {("M-1", 2), (None, None)}
    assert collect_sorted(outputs.read("dim_team"), "team_id", "team_name") == [
        ("A", None)
    ]
    assert [
        outputs.row_count(name)
        for name in ("fact_match_event", "dim_player", "unidentified_records")
    ] == [3, 0, 0]
