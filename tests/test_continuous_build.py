"""Test that the continuous build matches a full rebuild from its event log after each increment, on synthetic data."""

from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_TIME,
    create_arrow_table,
    assert_same_rows,
    document,
    collect_rows,
    run_concurrently,
    collect_sorted,
)
from touchline.errors import OutputNotReady
from touchline.plans import incremental, stages
from touchline.plans.lookups import Lookups
from touchline.sources.catalog import TABLE_LAYERS
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import INPUT_SCHEMAS
from touchline.streaming.continuous import ARCHIVED_AT, ContinuousBuild

MAINTAINED_TABLES = [
    name
    for name, layer in TABLE_LAYERS.items()
    if layer in ("canonical", "state", "marts")
]
_sequence_counter = count()


def _record(day, **fields):
    return {
        "record_no": next(_sequence_counter),
        "received_at": START_TIME + timedelta(days=day),
        **fields,
    }


def _make_fixture_record(day, match_id, home_team_id, away_team_id, group_id):
    tournament_fields = {"tournament_id": "CUP", "competition_year": 2026}
    return _record(
        day,
        match_id=match_id,
        home_team_id=home_team_id,
        away_team_id=away_team_id,
        group_id=group_id,
        **tournament_fields,
    )


def _make_finish_record(day, match_id, home_score, away_score):
    result = {"match_id": match_id, "home_score": home_score, "away_score": away_score}
    return _record(
        day, source_event_id=f"end of {match_id}", event_type="MATCH_FINISHED", **result
    )


def _write_input_tables(input_dir, **tables):
    for name, rows in tables.items():
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], rows),
            input_dir / name / f"{next(_sequence_counter)}.parquet",
        )


def _assert_matches_full_rebuild(job):
    rebuilt_outputs = OutputFolder(
        job.spark, inputs={"event_log": job.read("event_log")}
    )
    for stage in (
        stages.build_canonical_model,
        stages.build_tournament_state,
        stages.build_marts,
    ):
        stage(rebuilt_outputs)
    table_futures = run_concurrently(
        {name: partial(job.read, name) for name in MAINTAINED_TABLES}
    )
    for name in MAINTAINED_TABLES:
        assert_same_rows(table_futures[name].result(), rebuilt_outputs.read(name))


def test_matches_full_rebuild_after_corrections_late_data_and_restart(
    outputs, tmp_path, monkeypatch
):
    input_dir = tmp_path / "arrivals"
    create_job = partial(ContinuousBuild, str(input_dir), outputs)
    with pytest.raises(OutputNotReady):
        create_job().read("event_log")

    redelivered_record = _make_fixture_record(1, "M-1", "A", "B", "A")
    _write_input_tables(
        input_dir,
        feed_teams=[
            _record(5, team_id="A", team_name="Alder"),
            _record(1, team_id="", team_name="Nobody"),
        ],
        feed_fixtures=[
            redelivered_record,
            _make_fixture_record(1, "M-2", "A", "C", "B"),
            _make_fixture_record(1, "M-4", "B", "D", None),
        ],
        feed_match_events=[
            _make_finish_record(2, "M-1", 1, 0),
            _make_finish_record(2, "M-2", 2, 2),
            _make_finish_record(2, "M-3", 0, 3),
        ],
        archive_players=[{"key_id": 1, "player_id": "P-1", "given_name": "Old"}],
    )
    job = create_job()
    job.catch_up()
    _assert_matches_full_rebuild(job)
    records = collect_sorted(job.result(), "team_name", "groups_played", "points")
    assert records == [("Alder", 2, 4), ("B", 1, 0), ("C", 1, 1)]
    initial_log_files = set(job.read("event_log").inputFiles())

    _write_input_tables(
        input_dir,
        feed_teams=[
            _record(0, team_id="A", team_name="Outdated"),
            _record(6, team_id="B", team_name="Birch"),
        ],
        feed_fixtures=[
            redelivered_record,
            _make_fixture_record(3, "M-2", "A", "D", "A"),
        ],
        feed_match_events=[
            _record(
                3,
                source_event_id="E1",
                event_type="GOAL_SCORED",
                team_id="B",
                player_id="P-1",
            )
        ],
        landed_documents=[
            document(1, "football_data", "matches", {"matches": [{"id": 5}, {}]}, day=4)
        ],
    )
    _write_input_tables(
        input_dir, feed_fixtures=[_make_fixture_record(3, "M-3", "D", "B", "A")]
    )

    def simulate_failure(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(incremental, "team_performance", simulate_failure)
        create_job().catch_up()
    log_files_at_failure = set(job.read("event_log").inputFiles())
    job = create_job()
    job.catch_up()
    _assert_matches_full_rebuild(job)
    assert collect_rows(Lookups(job).leaderboard(), "team_name", "points") == [
        ("Alder", 4),
        ("Birch", 3),
        ("D", 1),
    ]

    event_log_df = job.read("event_log")
    assert initial_log_files < log_files_at_failure == set(event_log_df.inputFiles())
    assert event_log_df.count() == 15
    assert collect_sorted(
        event_log_df.filter("source_name <> 'sample'"), "ingestion_timestamp"
    ) == [ARCHIVED_AT, START_TIME + timedelta(4)]
    assert collect_sorted(job.read("unidentified_records"), "error_reason") == [
        "missing_id_or_type"
    ]
    assert collect_sorted(job.read("provider_rejects"), "reason") == ["missing_id"]
