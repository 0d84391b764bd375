"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    START_TIME,
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    make_match_row,
    run_named_sql,
    make_team_row,
    collect_sorted,
)
from touchline import Batch
from touchline.errors import ConfigurationError
from touchline.operators.analytics.live import scoreboard
from touchline.operators.feeds.live_feed import current_match_events
from touchline.operators.feeds.providers import latest_matches, provider_matches
from touchline.schemas import FEED_FIXTURES
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_table, read_tables
from touchline.streaming.alerts import GoalsAfterRedCard
from touchline.streaming.current_state import (
    GroupStandings,
    LiveScoreboard,
    ProviderMatches,
)
from touchline.streaming.feed_health import EventWindows, FeedSessions
from touchline.streaming.feed_log import FeedToLog


@pytest.fixture
def deliver(tmp_path, outputs):
    """Return a helper that writes an input file, runs a new job instance from the checkpoint and returns the job."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_and_run(job_cls, rows, *job_args):
        pq.write_table(
            create_arrow_table(job_cls.input_schema, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job = job_cls(str(input_dir), outputs, *job_args)
        job.catch_up(state_partitions=3)
        return job

    return write_and_run


def _record(number, event_type, minute=0, **fields):
    event_time = START_TIME + timedelta(minutes=minute)
    defaults = {
        "source_event_id": f"E{number}",
        "match_id": "M-1",
        "source_timestamp": event_time.isoformat(),
    }
    return {
        "record_no": number,
        "event_type": event_type,
        "received_at": event_time,
        **defaults,
        **fields,
    }


def _deliver_in_three_batches(deliver, job_cls, df, *job_args):
    rows = df.toArrow().to_pylist()
    return [deliver(job_cls, rows[offset::3], *job_args) for offset in range(3)][-1]


def test_streaming_standings_match_batch_result(spark, hostile_dir, deliver):
    job = _deliver_in_three_batches(
        deliver, GroupStandings, read_table(spark, hostile_dir, "event_log")
    )
    assert_same_rows(job.result(), run_named_sql("group_standings", hostile_dir))


def test_streaming_scoreboard_matches_batch_result(spark, hostile_dir, deliver):
    events, fixtures = read_tables(
        spark, hostile_dir, "feed_match_events", "feed_fixtures"
    )
    job = _deliver_in_three_batches(deliver, LiveScoreboard, events, fixtures)
    assert_same_rows(job.result(), scoreboard(current_match_events(events, fixtures)))


def test_streaming_documents_produce_latest_matches_and_all_rejects(
    spark, hostile_dir, deliver
):
    documents_df = read_table(spark, hostile_dir, "landed_documents")
    job = _deliver_in_three_batches(deliver, ProviderMatches, documents_df)
    assert_same_rows(
        job.result(),
        latest_matches(provider_matches(documents_df)).select(*job.result().columns),
    )
    assert_same_rows(
        job.rejects().drop("file_path", "raw_text"),
        run_named_sql("normalization_rejects", hostile_dir),
    )


def test_late_records_are_counted_once_in_their_event_time_window(deliver):
    def make_delayed_record(number, minute, delay):
        return _record(
            number,
            None,
            minute,
            received_at=START_TIME + timedelta(minutes=minute) + delay,
        )

    late_threshold = timedelta(minutes=10)
    first_batch = [
        make_delayed_record(1, 0, late_threshold),
        make_delayed_record(2, 60, -late_threshold),
        _record(3, None, source_timestamp="pending"),
    ]
    deliver(EventWindows, first_batch)
    job = deliver(
        EventWindows,
        [
            first_batch[0],
            make_delayed_record(4, 59, late_threshold + timedelta.resolution),
            make_delayed_record(5, 1, timedelta(30)),
        ],
    )
    assert collect_sorted(job.result()) == [
        (START_TIME, None, 1, 2),
        (START_TIME + timedelta(hours=1), None, 1, 0),
    ]


def test_red_card_is_joined_once_to_opponent_goals_within_15_minutes(deliver):
    goals = [(1, 10, "B"), (2, 11, "B"), (3, 12, "A"), (4, 25, "B"), (5, 26, "B")]
    deliver(
        GoalsAfterRedCard,
        [
            _record(number, "GOAL_SCORED", minute, team_id=team_id)
            for number, minute, team_id in goals
        ],
    )
    job = deliver(GoalsAfterRedCard, [_record(6, "RED_CARD", 10, team_id=" A")] * 2)
    assert collect_sorted(job.result()) == [
        (6, 2, "M-1", "A", 60),
        (6, 4, "M-1", "A", 900),
    ]


def test_feed_to_log_deduplicates_records_and_quarantines_invalid_ones(deliver):
    deliver(FeedToLog, [_record(1, "RED_CARD"), _record(2, None)])
    job = deliver(
        FeedToLog,
        [
            _record(1, "RED_CARD"),
            _record(2, None),
            _record(3, "RED_CARD", source_event_id=""),
        ],
    )
    assert collect_sorted(job.set_aside(), "record_no", "is_valid") == [
        (2, False),
        (3, False),
    ]
    [(ingested_at, batch_id)] = collect_rows(
        job.result(), "ingestion_timestamp", "batch_id"
    )
    assert batch_id == Batch(ingested_at).batch_id


def test_late_record_merges_sessions_even_when_batch_is_replayed(deliver, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    job = deliver(
        FeedSessions,
        [_record(1, "MATCH_STARTED", 0), _record(2, "MATCH_FINISHED", 120)],
    )
    assert collect_sorted(job.result(), "record_count", "stalled") == [
        (1, False),
        (1, True),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "refresh", raise_interrupted)
        deliver(FeedSessions, [_record(3, "GOAL_SCORED", 60)])
    job = deliver(FeedSessions, [_record(3, "GOAL_SCORED", 60)])
    assert collect_sorted(job.result(), "record_count", "stalled") == [(3, False)]


def test_corrections_retract_goal_and_remove_match_without_events(spark, deliver):
    fixtures = create_df(
        spark,
        FEED_FIXTURES,
        [{"match_id": "M-1", "home_team_id": "A", "away_team_id": "B"}],
    )
    first_batch = [
        _record(1, "GOAL_SCORED", team_id="A", event_minute=80),
        _record(2, "RED_CARD", match_id="M-wrong"),
    ]
    deliver(LiveScoreboard, first_batch, fixtures)
    corrections = [
        _record(3, "GOAL_DISALLOWED", source_event_id="E1", event_minute=8),
        _record(4, "RED_CARD", source_event_id="E2"),
    ]
    scoreboard_df = deliver(LiveScoreboard, corrections, fixtures).result()
    assert collect_sorted(scoreboard_df) == [("M-1", "A", "B", "LIVE", 0, 0, 0, 1, 8)]


def test_standings_update_after_team_rename_and_match_group_change(deliver):
    deliver(GroupStandings, [make_match_row("M-1", "A", "B", (1, 1))])
    renamed_df = deliver(GroupStandings, [make_team_row("A", "Zebras")]).result()
    assert collect_sorted(renamed_df, "rank_in_group", "group_id", "team_name") == [
        (1, "A", "B"),
        (2, "A", "Zebras"),
    ]
    regrouped_df = deliver(
        GroupStandings, [make_match_row("M-1", "A", "B", (2, 1), day=1, group_id="C")]
    ).result()
    assert collect_sorted(regrouped_df, "rank_in_group", "group_id", "team_name") == [
        (1, "C", "Zebras"),
        (2, "C", "B"),
    ]


def test_job_raises_when_output_table_exists_without_checkpoint(
    spark, outputs, deliver
):
    KeyedTable(spark, outputs.path(EventWindows.name), ["id"]).replace(spark.range(1))
    with pytest.raises(ConfigurationError, match="use a new output folder"):
        deliver(EventWindows, [_record(1, "RED_CARD")])
