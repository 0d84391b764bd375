"""Tests for the normalization of each source. Malformed documents are synthetic."""

import json

from tests.support import (
    START_TIME,
    document,
    create_documents_df,
    create_df,
    collect_rows,
    collect_sorted,
)
from touchline import Batch, Rules, schemas
from touchline.operators.feeds import (
    api_football,
    archive,
    football_data,
    live_feed,
    providers,
    rejects,
    schedule,
)
from touchline.operators.feeds.envelope import has_id_and_type, stamp
from touchline.queries import feeds
from touchline.sources.outputs import OutputFolder


def _make_fixture(fixture_id, goals=(0, 2), fulltime=(None, None), status="FT"):
    return {
        "fixture": {
            "id": fixture_id,
            "date": "2026-06-01T16:00:00Z",
            "status": {"short": status},
            "venue": "n/a",
        },
        "league": {"id": 9, "season": 2026, "round": "Group Stage - 1"},
        "teams": {"home": {"id": 31, "name": "Orvessia"}, "away": {"id": " 32 "}},
        "goals": {"home": goals[0], "away": goals[1]},
        "score": {"fulltime": {"home": fulltime[0], "away": fulltime[1]}},
    }


def _make_response_document(doc_id, doc_kind, *items, **kwargs):
    return document(doc_id, "api_football", doc_kind, {"response": items}, **kwargs)


def test_normalizes_fixture_to_match_schema(spark):
    match = api_football.matches(
        create_documents_df(
            spark, _make_response_document(1, "fixtures", 7, _make_fixture(500))
        )
    ).first()
    assert (match.item_no, match.match_id, match.tournament_id) == (
        2,
        "API_FOOTBALL_MATCH_500",
        "API_FOOTBALL-9-2026",
    )
    assert (match.status, match.stage, match.group_id, match.stadium) == (
        "FINISHED",
        "GROUP_STAGE",
        "Stage",
        None,
    )
    assert match.winner_team_id == match.away_team_id == "API_FOOTBALL_TEAM_32"


def test_falls_back_to_full_time_score_only_when_both_goal_counts_are_missing(spark):
    fixtures_doc = _make_response_document(
        1,
        "fixtures",
        _make_fixture(1, (1, None), (2, 2)),
        _make_fixture(2, ("-", None), (3, 1)),
    )
    scores = collect_sorted(
        api_football.matches(create_documents_df(spark, fixtures_doc)),
        "home_score",
        "away_score",
        "winner_team_id",
    )
    assert scores == [(1, None, None), (3, 1, "API_FOOTBALL_TEAM_31")]


def test_team_uses_last_listed_group_within_its_dataset(spark):
    def make_standings(*groups):
        return {
            "league": {
                "standings": [
                    [{"group": group, "team": {"id": 31}}] for group in groups
                ]
            }
        }

    documents_df = create_documents_df(
        spark,
        _make_response_document(
            1, "teams", {"team": {"id": 31, "name": " Orvessia"}}, {"team": {"id": 32}}
        ),
        _make_response_document(2, "standings", make_standings("C")),
        _make_response_document(3, "standings", make_standings("B", "A", None)),
        _make_response_document(4, "standings", make_standings("Z"), dataset="another"),
    )
    assert collect_sorted(api_football.teams(documents_df), "group_id", "is_host") == [
        ("A", True),
        (None, False),
    ]
    assert collect_sorted(
        api_football.teams(documents_df, Rules(hosts=())), "is_host"
    ) == [False, False]


def test_event_id_sequence_skips_filtered_elements(spark):
    events_doc = _make_response_document(
        1,
        "events",
        {"id": 70, "type": "Goal", "fixture": {"id": 5}},
        {"type": "Var", "fixture": {"id": 5}},
        {"type": "Goal", "fixture": None},
        {"elapsed": 61, "type": "Card", "detail": "Yellow Card", "fixture": {"id": 5}},
        {"type": "subst", "fixture": {"id": 5}},
    )
    assert collect_sorted(
        api_football.match_events(create_documents_df(spark, events_doc)),
        "item_no",
        "event_id",
    ) == [
        (1, "API_FOOTBALL_EVENT_cup_70_1"),
        (4, "API_FOOTBALL_EVENT_cup_61_2"),
        (5, "API_FOOTBALL_EVENT_cup_unknown_3"),
    ]


def test_football_data_year_falls_back_from_season_to_match_date(spark):
    matches = [
        {
            "id": 1,
            "season": {"startDate": "2025-08-01"},
            "utcDate": "2026-01-01",
            "status": "TIMED",
        },
        {"id": 2, "season": "n/a", "utcDate": "2026-01-01"},
        {"id": 3},
    ]
    documents_df = create_documents_df(
        spark,
        document(
            1,
            "football_data",
            "matches",
            {"competition": {"id": 4}, "matches": matches},
        ),
    )
    assert collect_sorted(
        football_data.matches(documents_df), "tournament_id", "status"
    ) == [
        ("FOOTBALL_DATA-4-2025", "SCHEDULED"),
        ("FOOTBALL_DATA-4-2026", "UNKNOWN"),
        ("FOOTBALL_DATA-4-None", "UNKNOWN"),
    ]


def test_rejects_preserve_raw_text_and_do_not_block_valid_records(spark):
    documents_df = create_documents_df(
        spark,
        _make_response_document(
            1,
            "fixtures",
            _make_fixture(1),
            7,
            {"fixture": {"id": " nan"}},
            None,
            _make_fixture(2),
        ),
        _make_response_document(2, "teams"),
        document(3, "api_football", "teams", '{"response": [{"te'),
        document(4, "football_data", "teams", "null"),
        document(5, "football_data", "other", "notes"),
        document(6, "openfootball", "teams", "<html>"),
    )
    rejected_df = rejects.provider_rejects(rejects.inspect_documents(documents_df))
    assert collect_sorted(rejected_df, "doc_id", "item_no", "reason", "raw_text") == [
        (1, 2, "not_object", "7"),
        (1, 3, "missing_id", '{"fixture":{"id":" nan"}}'),
        (1, 4, "not_object", "null"),
        (3, 0, "unparseable", '{"response": [{"te'),
        (4, 0, "wrong_shape", "null"),
    ]
    assert collect_sorted(api_football.matches(documents_df), "item_no") == [1, 5]


def test_provider_match_emits_one_event_with_type_derived_from_status(spark):
    fixtures_doc = _make_response_document(
        1,
        "fixtures",
        *[_make_fixture(n, status=code) for n, code in enumerate(["FT", "HT", "PST"])]
    )
    events = (
        providers.provider_events(create_documents_df(spark, fixtures_doc))
        .orderBy("item_no")
        .collect()
    )
    assert [event.event_type for event in events] == [
        "MATCH_FINISHED",
        "MATCH_STARTED",
        "MATCH_SCHEDULED",
    ]
    assert events[0].event_id == "api_football:MATCH_FINISHED:API_FOOTBALL_MATCH_0"
    assert (events[0].team_id, events[0].source_timestamp) == (
        None,
        "2026-06-01T16:00:00Z",
    )
    payload = json.loads(events[0].payload_json)
    assert list(payload) == sorted([*schemas.FACT_MATCH.names, "raw_source_file"])
    assert (payload["raw_source_file"], payload["stadium"]) == (
        "api_football/cup/1/fixtures.json",
        None,
    )


def test_schedule_ids_use_position_zero_padded_to_three_digits(spark):
    matches = [
        "bye",
        {"team1": "1A", "group": "Group "},
        *[0] * 997,
        {"group": "Group B"},
    ]
    documents_df = create_documents_df(
        spark,
        document(
            1, "openfootball", "matches", {"name": "Cup 2026", "matches": matches}
        ),
    )
    assert collect_sorted(
        schedule.matches(documents_df), "match_id", "group_id", "competition_year"
    ) == [
        ("OF-cup-002", None, 2026),
        ("OF-cup-1000", "B", 2026),
    ]


def test_envelope_normalizes_ids_and_preserves_raw_payload(spark):
    teams_df = create_df(
        spark,
        schemas.FEED_TEAMS,
        [{"team_id": " ORV0", "source_timestamp": "NaN"}, {"team_id": ""}],
    )
    fixtures_df = create_df(spark, schemas.FEED_FIXTURES, [{"match_id": "M-1"}])
    match_events_df = create_df(
        spark, schemas.FEED_MATCH_EVENTS, [{"source_event_id": "E1"}]
    )
    events_df = live_feed.feed_events(
        teams_df,
        fixtures_df,
        match_events_df,
        Rules(fixture_defaults={"competition_year": 2026}),
    )
    fixture, team = (
        stamp(events_df.filter(has_id_and_type()), Batch(START_TIME))
        .orderBy("event_id")
        .collect()
    )
    assert (team.event_id, team.team_id, team.source_timestamp) == (
        "sample:TEAM_REGISTERED: ORV0",
        "ORV0",
        None,
    )
    assert (team.batch_id, team.schema_version, team.is_valid) == (
        "batch-20260601000000",
        "1.0",
        True,
    )
    assert json.loads(team.payload_json) == {
        **dict.fromkeys(
            ["confederation", "country_code", "group_id", "is_host", "team_name"]
        ),
        "source_name": "sample",
        "source_timestamp": "NaN",
        "team_id": " ORV0",
    }
    assert json.loads(fixture.payload_json)["competition_year"] == 2026


def test_archived_match_emits_scheduled_and_finished_events_with_separate_payloads(
    spark,
):
    row = {
        "match_id": "H-1",
        "home_team_id": "T-1",
        "home_team_code": "",
        "home_team_score": 2,
        "away_team_score": 1,
    }
    teams_df = create_df(spark, schemas.ARCHIVE_TEAMS, [])
    players_df = create_df(spark, schemas.ARCHIVE_PLAYERS, [])
    events_df = archive.archive_events(
        teams_df, players_df, create_df(spark, schemas.ARCHIVE_MATCHES, [row])
    )
    payloads = {
        event_id: json.loads(text)
        for event_id, text in collect_rows(events_df, "event_id", "payload_json")
    }
    assert payloads["archive:MATCH_SCHEDULED:H-1"]["status"] == "FINISHED"
    assert payloads["archive:MATCH_FINISHED:H-1-finished"] == {
        "away_score": 1,
        "event_detail": None,
        "event_minute": 90,
        "home_score": 2,
        "match_id": "H-1",
        "source_name": "archive",
        "winner_team_id": "T-1",
    }


def test_invalid_correction_is_rejected_without_restoring_superseded_row(spark):
    valid_row = {
        "home_team_id": "A",
        "away_team_id": "B",
        "home_team_score": 1,
        "away_team_score": 0,
    }
    valid_row |= {"match_id": "H-1", "match_date": "2001-02-03"}
    rows = [
        valid_row | {"key_id": 1},
        valid_row | {"key_id": 2, "match_date": "03/02/2001"},
        {"key_id": 3},
        {"key_id": 4},
    ]
    validated_df = archive.validate_results(
        create_df(spark, schemas.ARCHIVE_MATCHES, rows)
    )
    assert collect_sorted(validated_df, "key_id", "reason") == [
        (2, "bad_date"),
        (3, "missing_match_id"),
        (4, "missing_match_id"),
    ]
    assert archive.valid_results(validated_df).isEmpty()


def test_event_log_contains_all_source_events_in_one_batch(spark, small_dir, tmp_path):
    event_log_df = feeds.build_event_log(spark, small_dir, str(tmp_path))
    source_queries = [
        feeds.live_feed_events,
        feeds.provider_events,
        feeds.schedule_team_events,
        feeds.schedule_match_events,
        feeds.archive_registration_events,
        feeds.archive_match_events,
    ]
    assert event_log_df.schema == schemas.EVENT_LOG
    event_ids = [
        event_id
        for query in source_queries
        for event_id in collect_rows(query(spark, small_dir), "event_id")
    ]
    assert collect_sorted(event_log_df, "event_id") == sorted(event_ids)
    outputs = OutputFolder(spark, str(tmp_path))
    assert (
        len(
            {
                *collect_rows(event_log_df, "batch_id"),
                *collect_rows(outputs.read("ingestion_runs"), "batch_id"),
            }
        )
        == 1
    )
    assert set(collect_rows(outputs.read("unidentified_records"), "is_valid")) == {
        False
    }
    assert outputs.read("provider_rejects").count() == sum(
        collect_rows(outputs.read("ingestion_runs"), "error_count")
    )
