"""Tests for configurable source names and lossless record ingestion. The malformed files are synthetic test data."""

import json

import pytest

from tests.support import START_TIME, create_documents_df, collect_rows, collect_sorted
from touchline import Batch, SourceLayout
from touchline.errors import ConfigurationError
from touchline.operators.feeds.audit import audit_files, file_audit_runs
from touchline.operators.feeds.live_feed import undeclared_fields
from touchline.plans.maintenance import write_live_feed_log


def test_audit_classifies_files_as_read_unreadable_or_ignored(spark):
    files = [
        ("api_football/x/TEAMS_raw.JSON", "older"),
        ("api_football/x/TEAMS_raw.JSON", '{"response": [1, null, {}]}'),
        ("api_football/x/matches_raw.json", '{"matches": []}'),
        ("football_data/x/y/z/matches_raw.json", ""),
        ("football_data/x/teams_raw.json", '{"teams": {}}'),
        ("schedules/2026/cup.json", '{"matches": []}'),
        ("schedules/2026/squads-1.json", "[{}]"),
        ("schedules/2026/cup.teams.json", "[{}]"),
        ("teams_raw.json", "[]"),
    ]
    source_layout = SourceLayout(
        folders={"openfootball": "schedules"},
        file_names={"openfootball": {"teams": ["squads-*.json"]}},
    )
    documents_df = create_documents_df(
        spark,
        *[
            {"doc_id": doc_id, "file_path": path, "body": body}
            for doc_id, (path, body) in enumerate(files)
        ]
    )
    audit_df = audit_files(documents_df, source_layout)
    assert [row[1:] for row in collect_sorted(audit_df)] == [
        ("api_football", "teams", "read", 3),
        ("api_football", None, "ignored", 0),
        ("football_data", "teams", "unreadable", 0),
        ("football_data", "matches", "unreadable", 0),
        ("openfootball", "matches", "read", 0),
        ("openfootball", None, "ignored", 0),
        ("openfootball", "teams", "read", 1),
        (None, None, "ignored", 0),
    ]
    details = dict(
        collect_rows(
            file_audit_runs(audit_df, Batch(START_TIME), "audit"),
            "source_name",
            "detail",
        )
    )
    assert len(details) == 4
    assert "3 CSV and JSON files found; 1 files ignored" in details["openfootball"]


def test_source_layout_rejects_unknown_document_type():
    with pytest.raises(ConfigurationError, match="openfootball.fixtures"):
        SourceLayout(file_names={"openfootball": {"fixtures": ["a.json"]}})


def test_feed_payload_preserves_undeclared_fields(spark, tmp_path, outputs):
    extra_fields = {
        "Kit": {"home": ["red", 2.0]},
        "rank": 2.0,
        "code": "[2]",
        "fans": -(10**40),
        "new": True,
        "note": None,
    }
    (tmp_path / "clubs.json").write_text(
        json.dumps(
            [
                {"team_id": "A", "is_host": "-", "record_no": 1, **extra_fields},
                extra_fields,
            ]
        )
    )
    (tmp_path / "none.json").write_text("[]")
    source_layout = SourceLayout(
        feed_teams=str(tmp_path / "clubs.json"),
        feed_fixtures="none.json",
        feed_match_events="none.json",
    )
    log_df = write_live_feed_log(
        str(tmp_path), source_layout, outputs, Batch(START_TIME)
    )

    [payload] = map(json.loads, collect_rows(log_df, "payload_json"))
    null_fields = dict.fromkeys(
        ["confederation", "country_code", "group_id", "source_timestamp", "team_name"]
    )
    assert payload == {
        "team_id": "A",
        "is_host": "-",
        "source_name": "sample",
        **null_fields,
        **extra_fields,
    }
    assert list(payload) == sorted(payload)
    assert set(collect_rows(undeclared_fields(log_df), "feed_name", "event_id")) == {
        ("feed_teams", "sample:TEAM_REGISTERED:A")
    }
    assert collect_sorted(
        undeclared_fields(log_df), "field_name", "value_type", "field_value"
    ) == [
        ("Kit", "object", None),
        ("code", "string", "[2]"),
        ("fans", "number", str(-(10**40))),
        ("new", "boolean", "true"),
        ("note", "null", None),
        ("rank", "number", None),
    ]
