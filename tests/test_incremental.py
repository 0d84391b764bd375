"""Tests for jobs that update stored tables incrementally instead of rebuilding them."""

import json
from datetime import timedelta
from itertools import chain

from tests.support import (
    START_TIME,
    assert_same_rows,
    event_log,
    create_df,
    collect_rows,
    make_log_row,
    make_match_row,
    make_team_row,
    collect_sorted,
)
from touchline import Batch, schemas
from touchline.operators.feeds.live_feed import in_match_events
from touchline.operators.model.matches import fact_match
from touchline.operators.model.standings import STANDING_KEY
from touchline.plans import maintenance, stages
from touchline.plans.incremental import IncrementalBuild, IncrementalModel
from touchline.queries import model
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputFolder


def test_late_higher_priority_source_overrides_and_lower_priority_only_fills_nulls(
    spark, outputs
):
    rows = [
        make_match_row("M-1", "A", "B", source="openfootball", stadium="Draft"),
        make_match_row("M-2", "A", "C"),
        make_match_row("M-1", "A", "B", day=1, stadium="Park"),
        make_match_row("M-1", "X", "Y", (2, 1), "wire", day=2, stadium="Rumour"),
    ]
    IncrementalModel(outputs).merge_matches(event_log(spark, rows[:2]), 1)

    # The resumed job does not receive the first increment's rows again.
    resumed_model = IncrementalModel(outputs)
    resumed_model.merge_matches_by_period(
        event_log(spark, rows[2:]), [START_TIME + timedelta(days=day) for day in (1, 2)]
    )
    stored_df = resumed_model.matches.read()
    assert collect_sorted(stored_df, "stadium", "home_score", "last_increment") == [
        ("Park", 2, 3),
        (None, None, 1),
    ]
    assert_same_rows(
        stored_df.drop("evidence", "last_increment"), fact_match(event_log(spark, rows))
    )


def test_new_matches_skip_lookup_and_group_index_prunes_columns(
    spark, outputs, monkeypatch
):
    build = IncrementalBuild(outputs)
    monkeypatch.setattr(build.matches, "lookup", None)
    build.apply(
        event_log(
            spark,
            [
                make_team_row("A", "Alder"),
                make_match_row("M-1", "A", "B", (2, 1), stadium="Park"),
            ],
        ),
        0,
    )
    assert collect_sorted(
        build.read("mart_match_center"), "home_team_name", "stadium"
    ) == [("Alder", "Park")]
    assert collect_sorted(
        build.read("mart_team_performance"), "team_name", "points"
    ) == [("Alder", 3), ("B", 0)]
    assert (
        "stadium"
        not in KeyedTable(spark, outputs.path("matches_by_group"), ["match_id"])
        .read()
        .columns
    )


def _track_folder_reads(monkeypatch) -> set[str]:
    """Patch ``KeyedTable.lookup`` and return a set that collects the ``table/folder`` of each file it reads."""
    folders = set()
    original_lookup = KeyedTable.lookup

    def lookup_spy(table, keys_df, *args, **kwargs):
        files = original_lookup(
            table,
            keys_df.sparkSession.createDataFrame([], keys_df.schema),
            *args,
            **kwargs,
        ).inputFiles()
        folders.update("/".join(file.split("/")[-3:-1]) for file in files)
        return original_lookup(table, keys_df, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "lookup", lookup_spy)
    return folders


def test_increment_does_not_look_up_its_own_changes(spark, outputs, monkeypatch):
    build = IncrementalBuild(outputs)
    scanned_folders = _track_folder_reads(monkeypatch)
    build.apply(event_log(spark, [make_match_row("M-1", "A", "B", (2, 1))]), 0)
    assert not scanned_folders

    build.apply(
        event_log(
            spark,
            [
                make_team_row("A", "Alder"),
                make_match_row("M-2", "C", "D", (0, 0), group_id="B"),
            ],
        ),
        1,
    )
    for table in ("current_matches", "groups_by_team", "unnamed_sides_by_team"):
        assert {folder for folder in scanned_folders if folder.startswith(table)} == {
            f"{table}/{0:012d}-changes"
        }
    assert collect_sorted(
        build.read("mart_match_center"), "match_id", "home_team_name"
    ) == [("M-1", "Alder"), ("M-2", None)]
    assert collect_sorted(build.read("mart_team_performance"), "team_name") == [
        "Alder",
        "B",
        "C",
        "D",
    ]


def test_incremental_build_matches_full_rebuild_with_malformed_rows_and_replays(
    spark, outputs
):
    duplicate_row = make_match_row("M-1", "A", "B", (2, 1))
    missing_id_row = make_log_row(
        "MATCH_FINISHED", "?", home_team_id="A", away_team_id=None
    )
    increments = [
        [
            duplicate_row,
            duplicate_row,
            missing_id_row,
            make_match_row("M-2", "C", "D", group_id="B"),
            make_log_row("TEAM_REGISTERED", "?"),
        ],
        [
            duplicate_row,
            make_team_row("A", None),
            make_team_row("C", "Cedar"),
            make_log_row("MATCH_FINISHED", "M-1", text="{"),
        ],
        [make_match_row("M-2", "C", "D", (1, 1), group_id="B")],
        [make_team_row("A", "Alder", day=1), make_team_row("D", "Damson")],
    ]
    build = IncrementalBuild(outputs)
    for increment_no in (0, 0, 1, 2, 3):
        build.apply(event_log(spark, increments[increment_no]), increment_no)
    full_rebuild = OutputFolder(
        spark, inputs={"event_log": event_log(spark, chain(*increments))}
    )
    for stage in (
        stages.build_canonical_model,
        stages.build_tournament_state,
        stages.build_marts,
    ):
        stage(full_rebuild)
    for name in (
        "state_group_standings",
        "state_qualification_status",
        "mart_match_center",
        "mart_team_performance",
    ):
        assert_same_rows(build.read(name), full_rebuild.read(name))


def test_upsert_feed_events_is_idempotent(spark, outputs):
    log_table = maintenance.get_current_log_table(outputs)
    log_table.replace(
        event_log(
            spark, [make_log_row("RED_CARD", "E1"), make_log_row("RED_CARD", "E2")]
        )
    )
    records = [
        {
            "record_no": record_no,
            "source_event_id": event_id,
            "event_type": "RED_CARD",
            "team_id": team_id,
        }
        for record_no, event_id, team_id in [
            (2, "E2", "corrected"),
            (1, "E2", "first"),
            (3, "E3", "new"),
        ]
    ]
    events_df = in_match_events(create_df(spark, schemas.FEED_MATCH_EVENTS, records))
    merged_df = maintenance.upsert_feed_events(log_table, events_df, Batch(START_TIME))
    assert collect_sorted(merged_df, "action", "team_id") == [
        ("inserted", "new"),
        ("kept", None),
        ("updated", "corrected"),
    ]
    assert_same_rows(
        maintenance.upsert_feed_events(log_table, events_df, Batch(START_TIME)).drop(
            "action"
        ),
        merged_df.drop("action"),
    )


def test_quarantine_splits_log_without_losing_rows(spark, outputs):
    valid_rows = [
        make_team_row("A", "Aland"),
        *[make_log_row("RED_CARD", "E1", match_id="M-1", team_id="A")] * 2,
    ]
    invalid_by_reason = {
        "bad_event_id": make_team_row("B", "Bland") | {"event_id": "other"},
        "bad_event_type": make_log_row("red_card", "E2"),
        "bad_payload": make_log_row("red_card", "E3", text="{"),
        "missing_match_id": make_log_row("RED_CARD", "E4", team_id="Z"),
        "unknown_team": make_log_row("RED_CARD", "E5", match_id="M-1", team_id="Z"),
    }
    quarantined_df = maintenance.quarantine_invalid_events(
        event_log(spark, [*valid_rows, *invalid_by_reason.values()]), outputs
    )
    expected_rows = [
        row | {"is_valid": False, "error_reason": reason}
        for reason, row in invalid_by_reason.items()
    ]
    assert_same_rows(quarantined_df, event_log(spark, expected_rows))
    assert_same_rows(
        outputs.read("validated_log").filter("part = 'clean'").drop("part"),
        event_log(spark, valid_rows),
    )


def test_replaying_change_events_reproduces_current_standings(
    spark, small_dir, outputs
):
    changes_df = model.standings_change_events(spark, small_dir, outputs.root)
    replayed_table = KeyedTable(spark, outputs.path("replayed_standings"), STANDING_KEY)
    assert_same_rows(replayed_table.read(), model.group_standings(spark, small_dir))

    events_df = outputs.read("standing_events")
    assert set(collect_rows(events_df, "event_type", "entity_type")) == {
        ("STANDING_UPDATED", "STANDING")
    }
    payloads = [
        json.loads(payload_json)
        for payload_json in collect_rows(events_df, "payload_json")
    ]
    assert sorted(payload["change"] for payload in payloads) == collect_sorted(
        changes_df, "change"
    )
    assert all(payload["old"] != payload["new"] for payload in payloads)


def test_emits_one_event_per_qualified_or_eliminated_team(spark, small_dir, outputs):
    decided_df = model.qualification_outlook(spark, small_dir, outputs.root).filter(
        "outlook <> 'IN_CONTENTION'"
    )
    expected = [
        (team_id, f"TEAM_{outlook}")
        for team_id, outlook in collect_sorted(decided_df, "team_id", "outlook")
    ]
    assert (
        collect_sorted(outputs.read("qualification_events"), "team_id", "event_type")
        == expected
    )
