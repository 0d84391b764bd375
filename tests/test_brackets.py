"""Tests for resolving knockout bracket slots."""

import json
from itertools import product
from random import Random

import pytest

from tests.seeding_replay import replay_honours, replay_seeding
from tests.support import (
    START_TIME,
    document,
    create_documents_df,
    event_log,
    create_df,
    collect_rows,
    make_log_row,
    make_match_row,
    run_named_sql,
    collect_sorted,
)
from touchline import Batch, schemas
from touchline.operators.analytics import brackets
from touchline.operators.analytics.seeding import knockout_seeding
from touchline.operators.core.matching import lexicographic_max_matching
from touchline.operators.feeds import schedule
from touchline.operators.model.derived_events import bracket_events
from touchline.queries import analytics
from touchline.sources import scratch
from touchline.sources.tables import read_tables


def _make_tournament(tournament_id, games, numbered=True):
    """Build match rows, numbered from 1, from ``games`` tuples of (group, home, away, score, extra payload)."""
    return [
        make_match_row(
            f"{tournament_id}-{n:02d}",
            *match_args,
            tournament_id=tournament_id,
            group_id=group,
            **{"match_no": numbered and n, **extra},
        )
        for n, (group, *match_args, extra) in enumerate(games, 1)
    ]


def _make_group_matches(letter, margin=1):
    """Build a three-team group whose teams finish in ID order. The third loses its last match by ``margin`` goals."""
    first, second, third = (f"{letter.lower()}{n}" for n in (1, 2, 3))
    return [
        (letter, first, second, (1, 0), {}),
        (f"Group {letter}", first, third, (1, 0), {"competition_year": None}),
        (
            f"group_{letter.lower()} ",
            second,
            third,
            (margin, 0),
            {"competition_year": 1999},
        ),
    ]


def _make_knockout_match(home, away, score=None, **extra):
    return (None, home, away, score, extra)


def _make_schedule_document(doc_id, *pairs):
    scheduled_matches = [
        {"team1": home, "team2": away, "round": f"Stage {n}"}
        for n, (home, away) in enumerate(pairs, 1)
    ]
    return document(
        doc_id,
        "openfootball",
        "matches",
        {"name": "Cup 2026", "matches": scheduled_matches},
    )


def _make_landed_documents():
    """Build documents where api_football covers one group, and football_data both plus the first knockout result."""

    def make_result(match_id, group, home, away, home_goals):
        fields = {
            "homeTeam": {"id": home},
            "awayTeam": {"id": away},
            "score": {"fullTime": {"home": home_goals, "away": 1}},
        }
        return {"id": match_id, "status": "FINISHED", "group": group, **fields}

    results = [
        make_result(1, "GROUP_A", 1, 2, 3),
        make_result(2, "GROUP_B", 3, 4, 0),
        make_result(3, None, 3, 1, 2),
    ]
    fixture = {
        "fixture": {"id": 1, "status": {"short": "FT"}},
        "league": {"round": "Group A - 1"},
        "teams": {"home": {"id": 11}, "away": {"id": 12}},
        "goals": {"home": 3, "away": 1},
    }
    return [
        _make_schedule_document(1, *[("1C", "2C")] * 4),
        _make_schedule_document(2, ("1A", "2B"), ("1B", "2A"), ("W1", "W2")),
        document(3, "football_data", "matches", {"matches": results}),
        document(4, "api_football", "fixtures", {"response": [fixture]}),
    ]


@pytest.fixture(scope="module")
def matches(spark):
    group_matches = [
        *_make_group_matches("A", 5),
        *_make_group_matches("B", 2),
        *_make_group_matches("C", 1),
    ]
    knockout_matches = [
        _make_knockout_match("1A", "3B/C", (2, 0)),
        _make_knockout_match("1B", "3A/B", (1, 1), home_penalties=3, away_penalties=4),
        _make_knockout_match("W10", "W11", (0, 0), winner_team_id="b3"),
        _make_knockout_match("L10", "L11"),
        _make_knockout_match("W12", "W13"),
        _make_knockout_match("W15", "a2", (1, 0)),
    ]
    semis_and_final = [
        _make_knockout_match("a", "b", (1, 0)),
        _make_knockout_match("c", "d", (0, 1)),
        _make_knockout_match("W2", "W3"),
    ]
    log_rows = [
        *_make_tournament("DONE", group_matches + knockout_matches),
        *_make_tournament(
            "NAMED",
            [
                *group_matches,
                _make_knockout_match("3B/C", "3B"),
                _make_knockout_match("3A/B", "3A"),
            ],
        ),
        *_make_tournament(
            "OPEN",
            [
                *_make_group_matches("A"),
                ("A", "a3", "a1", None, {}),
                *_make_group_matches("B")[1:],
                _make_knockout_match("1A", "2B"),
                _make_knockout_match("1C", "1a"),
            ],
        ),
        *_make_tournament("LOST", [_make_knockout_match("x", "y"), *semis_and_final])[
            1:
        ],
        *_make_tournament(
            "UNNUMBERED",
            [_make_knockout_match("x", "y"), *semis_and_final],
            numbered=None,
        )[1:],
        *_make_tournament(
            "TWICE",
            [_make_knockout_match("x", "y", (1, 0), match_no=2), *semis_and_final],
        ),
        make_log_row(
            "MATCH_FINISHED", "E1", match_id="OF-cup-002", home_score=1, away_score=0
        ),
    ]
    return brackets.bracket_matches(
        event_log(spark, log_rows),
        create_documents_df(spark, *_make_landed_documents()),
    )


@pytest.fixture(scope="module")
def slots(spark, matches):
    return brackets.bracket_state(
        matches, create_df(spark, schemas.DIM_TEAM, [])
    ).checkpoint()


def _get_teams_by_slot(slots_df, tournament_id):
    return dict(
        collect_rows(
            slots_df.filter(slots_df.tournament_id == tournament_id), "slot", "team_id"
        )
    )


def test_slots_resolve_from_standings_eligible_thirds_scores_and_penalties(slots):
    from_groups = {"1A": "a1", "1B": "b1", "3B/C": "c3", "3A/B": "b3"}
    from_knockouts = {
        "W10": "a1",
        "L10": "c3",
        "W11": "b3",
        "L11": "b1",
        "W12": "b3",
        "W13": None,
        "W15": None,
    }
    assert _get_teams_by_slot(slots, "DONE") == from_groups | from_knockouts


def test_group_with_pending_or_missing_match_is_only_projected(slots):
    assert collect_sorted(
        slots.filter("tournament_id = 'OPEN'"),
        "slot",
        "team_id",
        "projected_team_id",
        "slot_status",
    ) == [
        ("1A", None, "a1", "PROJECTED"),
        ("1C", None, None, "OPEN"),
        ("1a", None, None, "OPEN"),
        ("2B", None, "b2", "PROJECTED"),
    ]


def test_missing_null_or_duplicate_match_number_does_not_assign_wrong_winner(slots):
    assert _get_teams_by_slot(slots, "LOST") == {"W2": "a", "W3": "d"}
    assert _get_teams_by_slot(slots, "UNNUMBERED") == {"W2": None, "W3": None}
    assert _get_teams_by_slot(slots, "TWICE") == {"W2": None, "W3": "d"}


def test_uses_results_reported_only_by_second_provider_or_event_log(slots):
    first_provider_slots = {"1A": "API_FOOTBALL_TEAM_11", "2A": "API_FOOTBALL_TEAM_12"}
    second_provider_slots = {
        slot: f"FOOTBALL_DATA_TEAM_{team}"
        for slot, team in {"1B": 4, "2B": 3, "W1": 3, "W2": 4}.items()
    }
    assert (
        _get_teams_by_slot(slots, "OPENFOOTBALL-cup")
        == first_provider_slots | second_provider_slots
    )


def test_emits_one_event_per_resolved_slot(slots):
    events_df = bracket_events(
        slots.filter("tournament_id = 'DONE'"), Batch(START_TIME)
    )
    assert events_df.columns == schemas.EVENT_LOG.names
    payloads = dict(collect_rows(events_df, "event_id", "payload_json"))
    assert len(payloads) == 9
    assert (
        json.loads(payloads["state_engine:BRACKET_UPDATED:DONE-14/home"])["team_id"]
        == "b3"
    )


def test_third_place_team_with_dedicated_slot_is_excluded_from_shared_slots(
    spark, matches
):
    seeding_df = knockout_seeding(
        matches, create_df(spark, schemas.DIM_TEAM, [])
    ).filter("tournament_id IN ('NAMED', 'OPEN')")
    assert collect_sorted(
        seeding_df, "origin", "match_id", "side", "slot", "group_label", "team_id"
    ) == [
        ("log", "NAMED-10", "away", "3B", "B", "b3"),
        ("log", "NAMED-10", "home", "3B/C", "C", "c3"),
        ("log", "NAMED-11", "away", "3A", "A", "a3"),
    ]


def test_honours_come_from_unique_final_and_third_place_match(spark):
    semis = [
        _make_knockout_match("a", "b", (1, 0)),
        _make_knockout_match("c", "d", (0, 1)),
    ]
    final = _make_knockout_match(
        "W1",
        "W2",
        (1, 1),
        home_penalties=2,
        away_penalties=3,
        stage=" final",
        match_no=None,
    )
    third_place = _make_knockout_match(
        "L1", "L2", (2, 0), stage="Match_for_third_place"
    )
    log_rows = [
        *_make_tournament("SLOTS", [*semis, final, third_place]),
        *_make_tournament(
            "TWO_FINALS",
            [
                *semis,
                final,
                third_place,
                _make_knockout_match("x", "y", status="CANCELLED", stage="FINAL"),
            ],
        ),
        *_make_tournament(
            "NO_SEMI",
            [
                semis[0],
                _make_knockout_match("c", "d"),
                final,
                _make_knockout_match("b", "c", (0, 0), stage="THIRD_PLACE"),
            ],
        ),
        *_make_tournament(
            "CIRCLE",
            [
                semis[0],
                _make_knockout_match("W3", "d", (1, 0)),
                _make_knockout_match("W1", "W2", (1, 0), stage="FINAL"),
            ],
        ),
        *_make_tournament(
            "MISFILED",
            [("A", "a", "b", (0, 0), {"stage": "Final", "winner_team_id": "b"})],
        ),
    ]
    matches_df = brackets.bracket_matches(
        event_log(spark, log_rows), create_documents_df(spark)
    )
    assert collect_sorted(
        brackets.honours(matches_df, create_df(spark, schemas.DIM_TEAM, []))
    ) == [
        ("MISFILED", 1, "b", "MISFILED-01"),
        ("MISFILED", 2, "a", "MISFILED-01"),
        ("SLOTS", 1, "d", "SLOTS-03"),
        ("SLOTS", 2, "a", "SLOTS-03"),
        ("SLOTS", 3, "b", "SLOTS-04"),
        ("SLOTS", 4, "c", "SLOTS-04"),
        ("TWO_FINALS", 3, "b", "TWO_FINALS-04"),
        ("TWO_FINALS", 4, "c", "TWO_FINALS-04"),
    ]


def test_returns_lexicographically_smallest_maximum_matching():
    rng = Random(1)
    for _ in range(300):
        options = [
            set(rng.sample("ABCDE", rng.randint(0, 3)))
            for _ in range(rng.randint(0, 5))
        ]
        assignments = (
            assignment
            for assignment in product(*({*candidates, "~"} for candidates in options))
            if all(assignment.count(item) < 2 for item in "ABCDE")
        )
        expected = min(
            assignments, key=lambda assignment: (assignment.count("~"), assignment)
        )
        assert (
            tuple(item or "~" for item in lexicographic_max_matching(options))
            == expected
        )


def test_winner_paths_return_minimum_wins_to_each_reachable_match(spark):
    schedule_df = schedule.matches(
        create_documents_df(
            spark,
            _make_schedule_document(
                1, ("a", "b"), ("W1", "c"), ("W2", "L1"), ("W3", "W1"), ("W9", "W5")
            ),
        )
    )
    assert collect_sorted(
        brackets.winner_paths(schedule_df), "from_item", "to_stage", "wins_needed"
    ) == [
        (1, "Stage 2", 1),
        (1, "Stage 3", 2),
        (1, "Stage 4", 1),
        (2, "Stage 3", 1),
        (2, "Stage 4", 2),
        (3, "Stage 4", 1),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "hostile_dir"])
def test_seeding_matches_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    team_names = {
        team["team_id"]: team["team_name"]
        for team in run_named_sql("dim_team", data_dir).to_pylist()
    }
    expected = replay_seeding(
        run_named_sql("bracket_matches", data_dir).to_pylist(), team_names
    )
    assert collect_sorted(analytics.knockout_seeding(spark, data_dir)) == sorted(
        expected
    )


def test_honours_match_reference_implementation(spark, medium_dir):
    team_names = {
        team["team_id"]: team["team_name"]
        for team in run_named_sql("dim_team", medium_dir).to_pylist()
    }
    matches_df = brackets.bracket_matches(
        *read_tables(spark, medium_dir, "knockout_log", "landed_documents")
    )
    log_matches = matches_df.filter("origin = 'log'").toArrow().to_pylist()
    expected = sorted(replay_honours(log_matches, team_names))
    tournament_ids = {
        match["tournament_id"] for match in log_matches if match["state"] == "played"
    }
    actual = collect_sorted(analytics.tournament_honours(spark, medium_dir))
    assert [row for row in actual if row[0] in tournament_ids] == expected
    assert {place for _, place, _, _ in expected} == {1, 2, 3, 4}


def _run_without_broadcasts(spark, monkeypatch, capsys, operator):
    """Run an operator on one group and its final, asserting no broadcasts in the result or scratch table plans."""
    original_store = scratch._stored
    monkeypatch.setattr(
        scratch, "_stored", lambda df, *args: df.explain() or original_store(df, *args)
    )
    log_df = event_log(
        spark,
        _make_tournament(
            "CUP",
            [
                *_make_group_matches("A"),
                _make_knockout_match("1A", "2A", (0, 1), stage="FINAL"),
            ],
        ),
    )
    result_df = operator(
        brackets.bracket_matches(log_df, create_documents_df(spark)),
        create_df(spark, schemas.DIM_TEAM, []),
    )
    result_df.explain()
    plans = capsys.readouterr().out
    assert ("Join" in plans, "Broadcast" in plans) == (True, False)
    return result_df


def test_bracket_state_avoids_broadcast_joins(spark, monkeypatch, capsys):
    slots_df = _run_without_broadcasts(
        spark, monkeypatch, capsys, brackets.bracket_state
    )
    assert _get_teams_by_slot(slots_df, "CUP") == {"1A": "a1", "2A": "a2"}


def test_honours_avoid_broadcast_joins(spark, monkeypatch, capsys):
    honours_df = _run_without_broadcasts(spark, monkeypatch, capsys, brackets.honours)
    assert collect_sorted(honours_df, "place", "team_id") == [(1, "a2"), (2, "a1")]
