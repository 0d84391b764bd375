"""Tests for match result, live event and source analytics, using hand-computed expected values."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    event_log,
    create_df,
    collect_rows,
    make_log_row,
    make_match_row,
    make_team_row,
    collect_sorted,
)
from touchline import schemas
from touchline.operators.analytics import identity, live, records
from touchline.operators.feeds.live_feed import current_match_events
from touchline.operators.forecasts.qualifying import qualification_probabilities
from touchline.operators.model.matches import fact_match
from touchline.operators.model.qualification import rank_third_place_teams
from touchline.operators.model.standings import (
    group_standings,
    compute_standings_by_match_day,
)
from touchline.operators.quality import feed_checks, profiles
from touchline.plans import stages
from touchline.session import session_settings

RESULTS_SCHEMA = "match_id string, match_date date, home_team_id string, away_team_id string, home_score int, away_score int"


@pytest.fixture(scope="module")
def results(spark):
    """Match results in which team A wins, draws, loses, then wins three times and draws."""
    games = [
        ("A", "B", 2, 0),
        ("B", "A", 1, 1),
        ("C", "A", 3, 0),
        *[("A", "C", 1, 0)] * 3,
        ("A", "B", 0, 0),
    ]
    return create_df(
        spark,
        RESULTS_SCHEMA,
        [
            (f"H-{n}", date(2020, 1, n * (n + 1) // 2), *game)
            for n, game in enumerate(games, 1)
        ],
    )


@pytest.fixture(scope="module")
def live_events(spark):
    columns = (
        "match_id",
        "event_type",
        "event_minute",
        "team_id",
        "player_id",
        "related_player_id",
        "home_score",
        "away_score",
    )
    rows = [
        ("M-1", "GOAL_SCORED", 50, "B", "P-2"),
        ("M-1", "GOAL_SCORED", 10, "A", "P-1", "P-3"),
        ("M-1", "GOAL_SCORED", None, "A", "P-3"),
        ("M-1", "MATCH_FINISHED", 90, None, None, None, 2, 1),
        ("M-2", "GOAL_SCORED", 5, "A", "P-1", "P-9"),
        ("M-2", "GOAL_SCORED", 6, "Z", "P-4"),
        ("M-2", "MATCH_FINISHED", 90, None, None, None, 1, 0),
        ("M-3", "MATCH_FINISHED", 90),
        ("M-4", "MATCH_FINISHED", 90, None, None, None, 0, 0),
    ]
    events = [
        {"record_no": n, "source_event_id": f"E{n}", **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]
    fixtures = [
        {
            "match_id": f"M-{n}",
            "tournament_id": "CUP",
            "home_team_id": "A",
            "away_team_id": "B",
        }
        for n in (1, 2, 3)
    ]
    return current_match_events(
        create_df(spark, schemas.FEED_MATCH_EVENTS, events),
        create_df(spark, schemas.FEED_FIXTURES, fixtures),
    )


@pytest.fixture(scope="module")
def twice_listed(spark):
    """One match under three IDs on consecutive days, plus its reverse fixture, listed twice by the same source."""
    teams = [
        make_team_row("ORV", "Orvessia"),
        make_team_row("T-1", " ORVESSIA", country_code="orv"),
        make_team_row("X9", "Orv FC", country_code="ORV"),
    ]
    matches = [
        make_match_row("M-1", "ORV", "QUE", match_date="2026-06-01T20:00:00Z"),
        make_match_row(
            "API-1",
            "X9",
            "QUE",
            (2, 1),
            "api_football",
            match_date="2026-06-02",
            stadium="Park",
        ),
        make_match_row(
            "H-1",
            "T-1",
            "QUE",
            (2, 0),
            "archive",
            match_date="2026-06-03",
            stadium="Old Park",
        ),
        make_match_row("H-2", "QUE", "T-1", (0, 0), "archive", match_date="2026-06-02"),
        make_match_row("H-3", "QUE", "X9", None, "archive", match_date="2026-06-02"),
    ]
    log_df = event_log(spark, [*teams, make_team_row("QUE", "Quelmark"), *matches])
    return (
        fact_match(log_df).checkpoint(),
        identity.build_identity_map(log_df).checkpoint(),
    )


def test_all_time_table_rolls_up_teams_by_confederation(spark, results):
    teams_df = create_df(
        spark,
        schemas.ARCHIVE_TEAMS,
        [
            {"key_id": n, "team_id": team, "confederation_code": "N"}
            for n, team in enumerate("AB")
        ],
    )
    assert collect_sorted(
        records.all_time_table(results, teams_df),
        "level",
        "confederation",
        "team_id",
        "goals_for",
        "points",
    ) == [
        ("all", None, None, 10, 19),
        ("confederation", "N", None, 7, 16),
        ("confederation", "UNKNOWN", None, 3, 3),
        ("team", "N", "A", 6, 14),
        ("team", "N", "B", 1, 2),
        ("team", "UNKNOWN", "C", 3, 3),
    ]


def test_head_to_head_ignores_home_away_order(results):
    assert collect_sorted(records.head_to_head(results)) == [
        ("A", "B", 3, 1, 2, 0, 3, 1, date(2020, 1, 1), date(2020, 1, 28), "H-7"),
        ("A", "C", 4, 3, 0, 1, 3, 3, date(2020, 1, 6), date(2020, 1, 21), "H-6"),
    ]


def test_team_form_uses_previous_five_matches(results):
    assert collect_sorted(
        records.team_form(results).filter("team_id = 'A'").drop("team_id", "match_id")
    ) == [
        (0, 0, 0, None, 0),
        (1, 3, 2, 2, 1),
        (2, 4, 2, 3, 2),
        (3, 4, -1, 4, 0),
        (4, 7, 0, 5, 1),
        (5, 10, 1, 6, 2),
        (6, 10, 0, 7, 3),
    ]


def test_timeline_tracks_running_score_and_sorts_null_minutes_last(live_events):
    timeline_df = live.match_timeline(live_events).filter("match_id = 'M-1'")
    expected = [(1, 10, 1, 0), (2, 50, 1, 1), (3, 90, 1, 1), (4, None, 2, 1)]
    assert (
        collect_sorted(
            timeline_df, "sequence_no", "event_minute", "home_goals", "away_goals"
        )
        == expected
    )


def test_score_reconciliation_flags_unassigned_goal_as_mismatch(live_events):
    assert collect_sorted(
        live.score_reconciliation(live_events),
        "match_id",
        "counted_home",
        "unassigned_goals",
        "verdict",
    ) == [
        ("M-1", 2, 0, "agrees"),
        ("M-2", 1, 1, "differs"),
        ("M-3", 0, 0, "no_score"),
        ("M-4", 0, 0, "no_teams"),
    ]


def test_top_scorers_break_ties_by_assists_and_otherwise_share_rank(spark, live_events):
    players = [
        {"key_id": n, "player_id": "P-1", "family_name": name}
        for n, name in enumerate(["Old", "New"])
    ]
    assert collect_sorted(
        live.top_scorers(
            live_events, create_df(spark, schemas.ARCHIVE_PLAYERS, players)
        ).drop("tournament_id")
    ) == [
        ("P-1", "New", 2, 0, 1),
        ("P-2", None, 1, 0, 3),
        ("P-3", None, 1, 1, 2),
        ("P-4", None, 1, 0, 3),
    ]


def test_rest_under_three_days_is_a_violation_unless_match_is_postponed(spark):
    kickoff_times = [
        "01T12:00:00Z",
        "04T12:00:00Z",
        "05T12:00:00Z",
        "07T13:00:00+02:00",
    ]
    base_row = {"tournament_id": "CUP", "home_team_id": "A"}
    rows = [
        {**base_row, "match_id": f"M-{n}", "match_date": f"2026-06-{time}"}
        for n, time in enumerate(kickoff_times)
    ]
    rows[2]["status"] = " postponed"
    assert collect_rows(
        live.find_rest_violations(create_df(spark, schemas.FEED_FIXTURES, rows))
    ) == [("A", "M-3", "CUP", "M-1", 71 * 60)]


def test_team_ids_are_linked_transitively_by_name_and_country_code(twice_listed):
    expected = [
        ("ORV", "ORV", 3),
        ("QUE", "QUE", 1),
        ("T-1", "ORV", 3),
        ("X9", "ORV", 3),
    ]
    assert (
        collect_sorted(twice_listed[1], "team_id", "canonical_team_id", "linked_ids")
        == expected
    )


def test_match_links_require_different_source_same_sides_and_dates_within_one_day(
    twice_listed,
):
    assert collect_sorted(identity.match_links(*twice_listed)) == [
        ("API-1", "H-1", 1, False),
        ("API-1", "M-1", 1, None),
    ]


def test_transitively_linked_matches_merge_using_highest_priority_result(twice_listed):
    unified_df = identity.unify_matches(*twice_listed)
    assert collect_sorted(
        unified_df.drop(
            "source_name", "tournament_id", "competition_year", "match_date"
        )
    ) == [
        ("H-2", "QUE", "ORV", None, "FINISHED", 0, 0, "H-2", False, ["H-2"]),
        ("H-3", "QUE", "ORV", None, "SCHEDULED", None, None, "H-3", False, ["H-3"]),
        (
            "M-1",
            "ORV",
            "QUE",
            "Park",
            "FINISHED",
            2,
            1,
            "API-1",
            True,
            ["M-1", "API-1", "H-1"],
        ),
    ]


def test_correction_from_same_source_is_not_a_conflict(spark):
    rows = [
        make_match_row("M-1", "A", "B", stadium="Draft", group_id="B"),
        make_match_row("M-1", "A", "B", day=1, stadium="Park"),
        make_match_row("M-1", "A", "B", (1, 0), "archive", stadium="Arena"),
    ]
    assert collect_rows(profiles.find_source_conflicts(event_log(spark, rows))) == [
        ("M-1", "stadium", 2, 2, "Park")
    ]


def test_match_day_standings_are_cumulative_and_include_all_teams(spark):
    rows = [
        make_match_row("M-1", "A", "B", (1, 0), match_date="2026-06-01"),
        make_match_row("M-2", "C", "A", (2, 0), match_date="2026-06-03T20"),
    ]
    standings_df = compute_standings_by_match_day(
        fact_match(event_log(spark, rows)), create_df(spark, schemas.DIM_TEAM, [])
    )
    expected = [
        ("01", "A", 3),
        ("01", "C", 0),
        ("01", "B", 0),
        ("03", "C", 3),
        ("03", "A", 3),
        ("03", "B", 0),
    ]
    actual = collect_rows(
        standings_df.orderBy("match_day", "rank_in_group"),
        "match_day",
        "team_id",
        "points",
    )
    assert actual == [
        (f"2026-06-{day}", team, points) for day, team, points in expected
    ]


def test_best_third_place_teams_fill_bracket_to_power_of_two(spark):
    third_place_stats = {"A": (3, 0), "B": (4, -2), "C": (3, 1)}
    rows = [
        {
            "group_id": group,
            "team_id": f"{group}{rank}",
            "rank_in_group": rank,
            "points": points,
            "goal_difference": goal_difference,
        }
        for group, (points, goal_difference) in third_place_stats.items()
        for rank in (1, 2, 3)
    ]
    ranking_df = rank_third_place_teams(create_df(spark, schemas.GROUP_STANDINGS, rows))
    expected = [(1, "B3", 2, True), (2, "C3", 2, True), (3, "A3", 2, False)]
    assert (
        collect_sorted(ranking_df, "third_rank", "team_id", "open_places", "advances")
        == expected
    )


def test_missing_fields_and_duplicate_keys_are_reported_per_record(spark):
    base_row = {"team_name": "N", "country_code": "C", "confederation": " "}
    rows = [
        {**base_row, "record_no": n, "team_id": team}
        for n, team in [(1, "A"), (1, "A"), (2, "A"), (3, None), (4, None)]
    ]
    feeds = {
        "feed_teams": create_df(
            spark,
            schemas.FEED_TEAMS,
            [*rows, {**base_row, "record_no": 5, "team_id": "B", "team_name": ""}],
        )
    }
    assert collect_sorted(
        feed_checks.find_missing_fields(feeds).drop("table_name")
    ) == [(3, "team_id"), (4, "team_id"), (5, "team_name")]
    assert collect_sorted(
        feed_checks.find_duplicate_keys(feeds).drop("table_name")
    ) == [("A", 1, 1), ("A", 2, 1), (None, 4, 3)]


def test_match_events_are_sorted_by_match_minute_and_id_across_files(spark, outputs):
    events = [
        (f"M-{n % 3}", None if n % 10 == 0 else n * 37 % 120, f"E{n:03d}")
        for n in range(300)
    ]
    log_df = event_log(
        spark,
        [
            make_log_row("RED_CARD", event, match_id=match, event_minute=minute)
            for match, minute, event in events
        ],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files = sorted(stages.write_match_events(log_df, outputs).inputFiles())
    written_ids = [
        event_id[-4:]
        for file in files
        for event_id in pq.read_table(file)["event_id"].to_pylist()
    ]
    assert len(files) > 1
    assert written_ids == [
        row[2]
        for row in sorted(events, key=lambda row: (row[0], row[1] is None, *row[1:]))
    ]


def test_qualification_probabilities_match_poisson_sum_regardless_of_task_size(spark):
    # After A 1-0 B and A 1-0 C, only B vs C remains. Neither can overtake A, and a draw favours B on the name tiebreaker.
    rows = [
        make_match_row("M-1", "A", "B", (1, 0)),
        make_match_row("M-2", "A", "C", (1, 0)),
        make_match_row("M-3", "C", "B"),
    ]
    rows += [
        make_match_row("M-4", "X", "Y", (0, 1), group_id="B"),
        make_match_row("M-5", "X", "Z", group_id="B", status="cancelled"),
    ]
    matches_df = fact_match(event_log(spark, rows)).checkpoint()
    standings_df = group_standings(
        matches_df, create_df(spark, schemas.DIM_TEAM, [])
    ).checkpoint()
    unsplit_rows, split_rows = (
        collect_sorted(
            qualification_probabilities(standings_df, matches_df, teams_per_task=size),
            "team_id",
            "p_first",
            "p_qualify",
        )
        for size in (64, 2)
    )
    draw_probs = (np.exp(-1) / np.cumprod([1, *range(1, 15)])) ** 2
    expected = [
        (1, 1),
        (0, (1 + draw_probs.sum()) / 2),
        (0, (1 - draw_probs.sum()) / 2),
    ]
    assert np.array([row[1:] for row in unsplit_rows[:3]]) == pytest.approx(
        np.array(expected), abs=0.02
    )
    assert unsplit_rows[3:] == [("X", 0, 0), ("Y", 1, 1), ("Z", 0, 1)]
    assert split_rows == unsplit_rows
