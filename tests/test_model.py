"""Tests for the team, player, match and standings models, using event logs small enough to verify by hand."""

from datetime import timedelta
from random import Random

from pyspark.sql.functions import expr, inline

from tests.support import (
    START_TIME,
    assert_same_rows,
    event_log,
    collect_rows,
    make_log_row,
    make_match_row,
    make_team_row,
    collect_sorted,
)
from touchline import Rules, schemas
from touchline.operators.model import qualification
from touchline.operators.model.compaction import deduplicate_events
from touchline.operators.model.marts import match_center
from touchline.operators.model.matches import (
    fact_match,
    fact_match_event,
    match_reports,
    merge_match_reports,
)
from touchline.operators.model.players import dim_player
from touchline.operators.model.standings import (
    GROUP_KEY,
    group_standings,
    qualification_status,
)
from touchline.operators.model.teams import dim_team, build_dim_team_history
from touchline.sources.tables import read_table


def _compute_standings(log_df, rules=Rules()):
    return group_standings(fact_match(log_df, rules), dim_team(log_df, rules), rules)


def test_dim_team_takes_entire_record_from_highest_priority_source(spark):
    log_df = event_log(
        spark,
        [
            make_team_row("ORV", "Old name", day=0),
            make_team_row("ORV", None, day=1, is_host="true"),
            make_team_row("ORV", "Orvessia", "archive", day=2, is_host=True),
            # Deliberately truncated payload.
            make_log_row(
                "TEAM_REGISTERED",
                "ORV",
                day=3,
                text='{"team_id": "ORV", "team_name": "Cut',
            ),
        ],
    )
    assert collect_sorted(dim_team(log_df), "team_name", "is_host", "source_name") == [
        (None, False, "sample")
    ]
    assert collect_sorted(
        dim_team(log_df, Rules(source_priority=["archive"])), "team_name", "is_host"
    ) == [("Orvessia", True)]


def test_team_history_versions_changes_and_ignores_duplicates_and_lower_priority_sources(
    spark,
):
    registrations = [
        ("A", "sample"),
        ("A", "sample"),
        ("loser", "archive"),
        ("B", "sample"),
        ("A", "sample"),
    ]
    history_df = build_dim_team_history(
        event_log(
            spark,
            [
                make_team_row("T", *registration, day=day)
                for day, registration in enumerate(registrations)
            ],
        )
    )
    days = [START_TIME + timedelta(days=day) for day in range(5)]
    assert collect_sorted(
        history_df, "valid_from", "valid_to", "team_name", "is_current"
    ) == [
        (days[0], days[3], "A", False),
        (days[3], days[4], "B", False),
        (days[4], None, "A", True),
    ]


def test_dim_player_prefers_higher_priority_match_event_over_registration(spark):
    log_df = event_log(
        spark,
        [
            make_log_row(
                "PLAYER_REGISTERED",
                "P-1",
                "archive",
                player_id="P-1",
                player_name="Archived",
                shirt_number=9,
            ),
            make_log_row(
                "PLAYER_REGISTERED",
                "P-3",
                player_id="P-3",
                player_name="Registered",
                shirt_number="7",
            ),
            make_log_row(
                "GOAL_SCORED",
                "E1",
                player_id="P-1",
                related_player_id="P-2",
                shirt_number=4,
            ),
            make_log_row("GOAL_SCORED", "E2", player_id="P-3", related_player_id=""),
        ],
    )
    assert collect_sorted(
        dim_player(log_df), "player_id", "player_name", "shirt_number"
    ) == [
        ("P-1", None, None),
        ("P-2", "P-2", None),
        ("P-3", "Registered", None),
    ]


def test_fact_match_merges_sources_per_column(spark):
    log_df = event_log(
        spark,
        [
            make_match_row("M-1", "A", "B", stadium="Park"),
            make_match_row(
                "M-1",
                "X",
                "Y",
                (2, "-"),
                "archive",
                winner_team_id="X",
                stadium="Elsewhere",
            ),
            make_match_row("M-1", "X", "Y", (0, 2), "wire"),
            make_match_row("M-2", "A", "C", status="POSTPONED"),
            make_match_row("M-3", "B", "C", status=""),
            make_match_row("M-4", "B", "D", status="CANCELLED"),
            make_log_row("MATCH_STARTED", "E1", "wire", match_id="M-4"),
        ],
    )
    columns = (
        "match_id",
        "home_team_id",
        "stadium",
        "status",
        "home_score",
        "away_score",
        "winner_team_id",
    )
    assert collect_sorted(fact_match(log_df), *columns) == [
        ("M-1", "A", "Park", "FINISHED", 2, 2, "X"),
        ("M-2", "A", None, "POSTPONED", None, None, None),
        ("M-3", "B", None, "SCHEDULED", None, None, None),
        ("M-4", "B", None, "LIVE", None, None, None),
    ]


def test_match_evidence_is_bounded_and_reproduces_full_merge(spark):
    rng = Random(5)
    optional_columns = [
        "stadium",
        "host_city",
        "stage",
        "match_date",
        "winner_team_id",
        "status",
    ]
    rows = [
        make_log_row(
            rng.choice(["MATCH_SCHEDULED", "MATCH_STARTED"]),
            f"E{i % 7}",
            rng.choice(["sample", "archive", "wire", "club_desk"]),
            day=i % 3,
            match_id="M-0",
            **{name: f"{name}-{i}" for name in rng.sample(optional_columns, 2)},
        )
        for i in range(400)
    ]
    initial_df, incremental_df = (
        match_reports(event_log(spark, batch)) for batch in (rows[:350], rows[350:])
    )
    evidence_df = merge_match_reports(initial_df).select(inline("evidence"))
    assert evidence_df.count() <= len(optional_columns) + 2
    assert_same_rows(
        merge_match_reports(evidence_df.unionByName(incremental_df)).drop("evidence"),
        fact_match(event_log(spark, rows)),
    )


def test_fact_match_event_retains_rows_with_malformed_payload(spark):
    log_df = event_log(
        spark,
        [make_log_row("RED_CARD", "E1", text="[]", match_id="M-1", team_id="A")] * 2,
    )
    assert (
        collect_sorted(fact_match_event(log_df), "match_id", "team_id")
        == [("M-1", None)] * 2
    )


def test_group_standings_after_single_draw(spark):
    rows = [
        make_team_row(name[:3].upper(), name)
        for name in ("Quelmark", "Orvessia", "Tessandor", "Borlia")
    ]
    rows += [
        make_match_row("M-1", "QUE", "ORV"),
        make_match_row("M-2", "TES", "BOR"),
        make_match_row("M-3", "ORV", "TES"),
    ]
    rows += [
        make_log_row("MATCH_FINISHED", "E7", match_id="M-1", home_score=1, away_score=1)
    ]
    standings_df = _compute_standings(event_log(spark, rows))
    assert collect_sorted(
        standings_df,
        "rank_in_group",
        "team_id",
        "matches_played",
        "draws",
        "goals_for",
        "points",
    ) == [
        (1, "ORV", 1, 1, 1, 1),
        (2, "QUE", 1, 1, 1, 1),
        (3, "BOR", 0, 0, 0, 0),
        (4, "TES", 0, 0, 0, 0),
    ]
    qualified_df = qualification_status(standings_df).filter(
        "qualification_status = 'QUALIFIED'"
    )
    assert collect_sorted(qualified_df, "team_id") == ["ORV", "QUE"]


def test_ties_are_broken_by_goal_difference_then_goals_then_name(spark):
    scores = {"A": (1, 0), "B": (1, 0), "C": (1, 0), "D": (3, 2), "E": (2, 0)}
    rows = [
        make_match_row(f"M-{team}", team, "Z", score) for team, score in scores.items()
    ]
    log_df = event_log(
        spark, [*rows, make_team_row("A", None), make_team_row("B", "Zebras")]
    )
    standings_df = _compute_standings(
        log_df, Rules(points_for_win=2, points_for_loss=-1)
    ).orderBy("rank_in_group")
    assert collect_rows(standings_df, "team_id", "team_name", "points") == [
        ("E", "E", 2),
        ("D", "D", 2),
        ("C", "C", 2),
        ("B", "Zebras", 2),
        ("A", None, 2),
        ("Z", "Z", -5),
    ]


def test_standings_require_valid_group_id_and_played_match(spark):
    rows = [
        make_match_row("M-1", "A", "B", (1, None)),
        make_match_row("M-2", "A", "B", (1, 0), group_id=" Not Applicable\t"),
        make_match_row(
            "M-3", "A", "B", group_id="B", status=" ft ", home_score=0, away_score=0
        ),
    ]
    assert collect_sorted(
        _compute_standings(event_log(spark, rows)), "group_id", "points"
    ) == [("B", 1), ("B", 1)]


def test_standings_reconcile_and_ignore_row_order_and_duplicates(spark, small_dir):
    log_df = read_table(spark, small_dir, "event_log")
    standings_df = _compute_standings(log_df)
    assert standings_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.GROUP_STANDINGS
    ]
    is_balanced = expr(
        "sum(wins) = sum(losses) AND sum(goal_difference) = 0 AND max(rank_in_group) = count(*)"
    )
    assert set(
        collect_rows(
            standings_df.groupBy(*GROUP_KEY).agg(is_balanced.alias("balanced")),
            "balanced",
        )
    ) == {True}
    assert_same_rows(
        _compute_standings(log_df.union(log_df).repartition(5)), standings_df
    )


def test_match_center_does_not_fall_back_to_team_id_for_name(spark):
    rows = [
        make_match_row("M-1", "A", "B"),
        make_match_row("M-2", "B", "A", away_team_name=""),
        make_team_row("A", "Aland"),
    ]
    log_df = event_log(spark, rows)
    match_center_df = match_center(fact_match(log_df), dim_team(log_df))
    assert collect_sorted(match_center_df, "home_team_name", "away_team_name") == [
        ("Aland", None),
        (None, ""),
    ]


def test_tiebreakers_use_head_to_head_then_fair_play_points(spark):
    rows = [
        make_match_row("M-1", "B", "A", (1, 0)),
        make_match_row("M-2", "A", "X", (1, 0)),
        make_match_row("M-3", "Y", "B", (1, 0)),
    ]
    rows += [
        make_match_row("M-4", "C", "D", (0, 0)),
        *[make_log_row("RED_CARD", "E1", match_id="M-4", team_id="C")] * 2,
    ]
    log_df = event_log(spark, rows)
    ranked_df = qualification.rank_with_tiebreakers(
        _compute_standings(log_df), fact_match(log_df), fact_match_event(log_df)
    ).orderBy("full_rank")
    assert collect_rows(
        ranked_df, "team_id", "basic_rank", "head_to_head_points", "fair_play_points"
    ) == [
        ("Y", 1, 0, 0),
        ("B", 3, 3, 0),
        ("A", 2, 0, 0),
        ("D", 5, 1, 0),
        ("C", 4, 1, -4),
        ("X", 6, 0, 0),
    ]


def test_outlook_qualifies_or_eliminates_only_when_guaranteed_by_points(spark):
    wins = [("A", "B"), ("A", "C"), ("A", "D"), ("B", "D"), ("C", "D")]
    rows = [
        make_match_row(f"M-{home}{away}", home, away, (1, 0)) for home, away in wins
    ]
    log_df = event_log(
        spark,
        [
            *rows,
            make_match_row("M-BC", "B", "C"),
            make_match_row("M-DA", "D", "A", status="cancelled "),
        ],
    )
    outlook_df = qualification.compute_qualification_outlook(
        _compute_standings(log_df), fact_match(log_df)
    )
    assert collect_sorted(outlook_df, "team_id", "max_points", "outlook") == [
        ("A", 9, "QUALIFIED"),
        ("B", 6, "IN_CONTENTION"),
        ("C", 6, "IN_CONTENTION"),
        ("D", 0, "ELIMINATED"),
    ]


def test_deduplication_prefers_valid_payload_and_is_idempotent(spark):
    rows = [
        make_team_row("A", "First"),
        make_team_row("A", "Second", day=1),
        make_log_row("TEAM_REGISTERED", "A", day=2, text="{"),
    ]
    deduplicated_df = deduplicate_events(event_log(spark, rows))
    assert_same_rows(deduplicated_df, event_log(spark, [rows[1]]))
    assert_same_rows(deduplicate_events(deduplicated_df), deduplicated_df)
