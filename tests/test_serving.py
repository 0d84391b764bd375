"""Tests for filtering and sort order in the serving layer."""

import pytest

from tests.support import create_df, collect_rows, run_named_sql, collect_sorted
from touchline import schemas
from touchline.operators import serving
from touchline.operators.model.marts import team_performance
from touchline.queries import NAMED_QUERIES


@pytest.fixture(scope="module")
def standings(spark):
    columns = (
        "tournament_id",
        "competition_year",
        "group_id",
        "team_id",
        "team_name",
        "points",
        "rank_in_group",
    )
    rows = [
        ("OLD", 2006, "A", "7", "Sevens", 9, 1),
        ("NEW", 2024, "B", "1D", None, 4, 1),
        ("NEW", 2024, "A", "1", "Ones", 1, 2),
        ("NEW", 2024, "A", " 7.0", "Sevens", 4, 1),
    ]
    return create_df(
        spark,
        schemas.GROUP_STANDINGS,
        [dict(zip(columns, row, strict=True)) for row in rows],
    )


@pytest.fixture(scope="module")
def center(spark):
    columns = (
        "match_id",
        "tournament_id",
        "competition_year",
        "match_date",
        "home_team_id",
        "away_team_id",
        "status",
    )
    rows = [
        ("M-1", None, None, "2020", "A", "B", "FINISHED"),
        ("M-2", "OLD", 2006, "2006-06-01", "A", "A", "FT"),
        ("M-3", "NEW", 2024, None, "B", "A", "LIVE"),
        ("M-4", "NEW", 2024, "2024-06-02", "C", "B", "LIVE"),
        ("M-5", "NEW", 2024, "2024-06-01", "C", "A", " FINISHED "),
    ]
    return create_df(
        spark,
        schemas.FACT_MATCH,
        [dict(zip(columns, row, strict=True)) for row in rows],
    )


@pytest.mark.parametrize(
    ("filters", "teams"),
    [
        ({}, [" 7.0", "1", "1D", "7"]),
        ({"competition_year": 2006.0}, ["7"]),
        ({"competition_year": " 2024.0 ", "group_id": "B"}, ["1D"]),
        ({"competition_year": "2024.5"}, []),
        ({"team_id": 7}, [" 7.0", "7"]),
        ({"team_id": "1D"}, ["1D"]),
        ({"group_id": "a"}, []),
        (
            {"tournament_id": "OLD", "group_id": None, "team_id": " ", "referee": "x"},
            ["7"],
        ),
    ],
)
def test_standings_filters_and_order(standings, filters, teams):
    assert (
        collect_rows(serving.standings_listing(standings, **filters), "team_id")
        == teams
    )


def test_integer_filter_matches_double_year_column(spark):
    years_df = create_df(
        spark, "competition_year double", [(2006.0,), (2010.0,), (None,)]
    )
    assert collect_rows(serving.apply_filters(years_df, competition_year=2006)) == [
        2006.0
    ]


def test_matches_are_sorted_by_year_descending_with_nulls_last(center):
    assert collect_rows(serving.match_listing(center), "match_id") == [
        "M-5",
        "M-4",
        "M-3",
        "M-2",
        "M-1",
    ]
    assert collect_rows(serving.match_listing(center, "A"), "match_id") == [
        "M-5",
        "M-3",
        "M-2",
        "M-1",
    ]
    assert collect_rows(
        serving.match_listing(center, "A", status="FINISHED"), "match_id"
    ) == ["M-5", "M-1"]


def test_match_detail_is_empty_for_unknown_id(center):
    assert serving.get_match_detail(center, "M-1").count() == 1
    assert serving.get_match_detail(center, " M-1").isEmpty()


def test_tournament_listings_are_ordered(center):
    assert collect_rows(serving.build_tournament_catalog(center), "tournament_id") == [
        "NEW",
        "OLD",
        None,
    ]
    assert collect_rows(serving.tournament_options(center), "tournament_id") == [
        "NEW",
        "OLD",
    ]
    assert collect_rows(serving.matches_by_status(center), "status") == [
        "LIVE",
        " FINISHED ",
        "FT",
    ]
    options = serving.filter_options(center, ["home_team_id", "referee"])
    assert collect_rows(options, "tournament_id", "option_value") == [
        ("NEW", "B"),
        ("NEW", "C"),
        ("OLD", "A"),
    ]


def test_team_listing_preserves_rank_and_joins_metadata_on_null_name(spark, standings):
    teams = create_df(
        spark,
        schemas.DIM_TEAM,
        [{"team_id": team_id, "confederation": "X"} for team_id in ("1D", "1")],
    )
    performance = team_performance(standings)
    listing = serving.list_teams(performance, teams, tournament_id="NEW")
    assert collect_rows(listing, "team_id", "confederation") == [
        (" 7.0", None),
        ("1D", "X"),
        ("1", None),
    ]
    assert collect_rows(
        serving.list_teams(performance, teams, team_id="1"), "leaderboard_place"
    ) == [3]


def test_team_detail_requires_registration_but_not_group_matches(
    spark, standings, center
):
    teams = create_df(spark, schemas.DIM_TEAM, [{"team_id": "A"}])
    performance = team_performance(standings)
    assert collect_sorted(
        serving.get_team_detail(teams, performance, center, "A"),
        "match_count",
        "performances",
    ) == [(4, [])]
    assert serving.get_team_detail(teams, performance, center, "B").isEmpty()


def test_team_detail_returns_one_row_with_latest_performance_first(
    spark, standings, center
):
    teams = create_df(spark, schemas.DIM_TEAM, [{"team_id": "7"}])
    performance = team_performance(standings.replace(" 7.0", "7"))
    assert collect_rows(
        serving.get_team_detail(teams, performance, center),
        "performances.tournament_id",
    ) == [["NEW", "OLD"]]


def test_negative_number_filter_ignores_padding(spark):
    ids_df = create_df(
        spark, "team_id string", [("-007.0",), ("7",), (" -7",), ("-70",)]
    )
    assert collect_sorted(serving.apply_filters(ids_df, team_id=-7)) == [
        " -7",
        "-007.0",
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [("standings_listing", "group_standings"), ("match_listing", "fact_match")],
)
def test_single_filter_returns_all_matching_rows(spark, tiny_dir, query, table):
    tournament_ids = (
        run_named_sql(table, tiny_dir)["tournament_id"].drop_null().to_pylist()
    )
    listing = NAMED_QUERIES[query](spark, tiny_dir, tournament_id=max(tournament_ids))
    assert listing.count() == tournament_ids.count(max(tournament_ids))
