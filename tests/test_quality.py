"""Tests that each data quality check passes on valid tables and detects the violation it targets."""

import math
from collections import defaultdict
from datetime import UTC, timedelta

import pytest
from pyspark.sql.functions import arrow_udf

from tests.support import (
    document,
    create_documents_df,
    event_log,
    create_df,
    collect_rows,
    make_log_row,
    count_shuffled_rows,
    run_named_sql,
    collect_sorted,
)
from touchline import Rules, schemas
from touchline.operators.feeds.rejects import inspect_documents
from touchline.operators.model.teams import dim_team
from touchline.operators.quality import profiles, report
from touchline.operators.quality.checks import find_log_violations, validated_log
from touchline.operators.quality.schedules import find_schedule_violations
from touchline.plans import stages
from touchline.queries import quality
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import read_table

MILLISECOND = timedelta(milliseconds=1)
GROUP = {"tournament_id": "CUP", "competition_year": 2026, "group_id": "A"}
MATCH = {
    **GROUP,
    "match_id": "API_FOOTBALL_MATCH_1",
    "home_team_id": "A",
    "away_team_id": "B",
    "status": "FINISHED",
    "home_score": 1,
    "away_score": 0,
    "source_name": "api_football",
    "source_entity_id": "1",
}
ZERO_STATS = dict.fromkeys(
    [
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
    ],
    0,
)
WINNER = {
    **GROUP,
    **ZERO_STATS,
    "team_id": "A",
    "wins": 1,
    "goals_for": 1,
    "goal_difference": 1,
    "points": 2,
}
LOSER = {
    **GROUP,
    **ZERO_STATS,
    "team_id": "B",
    "losses": 1,
    "goals_against": 1,
    "goal_difference": -1,
}
RUNS = [
    {
        "batch_id": "batch-1",
        "source_name": "api_football_normalization",
        "status": "failed",
    },
    {
        "batch_id": "batch-2",
        "source_name": "api_football_normalization",
        "status": "completed",
    },
    {
        "batch_id": "batch-2",
        "source_name": "football_data_normalization",
        "status": "skipped",
    },
]
VALID_ROWS = {
    "event_log": [make_log_row("GOAL_SCORED", "E1")],
    "dim_team": [{"team_id": "A", "source_name": "sample"}],
    "fact_match": [
        MATCH,
        {"match_id": "M-2", "home_score": -1, "source_name": "sample"},
    ],
    "fact_match_event": [{"event_id": "E1", "match_id": "M-1", "team_id": "A"}],
    "source_contribution_report": [],
    "state_group_standings": [WINNER, LOSER],
}
TWO_POINT_WIN_RULES = Rules(points_for_win=2)


def _tables(spark, **extra_rows):
    return {
        name: create_df(spark, schema, VALID_ROWS[name] + extra_rows.get(name, []))
        for name, schema in report.CHECKED_TABLES.items()
    }


def _run_quality_checks(spark, tables, runs=RUNS):
    violations = report.find_all_violations(
        tables, create_df(spark, schemas.INGESTION_RUNS, runs), TWO_POINT_WIN_RULES
    )
    return report.summarize_violations(
        create_df(spark, violations.schema, collect_rows(violations))
    )


def test_valid_tables_pass_all_checks_with_configured_rules(spark):
    tables = _tables(spark)
    report_row = report.build_nested_report(
        _run_quality_checks(spark, tables), tables
    ).first()
    assert (report_row.status, tuple(report_row.summary)) == ("passed", (23, 23, 0))
    assert report_row.row_counts == {
        name: len(rows) for name, rows in VALID_ROWS.items()
    }


def test_each_violation_fails_corresponding_check(spark):
    ungrouped_match = MATCH | {"group_id": None}
    tables = _tables(
        spark,
        event_log=[
            make_log_row("GOAL_SCORED", "E1"),
            make_log_row("goal_scored", "E2"),
            make_log_row("VIDEO_REVIEW", "E3"),
        ],
        dim_team=[{"team_id": "APIxFOOTBALLxTEAMx1", "source_name": "api_football"}],
        fact_match_event=[
            {"event_id": "E4"},
            *[{"match_id": "M-1", "team_id": f"T{n:02d}"} for n in range(12)],
        ],
        fact_match=[
            MATCH | {"match_id": "API_FOOTBALL_MATCH_2", "away_team_id": "A"},
            MATCH | {"match_id": "API_FOOTBALL_MATCH_3", "away_team_id": "absent"},
            ungrouped_match | {"away_score": -1},
            ungrouped_match | {"source_name": "wire"},
            ungrouped_match | {"source_entity_id": "\t"},
            ungrouped_match | {"status": "FT"},
            ungrouped_match | {"match_id": None},
        ],
        state_group_standings=[
            WINNER
            | {
                "team_id": "C",
                "points": 3,
                "goal_difference": None,
                "competition_year": 1,
            }
        ],
    )
    failed_checks = {
        row.check_name: row
        for row in _run_quality_checks(spark, tables, runs=[])
        .filter("NOT passed")
        .collect()
    }
    multi_violation_counts = {
        "event_type_valid": 2,
        "team_id_exists_when_needed": 12,
        "finished_group_match_contributes_two_team_rows": 2,
    }
    row_checks = [
        name for name in report.CHECK_NAMES if not name.startswith("required_columns")
    ]
    assert {
        name: row.violations for name, row in failed_checks.items()
    } == dict.fromkeys(row_checks, 1) | multi_violation_counts
    assert failed_checks["event_type_valid"].detail.endswith(
        "VIDEO_REVIEW, goal_scored"
    )
    assert failed_checks["api_matches_have_canonical_status"].detail.endswith("FT")
    assert failed_checks["team_id_exists_when_needed"].detail.endswith(
        ", ".join(f"T{n:02d}" for n in range(10))
    )


def test_invalid_event_types_are_listed_without_truncation(spark):
    invalid_types = [f"TYPE_{n:04d}" for n in range(1200)]
    results = _run_quality_checks(
        spark,
        _tables(spark, event_log=[make_log_row(name, "E") for name in invalid_types]),
    )
    assert (
        results.filter("check_name = 'event_type_valid'")
        .first()
        .detail.endswith(", ".join(invalid_types))
    )


def test_json_with_premature_closing_brackets_is_rejected(spark):
    # Both payloads are synthetic.
    malformed_payloads = [
        '{"team_id":"X"}],"z":[1',
        '{"team_id":"X"}],"_closed":true} junk',
    ]
    log_df = event_log(
        spark,
        [
            make_log_row("TEAM_REGISTERED", "X", text=text)
            for text in malformed_payloads
        ],
    )
    assert dim_team(log_df).isEmpty()
    assert (
        collect_rows(validated_log(log_df, dim_team(log_df)), "error_reason")
        == ["bad_payload"] * 2
    )
    documents_df = create_documents_df(
        spark,
        *[
            document(n, "api_football", "teams", text)
            for n, text in enumerate(malformed_payloads)
        ],
    )
    assert (
        collect_rows(inspect_documents(documents_df), "reason") == ["unparseable"] * 2
    )


def test_payload_profile_counts_duplicate_json_keys_once_per_row(spark):
    payloads = [
        '{"b":1,"n":{"k":1,"k":2}}',
        '{"a":1,"a":2}',
        '{"a":true,"a":"1","b":1e999,"\\"":[],"n":null}',
        "[1]",
        '{"a":"',
    ]
    profile = profiles.profile_payloads(
        event_log(
            spark, [make_log_row("RED_CARD", "E", text=text) for text in payloads]
        )
    )
    assert collect_sorted(profile, "payload_key", "value_type", "row_count") == [
        ('"', "array", 1),
        ("a", "number", 1),
        ("a", "string", 1),
        ("b", "number", 2),
        ("n", "null", 1),
        ("n", "object", 1),
    ]


def test_missing_column_fails_schema_check_without_aborting_other_checks(spark):
    tables = {
        name: df.drop("source_name", "points") for name, df in _tables(spark).items()
    }
    results = dict(
        collect_rows(_run_quality_checks(spark, tables), "check_name", "violations")
    )
    assert len(results) == 23
    assert [results[f"required_columns_{name}"] for name in tables] == [1] * 6


def test_expected_source_without_events_has_zero_counts(spark):
    teams = create_df(spark, schemas.DIM_TEAM, [])
    matches = create_df(spark, schemas.FACT_MATCH, [])
    log_df = event_log(spark, [make_log_row("GOAL_SCORED", "E1")] * 2)
    contribution = profiles.compute_source_contribution(
        log_df, teams, matches, expected_sources=["archive", "sample"]
    )
    assert collect_sorted(contribution) == [
        ("archive", 0, 0, 0, 0, 0, 0, 0),
        ("sample", 0, 0, 1, 0, 0, 0, 1),
    ]


def test_shared_event_id_is_counted_per_source_and_reported_as_one_duplicate(spark):
    goal = make_log_row("GOAL_SCORED", "E1")
    team = make_log_row("TEAM_REGISTERED", "T1", "wire")
    shared_id_row = team | {"event_id": goal["event_id"]}
    colon_source_row = goal | {"source_name": "a:b", "event_id": "a:b:c"}
    log_df = event_log(
        spark,
        [
            goal,
            shared_id_row,
            shared_id_row,
            team,
            colon_source_row,
            *[goal | {"event_id": None}] * 2,
        ],
    )
    teams = create_df(spark, schemas.DIM_TEAM, [])
    matches = create_df(spark, schemas.FACT_MATCH, [])
    contribution = profiles.compute_source_contribution(log_df, teams, matches)
    assert collect_sorted(
        contribution, "source_name", "event_log_count", "match_events_count"
    ) == [
        ("a:b", 1, 1),
        ("sample", 1, 2),
        ("wire", 2, 0),
    ]
    duplicates = find_log_violations(
        log_df, create_df(spark, schemas.FACT_MATCH_EVENT, []), teams
    )
    assert collect_sorted(duplicates, "offender", "row_count") == [
        (goal["event_id"], 3),
        (None, 2),
    ]


def test_both_reports_share_one_scan_and_shuffle_of_event_ids(spark, tmp_path):
    ids_read = spark.sparkContext.accumulator(0)
    counting_udf = arrow_udf(lambda ids: ids_read.add(len(ids)) or ids, "string")
    log_df = event_log(
        spark, [make_log_row("GOAL_SCORED", f"E{n % 1990}") for n in range(2000)]
    )
    assert count_shuffled_rows(profiles.compute_event_counts(log_df)) < 2050

    inputs = _tables(spark) | {
        "ingestion_runs": create_df(spark, schemas.INGESTION_RUNS, RUNS)
    }
    inputs["event_log"] = log_df.withColumn("event_id", counting_udf("event_id"))
    outputs = OutputFolder(spark, str(tmp_path), inputs)
    report_row = stages.build_reports(outputs, TWO_POINT_WIN_RULES).first()
    assert [
        (check.check_name, check.violations)
        for check in report_row.checks
        if not check.passed
    ] == [("event_id_unique", 10)]
    assert (
        report_row.row_counts["event_log"],
        report_row.row_counts["source_contribution_report"],
    ) == (2000, 2)
    assert collect_sorted(
        outputs.read("source_contribution_report"), "event_log_count"
    ) == [0, 1990]
    assert ids_read.value == 2000


def test_reports_missing_duplicate_and_wrong_group_fixtures(spark):
    fixtures = ["Aab", "Abc", "Aca", "Bde", "Bed", "Bef", "Bff", "Cag"]
    rows = [
        GROUP | dict(zip(("group_id", "home_team_id", "away_team_id"), fixture))
        for fixture in fixtures
    ]
    violations = find_schedule_violations(
        create_df(spark, schemas.FACT_MATCH, rows), group_size=3
    )
    assert collect_sorted(violations.drop("tournament_id", "competition_year")) == [
        ("group_size", "C", None, None, 2),
        ("opponents_missing", "B", "d", None, 1),
        ("opponents_missing", "B", "f", None, 1),
        ("pair_repeated", "B", "d", "e", 2),
        ("team_in_several_groups", None, "a", None, 2),
    ]


def test_coverage_estimates_are_within_five_percent(spark, medium_dir):
    columns = (
        "source_name",
        "ingestion_timestamp",
        "event_id",
        "match_id",
        "player_id",
    )
    ids_by_group = defaultdict(list)
    for source, ingested_at, *ids in collect_rows(
        read_table(spark, medium_dir, "event_log"), *columns
    ):
        ids_by_group[source, f"{ingested_at.astimezone(UTC):%Y-%m}"].append(ids)
        ids_by_group[source, "all"].append(ids)
    approx_rows = collect_rows(quality.approx_source_coverage(spark, medium_dir))
    assert {row[:2]: row[2] for row in approx_rows} == {
        key: len(rows) for key, rows in ids_by_group.items()
    }
    for source, month, _, *approx_counts in approx_rows:
        exact_counts = [
            len(set(values) - {None})
            for values in zip(*ids_by_group[source, month], strict=True)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_coverage_counts_empty_string_as_distinct_value(spark):
    coverage = profiles.estimate_source_coverage(
        event_log(spark, [make_log_row("GOAL_SCORED", "E1", match_id="")] * 3)
    )
    assert collect_sorted(coverage) == [
        ("sample", "2026-06", 3, 1, 1, 0),
        ("sample", "all", 3, 1, 1, 0),
    ]


def test_latency_quantiles_are_within_rank_error_tolerance(spark, medium_dir):
    latencies_by_type = defaultdict(list)
    for record in run_named_sql("live_records", medium_dir).to_pylist():
        if record["event_time"]:
            latencies_by_type[record["event_type"]].append(
                (record["received_at"] - record["event_time"]) // MILLISECOND
            )
    approx_rows = collect_rows(quality.feed_latency_quantiles(spark, medium_dir))
    assert {row[0] for row in approx_rows} == set(latencies_by_type)
    for event_type, count, *quantiles, max_latency in approx_rows:
        latencies = sorted(latencies_by_type[event_type])
        assert (count, max_latency) == (len(latencies), latencies[-1])
        rank_tolerance = 0.002 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.ceil(probability * count - rank_tolerance), 1)
            assert (
                value
                in latencies[
                    min_rank - 1 : math.floor(probability * count + rank_tolerance)
                ]
            )
