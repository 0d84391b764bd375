"""End-to-end tests that run the batch jobs through the CLI on a synthetic tournament."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_rows,
    collect_sorted,
)
from touchline import CatalogLayout, Settings, schemas
from touchline.cli import main
from touchline.errors import OutputNotReady, TaskOrderError
from touchline.plans import publishing, stages
from touchline.plans.lookups import Lookups
from touchline.plans.workflow import Workflow
from touchline.sources.catalog import TABLE_LAYERS, Catalog, count_rows_per_object
from touchline.sources.outputs import OutputFolder
from touchline.sources.tables import INPUT_SCHEMAS

GROUP = {"tournament_id": "CUP", "competition_year": 2026, "group_id": "A"}
SOURCE_FILES = {
    "sample/teams.json": [
        {"team_id": name[:3].upper(), "team_name": name}
        for name in ("Orvessia", "Quelmark")
    ],
    "sample/fixtures.json": [
        {"match_id": "M-1", "home_team_id": "QUE", "away_team_id": "ORV", **GROUP},
        {"match_id": "M-2", "home_team_id": "ORV", "away_team_id": "TES", **GROUP},
    ],
    "sample/match_events.json": [
        {
            "source_event_id": "E1",
            "match_id": "M-1",
            "event_type": "GOAL_SCORED",
            "team_id": "QUE",
            "player_id": "P-9",
        },
        {
            "source_event_id": "E2",
            "match_id": "M-1",
            "event_type": "MATCH_FINISHED",
            "home_score": 1,
            "away_score": 0,
        },
    ],
    "archive/teams.csv": "team_name,team_id\nBorlia,T-1\nNobody,\n",
    "landing/openfootball/cup/teams.json": [
        {"name": "Tessandor", "fifa_code": "TES"},
        7,
    ],
    "landing/openfootball/cup/squads.json": [],
    "landing/football_data/cup/matches.json": {
        "matches": [{"id": 5, "status": "TIMED"}, {}]
    },
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("input")
    for name, content in SOURCE_FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return str(root)


@pytest.fixture(scope="module")
def built(spark, input_dir, tmp_path_factory) -> OutputFolder:
    root = str(tmp_path_factory.mktemp("built"))
    assert main(["build", "--input", input_dir, "--output", root], spark) == 0
    return OutputFolder(spark, root)


def test_build_summary_counts(built):
    assert collect_rows(Lookups(built).summary()) == [(9, 4, 3, 2, 3, 1, 1, 1, 23, 0)]


def test_run_log_has_one_row_per_step(built):
    assert collect_sorted(
        built.read("ingestion_runs"),
        "source_name",
        "status",
        "record_count",
        "error_count",
    ) == [
        ("api_football", "skipped", 0, 0),
        ("api_football_normalization", "completed", 0, 0),
        ("archive", "completed", 2, 0),
        ("football_data", "completed", 1, 0),
        ("football_data_normalization", "completed", 1, 1),
        ("openfootball", "completed", 2, 0),
        ("sample_fixtures", "completed", 2, 0),
        ("sample_match_events", "completed", 2, 0),
        ("sample_teams", "completed", 2, 0),
    ]


def test_run_log_reports_ignored_files(built):
    details = dict(collect_rows(built.read("ingestion_runs"), "source_name", "detail"))
    assert details["archive"] == "2 records read; 1 files found"
    assert details["openfootball"].endswith(
        "2 CSV and JSON files found; 1 files ignored for their names, 1 of them JSON"
    )


def test_reports_are_exported_as_json_and_csv(built):
    [quality_path] = Path(built.path("reports/quality_report.json")).glob("*.json")
    [contribution_path] = Path(
        built.path("reports/source_contribution_report.csv")
    ).glob("*.csv")
    assert list(json.loads(quality_path.read_text())) == [
        "status",
        "checks",
        "summary",
        "row_counts",
    ]
    assert contribution_path.read_text().startswith('"source_name","teams_count"')


def test_lookups_return_results_from_stored_tables(built):
    lookups = Lookups(built)
    assert lookups.is_ready()
    assert collect_rows(lookups.standings(competition_year="2026.0"), "team_name") == [
        "Quelmark",
        "Tessandor",
        "Orvessia",
    ]
    assert collect_rows(
        lookups.qualification(team_id="ORV"), "qualification_status"
    ) == ["IN_CONTENTION"]
    assert collect_rows(
        lookups.matches("ORV", status="SCHEDULED"), "away_team_name"
    ) == ["Tessandor"]
    assert collect_rows(lookups.match("M-1"), "status") == ["FINISHED"]
    assert collect_rows(lookups.teams(team_id="TES"), "source_name") == ["openfootball"]
    assert collect_rows(lookups.leaderboard(tournament_id="CUP"), "points") == [3, 0, 0]
    assert collect_rows(lookups.team("ORV"), "match_count") == [2]
    assert collect_rows(lookups.tournaments(), "match_count") == [2, 1]
    assert collect_rows(lookups.tournament_options()) == [("CUP", 2026)]
    assert collect_rows(lookups.overview(tournament_id="CUP")) == [
        ("CUP", 2026, 2, 3, 1, 3)
    ]
    assert collect_rows(lookups.matches_by_status(), "status") == [
        "FINISHED",
        "SCHEDULED",
    ]
    assert collect_rows(lookups.filter_options(["group_id"]), "option_value") == ["A"]
    assert collect_rows(lookups.sources(), "event_log_count") == [1, 1, 1, 6]
    assert lookups.quality().count() == 23


def test_unbuilt_and_unpublished_outputs_are_not_ready(spark, outputs):
    for tables in (outputs, Catalog(spark, CatalogLayout(schema_prefix="never_"))):
        assert not Lookups(tables).is_ready()
        with pytest.raises(OutputNotReady):
            Lookups(tables).summary()


def test_failed_quality_gate_preserves_tables_and_ungated_publish_overwrites_them(
    spark, built, tmp_path, capsys
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'[catalog]\nschema_prefix = "gated_"\nlocation = "{tmp_path}/published"\n'
        'schemas = { marts = "gold" }\ntables = { mart_match_center = "matches" }'
    )
    assert (
        main(["gate", "--output", built.root, "--settings", str(settings_path)], spark)
        == 0
    )
    assert spark.table("gated_gold.matches").count() == 3

    for name in ("event_log", "ingestion_runs"):
        pq.write_table(
            create_arrow_table(INPUT_SCHEMAS[name], []), tmp_path / f"{name}.parquet"
        )
    empty_build_args = [
        "--output",
        str(tmp_path / "empty"),
        "--tables",
        str(tmp_path),
        "--settings",
        str(settings_path),
    ]
    assert main(["gate", *empty_build_args], spark) == 1
    assert "api_normalization_did_not_fail_pipeline: 1 found" in capsys.readouterr().err
    assert collect_rows(
        spark.table("gated_quality.latest_quality_status"), "status"
    ) == ["passed"]
    assert collect_rows(spark.table("gated_gold.tournament_summary")) == [
        ("CUP", 2026, 3, 1, 3)
    ]

    assert main(["publish", *empty_build_args], spark) == 0
    overwritten_df = spark.table("gated_gold.matches")
    assert (overwritten_df.count(), overwritten_df.schema) == (0, schemas.FACT_MATCH)
    assert collect_rows(
        spark.table("gated_quality.latest_quality_status"), "status"
    ) == ["failed"]


def test_failed_release_leaves_tables_and_views_unchanged(spark, built, tmp_path):
    catalog = Catalog(
        spark, CatalogLayout(schema_prefix="kept_", location=str(tmp_path))
    )
    publishing.publish(built, catalog)
    inventory_before = collect_sorted(catalog.inventory())
    files_before = sorted(tmp_path.rglob("*"))

    empty_tables = {name: built.read(name).limit(0) for name in TABLE_LAYERS}
    failing_df = built.read("dim_player").withColumn(
        "club", expr("string(raise_error('stop'))")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        publishing.publish(
            OutputFolder(spark, built.root, empty_tables | {"dim_player": failing_df}),
            catalog,
        )
    assert (collect_sorted(catalog.inventory()), sorted(tmp_path.rglob("*"))) == (
        inventory_before,
        files_before,
    )

    publishing.publish(built, catalog, mode="append")
    assert catalog.read("fact_match").count() == 2 * built.read("fact_match").count()


def test_release_can_be_staged_published_read_by_path_and_rolled_back(
    spark, built, tmp_path, capsys
):
    (tmp_path / "settings.toml").write_text(
        f'[catalog]\nschema_prefix = "staged_"\nlocation = "{tmp_path}/published"'
    )
    settings_args = ["--settings", str(tmp_path / "settings.toml")]
    show_args = ["show", "match", "match_id=M-2"]
    publish_args = ["publish", "--output", built.root, *settings_args]
    assert main([*publish_args, "--stage-only"], spark) == 0
    assert main([*show_args, *settings_args], spark) == 1
    assert "Nothing has been published" in capsys.readouterr().err

    assert (
        main(publish_args, spark)
        == main([*publish_args, "--mode", "append"], spark)
        == 0
    )
    assert spark.table("staged_marts.mart_match_center").count() == 6
    assert main(["releases", "--restore", "1", *settings_args], spark) == 0
    assert spark.table("staged_marts.mart_match_center").count() == 3
    assert main([*show_args, "--published", f"{tmp_path}/published"], spark) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("restoring 1|true"), stdout.count("Tessandor")) == (1, 1)


def test_interrupted_publish_drops_no_views_and_rerun_completes_the_switch(
    spark, built, tmp_path, monkeypatch
):
    catalog = Catalog(
        spark,
        CatalogLayout(schema_prefix="moving_", location=str(tmp_path / "published")),
    )
    publishing.publish(built, catalog)
    empty_outputs = OutputFolder(spark, str(tmp_path / "emptied"))
    for name in TABLE_LAYERS:
        empty_outputs.write(name, built.read(name).withColumn("added", lit(1)).limit(0))

    statements, original_sql = [], spark.sql

    def run_sql_with_interrupt(statement, **kwargs):
        statements.append(statement.split()[:2])
        if statements.count(["ALTER", "VIEW"]) == 7:
            raise KeyboardInterrupt
        return original_sql(statement, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(spark, "sql", run_sql_with_interrupt)
        publishing.publish(empty_outputs, catalog)
    assert {" ".join(keywords) for keywords in statements} == {
        "CREATE SCHEMA",
        "CREATE TABLE",
        "ALTER VIEW",
    }
    assert len(collect_rows(catalog.inventory())) == 15
    assert set(
        collect_rows(count_rows_per_object(catalog.current().read), "row_count")
    ) == {0}

    publishing.publish(empty_outputs, catalog)
    assert (
        catalog.releases.numbers(),
        set(collect_rows(catalog.inventory(), "row_count")),
    ) == ([1, 2], {0})
    assert catalog.read("mart_match_center").columns == [
        *schemas.FACT_MATCH.names,
        "added",
    ]


def test_interrupted_workflow_resumes_batch_and_skips_completed_tasks(
    spark, input_dir, built, outputs, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError

    catalog = Catalog(spark, publishing.isolated_catalog_layout(outputs))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "qualification_status", raise_interrupt)
        Workflow(input_dir, outputs, catalog).run()
    batch_ids = set(collect_rows(outputs.read("event_log"), "batch_id"))

    resumed_workflow = Workflow(None, outputs, catalog)
    with pytest.raises(TaskOrderError, match="until state_engine has completed"):
        resumed_workflow.run_task("marts_quality")
    tasks = collect_sorted(
        resumed_workflow.run(), "task_no", "completed_in_attempt", "output_rows"
    )
    assert tasks == [(1, 1, 9), (2, 1, 9), (3, 1, 3), (4, 2, 3), (5, 2, 3), (6, 2, 3)]
    assert set(collect_rows(catalog.read("event_log"), "batch_id")) == batch_ids
    assert_same_rows(
        catalog.read("mart_team_performance"), built.read("mart_team_performance")
    )
    assert resumed_workflow.run_task("state_engine").count() == 4


def test_named_query_applies_points_override_and_exports_result(
    spark, tiny_dir, tmp_path
):
    args = [
        "query",
        "group_standings",
        "--tables",
        tiny_dir,
        "--output",
        str(tmp_path),
        "--format",
        "parquet",
    ]
    assert main([*args, "--points", "2", "1", "0"], spark) == 0
    rows = pq.read_table(tmp_path / "exports/group_standings.parquet").to_pylist()
    assert any(row["wins"] for row in rows)
    assert all(row["points"] == 2 * row["wins"] + row["draws"] for row in rows)


def test_cli_arguments_are_parsed_as_declared_types(spark, built, capsys):
    assert (
        main(
            [
                "show",
                "filter_options",
                "columns=status,group_id",
                "--output",
                built.root,
            ],
            spark,
        )
        == 0
    )
    assert "|status     |FINISHED" in capsys.readouterr().out


def test_user_errors_print_message_and_exit_nonzero(spark, built, tmp_path, capsys):
    (tmp_path / "typo.toml").write_text("[rules]\npoints_for_wim = 2")
    error_cases = {
        "points_for_wim": [
            "marts",
            "--output",
            built.root,
            "--settings",
            str(tmp_path / "typo.toml"),
        ],
        "run the job that builds it": ["state", "--output", str(tmp_path)],
        "does not exist": [
            "stream",
            "feed_to_log",
            "--input",
            str(tmp_path / "absent"),
            "--output",
            str(tmp_path),
        ],
        "yesterday": [
            "query",
            "expected_goals_model",
            "cutoff=yesterday",
            "--tables",
            str(tmp_path),
        ],
        "match_id": ["show", "match", "--output", built.root],
    }
    for message, args in error_cases.items():
        assert main(args, spark) == 1
        assert message in capsys.readouterr().err


def test_example_settings_match_defaults():
    example = Settings.load(str(Path(__file__).parents[1] / "settings.example.toml"))
    defaults = Settings()
    assert json.dumps(example, default=vars) == json.dumps(defaults, default=vars)
