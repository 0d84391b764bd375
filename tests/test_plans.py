"""Tests for physical plan properties that only affect performance at scale."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, md5

from tests.support import create_arrow_table, document
from touchline import Batch
from touchline.operators import serving
from touchline.operators.core.relational import first_per_key, skew_aware_join
from touchline.operators.feeds.event_log import all_events
from touchline.plans import stages
from touchline.queries import NAMED_QUERIES
from touchline.schemas import LANDED_DOCUMENTS
from touchline.session import session_settings
from touchline.sources.raw import RawTables
from touchline.sources.tables import read_table

WIDE_QUERIES = [
    "all_time_table",
    "current_match_events",
    "dim_player",
    "duplicate_key_violations",
    "group_standings",
    "match_source_conflicts",
    "provider_events",
    "top_scorers",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", WIDE_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_single_partitions(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(NAMED_QUERIES[name](spark, tiny_dir))
    assert not re.search(
        "EvalPython|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )


def test_standings_parse_each_payload_once_and_push_down_filters(
    spark, tiny_dir, plan_of
):
    plan = plan_of(NAMED_QUERIES["group_standings"](spark, tiny_dir))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    assert plan.count("from_json(") == len(scans) == 2
    assert all(
        "event_type" in filters and "batch_id" not in columns
        for filters, columns in scans
    )


@pytest.mark.parametrize("name", ["dim_team", "dim_player", "fact_match"])
def test_partial_window_limit_runs_before_first_shuffle(spark, tiny_dir, plan_of, name):
    pre_shuffle_plan = re.split(
        r"\(\d+\) Exchange", plan_of(NAMED_QUERIES[name](spark, tiny_dir))
    )[0]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_fact_match_merges_columns_without_separate_aggregation(
    spark, tiny_dir, plan_of
):
    assert "Aggregate" not in plan_of(NAMED_QUERIES["fact_match"](spark, tiny_dir))


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, plan_of
):
    skewed_df = spark.range(60_000).select(
        expr("if(id % 3 = 0, 0, id)").alias("key"), md5(F.hex("id")).alias("text")
    )
    lookup_df = first_per_key(
        spark.range(60_000).selectExpr("id + 0 AS key", "id AS version"),
        ["key"],
        "version",
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with session_settings(spark, skew_conf):
        joined_df = (
            skew_aware_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("text"), F.max("version"))
        )
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_decimal_year_filter_is_pushed_down(spark, tiny_dir, plan_of):
    fixtures = serving.apply_filters(
        read_table(spark, tiny_dir, "feed_fixtures"), competition_year=" 2026.0"
    )
    assert "EqualTo(competition_year,2026)" in plan_of(fixtures)


def test_string_filter_is_pushed_down(spark, tiny_dir, plan_of):
    fixtures = serving.apply_filters(
        read_table(spark, tiny_dir, "feed_fixtures"), tournament_id=" CUP "
    )
    assert "StringContains(tournament_id,CUP)" in plan_of(fixtures)


def test_large_unsplittable_file_keeps_pushdown_and_adds_no_shuffle(
    spark, tmp_path, plan_of
):
    documents = [
        document(n, "openfootball", "teams", f"{n:>{1 << 18}}") for n in range(32)
    ]
    pq.write_table(
        create_arrow_table(LANDED_DOCUMENTS, documents),
        tmp_path / "landed_documents.parquet",
    )
    plan = plan_of(NAMED_QUERIES["schedule_team_events"](spark, str(tmp_path)))
    assert "Exchange" not in plan
    assert "EqualTo(doc_kind,teams)" in plan


def test_filter_options_scan_event_log_once_without_joins(spark, tiny_dir, plan_of):
    plan = plan_of(NAMED_QUERIES["filter_options"](spark, tiny_dir))
    assert (plan.count("ReadSchema"), plan.count("Join")) == (1, 0)


def test_event_log_scans_each_feed_and_parsed_document_partition_once(
    spark, tiny_dir, outputs, plan_of
):
    raw = RawTables.from_tables(spark, tiny_dir)
    raw = replace(
        raw,
        landed_documents=stages.write_parsed_documents(raw.landed_documents, outputs),
    )
    plan = plan_of(all_events(raw, Batch.now()))
    partitions = re.findall(
        r"PartitionFilters: .*source_name#\d+ = (\w+).*doc_kind#\d+ = (\w+)", plan
    )
    assert len(partitions) == len(set(partitions)) == 9
    assert (plan.count("ReadSchema"), plan.count("from_json(")) == (15, 0)
