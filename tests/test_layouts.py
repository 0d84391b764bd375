"""Tests for partition pruning and data skipping in lookups against a large stored mart."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, count_scanned_rows
from touchline import schemas
from touchline.operators import serving
from touchline.plans.lookups import Lookups
from touchline.session import session_settings
from touchline.sources.outputs import OutputFolder
from touchline.sources.releases import ReleaseStore

N_MATCHES = 1_200_000
MART = "mart_match_center"


@pytest.fixture(scope="module")
def center(spark):
    """Generate unsorted matches. Each tournament ID appears in three formats, and its digits occur in many other IDs."""
    matches_df = spark.range(N_MATCHES).selectExpr(
        "hex(xxhash64(id)) AS match_id",
        "concat(IF(id % 3 = 0, ' ', ''), id % 1000, IF(id % 3 = 1, '.0', '')) AS tournament_id",
        "int(nullif(2020 + id % 1000 DIV 200, 2020)) AS competition_year",
        "hex(xxhash64(id % 600000, 1)) AS home_team_id",
        "hex(xxhash64((id + 1) % 600000, 1)) AS away_team_id",
        "char(65 + id % 7) AS group_id",
    )
    return matches_df.to(schemas.FACT_MATCH)


@pytest.fixture(scope="module")
def built(spark, center, tmp_path_factory):
    outputs = OutputFolder(spark, str(tmp_path_factory.mktemp("marts")))
    outputs.write(MART, center)
    return outputs


@pytest.fixture(scope="module", params=["build", "release"])
def tables(request, built):
    store = ReleaseStore(built.spark, built.path("published"))
    return (
        built
        if request.param == "build"
        else store.switch(store.stage(built, [MART], {}))
    )


def test_published_schema_matches_mart_schema(tables):
    assert tables.read(MART).dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.FACT_MATCH
    ]
    assert Lookups(tables).matches(status="LIVE").columns == schemas.FACT_MATCH.names


@pytest.mark.parametrize(
    "filters", [{"tournament_id": 7}, {"tournament_id": " 512.0", "group_id": "B"}]
)
def test_tournament_filter_prunes_scan_and_matches_all_id_formats(
    tables, center, filters
):
    matches_df = Lookups(tables).matches(**filters)
    assert_same_rows(matches_df, serving.match_listing(center, **filters))
    assert 0 < matches_df.count() <= count_scanned_rows(matches_df) < N_MATCHES / 25


def test_year_filter_prunes_other_partitions(tables):
    assert (
        count_scanned_rows(Lookups(tables).matches_by_status(competition_year="2023.0"))
        == N_MATCHES / 5
    )


def test_bloom_filters_skip_row_groups_without_matching_id(spark, tables, center):
    target_row = center.filter(col("match_id").startswith("8")).first()
    lookups = Lookups(tables)
    assert lookups.match(target_row.match_id).collect() == [target_row]
    assert count_scanned_rows(lookups.match(target_row.match_id)) < N_MATCHES / 8
    assert count_scanned_rows(lookups.match("8 is no id")) == 0
    assert lookups.matches(target_row.home_team_id).count() == 4
    assert (
        count_scanned_rows(lookups.matches(target_row.home_team_id).limit(10))
        < N_MATCHES / 5
    )
    with session_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows(lookups.match(target_row.match_id)) > 0.9 * N_MATCHES
