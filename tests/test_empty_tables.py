"""Test that every query runs on empty input tables."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import RUNNABLE_QUERIES, create_arrow_table, run_concurrently
from touchline.queries import NAMED_QUERIES
from touchline.sources.tables import INPUT_SCHEMAS

# Reports have a fixed row count. All other queries return no rows on empty input.
FIXED_ROW_COUNTS = {
    "quality_report": 23,
    "quality_gate": 1,
    "publish_tables": 15,
    "serving_summary": 1,
    "release_switch": 45,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), input_dir / f"{name}.parquet")
    return run_concurrently(
        {
            name: partial(query, spark, str(input_dir))
            for name, query in RUNNABLE_QUERIES.items()
        }
    )


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_query_on_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
