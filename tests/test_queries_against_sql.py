"""Compare each query that has a SQL equivalent with its reference SQL, on regular and adversarial datasets."""

from functools import partial

import pytest

from tests.support import (
    RUNNABLE_QUERIES,
    assert_same_rows,
    run_concurrently,
    run_named_sql,
)
from touchline.queries import NAMED_QUERIES, quality, sql

QUERIES_WITH_SQL = sorted(set(NAMED_QUERIES) & set(sql.names()))


@pytest.fixture(scope="module", params=["small_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_concurrently(
        {
            name: partial(RUNNABLE_QUERIES[name], spark, data_dir)
            for name in QUERIES_WITH_SQL
        }
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_named_sql(name, data_dir))


def test_quality_report_violation_counts_match_reference_sql(spark, data_dir):
    assert_same_rows(
        quality.quality_report(spark, data_dir).drop("detail"),
        run_named_sql("check_verdicts", data_dir),
    )
