"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.queries import NAMED_QUERIES, saved, sql
from touchline.sources.tables import INPUT_SCHEMAS

START_TIME = datetime(2026, 6, 1, tzinfo=UTC)

# All named queries, using the saved variant of a query where one exists.
RUNNABLE_QUERIES = {
    name: getattr(saved, name, query) for name, query in NAMED_QUERIES.items()
}


def create_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_log_row(
    event_type: str,
    entity_id: str,
    source: str = "sample",
    day: int = 0,
    text: str | None = None,
    **payload,
):
    """Build an event log row ingested ``day`` days after ``START_TIME``. ``text`` overrides the payload JSON."""
    return {
        "event_id": f"{source}:{event_type}:{entity_id}",
        "source_name": source,
        "event_type": event_type,
        "entity_type": event_type.partition("_")[0],
        "entity_id": entity_id,
        **{name: payload.get(name) for name in ("match_id", "team_id", "player_id")},
        "payload_json": json.dumps(payload, sort_keys=True) if text is None else text,
        "ingestion_timestamp": START_TIME + timedelta(days=day),
        "batch_id": f"batch-{day:03d}",
        "schema_version": "1.0",
        "is_valid": True,
    }


def make_team_row(
    team_id: str, name: str | None, source: str = "sample", day: int = 0, **payload
):
    return make_log_row(
        "TEAM_REGISTERED",
        team_id,
        source,
        day,
        team_id=team_id,
        team_name=name,
        **payload,
    )


def make_match_row(
    match_id: str,
    home: str,
    away: str,
    score: tuple | None = None,
    source="sample",
    day=0,
    **payload,
):
    """Build a match event, by default in group A of the 2026 CUP: finished if it has a score, otherwise scheduled."""
    fields = {
        "tournament_id": "CUP",
        "competition_year": 2026,
        "group_id": "A",
        **payload,
    }
    if score:
        fields |= {"home_score": score[0], "away_score": score[1]}
    event_type = "MATCH_FINISHED" if score else "MATCH_SCHEDULED"
    return make_log_row(
        event_type,
        match_id,
        source,
        day,
        match_id=match_id,
        home_team_id=home,
        away_team_id=away,
        **fields,
    )


def event_log(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, schemas.EVENT_LOG, rows)


def document(
    doc_id: int,
    source: str,
    kind: str,
    body: object,
    dataset: str = "cup",
    day: int = 0,
):
    """Build a landed document row. A non-string ``body`` is serialized as JSON."""
    return {
        "doc_id": doc_id,
        "source_name": source,
        "dataset": dataset,
        "doc_kind": kind,
        "file_path": f"{source}/{dataset}/{doc_id}/{kind}.json",
        "fetched_at": START_TIME + timedelta(days=day),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def create_documents_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_df(spark, schemas.LANDED_DOCUMENTS, rows)


def collect_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalar values for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [column.to_pylist() for column in table.columns]
    return values[0] if len(values) == 1 else list(zip(*values, strict=True))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``collect_rows``, then sort them with nulls last."""

    def nulls_last_key(row: object) -> list:
        return [
            (value is None, value)
            for value in (row if isinstance(row, tuple) else (row,))
        ]

    return sorted(collect_rows(df, *columns), key=nulls_last_key)


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB and return the result."""
    return run_statement(sql.load_statement(name), data_dir)


def run_statement(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(statement).to_arrow_table()


def run_concurrently(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run small queries concurrently, since each uses about one core. Failures are raised by ``Future.result()``."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda query: query().toArrow(), query)
            for name, query in queries.items()
        }


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute a query and return the name and metrics of every node in its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    node_metrics = []
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        name = node.nodeName()
        node_metrics.append(
            (
                name,
                {
                    key: metric.value()
                    for key, metric in as_java(node.metrics()).items()
                },
            )
        )
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        else:
            stack.extend(
                [node.plan()]
                if name.endswith("QueryStage")
                else as_java(node.children())
            )
    return node_metrics


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows decoded by a query's Parquet scans after pruning and data skipping."""
    return sum(
        metrics["numOutputRows"]
        for name, metrics in collect_plan_metrics(df)
        if name.startswith("Scan parquet")
    )


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(
        metrics["shuffleRecordsWritten"]
        for name, metrics in collect_plan_metrics(df)
        if name == "Exchange"
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates and ignoring row order."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    actual_counts = _count_rows(actual_table)
    expected_counts = _count_rows(expected_table)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (sorted(unexpected, key=str)[:3], sorted(missing, key=str)[:3]) == ([], [])


def _count_rows(table: pa.Table) -> Counter:
    return Counter(map(_to_hashable, table.to_pylist()))


def _to_hashable(value: object) -> object:
    if isinstance(value, dict | list):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return value
