"""Tests for file readers and writers. Edge-case values and malformed files are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import create_df, collect_rows, collect_sorted
from touchline.errors import SourceError
from touchline.schemas import BOOLEAN, TIMESTAMP, INT, STRING, WHOLE_RECORD, make_struct
from touchline.sources import files, landing
from touchline.sources.byte_streams import iter_array_elements
from touchline.sources.raw import RawTables
from touchline.sources.tables import read_table

RECORD_SCHEMA = make_struct(name=STRING, goals=INT)
EDGE_CASE_STRINGS = [
    "NA",
    "null",
    "NaN",
    "1.0",
    " pad\t",
    '""',
    '"',
    "\\",
    '\\"',
    "a,b",
    "\r",
    "a\r\nb\n",
    "#x",
    "\0",
    "",
    None,
]
JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text(alphabet='[]{},"\\é'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", '"],', "\\"]), children),
    max_leaves=6,
)


def _write_tree(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@example(EDGE_CASE_STRINGS)
@example([])
@given(st.lists(st.text(alphabet='",\\\r\n \t#a\xa0😀', max_size=8), min_size=60))
def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, tmp_path_factory, texts
):
    schema = make_struct(
        first=STRING, number=INT, at=TIMESTAMP, flag=BOOLEAN, last=STRING
    )
    timestamp = datetime(2026, 3, 29, 1, 2, 3, 456789, tzinfo=UTC)
    path = str(tmp_path_factory.getbasetemp() / "export.csv")
    files.write_csv(
        create_df(
            spark,
            schema,
            [(text, n, timestamp, n > 1, text) for n, text in enumerate(texts)],
        ),
        path,
    )
    expected = [
        (text or None, n, timestamp, n > 1, text or None)
        for n, text in enumerate(texts)
    ]
    assert (
        collect_rows(files.read_csv_export(spark, path, schema).orderBy("number"))
        == expected
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    root = _write_tree(
        tmp_path,
        {
            "a.csv": 'goals,other,name\r\n2,x,"A ""B"""\r\nmany,y,NA\r\n',
            "b.csv": "name\nC\n",
        },
    )
    assert collect_sorted(
        files.read_csv_by_header(spark, f"{root}/a.csv", RECORD_SCHEMA)
    ) == [('A "B"', 2), ("NA", None)]
    assert collect_sorted(
        files.read_csv_by_header(spark, f"{root}/b.csv", RECORD_SCHEMA)
    ) == [("C", None)]
    missing_file_df = files.read_csv_by_header(spark, f"{root}/c.csv", RECORD_SCHEMA)
    assert (missing_file_df.schema, missing_file_df.count()) == (RECORD_SCHEMA, 0)


def test_reads_csv_part_files_with_different_column_orders(spark, tmp_path):
    contents = {
        "1.csv": "name,goals\nA,1\n",
        "part 2.csv": "goals,name\n2,B\n",
        "3.csv": "name,goals\nC,3",
        "4.csv": "",
    }
    assert collect_sorted(
        files.read_csv_by_header(spark, _write_tree(tmp_path, contents), RECORD_SCHEMA)
    ) == [*zip("ABC", (1, 2, 3))]


def test_read_table_supports_csv_input(spark, tmp_path):
    root = _write_tree(
        tmp_path, {"feed_fixtures.csv": "match_id,competition_year\nM-1,2026.0\nM-2,\n"}
    )
    fixtures_df = read_table(spark, root, "feed_fixtures")
    assert collect_sorted(fixtures_df, "match_id", "competition_year") == [
        ("M-1", 2026),
        ("M-2", None),
    ]
    with pytest.raises(SourceError, match="event_log"):
        read_table(spark, root, "event_log")


def test_json_arrays_are_read_with_declared_schema(spark, tmp_path):
    contents = {
        "a.json": '[\n {"name": "A", "goals": 2, "more": 1},\n {"goals": "-", "name": "B"}\n]',
        "b.json": "[]",
    }
    contents["c [1]%20.json"] = '[{"name": "C"}, 7]'
    records_df = files.read_json_arrays(
        spark, _write_tree(tmp_path / "a root", contents), RECORD_SCHEMA
    )
    assert collect_sorted(records_df, "name", "goals") == [
        ("A", 2),
        ("B", None),
        ("C", None),
        (None, None),
    ]
    assert collect_sorted(records_df.dropna(subset=WHOLE_RECORD), "name") == ["A", "B"]


def test_single_json_array_is_parsed_across_all_partitions(spark, tmp_path):
    root = _write_tree(
        tmp_path,
        {"a.json": json.dumps([{"name": "A", "goals": n} for n in range(1000)])},
    )
    range_bytes = (
        tmp_path / "a.json"
    ).stat().st_size // spark.sparkContext.defaultParallelism + 1
    records_df = files.read_json_arrays(
        spark, root, RECORD_SCHEMA, range_bytes
    ).selectExpr("goals", "spark_partition_id() AS task")
    goals, partition_ids = zip(*records_df.collect())
    assert sorted(goals) == list(range(1000))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, max_size=5), st.integers(1, 40))
def test_json_array_elements_are_independent_of_chunk_size(values, chunk_bytes):
    stream = pa.BufferReader(
        f" {json.dumps(values, ensure_ascii=False, indent=1)}\n".encode()
    )
    assert [
        json.loads(element)
        for batch in iter_array_elements(stream, chunk_bytes)
        for element in batch
    ] == values


def test_large_json_array_is_streamed_in_bounded_batches():
    stream = pa.BufferReader(json.dumps([{"name": "x" * 80}] * 10_000).encode())
    assert (
        max(sum(map(len, batch)) for batch in iter_array_elements(stream, 10_000))
        < 11_000
    )


@pytest.mark.parametrize(
    "text",
    ['{"name": "A"}', '[{"name": "A"}', "null", "[{}], [{}]", "[{},]", '[{"a" 1}]'],
)
def test_invalid_json_array_raises_error_with_file_name(spark, tmp_path, text):
    root = _write_tree(tmp_path, {"bad.json": text})
    with pytest.raises(
        PySparkException, match=r"Expected a JSON array of records in .*bad\.json"
    ):
        files.read_json_arrays(spark, root, RECORD_SCHEMA).collect()


def test_live_feed_is_required_and_other_sources_are_optional(spark, tmp_path):
    root = _write_tree(
        tmp_path, {"sample/teams.json": "[]", "sample/fixtures.json": "[]"}
    )
    with pytest.raises(SourceError, match="match_events.json"):
        RawTables.from_files(spark, root)
    raw_tables = RawTables.from_files(
        spark, _write_tree(tmp_path, {"sample/match_events.json": "[]"})
    )
    assert raw_tables.archive_matches.isEmpty()
    assert raw_tables.landed_documents.isEmpty()


def test_inventory_lists_all_csv_and_json_files_in_path_order(spark, tmp_path):
    contents = {
        "z.JSON": "é",
        "a/b/c/d/e/_no.csv": "",
        "a/.x [1]%20*.json": "{}",
        "a/t.json.tmp": "",
        "B.json/x": "",
    }
    assert collect_rows(
        landing.inventory(spark, _write_tree(tmp_path / "a root", contents))
    ) == [
        ("a/.x [1]%20*.json", "a", "json", 2),
        ("a/b/c/d/e/_no.csv", "a", "csv", 0),
        ("z.JSON", None, "json", 2),
    ]
    assert landing.inventory(spark, str(tmp_path / "missing")).isEmpty()


def test_infers_document_metadata_from_paths_without_manifest(spark, tmp_path):
    contents = {
        "api_football/cup/1/teams_raw.JSON": "",
        "api_football/cup/2/teams.json": "{}",
        "x/read me.txt": "Hi",
    }
    root = _write_tree(tmp_path, contents)
    documents_df = landing.read_documents(
        landing.infer_manifest_from_paths(spark, root), root
    ).orderBy("doc_id")
    assert collect_rows(documents_df, "source_name", "dataset", "doc_kind", "body") == [
        ("api_football", "cup", "teams", ""),
        ("api_football", "cup", "teams", "{}"),
        ("x", "", "other", "Hi"),
    ]


def test_read_documents_skips_missing_files_and_paths_outside_root(spark, tmp_path):
    _write_tree(tmp_path, {"outside.json": "{}", "root/inside.json": "\r\n[]"})
    paths = ["inside.json", "gone.json", "../outside.json"]
    manifest_df = create_df(
        spark, landing.MANIFEST_SCHEMA, [{"file_path": path} for path in paths]
    )
    assert collect_rows(
        landing.read_documents(manifest_df, str(tmp_path / "root")), "body"
    ) == ["\r\n[]"]
