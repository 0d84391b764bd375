"""Tests for reading large JSON and CSV files in byte ranges. Edge-case values and malformed files are synthetic."""

import csv
import gzip
import io
import json
import tracemalloc
from functools import partial
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_rows, count_shuffled_rows, collect_sorted
from touchline.schemas import INT, STRING, make_struct
from touchline.sources import files
from touchline.sources.byte_streams import (
    CSV,
    JSON_ARRAY,
    ByteRange,
    ParserState,
    iter_array_elements,
    csv_rows,
    summarize_range,
)

RECORD_SCHEMA = make_struct(name=STRING, goals=INT)
JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text(alphabet='[]{},""\\\\é'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", '"],', "\\"]), children),
    max_leaves=6,
)
property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def _split_into_ranges(content, syntax, range_bytes, chunk_bytes):
    """Yield a file's byte ranges, each with the parser state accumulated from the preceding range summaries."""
    state = ParserState()
    for start in range(0, len(content), range_bytes):
        byte_range = ByteRange(
            start,
            start + range_bytes if start + range_bytes < len(content) else None,
            state,
        )
        yield byte_range
        summary = summarize_range(
            pa.BufferReader(content), byte_range, syntax, chunk_bytes
        )[state.quoted]
        state = ParserState(summary.quoted, state.depth + summary.depth)


def _read_array_elements(content, range_bytes, chunk_bytes=99):
    for byte_range in _split_into_ranges(content, JSON_ARRAY, range_bytes, chunk_bytes):
        for elements in iter_array_elements(
            pa.BufferReader(content), chunk_bytes, byte_range
        ):
            yield from elements


def _generate_edge_case_rows(count):
    rng = Random(1)
    return [
        ("".join(rng.choices('ab,"\\\r\n[]{}é\0', k=rng.choice([1, 9, 9, 400]))), n)
        for n in range(count)
    ]


def _assert_only_ranges_are_shuffled(records_df):
    n_tasks = len(set(collect_rows(records_df.select(spark_partition_id()))))
    assert n_tasks > 20
    assert count_shuffled_rows(records_df) <= 3 * (n_tasks + 1)


@property_test_settings
@given(
    st.lists(JSON_VALUES, max_size=5),
    st.sampled_from(["", " \n", "\ufeff"]),
    st.integers(1, 25),
    st.integers(1, 9),
)
def test_json_array_elements_are_independent_of_range_boundaries(
    values, prefix, range_bytes, chunk_bytes
):
    content = f"{prefix}{json.dumps(values, ensure_ascii=False)}\n".encode()
    assert (
        list(map(json.loads, _read_array_elements(content, range_bytes, chunk_bytes)))
        == values
    )


@pytest.mark.parametrize(
    "text",
    ['{"a": [1, 2]}', "[1, 2", '[1, "2]', "[1], [2, 3]", "[1,]", "[1]]", " ", "1, [2]"],
)
def test_malformed_json_array_raises_for_any_range_size(text):
    for range_bytes in range(1, len(text) + 1):
        with pytest.raises((TypeError, ValueError)):
            list(map(json.loads, _read_array_elements(text.encode(), range_bytes)))


@property_test_settings
@example('5" studs,x\n"a\n""b"" c",y\n', "", 4, 3)
@given(
    st.text(alphabet='aé\0 ,,""\r\n\n', max_size=40),
    st.sampled_from(["", "\r\n\n", "\ufeff", "\ufeff\n"]),
    st.integers(1, 25),
    st.integers(1, 9),
)
def test_csv_rows_match_stdlib_parser_for_any_range_size(
    body, prefix, range_bytes, chunk_bytes
):
    # The last line closes any quote that is still open.
    text = f'"y",x,"other\nname"\n{body}\na"'
    expected = [
        (row + [""])[:2]
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if row
    ]
    content = (prefix + text).encode()
    read_range = partial(
        csv_rows,
        partial(pa.BufferReader, content),
        ["x", "absent", "y"],
        chunk_bytes=chunk_bytes,
    )
    tables = [
        table
        for byte_range in _split_into_ranges(content, CSV, range_bytes, chunk_bytes)
        for table in read_range(byte_range)
    ]
    actual = [row for table in tables for row in table.to_pylist()]
    assert actual == [
        {"x": x.encode() or None, "absent": None, "y": y.encode() or None}
        for y, x in expected
    ]


def test_reads_json_array_in_parallel_without_shuffling_records(spark, tmp_path):
    rows = _generate_edge_case_rows(3000)
    (tmp_path / "a.json").write_text(
        json.dumps([{"name": name, "goals": n, "more": [[{}], n]} for name, n in rows])
    )
    records_df = files.read_json_arrays(
        spark, str(tmp_path / "a.json"), RECORD_SCHEMA, range_bytes=30_011
    )
    assert collect_sorted(records_df, "name", "goals") == sorted(rows)
    _assert_only_ranges_are_shuffled(records_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_csv_with_unescaped_quotes_in_parallel(
    spark, tmp_path, line_end
):
    rows = [
        (name, n) if n % 50 else ('5" studs', n)
        for name, n in _generate_edge_case_rows(3000)
    ]
    lines = [
        f"{n},{name}" if n % 50 == 0 else '{},"{}"'.format(n, name.replace('"', '""'))
        for name, n in rows
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(["goals,name", *lines]).encode())
    records_df = files.read_csv_by_header(
        spark, str(tmp_path), RECORD_SCHEMA, range_bytes=17_011
    )
    assert collect_sorted(records_df) == sorted(rows)
    _assert_only_ranges_are_shuffled(records_df)


def test_reads_values_spanning_multiple_ranges(spark, tmp_path):
    rows = [("a", 1), ("],\n" * 300, 2), ("b,\n", 3), ("\n" * 200, 4)]
    (tmp_path / "a.csv").write_text(
        "name,goals\n" + "".join(f'"{name}",{n}\n' for name, n in rows)
    )
    (tmp_path / "a.json").write_text(
        json.dumps([{"name": name, "goals": n} for name, n in rows])
    )
    assert collect_sorted(
        files.read_csv_by_header(spark, str(tmp_path / "a.csv"), RECORD_SCHEMA, 90)
    ) == sorted(rows)
    assert collect_sorted(
        files.read_json_arrays(spark, str(tmp_path / "a.json"), RECORD_SCHEMA, 90),
        *RECORD_SCHEMA.names,
    ) == sorted(rows)


def test_reads_unsplittable_compressed_files_alongside_split_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"name,goals\n" + b"A,1\n" * 100))
    (tmp_path / "2.csv").write_bytes(b"goals,name\n" + b"2,B\xff\n" * 100)
    counts_df = (
        files.read_csv_by_header(spark, str(tmp_path), RECORD_SCHEMA, range_bytes=32)
        .groupBy("name", "goals")
        .count()
    )
    assert collect_sorted(counts_df) == [("A", 1, 100), ("B�", 2, 100)]


def test_csv_header_resolution_runs_no_jobs_during_planning(spark, tmp_path):
    for n in range(6):
        (tmp_path / f"{n}.csv").write_text(f"other{n},goals\nx,{n}")
    spark.sparkContext.setJobGroup("planning", "")
    records_df = files.read_csv_by_header(spark, str(tmp_path), RECORD_SCHEMA)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(records_df, "goals") == list(range(6))
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []


def test_truncated_json_array_raises_when_only_last_range_is_malformed(spark, tmp_path):
    (tmp_path / "bad.json").write_text(
        json.dumps([{"goals": n} for n in range(100)])[:-1]
    )
    with pytest.raises(
        PySparkException, match=r"Expected a JSON array of records in .*bad\.json"
    ):
        files.read_json_arrays(
            spark, str(tmp_path), RECORD_SCHEMA, range_bytes=300
        ).collect()


def test_splitting_array_of_many_small_records_uses_bounded_memory():
    stream = pa.BufferReader(
        b"[" + b",".join([b'{"name":"x","goals":1}'] * 400_000) + b"]"
    )
    tracemalloc.start()
    n_records = sum(map(len, iter_array_elements(stream)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 400_000
    assert peak_bytes < 30_000_000
