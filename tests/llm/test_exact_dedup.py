"""Tests for exact deduplication: Golomb coding, fingerprint exchange, and groups against an in-memory reference."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from tests.llm.support import create_corpus_df, random_text
from tests.support import assert_same_rows, collect_rows, collect_sorted
from touchline.llm import exact_dedup, golomb, queries
from touchline.llm.exact_dedup import (
    answer_messages,
    build_fingerprint_messages,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from touchline.llm.sql import EXACT_DUPLICATES


def _reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, group in ids_by_text.items():
        keep_id = max((doc_id for doc_id in group if doc_id is not None), default=None)
        expected.update(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                sha256(text.encode()).hexdigest(),
            )
            for doc_id in group
        )
    return expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 20) | st.integers(0, 2**62), max_size=40))
def test_golomb_encoding_round_trips(values):
    values.sort()
    assert (
        golomb.decode(golomb.encode(np.array(values, np.int64)), len(values)).tolist()
        == values
    )


def test_golomb_encoded_hashes_have_near_optimal_size():
    values = np.sort(np.random.default_rng(1).integers(100_000 << 10, size=100_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_owners_flag_duplicate_fingerprints_and_partitions_send_at_most_two_copies():
    messages = build_fingerprint_messages(
        0, np.array([7, 25, 3, *[21] * 1000]), 10
    ) + build_fingerprint_messages(1, np.array([8, 7]), 10)
    assert [message[:3] for message in messages] == [(0, 0, 2), (0, 2, 3), (1, 0, 2)]

    def get_reply_bitmaps(owner):
        rows = [
            dict(zip(["sender", "owner", "count", "code"], message))
            for message in messages
            if message[1] == owner
        ]
        return [
            f"{bitmap[0]:08b}"
            for bitmap in answer_messages(pa.Table.from_pylist(rows))[
                "bitmap"
            ].to_pylist()
        ]

    assert (get_reply_bitmaps(0), get_reply_bitmaps(2)) == (
        ["01000000", "10000000"],
        ["11000000"],
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"spare_bits": 0, "owner_size": 7}],
    ids=["default", "many collisions"],
)
def test_duplicate_groups_match_reference(spark, options):
    rng = Random(1)
    long_text = random_text(rng, 300_000)
    short_texts = [random_text(rng, 3) for _ in range(150)]
    edge_cases = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "e\u0301",
        "\0",
        long_text,
        long_text,
        f"{long_text}.",
        None,
    ]
    texts = [*rng.choices(short_texts, k=400), *["one hot text"] * 250, *edge_cases]
    rows = [
        *zip(rng.sample(range(-300, 900), len(texts)), texts),
        *[(2**62, "twice"), (None, "no id")] * 2,
    ]
    rows += [(None, "a"), (2**62, "another text under that id")]
    result = find_duplicate_groups(
        create_corpus_df(spark, rows).repartition(9), **options
    )
    assert Counter(collect_rows(result)) == _reference_duplicate_groups(rows)


def test_shuffles_only_duplicate_texts_and_few_false_positives(spark, monkeypatch):
    shuffled_counts = []
    original_verify = exact_dedup._verify

    def verify_spy(screened_df):
        shuffled_counts.append(screened_df.dropna(subset="text").count())
        return original_verify(screened_df)

    monkeypatch.setattr(exact_dedup, "_verify", verify_spy)
    docs = spark.range(20_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(id % 19900) AS text"
    )
    assert (
        find_duplicate_groups(docs, owner_size=3000).filter("NOT kept").count() == 100
    )
    assert 200 <= shuffled_counts[0] < 260


def test_handles_empty_partitions_and_empty_input(spark):
    assert collect_sorted(
        find_duplicate_groups(
            create_corpus_df(spark, [(1, "a"), (2, "a")]).repartition(5)
        ),
        "keep_id",
    ) == [2, 2]
    empty_df = find_duplicate_groups(create_corpus_df(spark, []))
    assert (empty_df.count(), empty_df.columns) == (
        0,
        ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_normalized_text(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, "Ka"),
            (2, "ka"),
            (2, "ka"),
            (3, ""),
            (4, None),
            (None, "lo"),
            (None, "lo"),
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs, lower),
        create_corpus_df(spark, [(2, "ka"), (4, None), (None, "lo")]),
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        assert_same_rows(
            queries.exact_duplicates(spark, small_dir),
            conn.sql(EXACT_DUPLICATES).to_arrow_table(),
        )
