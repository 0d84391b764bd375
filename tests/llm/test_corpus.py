"""Tests for word splitting, shingle hashing, batching and training-data sampling."""

import subprocess
import sys
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, xxhash64

from tests.llm.support import create_corpus_df, split_words
from tests.support import collect_sorted
from touchline.llm.corpus import stratified_sample, prefilter_by_ids, iter_batch_slices
from touchline.llm.hard_negatives import MiningRules
from touchline.llm.periodic_runs import RunRules
from touchline.llm.words import lowercase_words, hash_shingles


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(alphabet="aaaaaaAbé\0 \n\xa0", max_size=60), max_size=6
    ),
    st.integers(1, 3),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, offsets = hash_shingles(
        lowercase_words(pa.array(["sliced off", *texts], pa.string())[1:]),
        width,
        keep_short=True,
    )
    pairs = set()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        words = split_words(text and text.replace("A", "a"))
        shingles = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(shingles, hashes[start:end].tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({shingle_hash for _, shingle_hash in pairs})
    )


def test_batches_are_size_bounded_and_preserve_all_rows():
    column = pa.array(
        ["x" * 400, None, "x" * 5000, "", "x" * 400, "x" * 400, "x" * 400]
    )
    batches = [
        column[batch_slice].to_pylist()
        for batch_slice in iter_batch_slices(column, 1000)
    ]
    assert sum(batches, []) == column.to_pylist()
    assert all(sum(len(text or "") for text in batch[1:]) <= 1000 for batch in batches)


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = create_corpus_df(
        spark,
        [
            (i, f"text {i:04d}", "rare" if i % 20 == 0 else "common")
            for i in range(1000)
        ],
    )
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = collect_sorted(
        stratified_sample(docs, labels, 60, 10_000), "label", "doc_id"
    )
    assert len(sample) == 60
    assert 20 < sum(label == "rare" for label, _ in sample) < 40
    size_limited_sample = collect_sorted(
        stratified_sample(docs.repartition(5), labels, 60, 9 * 25), "label", "doc_id"
    )
    assert len(size_limited_sample) == 25
    assert set(size_limited_sample) < set(sample)


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_python_udf(
    spark, capsys
):
    df = spark.range(20_000).select(xxhash64("id").alias("doc_id"), "id")
    filtered_df = prefilter_by_ids(df, df.filter("id < 100"))
    assert collect_sorted(filtered_df, "id")[:100] == list(range(100))
    assert filtered_df.count() < 1000
    filtered_df.explain()
    assert "Arrow" not in capsys.readouterr().out


def test_rules_unpickle_on_executor_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['touchline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps([MiningRules(), RunRules()]),
        check=True,
    )
