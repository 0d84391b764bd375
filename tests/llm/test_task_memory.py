"""Tests that per-task memory usage stays bounded as the input grows. All texts and tokens are synthetic."""

import tracemalloc
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, repeat

import corpus_pipeline
from tests.llm.support import create_corpus_df, random_text
from tests.support import create_df, collect_rows, collect_sorted
from touchline.llm import bin_completion, passages, substring_dedup
from touchline.llm import corpus as batching
from touchline.llm.passages import BLOCK_SIZE, PassageRules
from touchline.sources.scratch import workspace

MB = 1 << 20


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate_passages, corpus_pipeline.pack_sequences]
)
def test_stage_sends_text_to_python_in_small_arrow_batches(
    spark, tmp_path, monkeypatch, capsys, stage
):
    rng = Random(1)
    passage = random_text(rng, 60)
    docs_df = create_corpus_df(
        spark, [(n, f"{rng.randbytes(10_000).hex()} {passage}") for n in range(200)]
    ).coalesce(1)
    bytes_sent = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs_df).mapInArrow

    def record_batch_size(batch):
        bytes_sent.add(batch.nbytes)
        oversized_batches.add(batch.nbytes > 2 * MB)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    result_df = stage(spark, docs_df, str(tmp_path))
    assert set(collect_sorted(result_df, "doc_id")) == set(range(200))
    assert bytes_sent.value > 200 * 20_000
    assert oversized_batches.value == 0
    result_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Arrow" in line and "text" in line
    ]


def test_map_batches_combines_small_input_batches(spark, monkeypatch):
    release_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(batching, "release_freed_memory", lambda: release_calls.add(1))
    df = spark.range(0, 5000, 1, 1).withColumn("text", repeat(lit("x"), 896))
    with workspace(spark):
        mapped_df = batching.map_batches(
            df,
            lambda batch: (batch["id"], [len(batch)] * len(batch)),
            "id long, n long",
        )
        ids, batch_sizes = zip(*collect_rows(mapped_df, "id", "n"))
    assert list(ids) == list(range(5000))
    assert set(batch_sizes[:4000]) == {2047}
    assert release_calls.value == 1


@pytest.mark.parametrize("lengths", [[], [3 * MB], [1000] * 5000])
def test_split_output_batch_limits_chunk_size_and_preserves_rows(lengths):
    batch = pa.record_batch(
        {
            "n": np.arange(len(lengths)),
            "text": pa.array(["x" * n for n in lengths], pa.string()),
        }
    )
    chunks = list(batching.split_output_batch(batch))
    assert pa.Table.from_batches(chunks, batch.schema) == pa.Table.from_batches([batch])
    assert all(chunk.nbytes <= MB or len(chunk) == 1 for chunk in chunks)


def test_near_duplicate_verification_uses_bounded_memory():
    rules, n_blocks = PassageRules(), 3000
    tokens = np.arange(rules.block_tokens, dtype="<i4")
    edited_tokens = np.where(np.isin(tokens, [40, 80]), -tokens, tokens)
    blocks, sources = (
        pa.array([token_ids.tobytes()] * n_blocks)
        for token_ids in (edited_tokens, tokens)
    )
    single_block_lengths, _ = passages.compare_blocks(
        blocks[:1], sources[:1], np.zeros(1, np.int64), rules
    )
    tracemalloc.start()
    try:
        lengths, _ = passages.compare_blocks(
            blocks, sources, np.zeros(n_blocks, np.int64), rules
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.count_nonzero(single_block_lengths) > 50
    assert (lengths == single_block_lengths).all()
    assert peak_bytes < 30 * MB


def test_dense_tiles_are_searched_in_small_batches(spark, monkeypatch):
    rules, n_tiles, n_copies = PassageRules(), 20, 100

    def make_members(tile):
        tokens = np.arange(
            1000 * tile, 1000 * tile + rules.block_tokens, dtype="<i4"
        ).tobytes()
        return [
            (tile, 0, tile, 0, -1, tokens),
            *((n_tiles + n, 0, tile, -1, 0, tokens) for n in range(n_copies)),
        ]

    oversized_batches = spark.sparkContext.accumulator(0)
    list_passages = passages.list_passages

    def spy_list_passages(*args):
        result = list_passages(*args)
        oversized_batches.add(len(result.line) > 200_000)
        return result

    monkeypatch.setattr(passages, "list_passages", spy_list_passages)
    member_schema = "doc_id: long, text_hash: long, block: int, open: long, citable: long, tokens: binary"
    tiles_df = create_df(
        spark,
        f"members array<struct<{member_schema}>>",
        [(make_members(tile),) for tile in range(n_tiles)],
    )
    counts_df = (
        substring_dedup._search_tiles(tiles_df.coalesce(1), rules)
        .groupBy("block", "source")
        .count()
    )
    assert collect_sorted(counts_df) == [
        (tile, tile, n_copies * BLOCK_SIZE) for tile in range(n_tiles)
    ]
    assert oversized_batches.value == 0


def test_bin_packing_uses_bounded_memory_for_full_pool():
    rng = Random(2)
    sizes = [rng.randint(60, 300) for _ in range(4096)]
    tracemalloc.start()
    try:
        bins = bin_completion.pack_bins(sizes, 2048)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) < len(bin_completion.best_fit_decreasing(sizes, 2048))
    assert peak_bytes < 10 * MB


def test_compact_subset_sum_table_yields_all_bin_completions():
    rng = Random(3)
    for _ in range(200):
        largest, *others = sorted(
            (rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True
        )
        candidates = {
            (largest, *subset)
            for n in range(len(others) + 1)
            for subset in combinations(others, n)
        }
        expected = sorted(
            ((sum(sizes), list(sizes)) for sizes in candidates if sum(sizes) <= 40),
            reverse=True,
        )
        assert list(
            bin_completion.iter_bin_completions([*reversed(others), largest], 40)
        ) == [sizes for _, sizes in expected]


def test_writing_and_reading_large_rows_retains_no_large_off_heap_buffers(spark):
    direct_pool_metric = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )
    random_text_expr = "array_join(transform(sequence(1, 8192), n -> sha2(concat(id, ' ', n), 256)), '') AS text"
    baseline_bytes = direct_pool_metric.getMetricValue(None)
    with workspace(spark) as scratch:
        stored_df = scratch.store(
            spark.range(0, 100, 1, 1).selectExpr(random_text_expr)
        )
        assert stored_df.agg(F.sum(octet_length("text"))).first()[0] == 50 * MB
    assert direct_pool_metric.getMetricValue(None) - baseline_bytes < 20 * MB
