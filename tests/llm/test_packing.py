"""Tests for bin completion (checked against exhaustive search) and sequence packing (against the source documents)."""

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    library_tokenizer,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_sorted
from touchline.llm import bin_completion, packing
from touchline.llm.bpe import load_vocabulary


@cache
def _optimal_bin_count(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    bin_counts = (
        (size > room)
        + _optimal_bin_count(
            sizes[:i] + sizes[i + 1 :],
            capacity,
            (capacity if size > room else room) - size,
        )
        for i, size in enumerate(sizes)
    )
    return min(bin_counts, default=0)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = Random(1), 0
    for _ in range(300):
        sizes = tuple(
            sorted(
                rng.randint(4, rng.choice([13, 13, 30]))
                for _ in range(rng.randint(0, 11))
            )
        )
        bins = bin_completion.pack_bins(sizes, 30)
        assert sorted(size for bin_items in bins for size in bin_items) == list(sizes)
        assert all(sum(bin_items) <= 30 for bin_items in bins)
        assert (
            bin_completion.bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == _optimal_bin_count(sizes, 30)
        )
        num_improved += len(bins) < len(bin_completion.best_fit_decreasing(sizes, 30))
    assert num_improved >= 3


def test_completions_are_ordered_fullest_first_and_dominance_is_detected():
    assert list(bin_completion.iter_bin_completions([1, 2, 2, 3, 6], 10)) == [
        [6, 3, 1],
        [6, 2, 2],
        [6, 3],
        [6, 2, 1],
        [6, 2],
        [6, 1],
        [6],
    ]
    assert not bin_completion.is_dominated([6, 2, 2], [1, 3], 10)
    assert bin_completion.is_dominated([6, 3], [1, 2, 2], 10)
    assert bin_completion.is_dominated([6, 2, 1], [3], 10)


def test_search_budget_includes_one_step_per_item():
    sizes = [5, 6, 6, 7, 8, 10, 10, 12, 13, 13, 13, 15]
    assert len(bin_completion.best_fit_decreasing(sizes, 30)) == 5
    assert len(bin_completion.pack_bins(sizes, 30, spare_steps=0)) == 4


def test_unbounded_search_is_optimal_where_bounded_search_is_not():
    rng = Random(4)
    instances = [
        tuple(sorted(rng.randint(22, 48) for _ in range(12))) for _ in range(400)
    ]
    unbounded_bin_counts = {
        sizes: len(bin_completion.pack_bins(sizes, 100, spare_steps=None))
        for sizes in instances
    }
    hard_instance = next(
        sizes
        for sizes in instances
        if len(bin_completion.pack_bins(sizes, 100, spare_steps=0))
        > unbounded_bin_counts[sizes]
    )
    assert unbounded_bin_counts[hard_instance] == _optimal_bin_count(hard_instance, 100)


def test_falls_back_to_best_fit_when_search_budget_is_exhausted():
    sizes = [2 * size for size in Random(2).choices(range(130, 260), k=900)]
    bins = bin_completion.pack_bins(sizes, 1001, spare_steps=0)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert len(bins) <= len(bin_completion.best_fit_decreasing(sizes, 1001))


def test_sequences_contain_every_token_exactly_once_including_edge_case_rows(spark):
    rng, capacity = Random(3), 64
    rows = [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(300)]
    rows += [
        rows[0],
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, " a" * 63),
        (303, " a" * 64),
        (304, " a" * 90_000),
    ]
    assigned_df = packing.assign_pieces_to_sequences(
        packing.tokenize_and_split(
            create_corpus_df(spark, rows), load_vocabulary(), capacity
        ),
        capacity,
        100,
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*library_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected[
                doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1
    sequences = dict(
        collect_rows(packing.assemble_sequences(assigned_df), "sequence_id", "ids")
    )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in assigned_df.collect()
    )
    assert actual == expected
    unused_capacity = [capacity - len(ids) // 4 for ids in sequences.values()]
    assert min(unused_capacity) >= 0
    assert sum(unused_capacity) < 12 * capacity


@pytest.mark.parametrize(
    ("lengths", "offsets"),
    [([], []), ([0, 4, 6, 10, 11, None], [None, 6, 0, 0, None, None])],
)
def test_pieces_with_invalid_length_are_unassigned_and_extra_columns_are_preserved(
    spark, lengths, offsets
):
    pieces_df = with_conflicting_columns(create_df(spark, "length int", zip(lengths)))
    assigned_df = packing.assign_pieces_to_sequences(pieces_df, capacity=10)
    assert assigned_df.columns == [*pieces_df.columns, "sequence_id"]
    assert collect_sorted(assigned_df, "length", "offset", "number") == [
        (*pair, "extra") for pair in zip(lengths, offsets)
    ]
