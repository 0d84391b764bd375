"""Tests for hard-negative mining, using a brute-force ranking of all rows per anchor as the reference."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted
from touchline.errors import ConfigurationError
from touchline.llm.hard_negatives import (
    MiningRules,
    mine_hard_negatives,
    pack_sort_keys,
    triplets,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def _collect_triplets(spark, rows, rules=MiningRules(), every=1, **options):
    df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, rows)
    ).withColumns({"vector": lit(1), "key": lit(1)})
    return collect_sorted(
        mine_hard_negatives(df, col("vec_id") % every == 0, rules, **options)
    )


def _reference_triplets(rows, rules=MiningRules(), every=1):
    rows = [
        (vec_id, [math.floor(rules.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    expected = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % every == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: rules.positives]:
            low, high = (
                rules.lowest_percent * positive_score,
                rules.highest_percent * positive_score,
            )
            candidates = [
                (vec_id, score)
                for score, vec_id, label in scored
                if label != anchor_label and low <= 100 * score <= high
            ]
            ranked = enumerate(candidates[: rules.negatives], 1)
            expected += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in ranked
            ]
    return sorted(expected)


def test_keys_sort_by_anchor_then_descending_score_then_id():
    values = [-(2**62), -256, -1, 0, 1, 255, 2**62]
    key_fields = [
        (anchor_id, score, vec_id)
        for anchor_id in values
        for score in values[::-1]
        for vec_id in values
    ]
    keys = pack_sort_keys(*np.array(key_fields).T).to_pylist()
    assert keys == sorted(set(keys))


def test_triplets_are_yielded_before_anchor_rows_are_exhausted():
    keys = pack_sort_keys(
        np.full(4, 7), np.array([100, 96, 95, 60]), np.array([1, 2, 3, 4])
    ).to_pylist()
    stream = iter(zip(keys, [True, False, False, False]))
    assert next(triplets(stream, MiningRules())) == (7, 1, 1, 3, 100, 95)
    assert len(list(stream)) == 1


@pytest.mark.parametrize("block_size", [2_000_000, 900])
def test_triplets_match_brute_force_ranking(spark, block_size):
    rng = Random(1)
    rows = [
        (
            vec_id,
            [rng.gauss(0, 0.3) for _ in range(8)],
            rng.choice([0, 0, 1, 2, vec_id]),
        )
        for vec_id in range(-200, 200)
    ]
    assert (
        _collect_triplets(spark, rows, every=3, block_size=block_size)
        == _reference_triplets(rows, every=3)
        != []
    )


@pytest.mark.parametrize(
    "rules", [MiningRules(scale=1), MiningRules(2, 4, 0, 100, scale=1)]
)
def test_handles_ties_and_non_positive_scores(spark, rules):
    rng = Random(2)
    rows = [
        (vec_id, [rng.randint(-1, 1) for _ in range(3)], rng.randrange(40))
        for vec_id in range(150)
    ]
    expected = _reference_triplets(rows, rules)
    assert any(
        score == 0 and negative_id < positive_id
        for _, positive_id, _, negative_id, score, _ in expected
    )
    assert _collect_triplets(spark, rows, rules) == expected


def test_invalid_rows_are_ignored_and_large_scores_stay_exact(spark):
    rng = Random(3)
    valid_rows = [
        (vec_id, [rng.uniform(1e6, 4e6) for _ in range(rng.randint(0, 4))], vec_id % 2)
        for vec_id in range(40)
    ]
    valid_rows.append((40, [1.5] * 20_000, 1))
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e300]]
    invalid_rows = [
        *[(50 + i, vector, 0) for i, vector in enumerate(invalid_vectors)],
        (60, [2e6], None),
        (None, [2e6], 0),
    ]
    assert (
        _collect_triplets(
            spark, [*valid_rows, *invalid_rows, valid_rows[1], (2, [3e6], 9)]
        )
        == _reference_triplets(valid_rows)
        != []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (3, [1.0], 0)], [(2, [1.0], 0), (4, [0.7], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert _collect_triplets(spark, rows, every=2) == []


def test_rejects_score_range_above_positive_score():
    with pytest.raises(ConfigurationError):
        MiningRules(highest_percent=101)
