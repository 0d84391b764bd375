"""Tests for embedding deduplication, comparing list decoding and duplicate groups with brute-force results."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import create_df, collect_sorted
from touchline.llm import queries
from touchline.llm.embedding_dedup import CapFilters, find_embedding_groups

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _collect_groups(spark, rows, **options):
    return collect_sorted(
        find_embedding_groups(
            with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows)),
            **options,
        )
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = CapFilters(books=2, codes=2)
    vectors = _l2_normalize(np.random.default_rng(1).standard_normal((30, 16)))
    codebooks = [filters.words(code, 16) for code in range(2)]
    directions = np.hstack(
        [
            (first[:, :, None] + second[:, None, :]).reshape(16, -1)
            for first, second in codebooks
        ]
    )
    expected = sorted(zip(*np.nonzero(vectors @ directions >= filters.threshold)))
    assert sorted(zip(*filters.decode(vectors))) == expected != []


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64, 384])
def test_pairs_at_similarity_threshold_share_a_filter(dimensions):
    first, noise = _l2_normalize(
        np.random.default_rng(2).standard_normal((2, 1000, dimensions))
    )
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * _l2_normalize(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    filters = CapFilters.tuned(10_000, 0.98, 0.9999)
    collisions = set(zip(*filters.decode(first))) & set(zip(*filters.decode(second)))
    assert len({row for row, _ in collisions}) >= 998


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((60, 32))[
        rng.choice(60, 400, p=[0.41] + [0.01] * 59)
    ]
    vectors = (centroids + 0.14 * rng.standard_normal(centroids.shape))[
        rng.integers(400, size=500)
    ]
    labels = rng.choice(2, 500, p=[0.8, 0.2])
    ids = rng.permutation(500)
    adjacency = (
        (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = sorted(
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )
    assert (
        _collect_groups(
            spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()), tile_size=40
        )
        == expected
    )


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (12, [3.0, 4.0], None),
        (13, [3.0, 4.0], None),
    ]
    rows += [(14, [3.0, 4.0, 0.0], 1), (15, [-3.0, -4.0], 1), (None, [3.0, 4.0], 1)]
    parallel_rows = [
        (20, [3.0, 4.0], 1),
        (20, [3.0, 4.0], 1),
        (21, [3e300, 4e300], 1),
        (22, [3e-300, 4e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(16)] + [
        (vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)
    ]
    assert _collect_groups(spark, rows + parallel_rows) == expected


def test_cosine_threshold_is_exact_and_inclusive(spark):
    axis = [1.0, 0.0, 0.0, 0.0]
    at_threshold = [49.0, 7.0, 7.0, 1.0]
    below_threshold = [49.0, 7.0, 7.0, 1.000001]
    rows = [(1, axis, 1), (2, at_threshold, 1), (3, axis, 2), (4, below_threshold, 2)]
    assert [component for _, _, component, _ in _collect_groups(spark, rows)] == [
        1,
        1,
        3,
        4,
    ]


def test_query_link_counts_match_brute_force(spark, medium_dir):
    ids, vectors, labels = map(
        np.array,
        zip(*collect_sorted(queries.read_table(spark, medium_dir, "embeddings"))),
    )
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    actual = collect_sorted(
        queries.embedding_duplicates(spark, medium_dir), "vec_id", "n_links"
    )
    assert actual == list(zip(ids, adjacency.sum(axis=1) - 1))


def test_empty_input_returns_no_groups(spark):
    assert _collect_groups(spark, []) == []
