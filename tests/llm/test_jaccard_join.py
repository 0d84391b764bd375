"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pytest

from tests.llm.support import (
    reference_connected_components,
    create_corpus_df,
    random_text,
    split_words,
    words,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted
from touchline.llm import jaccard_join, queries, sql
from touchline.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_groups,
    find_jaccard_pairs,
)


def _shingle_sets(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_words(text and text.encode().lower().decode())
        shingles[doc_id] = frozenset(
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        )
    return shingles


def _brute_force_similar_pairs(shingles, threshold):
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def _generate_near_duplicates():
    """Generate texts derived from one another by a few edits, so that many pairs fall close to any threshold."""
    rng, texts = Random(1), []
    for length in (4, 12, 25, 40, 60, 60, 90, 150):
        variants = [words(rng, length)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                position = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant[position : position + rng.randint(0, 2)] = rng.choices(
                    ["ka", "lo", "mi"], k=rng.randint(0, 2)
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    long_text = random_text(rng, 20_000)
    boundary_words = words(rng, 12)
    texts += [
        long_text,
        f"{long_text} more",
        " ".join(boundary_words),
        " ".join(boundary_words[:-1]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Ka",
        "kA\t",
        "ka lo",
        "lo ka",
        "É",
        "é",
        "ka ka ka",
        "ka ka ka ka ka ka",
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "similarity", "fragments"), [(3, 0.9, 8), (5, 0.8, 3), (1, 0.6, 1)]
)
def test_groups_match_brute_force(spark, width, similarity, fragments):
    texts = _generate_near_duplicates()
    docs = create_corpus_df(
        spark, [*texts.items(), *list(texts.items())[::9], (None, "ka lo")]
    )
    shingles = _shingle_sets(texts, width)
    expected = sorted(
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in reference_connected_components(
            shingles, _brute_force_similar_pairs(shingles, similarity)
        ).items()
    )
    assert (
        collect_sorted(find_jaccard_groups(docs, width, similarity, fragments))
        == expected
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)


def test_representative_pairs_cover_all_matches_between_distinct_shingle_sets(spark):
    texts = _generate_near_duplicates()
    shingles = _shingle_sets(texts, 5)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingles
                if shingles[other_id] == shingles[doc_id]
            )
            if shingles[doc_id]
            else doc_id
        )
        for doc_id in shingles
    }
    members, pairs = find_jaccard_pairs(create_corpus_df(spark, texts.items()))
    assert dict(collect_rows(members, "doc_id", "representative")) == representatives
    expected = _brute_force_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}, 0.8
    )
    assert collect_sorted(pairs) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]


def test_large_near_duplicate_group_is_connected_without_all_pairs_comparison(
    spark, monkeypatch
):
    base_words = words(Random(2), 200)
    candidate_counts = []
    texts = [
        " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]])
        for i in range(1000)
    ]
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    assert set(
        collect_rows(
            find_jaccard_groups(create_corpus_df(spark, enumerate(texts))),
            "component_id",
        )
    ) == {0}
    assert sum(candidate_counts) < 10 * len(texts)


def test_template_variants_below_threshold_are_pruned_before_verification(
    spark, monkeypatch
):
    rng = Random(5)
    candidate_counts = []
    original_links = jaccard_join._links
    template = words(rng, 300)
    substitutions = [
        dict.fromkeys(rng.sample(range(300), 5), f"name{i}") for i in range(300)
    ]
    texts = [
        " ".join(
            substitution.get(position, word) for position, word in enumerate(template)
        )
        for substitution in substitutions
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original_links(pairs, *args),
    )
    shingles = _shingle_sets(dict(enumerate(texts)), 5)
    groups = find_jaccard_groups(create_corpus_df(spark, enumerate(texts)))
    assert dict(
        collect_rows(groups, "doc_id", "component_id")
    ) == reference_connected_components(
        shingles, _brute_force_similar_pairs(shingles, 0.8)
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = random_text(Random(3), 100)
    other_text = random_text(Random(4), 100)
    expected_rows = [(1, text), (4, other_text), (5, None), (6, None), (None, text)]
    docs = create_corpus_df(
        spark, [(3, f"{text} more"), (2, text.upper()), *expected_rows, (4, other_text)]
    )
    assert_same_rows(drop_near_duplicates(docs), create_corpus_df(spark, expected_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(create_corpus_df(spark, [])).isEmpty()
