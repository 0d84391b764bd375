"""Test the core operators against brute-force reference implementations."""

from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_rows, collect_sorted
from touchline.operators.core import running
from touchline.operators.core.edit_distance import candidate_pairs, find_similar_pairs
from touchline.operators.core.graphs import connected_components, shortest_paths
from touchline.operators.core.relational import (
    combine_counts,
    salted_join,
    first_per_key,
    skew_aware_join,
    repeat_rows,
    union_all,
)
from touchline.session import session_settings


def test_first_per_key_keeps_one_complete_row_per_key_including_null(spark):
    df = create_df(
        spark,
        "key string, n int, note string",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")] * 2,
    )
    assert collect_sorted(first_per_key(df, ["key"], "n")) == [
        ("a", 1, None),
        (None, 5, "y"),
    ]


def test_skew_aware_join_matches_null_keys_only_when_enabled(spark):
    left_df = create_df(spark, "key string", [("a",), (None,)])
    right_df = create_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert collect_sorted(skew_aware_join(left_df, right_df, ["key"])) == [
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted(
        skew_aware_join(left_df, right_df, ["key"], nulls_match=True)
    ) == [("a", 1), (None, 2)]
    assert collect_sorted(skew_aware_join(left_df, right_df, ["key"], "left_anti")) == [
        None
    ]


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    teams = [("large", n) for n in range(25)] + [("small", 1), ("idle", 1), (None, 1)]
    days = [(key, day) for key in ("large", "small", "empty", None) for day in range(3)]
    input_dfs = create_df(spark, "key string, team int", teams), create_df(
        spark, "key string, day int", days
    )
    expected = [(key, team, day) for key, team in teams[:26] for day in range(3)]
    assert collect_sorted(salted_join(*input_dfs, ["key"], piece_size=4)) == expected


def test_repeat_rows_across_chunk_boundaries(spark):
    repeat_counts = [0, 1, 3, 4, 7]
    repeated_df = repeat_rows(
        create_df(spark, "n long", zip(repeat_counts)), col("n"), chunk_size=3
    )
    assert collect_sorted(repeated_df) == [n for n in repeat_counts for _ in range(n)]


def test_union_all_and_combine_counts_preserve_column_order(spark):
    dfs = [
        create_df(spark, f"key string, {name} long", [(key, 1)])
        for key, name in zip("xxyxy", "abcda", strict=True)
    ]
    assert union_all(dfs).columns == ["key", "a", "b", "c", "d"]
    assert collect_sorted(combine_counts(dfs, ["key"])) == [
        ("x", 1, 1, 0, 1),
        ("y", 1, 0, 1, 0),
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_carry_across_partition_boundaries(spark, include_current):
    rng = Random(1)
    keys = [None] * 9 + ["a"] + ["hot"] * 90 + ["x", "y", "y"] + ["z"] * 12
    rows = [(key, n, rng.randint(-1, 14)) for n, key in enumerate(keys)]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        history = []
        for _, n, amount in group:
            history.append(amount)
            frame = history if include_current else history[:-1]
            streak = next(
                (offset for offset, value in enumerate(reversed(frame)) if value <= 0),
                len(frame),
            )
            expected.append(
                (n, sum(frame), min(frame, default=None), frame[-5:], streak)
            )

    aggregates = {
        "total": running.total(col("amount")),
        "least": running.running_min("amount"),
        "latest": running.last_n("amount", 5),
        "streak": running.streak(col("amount") > 0),
    }
    unordered_df = create_df(
        spark, "key string, n int, amount int", rng.sample(rows, len(rows))
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partitions_conf):
        result_df = running.with_running(
            unordered_df, ["key"], ["n"], aggregates, include_current=include_current
        )
        assert collect_sorted(result_df, "n", *aggregates) == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = Random(2).sample(range(1000, 1120), 120)
    star_edges = [(500, leaf) for leaf in range(400, 460)]
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    edges_df = create_df(
        spark,
        "a int, b int",
        [*zip(chain_nodes, chain_nodes[1:], strict=False), *star_edges, *cycle_edges],
    )
    components = [chain_nodes, [500, *range(400, 460)], [1, 2, 3]]
    expected = sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )
    assert collect_sorted(connected_components(edges_df)) == expected


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    rng = Random(3)
    edges = [("chain", n, n + 1) for n in range(18)]
    edges += [("tangle", rng.randrange(14), rng.randrange(14)) for _ in range(24)]
    expected = []
    for graph, start in {edge[:2] for edge in edges}:
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {
                dst for name, src, dst in edges if name == graph and src in frontier
            }
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(graph, start, end, distance) for end in frontier]
    paths_df = shortest_paths(
        create_df(spark, "graph string, start int, end int", edges), ["graph"]
    )
    assert collect_sorted(paths_df) == sorted(expected)


def _edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current_row = [i]
        for j, b in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (a != b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_find_similar_pairs_returns_all_pairs_for_any_string_length(spark):
    rng = Random(4)
    alphabet = "abc é😀"
    texts = set()
    for length in [*range(24), 45, 130]:
        original = "".join(rng.choices(alphabet, k=length))
        for n_edits in (0, 1, 1, 2, 2, 2, 2, 2, 3):
            text = original
            for _ in range(n_edits):
                pos = rng.randint(0, len(text))
                text = (
                    text[:pos]
                    + rng.choice(["", rng.choice(alphabet)])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.add(text)
    candidates = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance)
        for a, b in candidates
        if (distance := _edit_distance(a, b)) <= 2
    ]
    assert (
        sorted(
            collect_rows(
                find_similar_pairs(create_df(spark, "text string", zip(texts)))
            )
        )
        == expected
    )


def test_long_common_suffix_does_not_cause_all_pairs_comparison(spark):
    rng = Random(5)
    prefixes = sorted(
        {
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 5)))
            for _ in range(700)
        }
    )
    names_df = create_df(
        spark,
        "text string",
        [
            (f"{prefix} athletic and sporting club of the old harbour",)
            for prefix in prefixes
        ],
    )
    expected = [
        (a, b, distance)
        for a, b in combinations(prefixes, 2)
        if (distance := _edit_distance(a, b)) <= 2
    ]
    assert (
        sorted(
            (a.split()[0], b.split()[0], distance)
            for a, b, distance in collect_rows(find_similar_pairs(names_df))
        )
        == expected
    )
    assert candidate_pairs(names_df).filter(
        "text < other"
    ).distinct().count() < 3 * len(expected)
