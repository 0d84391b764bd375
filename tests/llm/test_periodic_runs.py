"""Test periodic run detection against a brute-force scan of every lag. The repetitive texts are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    remove_repeated_words,
    find_runs_brute_force,
    split_words,
    words,
)
from tests.support import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.llm.arrays import lengths_to_offsets
from touchline.llm.periodic_runs import (
    RunRules,
    collapse_runs,
    find_minimizers,
    find_periodic_runs,
    find_runs_in_batch,
)


def _assert_all_runs_are_found(texts, rules=RunRules()):
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    starts, ends, periods = find_runs_in_batch(
        np.array(sum(texts, []), np.int32), offsets, rules
    )
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in find_runs_brute_force(
            text, rules.min_words, rules.min_repeats
        )
    ]
    assert list(zip(starts, ends - starts, periods)) == expected
    return expected


def _generate_nested_repeats(rng, depth, vocab_size):
    if not depth:
        return [rng.randrange(vocab_size) for _ in range(rng.randint(0, 9))]
    unit = _generate_nested_repeats(
        rng, depth - 1, vocab_size
    ) + _generate_nested_repeats(rng, 0, vocab_size)
    return (
        _generate_nested_repeats(rng, 0, vocab_size)
        + (unit * 6)[: int(len(unit) * rng.uniform(2.8, 5.5))]
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 5), min_size=8, max_size=40), st.sampled_from([1, 2, 8]))
def test_minimizers_are_leftmost_minimum_of_each_window(values, window):
    expected = {
        values.index(min(values[i : i + window]), i)
        for i in range(len(values) - window + 1)
    }
    assert find_minimizers(
        np.array(values, np.uint64) << 32, window
    ).tolist() == sorted(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 1), max_size=40), max_size=4))
def test_finds_runs_in_short_texts_with_binary_vocabulary(texts):
    _assert_all_runs_are_found(texts)


@pytest.mark.parametrize("rules", [RunRules(), RunRules(10, 3), RunRules(2, 5)])
@pytest.mark.parametrize("letters", [2, 3, 1000])
def test_finds_nested_runs(rules, letters):
    rng = Random(letters)
    assert _assert_all_runs_are_found(
        [_generate_nested_repeats(rng, n % 5, letters) for n in range(60)], rules
    )


@pytest.mark.parametrize(
    "period", [1, 2, 15, 16, 17, 31, 32, 33, 63, 64, 127, 128, 700]
)
def test_run_requires_four_full_periods(period):
    run = (list(range(period)) * 6)[: max(6, 4 * period)]
    texts = [run, run[:-1], run[1:], [9000, *run], [*run, 9000], [9001, *run, 9002]]
    assert len(_assert_all_runs_are_found(texts)) == 4


def test_fibonacci_and_thue_morse_sequences_match_brute_force():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 3000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [n.bit_count() % 2 for n in range(2048)]
    _assert_all_runs_are_found(
        [fibonacci, thue_morse, thue_morse * 4, fibonacci[:233] * 5]
    )
    _assert_all_runs_are_found([fibonacci], RunRules(min_repeats=3))


def test_handles_edge_case_rows_and_very_long_run(spark):
    rng = Random(1)
    page = [f"{word}{n}" for n, word in enumerate(words(rng, 60_000))]
    repetitive_texts = [
        " ".join(map(str, _generate_nested_repeats(rng, 3, 4))) for _ in range(20)
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "ka Ka ka ka ka ka",
        "é\xa0é " * 7,
        "\n a\v b\fa b\r\na b a  b a\t",
        *repetitive_texts,
    ]
    rows = [
        *enumerate(edge_cases),
        (4, edge_cases[4]),
        (None, edge_cases[5]),
        (99, " ".join(["start", *page * 4, "end"])),
    ]
    *actual, long_row = find_periodic_runs(create_corpus_df(spark, rows)).collect()
    for row, (doc_id, text) in zip(actual, rows[:-1], strict=True):
        runs = find_runs_brute_force(split_words(text))
        assert (row.doc_id, row.n_words, list(map(tuple, row.runs))) == (
            doc_id,
            len(split_words(text)),
            runs,
        )
        assert split_words(row.text) == remove_repeated_words(split_words(text), runs)
    assert (list(map(tuple, long_row.runs)), long_row.text) == (
        [(1, 240_000, 60_000)],
        " ".join(["start", *page, "end"]),
    )


def test_collapse_runs_preserves_columns_and_surrounding_whitespace(spark):
    docs = create_corpus_df(
        spark,
        [
            (1, f"Title\n\n{'buy  now ' * 9}buy\nBye"),
            (2, None),
            (3, ""),
            (None, "no  loop"),
        ],
    )
    expected = create_corpus_df(
        spark, [(1, "Title\n\nbuy  now\nBye"), (2, None), (3, ""), (None, "no  loop")]
    )
    assert_same_rows(collapse_runs(docs), expected)


def test_empty_corpus_has_no_runs(spark):
    assert find_periodic_runs(create_corpus_df(spark, [])).isEmpty()


def test_rejects_min_repeats_of_two():
    with pytest.raises(ConfigurationError):
        RunRules(min_repeats=2)
