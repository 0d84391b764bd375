"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

import math
import re
import string
from random import Random

import pytest

from tests.llm.support import create_corpus_df, random_text
from tests.support import assert_same_rows, create_df, collect_rows
from touchline.llm import secret_scan
from touchline.llm.secret_scan import find_secrets, fit_randomness_model, redact_secrets

SAMPLES_SCHEMA = "value string, is_secret boolean"
HEX = "0123456789abcdef"
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs = create_corpus_df(
        spark,
        [
            *((doc_id, random_text(rng, 200, "bb")) for doc_id in range(30)),
            (30, None),
            (None, "no id"),
        ],
    )
    return fit_randomness_model(secret_scan.default_samples(docs))


def _reference_pattern_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def test_pattern_spans_match_reference_including_edge_case_rows(spark, model):
    rng = Random(2)
    fragments = [
        *"=: \"'\né😀",
        "token",
        "PassWd",
        "api_key=",
        "secret:",
        "toKen=",
        "AKIA",
        "EXAMPLE",
        "0123abcd",
        HEX,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    long_text = f"é token = {HEX} " * 5000
    rows = [
        *enumerate([*texts, None, "", "token=secret: abcdefghijklm", long_text]),
        (0, texts[0]),
        (None, HEX),
    ]
    actual = collect_rows(find_secrets(create_corpus_df(spark, rows), model))
    pattern_spans = [
        (doc_id, [span for span in spans if span["kind"] != "random"])
        for doc_id, spans in actual
    ]
    assert pattern_spans == [
        (doc_id, _reference_pattern_spans(text)) for doc_id, text in rows
    ]
    assert {span["kind"] for _, spans in pattern_spans for span in spans} == set(
        secret_scan.PATTERN_KINDS
    )


def test_detects_unseen_random_tokens_but_not_identifiers(spark, model):
    rng = Random(3)
    alphabets = [
        letters + string.digits
        for letters in (
            string.ascii_letters,
            string.ascii_lowercase,
            string.ascii_uppercase,
        )
    ]
    tokens = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 60
    ]
    identifiers = [
        "ConcurrentModificationException",
        "spark_sql_shuffle_partitions",
        "MAXIMUM_RETRY_ATTEMPTS_2024",
        "usr/local/share/applications",
        "internationalization",
        "well-known-and-often-quoted",
        "keitungschterachzwiger",
    ]
    actual = collect_rows(
        find_secrets(
            create_corpus_df(
                spark, enumerate(f"é {word}." for word in identifiers + tokens)
            ),
            model,
        ),
        "spans",
    )
    assert actual[: len(identifiers)] == [[]] * len(identifiers)
    full_token_spans = [
        [{"kind": "random", "start": 2, "end": 2 + len(token)}] for token in tokens
    ]
    assert sum(
        spans == expected
        for spans, expected in zip(actual[len(identifiers) :], full_token_spans)
    ) >= 0.97 * len(tokens)


def test_score_is_log_likelihood_ratio_of_markov_chains(spark):
    samples = create_df(
        spark,
        SAMPLES_SCHEMA,
        [("ab", True), ("ab", True), ("aa", False), (None, True), ("ab", None)],
    )
    ratio = fit_randomness_model(samples).log_likelihood_ratio(samples["value"])
    expected = math.log2((2.5 / 36) ** 2 / (1.5 / 35 * 0.5 / 35))
    assert samples.select(ratio).first()[0] == pytest.approx(expected, abs=0.002)


def test_redaction_merges_overlapping_spans_and_preserves_columns(spark, model):
    secret_text = f"😀 token: {HEX}.x and {HEX}\nq7ZxK2vB9wLmT4rYp8Jd0sNc"
    clean_rows = [(2, None), (3, ""), (None, "nothing to hide")]
    expected = [
        (1, "😀 [SECRET] and [SECRET]\n[SECRET]"),
        (4, "[SECRET]!"),
        *clean_rows,
    ]
    assert_same_rows(
        redact_secrets(
            create_corpus_df(spark, [(1, secret_text), (4, f"{HEX}!"), *clean_rows]),
            model,
        ),
        create_corpus_df(spark, expected),
    )


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, tiny_dir, model, capsys):
    redact_secrets(spark.read.parquet(f"{tiny_dir}/documents.parquet"), model).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained_model = fit_randomness_model(create_df(spark, SAMPLES_SCHEMA, []))
    assert find_secrets(create_corpus_df(spark, []), untrained_model).isEmpty()
    findings_df = find_secrets(
        create_corpus_df(spark, [(1, f"q7ZxK2vB9wLmT4rYp8Jd0sNc {HEX}")]),
        untrained_model,
    )
    assert collect_rows(findings_df, "spans.kind") == [["hex"]]
