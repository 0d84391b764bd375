"""Test quality counts and the Kneser-Ney model against reference implementations. The junk text is synthetic."""

import math
import re
from collections import Counter, defaultdict
from functools import partial
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import create_corpus_df, random_text, split_words, words
from tests.support import assert_same_rows, collect_rows, collect_sorted
from touchline.llm import queries
from touchline.llm.arrays import factorize
from touchline.llm.kneser_ney import Alphabet
from touchline.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    drop_low_quality,
    word_symbols,
)
from touchline.llm.word_pairs import WORD_BITS, compute_bigram_bits
from touchline.sources.scratch import workspace


def _reference_counts(text):
    tokens = split_words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _tokenize_words(data):
    return re.findall(rb"[a-zA-Z0-9\x80-\xff]+|[^a-zA-Z0-9\x80-\xff\s]+", data)


def _extract_ngrams(text, order, tokenize):
    symbols = ["start"] * (order - 1) + tokenize((text or "").encode()) + ["end"]
    return [tuple(symbols[i : i + order]) for i in range(len(symbols) - order + 1)]


def _fit_reference_model(training_texts, order, by_words=False):
    """Fit a recursive interpolated modified Kneser-Ney model and return its per-word log perplexity function."""
    tokenize, n_symbols = (_tokenize_words, 2**24) if by_words else (list, 256)
    successors, discounts = defaultdict(dict), {}
    counts = Counter(
        ngram
        for text in training_texts
        for ngram in _extract_ngrams(text, order, tokenize)
    )
    for length in range(order, 0, -1):
        n = Counter(counts.values())
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1] + n[2]
                else 0
            )
            discounts[length, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in counts.items():
            successors[ngram[:-1]][ngram[-1]] = count, discounts[length, min(count, 3)]
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / n_symbols
        if ngram[:-1] not in successors:
            return lower_order_prob
        count, discount = successors[ngram[:-1]].get(ngram[-1], (0, 0))
        total_count, total_discount = map(sum, zip(*successors[ngram[:-1]].values()))
        return (count - discount + total_discount * lower_order_prob) / total_count

    def log_perplexity(text):
        bits = sum(
            -math.log2(probability(ngram))
            for ngram in _extract_ngrams(text, order, tokenize)
        )
        if by_words:
            return bits / len(_extract_ngrams(text, order, tokenize))
        return bits / (len(re.findall(b"[a-zA-Z0-9\x80-\xff]+", text.encode())) + 1)

    return log_perplexity


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    clean_rows = [
        (doc_id, random_text(rng, rng.randint(60, 200), lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 40)
    ]
    junk_texts = [
        " ".join("".join(rng.choices("qwxzjkfh0123456789", k=7)) for _ in range(80)),
        " ".join(word[:2] for word in words(rng, 80)),
        " ".join(
            word + rng.choice("#$%&*|~=") * rng.randint(1, 4) for word in words(rng, 80)
        ),
        "buy it now " * 40,
        random_text(rng, 49),
        "a b\r\n \n\n \na b\r\nä\xa0b\x0bc <#>\na b\na b\r",
        "",
        None,
    ]
    edge_cases = [
        clean_rows[0],
        (1, "the same id"),
        (None, random_text(rng, 90)),
        (90, random_text(rng, 90), None),
        (91, random_text(rng, 30_000)),
    ]
    return [
        (*row, "aa")[:3]
        for row in (*clean_rows, *enumerate(junk_texts, 100), *edge_cases)
    ]


@pytest.fixture(scope="module")
def verdicts(spark, rows):
    return assess_quality(create_corpus_df(spark, rows))


def test_counts_match_reference_including_edge_case_rows(rows, verdicts):
    assert Counter(collect_rows(verdicts, "doc_id", *COUNT_COLUMNS)) == Counter(
        (doc_id, *_reference_counts(text)) for doc_id, text, _ in rows
    )


def test_per_language_perplexity_band_rejects_junk_and_keeps_prose(verdicts):
    assert collect_sorted(verdicts.filter("base_failed"), "doc_id") == [
        1,
        103,
        104,
        105,
        106,
        107,
    ]
    base_passed_df = verdicts.filter("NOT base_failed")
    assert collect_sorted(
        base_passed_df.filter("log_perplexity > band_high"), "doc_id"
    ) == [100, 102]
    assert collect_sorted(
        base_passed_df.filter("log_perplexity < band_low"), "doc_id"
    ) == [101]
    assert collect_sorted(base_passed_df.filter("NOT kept"), "doc_id") == [
        100,
        101,
        102,
    ]
    assert base_passed_df.select("band_low").distinct().count() == 3


def test_in_sample_perplexity_matches_reference_model(rows, verdicts):
    texts = {doc_id: text for doc_id, text, lang in rows if lang == "bb"}
    reference_model = _fit_reference_model(texts.values(), QualityRules.order)
    actual = dict(collect_rows(verdicts, "doc_id", "log_perplexity"))
    assert [actual[doc_id] for doc_id in (3, 5, 7)] == pytest.approx(
        [reference_model(texts[doc_id]) for doc_id in (3, 5, 7)]
    )


def test_backoff_on_unseen_text_is_exact_when_model_exceeds_memory_limit(spark):
    rng = Random(2)
    trusted_texts = [random_text(rng, 30) for _ in range(12)] + ["", "é"]
    texts = [random_text(rng, 60), random_text(rng, 60, "bb"), "😀", ""]
    docs = create_corpus_df(
        spark, [*enumerate(texts), (4, random_text(rng, 60), "unknown")]
    )
    rules = QualityRules(order=3, grams_in_memory=40, bands={"aa": (1e9, 1e90)})
    actual = collect_sorted(
        assess_quality(docs, rules, create_corpus_df(spark, enumerate(trusted_texts))),
        "doc_id",
        "log_perplexity",
        "kept",
    )
    assert [row[1] for row in actual[:4]] == pytest.approx(
        list(map(_fit_reference_model(trusted_texts, 3), texts))
    )
    assert [row[2] for row in actual] == [False, True, False, False, True]
    assert actual[4][1] is None


def test_drop_low_quality_preserves_columns_and_filters_duplicate_ids_independently(
    spark, rows
):
    docs = create_corpus_df(spark, rows)
    assert_same_rows(
        drop_low_quality(docs),
        docs.filter("(doc_id < 100 OR doc_id IS NULL) AND text <> 'the same id'"),
    )


def test_verdicts_agree_with_unseen_quality_labels(spark, small_dir):
    base_passed_df = queries.quality_verdicts(spark, small_dir).filter(
        "NOT base_failed"
    )
    labelled_df = base_passed_df.join(
        queries.read_table(spark, small_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98


def test_shuffled_prose_has_higher_perplexity_than_ordered_prose(spark):
    rng = Random(5)
    stems = [stem for stem in words(rng, 300) if len(stem) > 3]

    def generate_sentence_words():
        for _ in range(20):
            noun, verb, adjective, object_noun = rng.choices(stems, k=4)
            preposition = rng.choice(["in", "by", "for"])
            yield from f"The {noun}er {verb}ed {preposition} a {adjective}al {object_noun}ment.".split()

    ordered = [list(generate_sentence_words()) for _ in range(200)]
    shuffled = [rng.sample(text, len(text)) for text in ordered[:5]]
    verdicts = assess_quality(
        create_corpus_df(spark, enumerate(map(" ".join, ordered + shuffled)))
    ).orderBy("doc_id")
    log_perplexities, kept_flags = zip(
        *collect_rows(verdicts, "word_log_perplexity", "kept")
    )
    assert min(log_perplexities[200:]) > max(log_perplexities[:200]) + 3
    assert kept_flags == (True,) * 200 + (False,) * 5


def test_long_words_are_encoded_by_shape_unless_whole_bytes_is_none():
    text = pa.array(["the The walked talked Talked walks, walks", None, "…"])

    def get_symbol_codes(whole_bytes):
        symbols, offsets = word_symbols(text, whole_bytes)
        assert offsets.tolist() == [0, 8, 8, 9]
        return factorize(symbols)[1].tolist()

    assert (get_symbol_codes(3), get_symbol_codes(None)) == (
        [0, 1, 2, 2, 3, 4, 5, 4, 6],
        [0, 1, 2, 3, 4, 5, 6, 5, 7],
    )


@pytest.mark.parametrize("has_trusted", [False, True])
def test_word_perplexity_matches_whole_word_reference_model(spark, has_trusted):
    rng = Random(7)
    texts = (
        [random_text(rng, 80) for _ in range(20)]
        + ["she walked home"] * 3
        + ["she talked home", "é, é", "", None]
    )
    training_texts = texts[5:23] if has_trusted else texts
    docs = create_corpus_df(
        spark, [*enumerate(texts), (len(texts), "she talked home", "bb")]
    )
    rules = QualityRules(order=2, cell_bytes=2000)
    verdicts = assess_quality(
        docs,
        rules,
        create_corpus_df(spark, enumerate(training_texts)) if has_trusted else None,
    )
    *actual, other_lang_score = collect_rows(
        verdicts.orderBy("doc_id"), "word_log_perplexity"
    )
    assert actual == pytest.approx(
        list(map(_fit_reference_model(training_texts, 2, by_words=True), texts))
    )
    assert actual[22] < actual[23]
    assert (other_lang_score is None) == has_trusted


def test_bigram_scoring_does_not_emit_a_row_per_document_and_cell(spark, monkeypatch):
    rng = Random(8)
    # Keep the vocabulary small to avoid 24-bit symbol collisions, which the reference model does not account for.
    vocabulary = words(rng, 300)
    texts = [" ".join(rng.choices(vocabulary, k=100)) for _ in range(200)]
    docs = create_corpus_df(spark, enumerate(texts)).coalesce(1)
    n_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def counting_map_in_arrow(rows, func, schema):
        return map_in_arrow(
            rows,
            lambda batches: (
                n_rows.add(len(batch)) or batch for batch in func(batches)
            ),
            schema,
        )

    monkeypatch.setattr(type(docs), "mapInArrow", counting_map_in_arrow)
    alphabet = Alphabet(WORD_BITS, partial(word_symbols, whole_bytes=None))
    with workspace(spark) as scratch:
        bits_df = compute_bigram_bits(
            docs,
            docs["doc_id"],
            alphabet,
            scratch,
            cell_bytes=sum(map(len, texts)) // 30,
        )
        actual = collect_rows(bits_df.orderBy("key").selectExpr("bits / n_predicted"))
    assert actual == pytest.approx(
        list(map(_fit_reference_model(texts, 2, by_words=True), texts))
    )
    assert 0 < n_rows.value < 2 * len(texts)


def test_empty_corpus_has_no_verdicts(spark):
    assert assess_quality(create_corpus_df(spark, [])).isEmpty()
