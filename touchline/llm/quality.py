"""Quality filtering: count-based heuristics for stubs and spam, plus two perplexity bands per language.

The first model is byte-level, but its perplexity is normalized per word, which penalizes non-word content.
Gibberish, menus and symbol runs therefore score above the band for prose, even when they are common in the corpus, and
repetitive filler scores below it. The second is a word bigram model, which distinguishes prose from the same words in
random order. Both models count and score texts within their existing partitions, so text is never shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    HASH_MULTIPLIER,
    factorize,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    utf8,
)
from touchline.llm.corpus import doc_id, map_batches, text, wrap_rows
from touchline.llm.kneser_ney import (
    BYTE_ALPHABET,
    SCORES_SCHEMA,
    Alphabet,
    FrequentNgrams,
    NgramModel,
    fit_ngram_model,
    language_key,
)
from touchline.llm.word_pairs import WORD_BITS, compute_bigram_bits
from touchline.llm.words import (
    find_words,
    hash_spans,
    is_alphanumeric,
    is_non_whitespace,
    hash_shingles,
)
from touchline.operators.core.relational import skew_aware_join
from touchline.sources.scratch import Workspace, materialize, workspace

Bands = Mapping[str, tuple[float, float]]

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_NGRAM_SIZE = 3
_BAND_COLUMNS = ("log_perplexity", "band_low", "band_high")
# Classes for the first byte of a long word: uppercase A-Z, digit, or other.
_INITIAL_CHAR_CLASS = np.uint8(
    [1 + bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for quality filtering.

    A language's band is derived from its log perplexity quartiles, unless ``bands`` gives explicit lower and upper
    perplexities. It extends ``spreads`` interquartile ranges below the first quartile and above the third. The range is
    floored at ``min_spread`` bits, so that normal texts are not rejected in languages with little data. ``word_bands``
    and ``min_word_spread`` are the equivalent settings for the word model.

    The word model uses whole words by default. To score grammar only, set ``whole_word_bytes``: longer words are then
    represented by the class of their first character and their last two bytes. ``grams_in_memory`` and ``cell_bytes``
    limit per-task memory for the byte model and the word model respectively, and do not affect results.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 4
    whole_word_bytes: int | None = None
    grams_in_memory: int = 1_000_000
    cell_bytes: int = 16 << 20
    spreads: float = 3.0
    min_spread: float = 1.0
    min_word_spread: float = 0.75
    bands: Bands = field(default_factory=dict)
    word_bands: Bands = field(default_factory=dict)


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, and two base-2 log perplexities with their bands.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in a trigram that occurs more than once in the
    text. A text fails the base rules if it has too few words or too many repeated words. It is kept if it passes them
    and both ``log_perplexity`` and ``word_log_perplexity`` are within the bands for its ``lang``.
    ``content_hash`` distinguishes rows that share an id.

    By default the models are trained on all of ``docs``, so a text in a script that no other text uses is effectively
    scored against itself. If ``trusted`` documents are given, the models are trained on those instead, and languages
    missing from them are checked against the base rules only.

    Null text is treated as empty and therefore fails the base rules. A null ``lang`` is treated as a separate language.
    Duplicate rows and rows with null ids each produce an output row, but duplicate texts count only once towards the
    bands. Extra columns are ignored, and empty input produces no rows.
    """
    training_df = docs if trusted is None else trusted
    word_columns = [f"word_{name}" for name in _BAND_COLUMNS]
    word_alphabet = Alphabet(
        WORD_BITS, partial(word_symbols, whole_bytes=rules.whole_word_bytes)
    )
    with workspace(docs.sparkSession) as scratch:
        byte_model = fit_ngram_model(
            training_df, scratch, BYTE_ALPHABET, rules.order, rules.grams_in_memory
        )
        scored_df = _score_with_byte_model(docs, byte_model, scratch)
        byte_scores_df = _with_bands(
            scored_df, rules.spreads, rules.min_spread, rules.bands
        )

        bigram_bits_df = compute_bigram_bits(
            docs, _content_hash(), word_alphabet, scratch, rules.cell_bytes, trusted
        )
        scored_df = scratch.store(_score_with_word_model(scored_df, bigram_bits_df))
        word_scores_df = _with_bands(
            scored_df, rules.spreads, rules.min_word_spread, rules.word_bands
        )
        word_scores_df = word_scores_df.select("content_hash", *_BAND_COLUMNS).toDF(
            "content_hash", *word_columns
        )

        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        result_df = skew_aware_join(
            byte_scores_df, word_scores_df, ["content_hash"]
        ).select(
            *("doc_id", *COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            (
                ~base_failed & _is_in_band(*_BAND_COLUMNS) & _is_in_band(*word_columns)
            ).alias("kept"),
            *(*_BAND_COLUMNS, *word_columns, "content_hash"),
        )
        return materialize(result_df)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    rejected_df = (
        assess_quality(docs, rules).filter("NOT kept").select("doc_id", "content_hash")
    )
    wrapped_df = wrap_rows(docs, doc_id(), _content_hash())
    return skew_aware_join(
        wrapped_df, rejected_df, rejected_df.columns, "left_anti", nulls_match=True
    ).select("row.*")


def word_symbols(
    batch: pa.Array, whole_bytes: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts for the word model: one symbol per alphanumeric run or run of other non-whitespace characters."""
    data, offsets = utf8(batch)
    char_classes = is_non_whitespace(data).astype(np.int8) + is_alphanumeric(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (char_classes > 0))
    ends = np.flatnonzero(is_boundary[1:] & (char_classes > 0)) + 1
    is_long = ends - starts > (
        len(data) if whole_bytes is None else max(whole_bytes, 1)
    )
    hash_starts = np.where(is_long, ends - 2, starts)
    hashes = (
        hash_spans(data, hash_starts, ends - hash_starts)
        + is_long * _INITIAL_CHAR_CLASS[data[starts]]
    )
    return (hashes % (2**WORD_BITS - 2)).astype(np.uint32), np.searchsorted(
        starts, offsets
    )


def _content_hash() -> Column:
    return xxhash64(language_key(), text()).alias("content_hash")


def _compute_text_metrics(
    docs: DataFrame, frequent_ngrams: FrequentNgrams
) -> DataFrame:
    """Compute the counts and the input to ``NgramModel.with_bits`` in a single pass over the text."""

    def compute_batch_metrics(batch: pa.RecordBatch) -> tuple:
        counts = *_compute_counts(batch["text"]), _count_terms(batch["text"])
        return (
            *batch.drop_columns("text").columns,
            *frequent_ngrams.score(batch["language"], batch["text"]),
            *counts,
        )

    input_df = docs.select(
        doc_id(), _content_hash(), col("lang").cast("string"), language_key(), text()
    )
    count_fields = "".join(f", {name} long" for name in (*COUNT_COLUMNS, "n_terms"))
    schema = f"doc_id long, content_hash long, lang string, language long, {SCORES_SCHEMA}{count_fields}"
    return map_batches(
        input_df, compute_batch_metrics, schema, size=1 << 20
    ).withColumn("row_no", monotonically_increasing_id())


def _score_with_byte_model(
    docs: DataFrame, model: NgramModel, scratch: Workspace
) -> DataFrame:
    metrics_df = scratch.store(_compute_text_metrics(docs, model.frequent))
    return scratch.replace(
        metrics_df,
        model.with_bits(metrics_df).select("*", _log_perplexity("n_terms + 1")),
    )


def _score_with_word_model(df: DataFrame, bigram_bits_df: DataFrame) -> DataFrame:
    """Return one scored row per distinct text. ``bigram_bits_df`` holds totals summed over each text's duplicates."""
    counts_df = df.groupBy("content_hash", "lang").count()
    scored_df = counts_df.join(
        bigram_bits_df.withColumnRenamed("key", "content_hash"), "content_hash", "left"
    )
    n_predicted = expr("n_predicted DIV count AS n_predicted")
    return scored_df.select(
        "content_hash", "lang", _log_perplexity("n_predicted"), n_predicted
    )


def _log_perplexity(n_words_expr: str) -> Column:
    # Round off floating-point differences caused by summation order, so duplicate texts get the same score.
    return expr(f"round(bits / ({n_words_expr}), 7) AS log_perplexity")


def _is_in_band(score_col: str, low_col: str, high_col: str) -> Column:
    return expr(f"({score_col} BETWEEN {low_col} AND {high_col}) IS NOT FALSE")


def _with_bands(
    scored_df: DataFrame, iqr_multiplier: float, min_iqr: float, overrides: Bands
) -> DataFrame:
    """Add the band limits for each ``lang``. Quartiles come from a histogram, which does not grow with the corpus."""
    binned_df = scored_df.filter("n_predicted > 1").selectExpr(
        "lang", "content_hash", "round(log_perplexity, 2) AS bits"
    )
    histogram_df = binned_df.distinct().groupBy("lang", "bits").count()
    quartiles_df = histogram_df.groupBy("lang").agg(
        percentile("bits", [0.25, 0.75], col("count")).alias("quartiles")
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    iqr = greatest(q3 - q1, lit(min_iqr))
    low = q1 - iqr_multiplier * iqr
    high = q3 + iqr_multiplier * iqr
    for lang, (override_low, override_high) in overrides.items():
        low = when(col("lang") == lang, math.log2(override_low)).otherwise(low)
        high = when(col("lang") == lang, math.log2(override_high)).otherwise(high)
    bands_df = quartiles_df.select(
        "lang", low.alias("band_low"), high.alias("band_high")
    )
    return skew_aware_join(scored_df, bands_df, ["lang"], nulls_match=True)


def _compute_counts(batch: pa.Array) -> tuple[np.ndarray, ...]:
    """Compute the ``COUNT_COLUMNS`` values for each text."""
    data, offsets = utf8(batch)
    non_whitespace = is_non_whitespace(data)
    words = find_words(data, offsets, non_whitespace)
    lines = find_words(data, offsets, data != ord("\n"))

    line_codes = _factorize_within_rows(lines.hashes, lines.offsets)
    is_duplicate_line = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )

    ngram_hashes, ngram_offsets = hash_shingles(words, _REPEAT_NGRAM_SIZE)
    ngram_codes = _factorize_within_rows(ngram_hashes, ngram_offsets)
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(ngram_offsets))[
        np.bincount(ngram_codes)[ngram_codes] > 1
    ]
    is_repeated_word = np.zeros(len(words.starts), bool)
    is_repeated_word[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return (
        np.diff(words.offsets),
        row_sums(non_whitespace & ((data & 0xC0) != 0x80), offsets),
        row_sums(_IS_SYMBOL[data], offsets),
        row_sums(is_duplicate_line & has_word, lines.offsets),
        row_sums(is_repeated_word, words.offsets),
    )


def _count_terms(batch: pa.Array) -> np.ndarray:
    """Count the alphanumeric runs in each text. This is the word count used to normalize perplexity."""
    data, offsets = utf8(batch)
    is_alnum = is_alphanumeric(data)
    prev_is_alnum = np.append(False, is_alnum)
    prev_is_alnum[offsets] = False
    return row_sums(is_alnum & ~prev_is_alnum[:-1], offsets)


def _factorize_within_rows(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign integer codes in order of first appearance. Equal values share a code only within the same row."""
    return factorize(
        hashes + offsets_to_row_indices(offsets).view(np.uint64) * HASH_MULTIPLIER
    )[1]
