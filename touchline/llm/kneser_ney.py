"""Per-language interpolated modified Kneser-Ney models over the bytes or words of a corpus.

Spark counts every n-gram of every text and derives continuation counts, discounts, probabilities and back-off weights
with aggregations and joins. No n-gram is pruned.

Probabilities and back-off weights are then collapsed into one ``gain`` per n-gram, following Heafield, Koehn and Lavie,
"Language Model Rest Costs and Space-Efficient Storage" (2012). The log probability of a text is the sum of the gains
of all its n-grams that are in the model, plus a constant per symbol and one per text. The sum can be computed in parts,
so the model never has to fit in memory: tasks look up the most frequent n-grams in sorted hash arrays, and the few
misses are resolved by a join with the stored table of rare n-grams.

An n-gram is encoded as an integer: a leading 1 bit, then its symbols from oldest to newest.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from touchline.errors import ConfigurationError
from touchline.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    utf8,
)
from touchline.llm.corpus import map_batches, text
from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.sources.scratch import Workspace

SCORES_SCHEMA = (
    "n_predicted long, gains double, missed array<struct<hash: long, times: int>>"
)
_EMPTY_NGRAM = 1
NGRAM_BITS = 48
_SPARK_HASH_SEED = 42
# The five primes of the XXH64 hash.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


class Alphabet(NamedTuple):
    """A symbol encoding. ``read`` returns the symbols of a batch of texts, each ``bits`` wide, and their offsets.

    The two highest values are reserved: one pads the context before a text, and the other is the end-of-text symbol.
    """

    bits: int
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


BYTE_ALPHABET = Alphabet(8, utf8)


class FrequentNgrams(NamedTuple):
    """Sorted n-gram hashes, each with the total gain of the n-gram and all its suffixes."""

    alphabet: Alphabet
    order: int
    hashes: np.ndarray
    totals: np.ndarray

    def score(
        self, languages: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return ``SCORES_SCHEMA`` per text: symbol count including end-of-text, in-memory gains and lookup misses."""
        language_seeds, tagged_ngrams, offsets = extract_tagged_ngrams(
            languages, texts, self.alphabet, self.order
        )
        tagged_ngrams, codes = factorize(tagged_ngrams)
        totals = np.zeros(len(tagged_ngrams))
        pending = np.arange(len(tagged_ngrams))
        missed = np.empty((len(tagged_ngrams), self.order), np.int64)
        n_missed = np.zeros(len(tagged_ngrams), np.int8)
        for step, length in enumerate(range(self.order, 0, -1)):
            suffixes = _ngram_suffix_array(
                tagged_ngrams[pending], self.alphabet.bits * length
            )
            hashes = _xxhash64(
                suffixes, language_seeds[tagged_ngrams[pending] >> NGRAM_BITS]
            )
            indices = np.searchsorted(self.hashes, hashes)
            found = indices < len(self.hashes)
            found[found] = self.hashes[indices[found]] == hashes[found]
            totals[pending[found]] = self.totals[indices[found]]
            pending = pending[~found]
            missed[pending, step], n_missed[pending] = hashes[~found], step + 1

        positions = np.flatnonzero(n_missed[codes])
        pair_keys = (np.searchsorted(offsets, positions, side="right") - 1) * len(
            tagged_ngrams
        ) + codes[positions]
        pair_keys, occurrences = np.unique(pair_keys, return_counts=True)
        row_index, ngram_index = np.divmod(pair_keys, len(tagged_ngrams))
        miss_counts = n_missed[ngram_index]
        columns = [
            missed.ravel()[concat_ranges(ngram_index * self.order, miss_counts)],
            np.repeat(occurrences, miss_counts).astype(np.int32),
        ]
        row_offsets = lengths_to_offsets(miss_counts)[
            np.searchsorted(row_index, np.arange(len(offsets)))
        ]
        lookups = pa.StructArray.from_arrays(columns, ["hash", "times"])
        return (
            np.diff(offsets),
            row_sums(totals[codes], offsets),
            to_list_array(lookups, row_offsets),
        )


@dataclass(frozen=True)
class NgramModel:
    """``rare`` holds ``(hash, gain)`` sorted by hash, and ``constants`` ``(language, per_symbol, per_text)``."""

    frequent: FrequentNgrams
    rare: DataFrame
    constants: DataFrame

    def with_bits(self, scored: DataFrame) -> DataFrame:
        """Add ``bits``, the negative log2 probability of each text, or null if its language is not in the model.

        ``scored`` is a stored table with a unique ``row_no``, ``language``, and the output of ``FrequentNgrams.score``.
        """
        rare_matches = scored.select("row_no", inline("missed")).join(self.rare, "hash")
        rare_gains = rare_matches.groupBy("row_no").agg(
            F.sum(col("gain") * col("times")).alias("rare_gains")
        )
        joined = skew_aware_join(
            scored.drop("missed").join(rare_gains, "row_no", "left"),
            self.constants,
            ["language"],
        )
        bits = expr(
            "-(gains + coalesce(rare_gains, 0) + per_text + per_symbol * n_predicted)"
        )
        return joined.select(
            *scored.drop("gains", "missed").columns, bits.alias("bits")
        )


def language_key() -> Column:
    """Return the hash key of a document's ``lang``. Null is treated as a separate language."""
    return xxhash64(col("lang").cast("string")).alias("language")


def fit_ngram_model(
    docs: DataFrame,
    work: Workspace,
    alphabet: Alphabet = BYTE_ALPHABET,
    order: int = 4,
    max_in_memory: int = 1_000_000,
) -> NgramModel:
    """Fit one model per ``lang`` on all ``text``. The model's tables are stored in ``work``.

    ``max_in_memory`` limits the n-grams that every task holds, at 16 bytes each. It does not affect the results.
    """
    bits = alphabet.bits
    if not 2 <= order <= NGRAM_BITS // bits:
        raise ConfigurationError(f"The order must be from 2 to {NGRAM_BITS // bits}")
    counts = _compute_adjusted_counts(
        work.store(_count_ngrams(docs, alphabet, order)), bits, order, work
    )
    discounted, contexts = _apply_discounts(counts, bits, work)
    ngrams = _interpolate_orders(discounted, bits, order, work)
    ngrams = ngrams.select(
        xxhash64("language", "gram").alias("hash"), "gain", "total", "frequency"
    )

    # An n-gram is never more frequent than its suffixes, so a frequency cutoff that keeps it also keeps them.
    frequency_bucket = floor(8 * log2("frequency")).alias("rank")
    histogram = np.array(
        sorted(ngrams.groupBy(frequency_bucket).count().collect(), reverse=True),
        np.int64,
    ).reshape(-1, 2)
    is_frequent = frequency_bucket > int(
        histogram[np.cumsum(histogram[:, 1]) > max_in_memory, 0].max(initial=-1)
    )
    frequent = (
        ngrams.filter(is_frequent).select("hash", "total").toArrow().sort_by("hash")
    )
    rare = work.store(
        ngrams.filter(~is_frequent).select("hash", "gain").sortWithinPartitions("hash")
    )

    start_contexts = [(2 << bits * length) - 1 for length in range(1, order)]
    log_backoff = log2("backoff")
    constants = (
        contexts.filter(col("context").isin(_EMPTY_NGRAM, *start_contexts))
        .groupBy("language")
        .agg(
            F.sum(when(col("context") == _EMPTY_NGRAM, log_backoff - bits)).alias(
                "per_symbol"
            ),
            F.sum(when(col("context") != _EMPTY_NGRAM, log_backoff)).alias("per_text"),
        )
    )
    arrays = (column.to_numpy() for column in frequent.columns)
    return NgramModel(FrequentNgrams(alphabet, order, *arrays), rare, constants)


def _count_ngrams(docs: DataFrame, alphabet: Alphabet, order: int) -> DataFrame:
    """Return highest-order ``(language, gram, frequency)``, pre-aggregated per batch and task before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> tuple:
        language_keys = factorize(batch["language"].to_numpy())[0]
        value_counts = pa.array(
            extract_tagged_ngrams(batch["language"], batch["text"], alphabet, order)[1]
        ).value_counts()
        tagged_ngrams = value_counts.field("values").to_numpy()
        ngrams = _ngram_suffix_array(tagged_ngrams, alphabet.bits * order).view(
            np.int64
        )
        return (
            language_keys[tagged_ngrams >> NGRAM_BITS],
            ngrams,
            value_counts.field("counts"),
        )

    partial_counts = map_batches(
        docs.select(language_key(), text()),
        count_batch,
        "language long, gram long, frequency long",
    )
    return partial_counts.groupBy("language", "gram").agg(
        F.sum("frequency").alias("frequency")
    )


def _ngram_suffix(bits: str) -> Column:
    return expr(f"gram & (shiftleft(1L, {bits}) - 1) | shiftleft(1L, {bits})")


def _compute_adjusted_counts(
    highest_order: DataFrame, bits: int, order: int, work: Workspace
) -> DataFrame:
    """Return every n-gram with its ``count``: below the highest order, the number of distinct preceding symbols."""
    suffixes = highest_order.withColumn(
        "length", explode(sequence(lit(1), lit(order - 1)))
    ).select(
        "language",
        "length",
        _ngram_suffix(f"{bits} * length").alias("gram"),
        "frequency",
        expr(f"shiftright(gram, {bits} * length) & {2**bits - 1}").alias("before"),
    )
    lower_orders = suffixes.groupBy("language", "length", "gram").agg(
        F.sum("frequency").alias("frequency"), count_distinct("before").alias("count")
    )
    return work.store(lower_orders).unionByName(
        highest_order.withColumns({"length": lit(order), "count": col("frequency")})
    )


def discounts_by_count(prefix: str) -> Column:
    """Return the discounts for counts 1, 2 and 3+, from the count-of-counts columns ``<prefix>1`` to ``<prefix>4``.

    Discounts follow Chen and Goodman (1998). Where there are too few n-grams to estimate one, half the count is used.
    """
    n = {count: col(f"{prefix}{count}") for count in range(1, 5)}
    estimates = {
        k: k - (k + 1) * try_divide(n[1], n[1] + 2 * n[2]) * try_divide(n[k + 1], n[k])
        for k in (1, 2, 3)
    }
    return array(
        *[
            when((value > 0) & (value < k), value).otherwise(k / 2)
            for k, value in estimates.items()
        ]
    )


def _apply_discounts(
    counts: DataFrame, bits: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the n-grams with their discounted probability (``share``) and the contexts with their ``backoff`` weight."""
    count_of_counts = [
        count_if(col("count") == count).alias(f"n{count}") for count in range(1, 5)
    ]
    discounts = counts.groupBy("language", "length").agg(*count_of_counts)
    discounts = discounts.select(
        "language", "length", discounts_by_count("n").alias("by_count")
    )
    ngrams = counts.join(work.store(discounts), ["language", "length"]).withColumns(
        {
            "discount": expr("by_count[int(least(count, 3)) - 1]"),
            "context": shiftright("gram", bits),
        }
    )
    context_aggs = F.sum("count").alias("followers"), expr(
        "sum(discount) / sum(count) AS backoff"
    )
    contexts = work.store(ngrams.groupBy("language", "context").agg(*context_aggs))
    discounted = ngrams.join(contexts, ["language", "context"]).selectExpr(
        "language",
        "length",
        "gram",
        "frequency",
        "(count - discount) / followers AS share",
        "backoff",
    )
    ngram_backoffs = contexts.selectExpr(
        "language", "context AS gram", "backoff AS own_backoff"
    )
    return (
        work.store(discounted.join(ngram_backoffs, ["language", "gram"], "left")),
        contexts,
    )


def _interpolate_orders(
    discounted: DataFrame, bits: int, order: int, work: Workspace
) -> DataFrame:
    """Interpolate each order with the one below, folding back-off weights into ``gain`` and its cumulative ``total``.

    An n-gram's gain includes its own back-off weight up front, and any longer n-gram that extends it cancels that term.
    """
    levels = []
    for length in range(1, order + 1):
        level = discounted.filter(col("length") == length)
        if levels:
            lower_order = levels[-1].select("language", "gram", "probability", "total")
            lower_order = lower_order.toDF("language", "suffix", "lower", "lower_total")
            level = level.withColumn(
                "suffix", _ngram_suffix(f"{bits} * (length - 1)")
            ).join(lower_order, ["language", "suffix"])
        else:
            level = level.withColumns(
                {"lower": lit(0.5**bits), "lower_total": lit(0.0)}
            )
        level = level.selectExpr(
            *("language", "gram", "frequency"),
            "share + backoff * lower AS probability",
            "log2(probability / (backoff * lower) * coalesce(own_backoff, 1)) AS gain",
            "lower_total + gain AS total",
        )
        levels.append(work.store(level))
    return union_all(levels)


def extract_tagged_ngrams(
    languages: pa.Array, texts: pa.Array, alphabet: Alphabet, order: int
) -> tuple[np.ndarray, ...]:
    """Return the hash seed of each language, the n-gram ending at each symbol, and the n-gram offsets of each text.

    Each n-gram is tagged with its language index in the bits above its symbols.
    """
    language_keys, language_index = factorize(languages.to_numpy())
    symbols, offsets = alphabet.read(texts)
    start_symbol = 2**alphabet.bits - 1
    separator = np.array(
        [start_symbol - 1] + [start_symbol] * (order - 1), symbols.dtype
    )
    padded = np.insert(
        symbols, np.repeat(offsets, order), np.tile(separator, len(offsets))
    )[1:]
    lengths = np.diff(offsets) + 1
    ngrams = np.repeat(
        language_index.astype(np.uint64) << NGRAM_BITS - alphabet.bits * order,
        lengths + order - 1,
    )
    for position in range(order):
        ngrams <<= alphabet.bits
        ngrams |= padded[position : position + len(ngrams)]
    # Mask out the order - 1 n-grams after each text that cross the boundary into the next one.
    run_lengths = np.column_stack([lengths, np.full_like(lengths, order - 1)]).ravel()
    is_valid = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    seeds = _xxhash64(
        language_keys.view(np.uint64),
        np.full(len(language_keys), _SPARK_HASH_SEED, np.uint64),
    )
    return seeds.view(np.uint64), ngrams[is_valid], lengths_to_offsets(lengths)


def _ngram_suffix_array(ngrams: np.ndarray, bits: int) -> np.ndarray:
    return ngrams & np.uint64((1 << bits) - 1) | np.uint64(1 << bits)


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers like Spark's ``xxhash64``, which seeds each column with the hash of the preceding ones."""

    def rotate_left(x: np.ndarray, shift: int) -> np.ndarray:
        return x << shift | x >> (64 - shift)

    state = (seeds + _XXHASH_PRIMES[4] + np.uint64(8)) ^ rotate_left(
        values * _XXHASH_PRIMES[1], 31
    ) * _XXHASH_PRIMES[0]
    state = rotate_left(state, 27) * _XXHASH_PRIMES[0] + _XXHASH_PRIMES[3]
    state = (state ^ state >> 33) * _XXHASH_PRIMES[1]
    state = (state ^ state >> 29) * _XXHASH_PRIMES[2]
    return (state ^ state >> 32).view(np.int64)
