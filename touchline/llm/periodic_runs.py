"""Detect and collapse periodic runs (tandem repeats): words, phrases or whole pages that repeat consecutively.

Periods below ``_INITIAL_SCALE`` are found by comparing the text with itself at each lag. Longer periods are searched at
doubling scales. At scale L, which covers periods from L up to 2L, every sequence of 2L consecutive words is hashed, and
the minimum hash in each window of L is a minimizer. A run is long enough to contain such a window twice, one period
apart, so it has two equal minimizers at that distance with no third in between. Consecutive equal minimizers therefore
serve as seeds, and extending a seed in both directions yields its run. The search finds every run and takes O(n log n)
time for n words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import nullif

from touchline.errors import ConfigurationError
from touchline.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_string_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    row_sums,
    utf8,
)
from touchline.llm.corpus import (
    map_batches,
    text,
    select_texts,
    unwrap_with_text,
    wrap_rows,
)
from touchline.llm.words import is_non_whitespace, word_bounds

_INITIAL_SCALE = 16
_BATCH_BYTES = 1 << 20
_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


@dataclass(frozen=True)
class RunRules:
    """Thresholds for a run: at least ``min_words`` words long, and at least ``min_repeats`` times its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ConfigurationError(
                "A run must repeat its period at least three times"
            )


def find_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Return ``(doc_id, n_words, runs, text)`` for every row, where ``text`` has its runs collapsed.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of words, described by
    its ``start`` (a zero-based word index), ``length`` and smallest ``period``. Runs may overlap and nest, and are
    sorted by start and then period. A word is dropped, along with the preceding whitespace, if it falls after the first
    period of any run that contains it. All other text is preserved.

    Null text is treated as empty, and a text without words has no runs. Each text is processed whole, using about 150
    bytes of memory per word. Duplicate rows and null ids get no special handling, extra columns are ignored, and empty
    input produces no rows. No shuffle is required.
    """

    def detect_runs(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], *_process_batch(batch["text"], rules)

    return map_batches(
        select_texts(docs),
        detect_runs,
        f"doc_id long, n_words long, runs {_RUNS_SCHEMA}, text string",
        size=_BATCH_BYTES,
    )


def collapse_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Collapse the runs that ``find_periodic_runs`` detects, keeping all columns. Texts without runs are unchanged."""

    def collapse_batch(batch: pa.RecordBatch) -> tuple:
        return batch["row"], _process_batch(batch["text"], rules)[-1]

    wrapped_df = wrap_rows(docs, text())
    collapsed_df = map_batches(
        wrapped_df, collapse_batch, wrapped_df.schema, size=_BATCH_BYTES
    )
    return unwrap_with_text(
        collapsed_df.withColumn("text", nullif("text", text("row.text"))), "text"
    )


def find_runs_in_batch(
    word_ids: np.ndarray, offsets: np.ndarray, rules: RunRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive end and period of every run in texts encoded as non-negative ``word_ids``.

    Positions are relative to the batch, and runs are sorted by start and then period.
    """
    # Surround each text with unique sentinels so that no match crosses a text boundary.
    tokens = np.insert(word_ids, offsets, -1 - np.arange(len(offsets)))
    sentinel_positions = offsets + np.arange(len(offsets))
    candidates = [
        _matches_at_lag(tokens, lag, rules) for lag in range(1, _INITIAL_SCALE)
    ]
    for seed_positions, lags in _generate_seeds(tokens, sentinel_positions, rules):
        starts = seed_positions - _match_lengths(tokens, seed_positions - 1, lags, -1)
        candidates.append(
            np.stack(
                [
                    starts,
                    seed_positions
                    + lags
                    + _match_lengths(tokens, seed_positions, lags, 1),
                    lags,
                ]
            )
        )
    runs = np.concatenate(candidates, axis=1)
    runs = runs[
        :, runs[1] - runs[0] >= np.maximum(rules.min_words, rules.min_repeats * runs[2])
    ]

    # A run also matches over the same span at multiples of its period, so deduplicate and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, ends, periods = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    order = np.lexsort([periods, starts])
    n_sentinels_before = np.searchsorted(sentinel_positions, starts)
    return (
        (starts - n_sentinels_before)[order],
        (ends - n_sentinels_before)[order],
        periods[order],
    )


def find_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct indices of each sliding window's leftmost minimum. ``window`` must be a power of two."""
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for level in range(window.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    indices = min_keys.astype(np.uint32).astype(np.int64)
    return indices[np.diff(indices, prepend=-1) > 0]


def _matches_at_lag(tokens: np.ndarray, lag: int, rules: RunRules) -> np.ndarray:
    """Return the start, end and lag of each maximal span with period ``lag`` and at least ``min_repeats`` repeats."""
    bounds = np.flatnonzero(
        np.diff(tokens[lag:] == tokens[:-lag], prepend=False, append=False)
    ).reshape(-1, 2)
    starts, ends = bounds[
        bounds[:, 1] - bounds[:, 0] >= (rules.min_repeats - 1) * lag
    ].T
    return np.stack([starts, ends + lag, np.full_like(starts, lag)])


def _generate_seeds(
    tokens: np.ndarray, sentinel_positions: np.ndarray, rules: RunRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each scale, yield the positions and lags of minimizers whose next occurrence is at a lag in that scale."""
    positions = np.arange(len(tokens))
    hashes = mix64(tokens.astype(np.uint64) + HASH_MULTIPLIER)
    text_lengths = np.repeat(
        np.diff(sentinel_positions, prepend=-1) - 1,
        np.diff(sentinel_positions, prepend=-1),
    )
    scale = 1
    while (
        is_long_enough := text_lengths >= rules.min_repeats * max(scale, _INITIAL_SCALE)
    ).any():
        if not is_long_enough.all():
            positions = positions[is_long_enough]
            hashes = hashes[is_long_enough]
            text_lengths = text_lengths[is_long_enough]
        hashes[:-scale] = mix64(hashes[:-scale] * HASH_MULTIPLIER + hashes[scale:])
        if scale >= _INITIAL_SCALE:
            minimizers = find_minimizers(hashes, scale if rules.min_repeats > 3 else 1)
            yield _pair_minimizers(positions[minimizers], hashes[minimizers], scale)
        scale *= 2


def _pair_minimizers(
    places: np.ndarray, hashes: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair consecutive equal minimizers. Overlapping pairs with the same lag share a run, so only the first is kept."""
    order = np.argsort(hashes, kind="stable")
    starts = places[order[:-1]]
    lags = np.diff(places[order])
    pair_indices = np.flatnonzero(
        (np.diff(hashes[order]) == 0) & (lags >= scale) & (lags < 2 * scale)
    )
    pair_indices = pair_indices[np.lexsort([starts[pair_indices], lags[pair_indices]])]
    starts = starts[pair_indices]
    lags = lags[pair_indices]
    is_new_run = (np.diff(lags, prepend=0) > 0) | (
        np.diff(starts, prepend=0) > 2 * scale
    )
    return starts[is_new_run], lags[is_new_run]


def _match_lengths(
    tokens: np.ndarray, places: np.ndarray, lags: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive tokens from each position that match at its lag, doubling the stride until a mismatch."""
    lengths = np.zeros_like(places)
    active = np.arange(len(places))
    stride = _INITIAL_SCALE
    while len(active):
        indices = places[active, None] + direction * (
            lengths[active, None] + np.arange(stride)
        )
        mismatches = tokens.take(indices, mode="clip") != tokens.take(
            indices + lags[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active, stride = active[~has_mismatch], 2 * stride
    return lengths


def _process_batch(
    texts: pa.Array, rules: RunRules
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the word count, runs and collapsed text for each input text."""
    data, byte_offsets = utf8(texts)
    non_whitespace = is_non_whitespace(data)
    word_starts, word_ends = word_bounds(byte_offsets, non_whitespace)
    offsets = np.searchsorted(word_starts, byte_offsets)
    word_ids = (
        to_byte_string_array(
            data[non_whitespace], lengths_to_offsets(word_ends - word_starts)
        )
        .dictionary_encode()
        .indices.to_numpy()
    )

    starts, ends, periods = find_runs_in_batch(word_ids, offsets, rules)
    run_offsets = np.searchsorted(starts, offsets)
    columns = [
        starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
        ends - starts,
        periods,
    ]
    runs = to_list_array(
        pa.StructArray.from_arrays(columns, ["start", "length", "period"]), run_offsets
    )

    coverage_deltas = np.bincount(
        starts + periods, minlength=len(word_ids) + 1
    ) - np.bincount(ends, minlength=len(word_ids) + 1)
    cut_offsets = word_ends[np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0))]
    keep_mask = np.repeat(
        np.arange(len(cut_offsets) + 1) % 2 == 0,
        np.diff(cut_offsets, prepend=0, append=len(data)),
    )
    return (
        np.diff(offsets),
        runs,
        to_byte_string_array(
            data[keep_mask], lengths_to_offsets(row_sums(keep_mask, byte_offsets))
        ),
    )
