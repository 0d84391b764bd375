"""Tokenize a batch of texts into words and word shingles, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    utf8,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The byte span and hash of each word in a batch, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 32) & ((data < 9) | (data > 13))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits, or part of any non-ASCII character."""
    return (data > 127) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)


def word_bounds(
    offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of bytes in ``word_mask``, split at text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def find_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Tokenize the texts, treating each maximal run of bytes in ``word_mask`` as a word."""
    starts, ends = word_bounds(offsets, word_mask)
    return Words(
        starts,
        ends,
        hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    data, offsets = utf8(pc.ascii_lower(texts))
    return find_words(data, offsets, is_non_whitespace(data))


def hash_shingles(
    words: Words, width: int, *, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in text order, and the offsets of each text's shingles.

    A text with fewer than ``width`` words has no shingles or, with ``keep_short``, one shingle of all its words.
    """
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, int(keep_short)))
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += padded[shift : shift - width]
    return mix64(
        combined[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in the first chunk."""
    chunks = sliding_uint64_windows(data)
    hashes = mix64(
        (chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = concat_ranges(1, n_tail_chunks) * 8
    tail_chunks = (
        chunks[starts[span_indices] + byte_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(tail_chunks - byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
        lengths_to_offsets(n_tail_chunks),
    )
    return hashes
