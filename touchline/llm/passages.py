"""Matching rules and token-array operations for detecting duplicate passages.

Passages are processed in blocks of 64 consecutive start positions, so that a set of starts fits in one 64-bit mask.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import HASH_MULTIPLIER, factorize, mix64, concat_ranges, utf8

BLOCK_SIZE = 64
_PASSAGE_BATCH_SIZE = 4096
# Odd multiplier for hashing positions. The hash breaks ties between equal tokens, which keeps the trees shallow.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class PassageRules:
    """Criteria for treating a passage as a duplicate of ``min_words`` consecutive words in another text.

    Both passages must have the same first and last shingle, differ in length by at most ``slack`` words, and have
    shingle sets with a Jaccard similarity of at least ``similarity``. A candidate is verified if at least
    ``min_matches`` of the ``hashes`` hash functions match. Exact duplicates match on all of them, and the defaults give
    98% recall on the least similar duplicates. A task holds about ``tile_size`` variants of one passage at a time;
    this setting does not affect which spans are removed.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    slack: int = 2
    hashes: int = 6
    min_matches: int = 3
    tile_size: int = 1024

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def lengths(self) -> list[int]:
        """Allowed token lengths of a duplicate passage, most likely first."""
        allowed_lengths = range(
            max(self.min_tokens - self.slack, 1), self.min_tokens + self.slack + 1
        )
        return sorted(allowed_lengths, key=lambda length: abs(length - self.min_tokens))

    @property
    def block_tokens(self) -> int:
        """Number of tokens spanned by the passages of one block."""
        return BLOCK_SIZE + self.min_tokens + self.slack - 1

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)


class Passages(NamedTuple):
    """Passages in a token matrix, stored as parallel arrays.

    ``line`` is the matrix row, ``ends`` packs the first and last token into one integer, and ``content`` is a hash of
    all tokens. ``is_open`` marks query passages, which may be duplicates, and ``is_citable`` marks candidate sources.
    """

    line: np.ndarray
    start: np.ndarray
    length: np.ndarray
    ends: np.ndarray
    content: np.ndarray
    is_open: np.ndarray
    is_citable: np.ndarray


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, ...]:
    """Find the nodes with a subtree size of at least ``min_tokens`` in each text's Cartesian tree of 32-bit ``hashes``.

    Returns the text index, the node position, and the start and exclusive end of its subtree, all relative to the
    batch. All trees are traversed together in level order.
    """
    positions = concat_ranges(0, np.diff(offsets)).astype(np.uint32)
    keys = np.zeros((len(hashes) + 1, 2), "<u4")
    keys[:-1, 0], keys[:-1, 1] = positions * np.uint32(_HASH_MULTIPLIER), hashes
    keys = keys.view("<u8").ravel()
    row = np.arange(len(offsets) - 1)
    bounds = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((4, 0), np.int64)]
    while (is_large_enough := bounds[:, 1] - bounds[:, 0] >= min_tokens).any():
        row = row[is_large_enough]
        bounds = bounds[is_large_enough]
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        node = offsets[row] + min_keys.astype(np.uint32) * np.uint32(
            pow(_HASH_MULTIPLIER, -1, 2**32)
        )
        levels.append(np.stack([row, node, *bounds.T]))
        row = np.repeat(row, 2)
        bounds = np.column_stack([bounds[:, 0], node, node + 1, bounds[:, 1]]).reshape(
            -1, 2
        )
    return tuple(np.concatenate(levels, axis=1))


def token_matrix(
    blocks: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of 32-bit tokens with one row per block, and a column vector of token counts."""
    data, offsets = utf8(blocks)
    sizes = np.diff(offsets)[:, None] // 4
    matrix = np.zeros((len(blocks), rules.block_tokens), np.int32)
    matrix[np.arange(rules.block_tokens) < sizes] = data.view("<i4")
    return matrix, sizes


def pack_bitmask(flags: np.ndarray) -> np.ndarray:
    """Pack each row of 64 boolean flags into one integer."""
    return np.packbits(flags, axis=1, bitorder="little").view("<i8").ravel()


def unpack_bitmask(bitmasks: pa.Array) -> np.ndarray:
    """Unpack each integer into a row of 64 boolean flags. The inverse of ``pack_bitmask``."""
    return (
        np.unpackbits(
            bitmasks.to_numpy().astype("<i8").view(np.uint8), bitorder="little"
        ).reshape(-1, BLOCK_SIZE)
        == 1
    )


def compare_blocks(
    blocks: pa.Array, sources: pa.Array, shifts: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Verify the passages at each start of a block against the source block's passage at that start plus its shift.

    Returns, for each start, the token length of the duplicate beginning there (0 if none) and whether it is exact.
    """
    (query_tokens, query_sizes), (source_tokens, source_sizes) = token_matrix(
        blocks, rules
    ), token_matrix(sources, rules)
    positions = np.arange(rules.block_tokens) + shifts[:, None]
    starts = np.arange(BLOCK_SIZE)
    size = rules.min_tokens
    source_tokens = np.take_along_axis(
        source_tokens, positions.clip(0, rules.block_tokens - 1), axis=1
    )
    first_matches = (
        (query_tokens == source_tokens)[:, :BLOCK_SIZE]
        & (positions[:, :BLOCK_SIZE] >= 0)
        & (positions[:, :BLOCK_SIZE] + size <= source_sizes)
    )

    cumulative_matches = np.cumsum(
        query_tokens == source_tokens, axis=1, dtype=np.int32
    )
    rest_matches = (
        cumulative_matches[:, size - 1 : size - 1 + BLOCK_SIZE]
        - cumulative_matches[:, :BLOCK_SIZE]
        == size - 1
    )
    is_exact = first_matches & rest_matches & (starts + size <= query_sizes)
    lengths = is_exact * size
    for length in rules.lengths:
        last_matches = (
            query_tokens[:, length - 1 : length - 1 + BLOCK_SIZE]
            == source_tokens[:, size - 1 : size - 1 + BLOCK_SIZE]
        )
        candidates = np.argwhere(
            first_matches
            & last_matches
            & (lengths == 0)
            & (starts + length <= query_sizes)
        )
        for row, start in np.array_split(
            candidates.T, len(candidates) // _PASSAGE_BATCH_SIZE + 1, axis=1
        ):
            is_similar = _are_similar(
                _gather_windows(query_tokens, row, start, length),
                _gather_windows(source_tokens, row, start, size),
                rules.threshold,
            )
            lengths[row[is_similar], start[is_similar]] = length
    return lengths, is_exact


def merge_repeat_spans(
    lengths: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the duplicates from ``compare_blocks`` into word spans. Returns each one's row, start and exclusive end."""
    row, start = np.nonzero(lengths)
    row_offset = row * (rules.block_tokens + rules.shingle_words)
    max_end = np.maximum.accumulate(
        row_offset + start + lengths[row, start] + rules.shingle_words - 1
    )
    is_span_start = row_offset + start > np.append(-1, max_end)[:-1]
    return (
        row[is_span_start],
        start[is_span_start],
        (max_end - row_offset)[np.roll(is_span_start, -1)],
    )


def unresolved_starts(blocks: pa.RecordBatch, rules: PassageRules) -> np.ndarray:
    """Flag starts that are ``seen`` but neither ``repeated`` nor between two adjacent or overlapping duplicates."""
    repeated = np.hstack(
        [
            unpack_bitmask(blocks[name])
            for name in ("repeated_before", "repeated", "repeated_after")
        ]
    )
    positions = np.arange(3 * BLOCK_SIZE, dtype=np.int32)
    sentinel = 3 * BLOCK_SIZE + rules.min_words
    prev_repeat = np.maximum.accumulate(
        np.where(repeated, positions, -sentinel), axis=1
    )
    next_repeat = np.minimum.accumulate(
        np.where(repeated, positions, 2 * sentinel)[:, ::-1], axis=1
    )[:, ::-1]
    return (
        unpack_bitmask(blocks["seen"])
        & (next_repeat - prev_repeat > rules.min_words - rules.slack)[
            :, BLOCK_SIZE:-BLOCK_SIZE
        ]
    )


def list_passages(
    tokens: np.ndarray,
    sizes: np.ndarray,
    is_open: np.ndarray,
    is_citable: np.ndarray,
    rules: PassageRules,
) -> Passages:
    """List the query passages at the ``is_open`` starts and the candidate sources at the ``is_citable`` starts."""
    prefix_sums = np.cumsum(
        np.pad(mix64(tokens.astype(np.uint64)), [(0, 0), (1, 0)]), axis=1
    ).view(np.int64)
    passages_by_length = []
    for length in rules.lengths:
        is_source = is_citable & (length == rules.min_tokens)
        row, start = index = np.nonzero(
            (is_open | is_source) & (np.arange(BLOCK_SIZE) + length <= sizes)
        )
        endpoints = (
            np.column_stack([tokens[index], tokens[row, start + length - 1]])
            .view(np.int64)
            .ravel()
        )
        content_hash = prefix_sums[row, start + length] - prefix_sums[index]
        passages_by_length.append(
            (
                row,
                start,
                np.full_like(row, length),
                endpoints,
                content_hash,
                is_open[index],
                is_source[index],
            )
        )
    return Passages(*map(np.concatenate, zip(*passages_by_length)))


def find_sources(
    tokens: np.ndarray,
    passages: Passages,
    tiles: np.ndarray,
    doc_ids: np.ndarray,
    rules: PassageRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the query passages that duplicate a source passage from an earlier document in the same tile.

    Returns their indices and the ids of the source documents. ``tiles`` and ``doc_ids`` have one entry per row of
    ``tokens``. No passage may be both a query (``is_open``) and a source (``is_citable``).
    """
    group = factorize(passages.ends + tiles[passages.line])[1]
    has_query_and_source = (np.bincount(group, passages.is_open) > 0) & (
        np.bincount(group, passages.is_citable) > 0
    )
    order = np.flatnonzero(has_query_and_source[group])
    # Sort each group so that all eligible sources of a passage precede it.
    order = order[
        np.lexsort(
            [passages.is_citable[order], doc_ids[passages.line[order]], group[order]]
        )
    ]
    row, start, length, _, content_hash, is_open, _ = (
        column[order] for column in passages
    )
    group = group[order]
    passage_doc_ids = doc_ids[row]

    # Deduplicate identical sources, and identical queries within the same document.
    dedup_salt = mix64(
        np.where(is_open, mix64(passage_doc_ids.view(np.uint64)) | 1, 0)
        + 2 * group.astype(np.uint64)
    )
    dedup_codes = factorize(dedup_salt + content_hash.view(np.uint64))[1]
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(dedup_codes), prepend=-1)
    )
    boundaries = np.flatnonzero(np.diff(group[first_indices])) + 1
    sources = np.full(len(order), -1)
    for chunk in np.split(
        first_indices,
        boundaries[np.diff(boundaries // _PASSAGE_BATCH_SIZE, prepend=0) > 0],
    ):
        # Pad shorter passages with their last token, which leaves their token sets unchanged.
        positions = start[chunk, None] + np.minimum(
            np.arange(max(rules.lengths)), length[chunk, None] - 1
        )
        matches = _search_similar_sets(
            np.sort(tokens[row[chunk, None], positions]),
            group[chunk],
            is_open[chunk],
            rules.threshold,
        )
        sources[chunk[matches >= 0]] = chunk[matches[matches >= 0]]
    sources = sources[first_indices[dedup_codes]]
    return order[sources >= 0], passage_doc_ids[sources[sources >= 0]]


def _search_similar_sets(
    token_sets: np.ndarray, group: np.ndarray, is_open: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """For each query row of sorted tokens, return an earlier, similar source row in the same group, or -1.

    A query scans the posting lists of its probes in rounds of doubling size, and stops at the first round with a match.
    """
    postings, query_rows, starts, counts = _build_prefix_probes(
        token_sets, group, is_open, threshold
    )
    matches = np.full(len(token_sets), len(token_sets))
    n_scanned = 0
    while len(query_rows):
        n_pairs = np.minimum(counts, 2 * n_scanned + 1) - n_scanned
        for chunk in np.array_split(
            np.arange(len(query_rows)), n_pairs.sum() // _PASSAGE_BATCH_SIZE + 1
        ):
            query = np.repeat(query_rows[chunk], n_pairs[chunk])
            candidate = postings[
                concat_ranges(starts[chunk] + n_scanned, n_pairs[chunk])
            ]
            is_similar = (group[query] == group[candidate]) & _are_similar(
                token_sets[query], token_sets[candidate], threshold
            )
            np.minimum.at(matches, query[is_similar], candidate[is_similar])
        n_scanned = 2 * n_scanned + 1
        is_active = (counts > n_scanned) & (matches[query_rows] == len(token_sets))
        query_rows = query_rows[is_active]
        starts = starts[is_active]
        counts = counts[is_active]
    return np.where(matches < len(token_sets), matches, -1)


def _build_prefix_probes(
    token_sets: np.ndarray, group: np.ndarray, is_open: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Build a prefix filter: pick enough of each query's rarest tokens that any similar source must contain one.

    Returns the source rows of an inverted index and, for each probe, its query row and the start and length of its
    posting list.
    """
    is_distinct = np.ones(token_sets.shape, bool)
    is_distinct[:, 1:] = token_sets[:, 1:] != token_sets[:, :-1]
    flat_indices = np.flatnonzero(is_distinct)
    index_bits = token_sets.size.bit_length()
    width = token_sets.shape[1]
    keys = (
        group.astype(np.uint64)[:, None] << 32 | token_sets.view(np.uint32)
    ).ravel()[flat_indices] * HASH_MULTIPLIER
    postings = np.sort(keys >> index_bits << index_bits | flat_indices.view(np.uint64))
    flat_indices = (postings & (1 << index_bits) - 1).view(np.int64)
    is_source = np.repeat(~is_open, width)[flat_indices]
    n_sources_before = np.cumsum(is_source) - is_source
    is_new_token = np.ones(len(postings), bool)
    is_new_token[1:] = np.diff(postings >> index_bits) > 0
    posting_starts, counts = np.zeros((2, *token_sets.shape), np.int64)
    posting_starts.ravel()[flat_indices] = starts = np.maximum.accumulate(
        n_sources_before * is_new_token
    )
    counts.ravel()[flat_indices] = n_sources_before - starts

    sizes = is_distinct.sum(axis=1)
    group = np.cumsum(np.diff(group, prepend=-1) > 0)
    min_source_size = np.full(len(token_sets) + 1, width)
    np.minimum.at(min_source_size, group[~is_open], sizes[~is_open])
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = np.maximum(
        -(-(sizes + min_source_size[group]) * numerator // (numerator + denominator)),
        -(-sizes * numerator // denominator),
    )
    n_probes = np.count_nonzero(counts, axis=1) - min_overlap + 1
    query_rows = np.flatnonzero(is_open & (n_probes > 0))
    rarity_order = np.argsort(
        np.where(counts[query_rows] > 0, counts[query_rows], len(postings)),
        kind="stable",
    )
    probes = (
        np.repeat(query_rows, n_probes[query_rows]),
        rarity_order[np.arange(width) < n_probes[query_rows, None]],
    )
    return (
        flat_indices[is_source] // width,
        probes[0],
        posting_starts[probes],
        counts[probes],
    )


def _gather_windows(
    matrix: np.ndarray, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(matrix, length, axis=1)[
        rows, starts
    ]


def _are_similar(
    own: np.ndarray, theirs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    def count_distinct(tokens: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(tokens)), axis=1)

    union_size = count_distinct(np.hstack([own, theirs]))
    return (
        count_distinct(own) + count_distinct(theirs) - union_size
    ) * threshold.denominator >= union_size * threshold.numerator
