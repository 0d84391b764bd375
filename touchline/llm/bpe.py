"""Byte-level byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

Each text is split into pre-tokens, and merges are applied once per distinct pre-token in a batch. A segment tree over
the ranks of adjacent pairs keeps the leftmost lowest-ranked pair at its root. A merge updates three leaves and their
ancestors, so a pre-token of n bytes takes O(n log n) steps even on highly repetitive input. No shuffle is required.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from touchline.errors import ConfigurationError
from touchline.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_string_array,
    factorize,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_list_array,
    utf8,
)
from touchline.llm.corpus import map_batches, select_texts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Character classes depend on the Unicode version, so they are evaluated with the ``tokenizers`` regex engine.
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_TOMBSTONE_ID = -1
_SLOT_BITS = 19
# Pre-tokens shorter than this are common and use the vectorized merge. Longer ones are rare and merged individually.
_MAX_VECTORIZED_BYTES = 256


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id and merge rules by rank. ``slots`` is a linear-probing hash table from pairs to ranks."""

    tokens: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    pairs: np.ndarray
    merged_ids: np.ndarray
    slots: np.ndarray

    @property
    def no_merge(self) -> int:
        """The sentinel rank for pairs that have no merge rule."""
        return len(self.merged_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        slot = _hash_to_slots(keys)
        ranks = self.slots[slot]
        collisions = np.flatnonzero(
            (ranks != self.no_merge) & (self.pairs.take(ranks, mode="clip") != keys)
        )
        while len(collisions):
            slot[collisions] += 1
            ranks[collisions] = probed = self.slots[slot[collisions]]
            collisions = collisions[
                (probed != self.no_merge)
                & (self.pairs.take(probed, mode="clip") != keys[collisions])
            ]
        return ranks


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, by default from ``$TOKENIZER_DIR``."""
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ConfigurationError(
            "Only byte-level BPE without a normalizer or a prefix space is supported"
        )
    # The file stores printable bytes as is and maps all other bytes to code points starting at U+0100.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = {
        256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }
    special_ids = {
        added["content"].encode(): added["id"] for added in config["added_tokens"]
    }
    tokens = {
        token_id: token for token, token_id in (*ids.items(), *special_ids.items())
    }
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    left, right, merged = np.array(
        [[model["vocab"][token] for token in (a, b, a + b)] for a, b in merges],
        np.int32,
    ).T
    pairs = _pack_pair_keys(left, right)
    slots = [len(pairs)] * ((1 << _SLOT_BITS) + len(pairs))
    for rank, slot in enumerate(_hash_to_slots(pairs).tolist()):
        slots[slots.index(len(pairs), slot)] = rank
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        special_ids=special_ids,
        pairs=pairs,
        merged_ids=merged.copy(),
        slots=np.array(slots, np.int32),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``. Null or empty text yields no token ids, and text is never truncated.

    Special tokens that appear literally in the text map to their own ids, and none are added. Duplicate rows and rows
    with a null ``doc_id`` are encoded normally, extra columns are ignored, and empty input returns no rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], to_list_array(*encode_texts(batch["text"], vocabulary))

    return map_batches(
        select_texts(docs),
        encode_batch,
        "doc_id long, ids array<int>",
        size=BATCH_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` column.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    df = df.drop("text")

    def decode_batch(batch: pa.RecordBatch) -> tuple:
        ids, offsets = flatten_list_array(batch["ids"])
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens))
        )
        data, token_offsets = utf8(
            vocabulary.tokens.take(pc.if_else(in_vocab, ids, None))
        )
        raw_texts = to_byte_string_array(data, token_offsets[offsets]).to_pylist()
        return *batch.drop_columns("ids").columns, [
            text.decode(errors="replace") for text in raw_texts
        ]

    return map_batches(
        df,
        decode_batch,
        df.drop("ids").withColumn("text", lit("")).schema,
        "ids",
        1 << 19,
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of each text."""
    data, offsets = utf8(texts)
    boundaries = _find_pretoken_boundaries(
        data, offsets, _find_special_token_spans(data, offsets, vocabulary)
    )
    pretokens = to_byte_string_array(data, boundaries).dictionary_encode()
    encoded = to_list_array(*_apply_merges(pretokens.dictionary, vocabulary)).take(
        pretokens.indices
    )
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ].astype(np.int64)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the start and end byte offsets of every special token that appears in the texts."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data.data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_pretoken_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_spans: np.ndarray
) -> np.ndarray:
    """Return the byte-level split offsets between runs of letters, numbers, whitespace and other characters.

    The last whitespace character before non-whitespace is split from its run and, if it is a space, prefixed to the
    next run. An apostrophe that starts a pre-token is grouped with the English contraction suffix that follows it.
    """
    char_classes = _classify_bytes(data)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    after_space = (
        np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    is_boundary[after_space[data[last_space] == ord(" ")]] = False
    while (is_continuation := (data[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256))), np.uint8
    )
    non_ascii = np.flatnonzero(data > 127)
    points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = factorize(points)
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(distinct)[inverse],
        2 + (points > 0x7FF) + (points > 0xFFFF),
    )
    return char_classes


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    characters = "".join(map(chr, points.tolist()))
    char_classes = np.full(len(points), _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for _, (start, end) in Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(characters):
            char_classes[start:end] = char_class
    return char_classes


def _apply_merges(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and offsets of each pre-token. A merge overwrites its left token and tombstones its right one."""
    data, offsets = utf8(pretokens)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # Each tree has a spare leaf that acts as a sentinel both before the first pair and after the last.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[widths <= _MAX_VECTORIZED_BYTES]).tolist():
        same_width = np.flatnonzero(widths == width)
        for rows in np.array_split(
            same_width, 1 + len(same_width) * width // (1 << 16)
        ):
            source_idx = concat_ranges(starts[rows], lengths[rows])
            block_idx = concat_ranges(np.arange(len(rows)) * width, lengths[rows])
            block = np.full(len(rows) * width, _TOMBSTONE_ID, np.int32)
            block[block_idx] = ids[source_idx]
            _merge_vectorized(block, width, vocabulary)
            ids[source_idx] = block[block_idx]
    if len(long_rows := np.flatnonzero(widths > _MAX_VECTORIZED_BYTES)):
        ranks = dict(zip(vocabulary.pairs.tolist(), range(vocabulary.no_merge)))
        for row in long_rows:
            span = slice(offsets[row], offsets[row + 1])
            ids[span] = _merge_single_pretoken(
                ids[span].tolist(), int(widths[row]), ranks, vocabulary
            )
    for token, special_id in vocabulary.special_ids.items():
        if (row := pretokens.index(token).as_py()) >= 0:
            ids[offsets[row] : offsets[row + 1]] = [special_id] + [_TOMBSTONE_ID] * (
                len(token) - 1
            )
    return ids[ids != _TOMBSTONE_ID], lengths_to_offsets(ids != _TOMBSTONE_ID)[offsets]


def _merge_vectorized(ids: np.ndarray, width: int, vocabulary: Vocabulary) -> None:
    """Merge in place the pre-tokens stored in ``ids`` with stride ``width``, one merge per pre-token per iteration.

    ``levels[0]`` holds the leaves of all trees and ``levels[-1]`` their roots. A node stores ``rank * width + pos``.
    """
    indices = np.arange(len(ids))
    positions = indices & (width - 1)
    next_idx = indices + (positions < width - 1)
    prev_idx = np.where(positions > 0, indices - 1, indices + width - 1)
    levels = [vocabulary.ranks(ids, ids[next_idx]) * width + positions]
    while len(levels) < width.bit_length():
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]
    active_trees = np.arange(len(ids) // width)
    while len(
        active_trees := active_trees[roots[active_trees] < vocabulary.no_merge * width]
    ):
        rank, pos = np.divmod(roots[active_trees], width)
        left = active_trees * width + pos
        before, right = prev_idx[left], next_idx[left]
        after = next_idx[right]
        ids[left], ids[right] = vocabulary.merged_ids[rank], _TOMBSTONE_ID
        next_idx[left], prev_idx[after] = after, left
        nodes = np.concatenate([before, left, right])
        levels[0][nodes] = min_key = (
            vocabulary.ranks(ids[nodes], ids[next_idx[nodes]]) * width
            + positions[nodes]
        )
        for child_level, parent_level in zip(levels, levels[1:]):
            min_key = np.minimum(min_key, child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = min_key


def _merge_single_pretoken(
    ids: list[int], width: int, ranks: dict[int, int], vocabulary: Vocabulary
) -> list[int]:
    """Merge one long pre-token like ``_merge_vectorized``, but in plain Python because NumPy is slow on scalars."""
    length, no_merge = len(ids), vocabulary.no_merge
    ids += [_TOMBSTONE_ID] * (width - length)
    next_idx = [*range(1, width), width - 1]
    prev_idx = [width - 1, *range(width - 1)]

    def leaf_key(pos: int) -> int:
        return ranks.get((ids[pos] << 32) + ids[next_idx[pos]], no_merge) * width + pos

    tree = [0] * width + [leaf_key(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < no_merge * width:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        ids[left], ids[right] = int(vocabulary.merged_ids[rank]), _TOMBSTONE_ID
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for pos in (right, left, prev_idx[left]):
            node, min_key = width + pos, leaf_key(pos)
            while node and tree[node] != min_key:
                tree[node], min_key, node = (
                    min_key,
                    min(min_key, tree[node ^ 1]),
                    node >> 1,
                )
    return ids[:length]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(np.int64)
