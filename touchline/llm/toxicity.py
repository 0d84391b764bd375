"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

A word enters the network as two vectors: its own, and the sum of those of its character n-grams, which carries what
was learned over to new spellings. The network scores every overlapping window of a text, and the text takes the score
of its worst window, so one insult is not diluted by a long text. The model is fitted on a bounded sample. Scoring
reads every whole text once and shuffles nothing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.arrays import (
    sliding_uint64_windows,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    utf8,
)
from touchline.llm.corpus import (
    stratified_sample,
    map_batches,
    iter_batch_slices,
    select_texts,
)
from touchline.llm.recurrent import (
    PADDING,
    Adam,
    ForwardPass,
    Weights,
    build_gate_table,
    init_layer,
    pad_sequences,
    random_weights,
    softmax,
    sum_by_index,
)
from touchline.llm.words import (
    find_words,
    lowercase_words,
    is_alphanumeric,
    hash_shingles,
)

WINDOW, STRIDE = 16, 12
_NGRAM_SIZES = (4, 5, 6, 7)
_INPUT_KINDS = ("words", "grams")
_WINDOWS_PER_PASS = 1024
_WINDOWS_PER_UPDATE = 128
_EMBEDDING_DECAY = 0.004
# To be strong, a feature must be in more than this share of toxic texts, and this many times rarer in clean ones.
_LEAST_SHARE, _LEAST_RATIO = 0.01, 3


class Windows(NamedTuple):
    """Texts as windows of symbols. A symbol is a distinct word of the batch, counted from 1."""

    symbols: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    # Each symbol's hash, and its bytes with a blank on either side to mark where the word begins and ends.
    hashes: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    @property
    def n_symbols(self) -> int:
        return len(self.hashes) + 1

    def features(self, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a symbol and the key of one of its ``words`` or ``grams``, in several parts."""
        if kind == "words":
            yield np.arange(1, self.n_symbols), self.hashes
            return
        chunks = sliding_uint64_windows(self.letters)[:-1].copy()
        symbol = offsets_to_row_indices(self.letter_offsets) + 1
        room = self.letter_offsets[symbol] - np.arange(len(symbol))
        for size in _NGRAM_SIZES:
            yield symbol[room >= size], chunks[room >= size] & np.uint64(
                (1 << 8 * size) - 1
            )

    def sequences(self, chosen: slice | np.ndarray) -> np.ndarray:
        return pad_sequences(
            self.symbols, self.starts[chosen], self.lengths[chosen], WINDOW
        )


# For each kind of input, the embedding rows of every symbol as a ragged array.
SymbolFeatures = dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: dict[str, np.ndarray]
    weights: Weights

    def scores(self, batch: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 if it has no word."""
        windows = build_windows(batch)
        logits = _compute_window_logits(
            self.weights, windows, lookup_features(windows, self.vocabulary)
        )
        scores = np.zeros(len(batch))
        worded = np.diff(windows.offsets) > 0
        scores[worded] = _sigmoid(
            logits[_argmax_per_row(logits, windows.offsets)].astype(float)
        )
        return scores


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 3000,
    max_chars: int = 12_000_000,
    features: int = 2000,
    hidden: int = 8,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` documents and ``max_chars`` characters, labelled by ``(doc_id, toxic)``.

    The model knows ``features`` words and as many character n-grams. Rows without an id, a label or a text are
    ignored. If none is left, the model finds nothing toxic.
    """
    labels = labels.select("doc_id", (col("toxic").cast("int") > 0).alias("label"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    rows = stratified_sample(docs, labels, max_rows, max_chars).toArrow()
    return train(
        rows["text"].combine_chunks(),
        rows["label"].to_numpy().astype(bool),
        features,
        hidden,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Give ``(doc_id, score)`` for every row, from 0 to 1. Only the text counts.

    A text that is null, empty or without a word scores 0. Repeated rows and null ids are scored like any other,
    further columns are ignored, and an empty table gives no rows.
    """
    return map_batches(
        select_texts(docs),
        lambda batch: (batch["doc_id"], model.scores(batch["text"])),
        "doc_id long, score double",
    )


def build_windows(batch: pa.Array) -> Windows:
    """Cover all words of each text with windows of ``WINDOW`` words, one every ``STRIDE`` words."""
    data, text_offsets = utf8(pc.utf8_lower(batch))
    words = find_words(data, text_offsets, is_alphanumeric(data))
    hashes, index = factorize(words.hashes)
    example = np.empty(len(hashes), np.int64)
    example[index] = np.arange(len(index))
    sizes = words.ends[example] - words.starts[example]
    letter_offsets = lengths_to_offsets(sizes + 2)
    letters = np.full(letter_offsets[-1], ord(" "), np.uint8)
    letters[concat_ranges(letter_offsets[:-1] + 1, sizes)] = data[
        concat_ranges(words.starts[example], sizes)
    ]

    n_words = np.diff(words.offsets)
    counts = np.minimum(n_words, 1) + np.maximum(-((WINDOW - n_words) // STRIDE), 0)
    offsets = lengths_to_offsets(counts)
    owner = offsets_to_row_indices(offsets)
    starts = words.offsets[owner] + concat_ranges(0, counts) * STRIDE
    lengths = np.minimum(words.offsets[owner + 1] - starts, WINDOW)
    return Windows(
        index + 1,
        words.offsets,
        starts,
        lengths,
        offsets,
        hashes,
        letters,
        letter_offsets,
    )


def lookup_features(
    windows: Windows, vocabulary: dict[str, np.ndarray]
) -> SymbolFeatures:
    """Find the features of every symbol in the vocabulary, and leave out those that it lacks."""

    def known(kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for symbols, keys in windows.features(kind):
            rows = (
                pc.index_in(keys, value_set=pa.array(vocabulary[kind]))
                .fill_null(-1)
                .to_numpy()
            )
            yield symbols[rows >= 0], rows[rows >= 0]

    return {
        kind: _group_by_symbol(known(kind), windows.n_symbols) for kind in _INPUT_KINDS
    }


def new_weights(
    random: np.random.Generator, vocabulary: dict[str, np.ndarray], hidden: int
) -> Weights:
    """Starting weights, with which every text is clean. A feature has no effect until it has been trained."""
    embeddings = {
        kind: np.zeros((len(keys), hidden), np.float32)
        for kind, keys in vocabulary.items()
    }
    return (
        init_layer(random, 2 * hidden, hidden)
        | embeddings
        | {
            "attention": random_weights(random, 0.3, 2, hidden, 1),
            "output": random_weights(random, 0.3, 2, hidden, 1),
            "output_bias": np.full(1, -1, np.float32),
        }
    )


def loss_gradients(
    weights: Weights, spelling: SymbolFeatures, sequences: np.ndarray, toxic: np.ndarray
) -> tuple[float, Weights]:
    """The mean cross-entropy of the labelled windows, and its gradient by every weight."""
    used, renumbered = np.unique(np.append(sequences, PADDING), return_inverse=True)
    sequences = renumbered[:-1].reshape(sequences.shape)
    spelling = {
        kind: _take_ragged_rows(*ragged, used) for kind, ragged in spelling.items()
    }
    vectors = _embed_symbols(weights, spelling)
    run = ForwardPass(
        weights, build_gate_table(weights, vectors), sequences, training=True
    )
    logits, attention, votes = _apply_attention(weights, run.states, sequences)
    loss = float(np.logaddexp(0, np.where(toxic, -logits, logits)).mean())

    d_logits = (_sigmoid(logits) - toxic) / len(toxic)
    d_votes = (attention * d_logits).reshape(-1, 1)
    d_relevance = d_votes * (votes - (attention * votes).sum(axis=0)).reshape(-1, 1)
    d_states = d_votes * weights["output"].transpose(0, 2, 1) + d_relevance * weights[
        "attention"
    ].transpose(0, 2, 1)
    gradients, d_vectors = run.gradients(vectors, d_states.reshape(run.states.shape))
    states = run.states.reshape(d_states.shape).transpose(0, 2, 1)
    gradients |= {"output": states @ d_votes, "attention": states @ d_relevance}
    gradients["output_bias"] = d_logits.sum(keepdims=True)
    for kind, d_input in zip(_INPUT_KINDS, np.hsplit(d_vectors, len(_INPUT_KINDS))):
        rows, offsets = spelling[kind]
        gradients[kind] = sum_by_index(
            d_input[offsets_to_row_indices(offsets)], rows, len(weights[kind])
        )
    return loss, gradients


def train(
    batch: pa.Array,
    toxic: np.ndarray,
    features: int = 2000,
    hidden: int = 8,
    sweeps: int = 3,
    updates: int = 150,
) -> ToxicityModel:
    """Train on texts whose labels do not say which of their windows is toxic.

    Each sweep takes the most suspect window of every text as its evidence: at first by how strongly its features go
    with the label, then by the network's own score. Half of a clean text's draws are any of its windows instead.
    """
    random = np.random.default_rng(0)
    originals = _drop_near_duplicates(batch)
    batch = batch.take(originals)
    toxic = toxic[originals]
    vocabulary, strengths = _select_features(batch, toxic, features)
    windows = build_windows(batch)
    spelling = lookup_features(windows, vocabulary)
    weights = new_weights(random, vocabulary, hidden)
    worded = np.flatnonzero(np.diff(windows.offsets))
    optimizer = Adam(weights, 0.02, sweeps * updates)
    rates = _embedding_learning_rates(strengths)
    for sweep in range(sweeps if len(worded) else 0):
        suspicion = (
            _compute_window_logits(weights, windows, spelling)
            if sweep
            else _initial_window_scores(windows, spelling, strengths)
        )
        suspects = _argmax_per_row(suspicion, windows.offsets)
        for _ in range(updates):
            drawn = random.integers(len(worded), size=_WINDOWS_PER_UPDATE)
            rows = worded[drawn]
            anywhere = random.integers(windows.offsets[rows], windows.offsets[rows + 1])
            chosen = np.where(
                toxic[rows] | (random.random(len(rows)) < 0.5),
                suspects[drawn],
                anywhere,
            )
            _, gradients = loss_gradients(
                weights, spelling, windows.sequences(chosen), toxic[rows]
            )
            for kind in _INPUT_KINDS:
                weights[kind] -= (
                    rates[kind] * gradients.pop(kind) + _EMBEDDING_DECAY * weights[kind]
                )
            optimizer.update(gradients)
    return ToxicityModel(vocabulary, weights)


def _drop_near_duplicates(batch: pa.Array) -> np.ndarray:
    """One text for each min-hash. Many near copies of one toxic text would make all its words look toxic."""
    hashes, offsets = hash_shingles(lowercase_words(batch), 5, keep_short=True)
    worded = np.flatnonzero(np.diff(offsets))
    return np.sort(
        worded[
            np.unique(np.minimum.reduceat(hashes, offsets[worded]), return_index=True)[
                1
            ]
        ]
    )


def _embedding_learning_rates(
    strengths: dict[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """The learning rate of each feature's vector, which rises steeply with its strength.

    With one rate for all, or with Adam, the network learns its few toxic windows by heart from their harmless words.
    """
    top = max(1, *(strength.max(initial=0) for strength in strengths.values()))
    return {
        kind: (0.01 + 2 * (np.maximum(strength, 0) / top) ** 3)[:, None]
        for kind, strength in strengths.items()
    }


def _select_features(
    batch: pa.Array, toxic: np.ndarray, size: int
) -> tuple[dict, dict]:
    """For each kind of input, the features to learn and how strongly each goes with toxic texts.

    The strength is the log ratio of the shares of toxic and of clean texts that have the feature, shrunk so that a
    feature must be common to be strong. A tenth of the places go to the strongest, the rest to the most common.
    """
    vocabulary, strengths = {}, {}
    for kind in _INPUT_KINDS:
        keys, in_clean, in_toxic = _document_frequencies(batch, toxic, kind)
        floor = _LEAST_SHARE + 1 / (toxic.sum() + 1)
        toxic_share = in_toxic / (toxic.sum() + 1)
        clean_share = in_clean / ((~toxic).sum() + 1)
        strength = np.log((toxic_share + floor) / (_LEAST_RATIO * clean_share + floor))
        strongest = np.lexsort((keys, -strength))[: size // 10]
        chosen = np.union1d(
            strongest,
            np.lexsort((keys, -(in_clean + in_toxic)))[: size - len(strongest)],
        )
        vocabulary[kind], strengths[kind] = keys[chosen], strength[chosen]
    return vocabulary, strengths


def _document_frequencies(
    batch: pa.Array, toxic: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of every feature of one kind, and how many clean and how many toxic texts have it."""
    keys = np.empty(0, np.uint64)
    counts = np.empty((2, 0), np.int32)
    for part in iter_batch_slices(batch, 1 << 19):
        windows = build_windows(batch[part])
        own_keys, offsets = _group_by_symbol(windows.features(kind), windows.n_symbols)
        # Known keys come first, and so keep their numbers.
        keys, numbers = factorize(np.concatenate([keys, own_keys]))
        numbers, offsets = _take_ragged_rows(
            numbers[counts.shape[1] :], offsets, windows.symbols
        )
        counts = np.pad(counts, [(0, 0), (0, len(keys) - counts.shape[1])])
        for label, (start, end) in zip(
            toxic[part].astype(int), pairwise(offsets[windows.word_offsets])
        ):
            counts[label, np.unique(numbers[start:end])] += 1
    return keys, *counts


def _initial_window_scores(
    windows: Windows, spelling: SymbolFeatures, strengths: dict[str, np.ndarray]
) -> np.ndarray:
    """The strength of each window's strongest feature."""
    by_symbol = np.zeros(windows.n_symbols)
    for kind, (rows, offsets) in spelling.items():
        np.maximum.at(by_symbol, offsets_to_row_indices(offsets), strengths[kind][rows])
    bounds = np.column_stack([windows.starts, windows.starts + windows.lengths]).ravel()
    return np.maximum.reduceat(by_symbol[np.append(windows.symbols, PADDING)], bounds)[
        ::2
    ]


def _group_by_symbol(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """From pairs of symbols and values, each symbol's values as a ragged array."""
    symbols, values = map(np.concatenate, zip(*pairs))
    return values[np.argsort(symbols, kind="stable")], lengths_to_offsets(
        np.bincount(symbols, minlength=n_symbols)
    )


def _take_ragged_rows(
    values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = offsets[chosen + 1] - offsets[chosen]
    return values[concat_ranges(offsets[chosen], lengths)], lengths_to_offsets(lengths)


def _embed_symbols(weights: Weights, spelling: SymbolFeatures) -> np.ndarray:
    return np.hstack(
        [
            row_sums(weights[kind][spelling[kind][0]], spelling[kind][1])
            for kind in _INPUT_KINDS
        ]
    )


def _apply_attention(
    weights: Weights, states: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's logit, with the attention and the vote of each of its words.

    The output layer is linear, so pooling the words' votes equals applying it to their pooled states.
    """
    heads = np.concatenate([weights["attention"], weights["output"]], axis=2).transpose(
        0, 2, 1
    )
    forward, backward = heads @ states.reshape(2, sequences.size, -1).transpose(0, 2, 1)
    relevance, votes = (forward + backward).reshape(2, *sequences.shape)
    attention = softmax(np.where(sequences == PADDING, -np.inf, relevance))
    return (attention * votes).sum(axis=0) + weights["output_bias"], attention, votes


def _compute_window_logits(
    weights: Weights, windows: Windows, spelling: SymbolFeatures
) -> np.ndarray:
    table = build_gate_table(weights, _embed_symbols(weights, spelling))
    logits = np.empty(len(windows.starts), np.float32)
    for first in range(0, len(logits), _WINDOWS_PER_PASS):
        part = slice(first, first + _WINDOWS_PER_PASS)
        sequences = windows.sequences(part)
        logits[part] = _apply_attention(
            weights, ForwardPass(weights, table, sequences).states, sequences
        )[0]
    return logits


def _argmax_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row that has values, the index of its highest."""
    return np.lexsort((values, offsets_to_row_indices(offsets)))[
        offsets[1:][np.diff(offsets) > 0] - 1
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
