"""Language identification with a bidirectional gated recurrent network over bytes.

The network predicts language probabilities for every byte of a text, which are mean-pooled over the text.
It is trained on a bounded sample. Inference reads each full text once and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from touchline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    utf8,
)
from touchline.llm.corpus import stratified_sample, map_batches, select_texts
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
)

UNDETERMINED = "und"
_STRETCH, _STRETCHES_PER_PASS = 384, 512
# Hidden states at a chunk boundary are estimated from this many bytes on either side and accepted within this tolerance.
_RUN_UP, _TOLERANCE = 64, 0.01
_TRAINING_STRETCH, _STRETCHES_PER_UPDATE = 64, 96
# The gate floor makes old hidden state decay, which keeps the estimates at chunk boundaries accurate.
GATE_FLOOR = 0.15
_forward_pass = partial(ForwardPass, gate_floor=GATE_FLOOR)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language. An empty text gets all zeros.

        Both directions carry their hidden state through the whole text. To batch long and short texts together, each
        is split into chunks that start from an estimate of that state. A chunk is rerun from its neighbour's final
        state whenever that differs from the estimate, until every boundary converges.
        """
        symbols, starts, lengths, offsets = _split_into_chunks(texts, _STRETCH)
        gate_table = build_gate_table(self.weights, self.weights["bytes"])
        initial_states, final_states = np.zeros(
            (2, 2, len(starts), gate_table.shape[-1]), gate_table.dtype
        )
        continuations = np.setdiff1d(np.arange(len(starts)), offsets)
        for minibatch in _split_into_minibatches(continuations):
            boundary_windows = pad_sequences(
                symbols,
                starts[minibatch] - _RUN_UP,
                lengths[minibatch] + _RUN_UP,
                2 * _RUN_UP,
            )
            states = _forward_pass(self.weights, gate_table, boundary_windows).states
            initial_states[0, minibatch], initial_states[1, minibatch - 1] = (
                states[0, _RUN_UP - 1],
                states[1, _RUN_UP],
            )

        pooled = np.empty((len(starts), len(self.languages)))
        pending = np.arange(len(starts))
        while len(pending):
            for minibatch in _split_into_minibatches(
                pending[np.argsort(lengths[pending])]
            ):
                sequences = pad_sequences(
                    symbols,
                    starts[minibatch],
                    lengths[minibatch],
                    lengths[minibatch].max(),
                )
                result = _forward_pass(
                    self.weights, gate_table, sequences, initial_states[:, minibatch]
                )
                final_states[:, minibatch] = result.exits
                pooled[minibatch] = (
                    (
                        _predict_position_probabilities(self.weights, result.states)
                        * (sequences != PADDING)
                    )
                    .sum(axis=1)
                    .T
                )
            propagated = np.zeros_like(initial_states)
            propagated[0, continuations], propagated[1, continuations - 1] = (
                final_states[0, continuations - 1],
                final_states[1, continuations],
            )
            pending = np.flatnonzero(
                (np.abs(propagated - initial_states) > _TOLERANCE).any(axis=(0, 2))
            )
            initial_states[:, pending] = propagated[:, pending]
        return (
            row_sums(pooled, offsets)
            / np.maximum(row_sums(lengths, offsets), 1)[:, None]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_rows: int = 4000,
    max_chars: int = 16_000_000,
    hidden_size: int = 8,
    updates: int = 250,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` documents and ``max_chars`` characters.

    Rows without an id, a language or a text are ignored. If none remain, the model has no languages. Eight hidden
    units are enough for a handful of languages; increase ``hidden_size`` and ``updates`` for more.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = stratified_sample(docs, labels, max_rows, max_chars).toArrow()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = (
        _train(sample["text"].combine_chunks(), labels, hidden_size, updates)
        if len(sample)
        else {}
    )
    return LanguageModel(tuple(languages), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row: the most likely language and its probability.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages. Ties
    are broken alphabetically. Duplicate rows and null ids are processed like any other row, extra columns are
    ignored, and empty input returns no rows.
    """
    if not model.languages:
        return select_texts(docs).select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    def predict_batch(batch: pa.RecordBatch) -> tuple:
        probabilities = model.probabilities(batch["text"])
        scores = np.minimum(probabilities.max(axis=1), 1)
        predictions = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        return (
            batch["doc_id"],
            pa.array([*model.languages, UNDETERMINED]).take(predictions),
            scores,
        )

    masked_texts = select_texts(docs).withColumn(
        "text", when(col("text").rlike(r"\p{L}"), col("text"))
    )
    return map_batches(
        masked_texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def compute_loss_and_gradients(
    weights: Weights,
    sequences: np.ndarray,
    labels: np.ndarray,
    initial_states: np.ndarray | None = None,
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over all non-padding positions and its gradient with respect to every weight."""
    result = _forward_pass(
        weights,
        build_gate_table(weights, weights["bytes"]),
        sequences,
        initial_states,
        training=True,
    )
    errors = _predict_position_probabilities(weights, result.states)
    loss_weights = ((sequences != PADDING) / np.count_nonzero(sequences)).astype(
        errors.dtype
    )
    target_index = labels, slice(None), np.arange(len(labels))
    loss = -float((np.log(errors[target_index] + 1e-30) * loss_weights.T).sum())
    errors[target_index] -= 1
    errors = (errors * loss_weights).reshape(len(errors), -1)
    gradients, d_bytes = result.gradients(
        weights["bytes"], (errors.T @ weights["output"]).reshape(result.states.shape)
    )
    d_output = errors @ result.states.reshape(2, sequences.size, -1)
    return loss, gradients | {
        "bytes": d_bytes,
        "output": d_output,
        "output_bias": errors.sum(axis=1, keepdims=True),
    }


def init_weights(
    rng: np.random.Generator, n_languages: int, hidden_size: int
) -> Weights:
    return init_layer(rng, 2 * hidden_size, hidden_size) | {
        "bytes": random_weights(rng, 0.3, 257, 2 * hidden_size),
        "output": random_weights(rng, 0.3, 2, n_languages, hidden_size),
        "output_bias": np.zeros((n_languages, 1), np.float32),
    }


def _train(
    texts: pa.Array, labels: np.ndarray, hidden_size: int, updates: int
) -> Weights:
    """Train on class-balanced minibatches, sampling a language uniformly, then a text, then a chunk of that text.

    Most chunks start from another chunk's final state. This teaches the network to reset its prediction when a text
    switches language.
    """
    rng = np.random.default_rng(0)
    symbols, starts, lengths, offsets = _split_into_chunks(texts, _TRAINING_STRETCH)
    sampling_weights = 1 / np.bincount(labels)[labels]
    weights = init_weights(rng, labels.max() + 1, hidden_size)
    optimizer = Adam(weights, 0.03, updates)
    for _ in range(updates):
        row_indices = rng.choice(
            len(labels),
            _STRETCHES_PER_UPDATE,
            p=sampling_weights / sampling_weights.sum(),
        )
        chunk_indices = rng.integers(offsets[row_indices], offsets[row_indices + 1])
        sequences = pad_sequences(
            symbols, starts[chunk_indices], lengths[chunk_indices], _TRAINING_STRETCH
        )
        initial_states = np.roll(
            _forward_pass(
                weights, build_gate_table(weights, weights["bytes"]), sequences
            ).exits,
            1,
            axis=1,
        )
        initial_states[:, ::3] = 0
        optimizer.update(
            compute_loss_and_gradients(
                weights, sequences, labels[row_indices], initial_states
            )[1]
        )
    return weights


def _split_into_minibatches(chunk_indices: np.ndarray) -> list[np.ndarray]:
    return [
        chunk_indices[start : start + _STRETCHES_PER_PASS]
        for start in range(0, len(chunk_indices), _STRETCHES_PER_PASS)
    ]


def _split_into_chunks(
    texts: pa.Array, chunk_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes as symbols, the start and length of every chunk, and the chunk offsets of each text."""
    data, text_offsets = utf8(texts)
    chunk_counts = -(-np.diff(text_offsets) // chunk_size)
    offsets = lengths_to_offsets(chunk_counts)
    row_indices = offsets_to_row_indices(offsets)
    starts = text_offsets[row_indices] + concat_ranges(0, chunk_counts) * chunk_size
    return (
        data.astype(np.uint16) + 1,
        starts,
        np.minimum(text_offsets[row_indices + 1] - starts, chunk_size),
        offsets,
    )


def _predict_position_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    """Return probabilities with shape ``(language, step, sequence)``."""
    forward, backward = weights["output"] @ states.reshape(
        2, -1, states.shape[-1]
    ).transpose(0, 2, 1)
    return softmax(forward + backward + weights["output_bias"]).reshape(
        -1, *states.shape[1:3]
    )
