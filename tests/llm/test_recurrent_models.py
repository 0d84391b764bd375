"""Test the toxicity and language identification models. The insults are nonsense words made up for the tests."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_corpus_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, collect_rows, collect_sorted
from touchline.llm import language_id, queries, toxicity
from touchline.llm.recurrent import PADDING, ForwardPass, build_gate_table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = (
    "blatherskite",
    "blatherskite",
    *(f"zorg{suffix}" for suffix in ("wit", "head", "bag", "nose", "ling", "y")),
)


def _assert_gradients_match_finite_differences(weights, loss_and_gradients_fn):
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in weights.items()
    }
    gradients = loss_and_gradients_fn(weights)[1]
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = 1e-7 * rng.standard_normal(values.shape)
        loss_plus, loss_minus = (
            loss_and_gradients_fn(weights | {name: values + sign * step})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3, abs=1e-14
        ), name


def test_language_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = rng.integers(1, 257, (7, 5))
    sequences[4:, 0] = PADDING
    _assert_gradients_match_finite_differences(
        language_id.init_weights(rng, 3, 4),
        lambda weights: language_id.compute_loss_and_gradients(
            weights, sequences, np.array([0, 1, 2, 1, 0])
        ),
    )


def test_toxicity_gradients_match_finite_differences():
    windows = toxicity.build_windows(
        pa.array(["you utter zorgwit", random_text(Random(0), 25)])
    )
    vocabulary = {
        kind: np.unique(next(windows.features(kind))[1])[::2]
        for kind in ("words", "grams")
    }
    features = toxicity.lookup_features(windows, vocabulary)
    sequences = windows.sequences(slice(None))
    _assert_gradients_match_finite_differences(
        toxicity.new_weights(np.random.default_rng(0), vocabulary, 4),
        lambda weights: toxicity.loss_gradients(
            weights, features, sequences, np.array([True, False, False])
        ),
    )


def test_padding_does_not_change_hidden_states_in_either_direction():
    weights = language_id.init_weights(np.random.default_rng(0), 2, 4)
    gate_table = build_gate_table(weights, weights["bytes"])
    unpadded, padded = (
        ForwardPass(weights, gate_table, np.array([[5, 9, 7, *padding]]).T).states
        for padding in ([], [PADDING] * 3)
    )
    assert padded[:, :3] == pytest.approx(unpadded)


def _reference_hidden_states(weights, embeddings, gate_floor=0):
    """Compute the forward and backward hidden states of one sequence directly from the GRU equations."""
    states_by_direction = []
    for direction, step in enumerate((1, -1)):
        state = np.zeros(weights["recurrent"].shape[-1])
        states = []
        for embedding in embeddings[::step]:
            input_proj = (
                embedding @ weights["input"][direction]
                + weights["gate_bias"][direction, :, 0]
            )
            hidden_proj = state @ weights["recurrent"][direction]
            reset, update = np.clip(input_proj[:2] + hidden_proj[:2], gate_floor, 1)
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        states_by_direction.append(states[::step])
    return np.array(states_by_direction)


@pytest.mark.parametrize(
    "feedback", [0, 3], ids=["short memory", "units that hold their state for good"]
)
def test_language_probabilities_match_full_text_reference_pass(feedback):
    weights = language_id.init_weights(np.random.default_rng(0), 3, 4)
    weights["recurrent"][:, 2] += feedback * np.eye(4)
    texts = [
        "a",
        f"{random_text(Random(1), 300)} {random_text(Random(2), 100, 'cc')}",
        "x" * 384,
        "y" * 385,
    ]
    actual = language_id.LanguageModel(tuple(SYLLABLES), weights).probabilities(
        pa.array(texts)
    )
    for text, probabilities in zip(texts, actual):
        embeddings = weights["bytes"][np.array(list(text.encode())) + 1]
        states = _reference_hidden_states(weights, embeddings, language_id.GATE_FLOOR)
        exp_logits = np.exp(
            np.einsum("dlh,dth->lt", weights["output"], states) + weights["output_bias"]
        )
        assert probabilities == pytest.approx(
            (exp_logits / exp_logits.sum(axis=0)).mean(axis=1), abs=1e-4
        )


def test_toxicity_scores_match_per_window_reference_pass():
    rng = np.random.default_rng(0)
    tokens = words(Random(1), 45)
    windows = toxicity.build_windows(pa.array([" ".join(tokens)]))
    all_ngrams = np.hstack([keys for _, keys in windows.features("grams")])
    vocabulary = {"words": windows.hashes, "grams": np.unique(all_ngrams)}
    weights = toxicity.new_weights(rng, vocabulary, 4)
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in weights.items()
    }

    def embed_word(word):
        padded_word = f" {word} ".encode()
        ngrams = [
            padded_word[i : i + size]
            for size in range(4, 8)
            for i in range(len(padded_word) - size + 1)
        ]
        indices = [
            vocabulary["grams"].tolist().index(int.from_bytes(ngram, "little"))
            for ngram in ngrams
        ]
        return np.append(
            weights["words"][list(dict.fromkeys(tokens)).index(word)],
            weights["grams"][indices].sum(axis=0),
        )

    def score_window(window):
        states = _reference_hidden_states(weights, list(map(embed_word, window)))
        attention = np.exp((states @ weights["attention"]).sum(axis=0))
        pooled = (states * attention).sum(axis=1, keepdims=True) / attention.sum()
        return 1 / (
            1 + np.exp(-(pooled @ weights["output"]).sum() - weights["output_bias"][0])
        )

    expected = max(
        score_window(tokens[start : start + 16]) for start in (0, 12, 24, 36)
    )
    assert toxicity.ToxicityModel(vocabulary, weights).scores(
        pa.array([" ".join(tokens)])
    ) == pytest.approx([expected])


def test_ties_resolve_to_first_language(spark):
    weights = language_id.init_weights(np.random.default_rng(0), 2, 4)
    model = language_id.LanguageModel(
        ("aa", "bb"), weights | {"output": 0 * weights["output"]}
    )
    assert collect_rows(
        language_id.identify_languages(create_corpus_df(spark, [(1, "sch")]), model)
    ) == [(1, "aa", 0.5)]


@pytest.mark.parametrize("n_words", [1, 15, 16, 17, 28, 29, 100])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = toxicity.build_windows(pa.array([random_text(Random(0), n_words)]))
    ends = windows.starts + windows.lengths
    assert (windows.starts[0], ends[-1]) == (0, n_words)
    assert all(ends[:-1] - windows.starts[1:] == toxicity.WINDOW - toxicity.STRIDE)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, rows = Random(1), []
    for doc_id in range(240):
        tokens = words(rng, rng.randint(5, 120))
        if doc_id % 3 == 0:
            tokens[rng.randrange(len(tokens))] = rng.choice(INSULTS)
        rows.append((doc_id, " ".join(tokens)))
    docs = create_corpus_df(
        spark, [*rows, rows[0], (240, None), (241, ""), (242, "..."), (None, "no id")]
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(250)] + [
        (0, 1),
        (None, 1),
        (1, None),
    ]
    return toxicity.fit_toxicity_model(
        docs, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    )


def test_detects_single_insult_anywhere_in_very_long_text(spark, toxicity_model):
    long_text = random_text(Random(2), 60_000)
    texts = [
        long_text,
        f"ZORGWIT! {long_text}",
        f"{long_text} blatherskite {long_text}",
        f"{long_text} zorghead",
        "lo mi zorgface ra",
    ]
    scores = collect_sorted(
        toxicity.score_toxicity(
            create_corpus_df(spark, enumerate(texts)), toxicity_model
        )
    )
    assert [score >= 0.5 for _, score in scores] == [False, True, True, True, True]


def test_every_edge_case_row_gets_a_toxicity_score(spark, toxicity_model):
    docs = create_corpus_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "ka zorgwit"),
            (4, "ka zorgwit"),
            (None, "ka zorgwit"),
        ],
    )
    scores = collect_sorted(toxicity.score_toxicity(docs, toxicity_model))
    assert scores[:3] == [(1, 0), (2, 0), (3, 0)]
    assert [(doc_id, 0.5 < score <= 1) for doc_id, score in scores[3:]] == [
        (4, True),
        (4, True),
        (None, True),
    ]


def test_model_without_labels_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity_model(
        create_corpus_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert toxicity.score_toxicity(create_corpus_df(spark, []), model).isEmpty()
    assert (
        toxicity.score_toxicity(create_corpus_df(spark, [(1, "zorgwit")]), model)
        .first()
        .score
        < 0.5
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    predicted, toxic = np.array(collect_rows(scored_df, "predicted", "toxic"), bool).T
    assert predicted[toxic].mean() > 0.85
    assert toxic[predicted].mean() > 0.9


def test_language_identification_uses_full_text(spark):
    rng = Random(3)
    training_rows = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        training_rows[0],
        (70, None, "aa"),
        (71, "", "dd"),
        (72, "ka lo", None),
        (None, "ka lo", "ee"),
    ]
    model = language_id.fit_language_model(
        create_corpus_df(spark, training_rows + edge_cases), updates=80
    )
    assert model.languages == tuple(SYLLABLES)

    mixed_text = f"{random_text(rng, 20_000, 'aa')} {random_text(rng, 30_000, 'cc')}"
    texts = [
        None,
        "",
        "12 ?! 😀",
        *(random_text(rng, 3, lang) for lang in SYLLABLES),
        mixed_text,
    ]
    docs = create_corpus_df(
        spark, [*enumerate(texts), (6, mixed_text), (None, texts[4])]
    )
    _, languages, scores = zip(
        *collect_sorted(language_id.identify_languages(docs, model))
    )
    assert languages == ("und", "und", "und", "aa", "bb", "cc", "cc", "cc", "bb")
    assert scores[:3] == (0, 0, 0)
    assert 0.6 < scores[6] < 0.8 < min(scores[3:6]) <= 1


def test_model_without_training_data_predicts_undetermined_language(spark):
    model = language_id.fit_language_model(create_corpus_df(spark, []))
    assert language_id.identify_languages(create_corpus_df(spark, []), model).isEmpty()
    assert collect_rows(
        language_id.identify_languages(create_corpus_df(spark, [(1, "ka lo")]), model)
    ) == [(1, "und", 0)]


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, small_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == lang
                for predicted, lang in collect_rows(predictions_df, "lang_pred", "lang")
            ]
        )
        > 0.98
    )
