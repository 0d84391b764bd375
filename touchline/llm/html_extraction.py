"""Main-text extraction using the maximum-scoring subsequence.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009). Words
get positive scores and tags get negative scores, and a single linear scan finds the span with the highest total. No
visible content is removed beforehand. A token's score depends on the weights of its element and of the span features
that cover it. The weights are initialized from priors and fitted on a bounded sample of labelled pages. Extraction
reads each page once, in full, and requires no shuffle.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, to_json, xxhash64

from touchline.llm.corpus import doc_id, map_batches, sample, text
from touchline.llm.html_tokens import (
    ARTICLE,
    LINKS,
    SpanFeature,
    Page,
    Token,
    is_inline,
    parse_page,
)
from touchline.sources.scratch import materialize

# Elements that typically make up body text.
_PROSE_TAGS = frozenset(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li ol p pre ul".split()
)
# Elements used about as often to structure an article as for page layout.
_DIVIDER_TAGS = frozenset("caption section table tbody td th thead tr".split())
# Keywords that usually indicate boilerplate, either as a tag name or in a class, id or role.
_BOILERPLATE_KEYWORDS = """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs button comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr header
    label login masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related
    replies reply select share sharing side sidebar signup social sponsor sponsored subscribe svg toolbar topbar
    trending widget""".split()

# Each feature's prior contribution to the log odds that (a word is main text, a tag lies between main-text words).
# Boilerplate is often embedded in an article, so its tags do not signal the end of the text. Nor does any tag inside an
# explicitly marked article.
PRIOR_WEIGHTS = {ARTICLE: (1.5, 20.0), LINKS: (-5.0, -3.0)} | {
    f"in:{keyword}": (-7.0, 7.0) for keyword in _BOILERPLATE_KEYWORDS
}

# Words in a block are kept or dropped together, so each is down-weighted rather than counted as independent evidence.
_WORD_SHARE = 0.3
# In log odds: the target margin for training, and the clipping bound for scoring a token.
_SURE, _SUREST = 4.6, 7.0
# The prior's pseudo-count in tokens, and the learning rate for elements, which is low because all sites share them.
_PRIOR_COUNT, _ELEMENT_RATE = 5, 0.03
_NUM_EPOCHS = 60


@dataclass(frozen=True)
class ContentWeights:
    """Additive ``(word, tag)`` log-odds weights for each span feature and each element (keyed as ``<name>``)."""

    of: Mapping[str, tuple[float, float]] = field(default_factory=PRIOR_WEIGHTS.copy)

    def pair(self, name: str) -> tuple[float, float]:
        return self.of.get(name) or (
            _element_prior(name[1:-1]) if name.startswith("<") else (0.0, 0.0)
        )

    def log_odds(self, page: Page) -> np.ndarray:
        """Return the log odds that each token is part of the main text."""
        deltas = np.zeros((len(page.tokens) + 1, 2))
        for name, start, end in page.cues:
            deltas[start] += (weight_pair := self.pair(name))
            deltas[end] -= weight_pair
        element_weights = {
            name: self.pair(f"<{name}>")
            for name in {token.element for token in page.tokens}
        }
        totals = np.cumsum(deltas, axis=0)[:-1] + np.reshape(
            [element_weights[token.element] for token in page.tokens], (-1, 2)
        )
        return np.where(_tag_mask(page.tokens), totals[:, 1], totals[:, 0])


def token_scores(tokens: Sequence[Token], log_odds: np.ndarray) -> np.ndarray:
    """Score each token: words by their weighted ``-log P(not main text)``, and tags by ``log P(main text)``."""
    log_odds = log_odds.clip(-_SUREST, _SUREST)
    word_scores = _WORD_SHARE * _word_counts(tokens) * np.logaddexp(0, log_odds)
    return np.where(_tag_mask(tokens), -np.logaddexp(0, -log_odds), word_scores)


def label_by_markup(
    pages: DataFrame, max_rows: int = 2000, max_chars: int = 32_000_000
) -> DataFrame:
    """Build weakly labelled ``(html, main_text)`` rows from each page's ``article`` markup, falling back to ``main``.

    Pages come from a sample of at most ``max_rows`` rows and ``max_chars`` characters. Blocks inside the marked element
    that ``PRIOR_WEIGHTS`` classifies as boilerplate are not labelled as main text.
    """

    def extract_landmark_text(html: str) -> str:
        page = parse_page(html)
        is_content = ContentWeights().log_odds(page) > 0
        landmarks = np.array([token.landmark for token in page.tokens], object)
        article, main = (
            _join_selected_blocks(page.tokens, is_content & (landmarks == name))
            for name in ("article", "main")
        )
        return article or main

    def label_batch(batch: pa.RecordBatch) -> tuple:
        return batch["text"], [
            extract_landmark_text(html) for html in batch["text"].to_pylist()
        ]

    sampled = sample(pages.select(doc_id("page_id"), text("html")), max_rows, max_chars)
    return materialize(
        map_batches(sampled, label_batch, "html string, main_text string").filter(
            "main_text <> ''"
        )
    )


def fit_content_weights(
    labelled: DataFrame,
    initial_weights: ContentWeights = ContentWeights(),
    max_rows: int = 2000,
    max_chars: int = 48_000_000,
) -> ContentWeights:
    """Fit weights on a sample of at most ``max_rows`` rows and ``max_chars`` characters of ``(html, main_text)``.

    A word is a positive example if its block is a line of ``main_text``, and a tag if it lies between such words. Every
    feature in the sample gets a weight, which starts from ``initial_weights`` and is updated until its tokens are
    classified correctly by a safe margin. Rows with a null are ignored. Empty input leaves the weights unchanged.
    """
    pairs = labelled.dropna(subset=["html", "main_text"]).select(
        to_json(array("html", "main_text")).alias("text")
    )
    sampled = sample(
        pairs.withColumn("doc_id", xxhash64("text")), max_rows, max_chars
    ).toArrow()
    return train_content_weights(
        [json.loads(pair.as_py()) for pair in sampled["text"]], initial_weights
    )


def train_content_weights(
    pages: Sequence[Sequence[str]], initial_weights: ContentWeights = ContentWeights()
) -> ContentWeights:
    """Fit weights on ``(html, main_text)`` pairs by gradient descent on a smoothed hinge loss.

    Every feature covers a token range, so both per-token log odds and per-feature errors are computed with prefix sums.
    """
    feature_index: dict[str, int] = {}
    spans, examples, num_tokens = [np.empty((0, 3), np.int64)], [np.empty((3, 0))], 0
    for html, main_text in pages:
        tokens, features = parse_page(html)
        features += [
            SpanFeature(f"<{token.element}>", i, i + 1)
            for i, token in enumerate(tokens)
        ]
        page_spans = [
            (feature_index.setdefault(name, len(feature_index)), start, end)
            for name, start, end in features
        ]
        spans.append(
            np.array(page_spans, np.int64).reshape(-1, 3) + [0, num_tokens, num_tokens]
        )
        examples.append(
            np.stack(
                [
                    _tag_mask(tokens),
                    _word_counts(tokens),
                    2.0 * _main_content_mask(tokens, main_text) - 1,
                ]
            )
        )
        num_tokens += len(tokens)
    (feature_ids, starts, ends), (is_tag, word_counts, labels) = np.concatenate(
        spans
    ).T, np.concatenate(examples, axis=1)

    def sum_per_token(values: np.ndarray) -> np.ndarray:
        deltas = np.bincount(starts, values[feature_ids], num_tokens + 1) - np.bincount(
            ends, values[feature_ids], num_tokens + 1
        )
        return np.cumsum(deltas)[:-1]

    def sum_per_feature(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return np.bincount(
            feature_ids, prefix_sums[ends] - prefix_sums[starts], len(feature_index)
        )

    weights = (
        np.array([initial_weights.pair(name) for name in feature_index])
        .reshape(-1, 2)
        .T.copy()
    )
    learning_rates = np.array(
        [_ELEMENT_RATE if name.startswith("<") else 1.0 for name in feature_index]
    )
    # Split each token's error across its features so that their combined update never overshoots.
    scaled_labels = labels / sum_per_token(learning_rates)
    for coefs, counts in zip(weights, (word_counts * (1 - is_tag), is_tag)):
        step_sizes = learning_rates / (sum_per_feature(counts) + _PRIOR_COUNT)
        for _ in range(_NUM_EPOCHS):
            coefs += step_sizes * sum_per_feature(
                counts
                * scaled_labels
                * (_SURE - labels * sum_per_token(coefs)).clip(0, _SURE)
            )
    return ContentWeights(
        {
            **initial_weights.of,
            **dict(zip(feature_index, map(tuple, weights.T.tolist()))),
        }
    )


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Extract the main text from each ``(page_id, url, html)`` row, returning ``(page_id, url, text, n_chars)``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. The text is empty if the page is null, empty or has no content. If spans tie, the first is used.
    Duplicate rows, null ids and null URLs get no special handling. Extra columns are ignored, and empty input returns
    no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        texts = [extract_page_text(html, weights) for html in batch["text"].to_pylist()]
        return batch["doc_id"], batch["url"], texts, [len(content) for content in texts]

    rows = pages.select(doc_id("page_id"), col("url").cast("string"), text("html"))
    return map_batches(
        rows, extract_batch, "page_id long, url string, text string, n_chars long"
    )


def extract_page_text(html: str, weights: ContentWeights) -> str:
    """Return the text of the page's highest-scoring span, excluding blocks whose words are all likely boilerplate."""
    page = parse_page(html)
    log_odds = weights.log_odds(page)
    start, end = find_max_subarray(token_scores(page.tokens, log_odds).tolist())
    positions = np.arange(len(log_odds))
    return _join_selected_blocks(
        page.tokens, (start <= positions) & (positions < end) & (log_odds > 0)
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the ``[start, end)`` bounds of the maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_sum, best_bounds = 0.0, (0, 0)
    current_sum, start = 0.0, 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_bounds = (start, i + 1)
    return best_bounds


def _element_prior(name: str) -> tuple[float, float]:
    if name in _PROSE_TAGS or is_inline(name):
        return (4.6, 4.6) if name == "h1" else (2.2, 2.2)
    return 0.4, 0.4 if name in _DIVIDER_TAGS else -4.6


def _tag_mask(tokens: Sequence[Token]) -> np.ndarray:
    return np.array([token.text is None for token in tokens], bool)


def _word_counts(tokens: Sequence[Token]) -> np.ndarray:
    return np.array([len(token.text.split()) if token.text else 0 for token in tokens])


def _main_content_mask(tokens: Sequence[Token], main_text: str) -> np.ndarray:
    lines = set(main_text.split("\n"))
    main_blocks = {
        block for block, line in _get_block_texts(tokens).items() if line in lines
    }
    # A closing tag belongs to the block after the one it closes, so extend the range by one.
    block_range = range(min(main_blocks), max(main_blocks) + 2) if main_blocks else ()
    return np.array(
        [
            token.block in (block_range if token.text is None else main_blocks)
            for token in tokens
        ],
        bool,
    )


def _join_selected_blocks(tokens: Sequence[Token], is_selected: np.ndarray) -> str:
    """Join the full text of every block that contains at least one selected word."""
    selected_blocks = {
        token.block
        for token in compress(tokens, is_selected)
        if token.text and not token.text.isspace()
    }
    return "\n".join(
        _get_block_texts(
            token for token in tokens if token.block in selected_blocks
        ).values()
    )


def _get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, keyed by block index."""
    groups = groupby(
        (token for token in tokens if token.text), key=lambda token: token.block
    )
    lines = (
        (block, " ".join("".join(token.text for token in group).split()))
        for block, group in groups
    )
    return {block: line for block, line in lines if line}
