"""Small test corpora and reference implementations. All text is synthetic."""

import os
import re
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from touchline.llm.bpe import DEFAULT_TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ne pu ra si to vu ye".split(),
    "bb": "sch ung ach ter ein üb ßen keit ger zwi".split(),
    "cc": "до ре ми фа со ля си ну ты же".split(),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row count size score ids spans blocks cut label length number offset redacted text_hash a.b".split()


def words(rng: Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang])`` tuples, with extra columns to test name collisions."""
    records = [
        (doc_id, text, *(lang or ["aa"]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_runs_brute_force(
    text: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return all periodic runs as ``(start, length, period)`` by comparing the text with itself at increasing lags."""
    word_to_id = {word: word_id for word_id, word in enumerate(text)}
    word_ids = np.array([word_to_id[word] for word in text])
    periods = {}
    for lag in range(1, len(text) // min_repeats + 1):
        min_match_length = max(min_words, min_repeats * lag) - lag
        for match in re.finditer(b"\1+", (word_ids[lag:] == word_ids[:-lag]).tobytes()):
            if len(match[0]) >= min_match_length:
                periods.setdefault((match.start(), len(match[0]) + lag), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(
    text: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(text) if i not in dropped_indices]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
