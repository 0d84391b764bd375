"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import os
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_corpus_df, library_tokenizer, random_text
from tests.support import create_df, collect_rows
from touchline.errors import ConfigurationError
from touchline.llm import bpe

FRAGMENTS = [
    *"'stremvld aA1.é½中😀\n\t\r\0\x1c\x85\xa0　́",
    "'ll",
    "'re",
    "  ",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def _expected_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(vocabulary, texts):
    ids, offsets = bpe.encode_texts(pa.array(texts), vocabulary)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        _expected_ids(text) for text in texts
    ]


@pytest.mark.parametrize("length", [2, 3, 7, 8, 255, 256, 257, 30_000])
def test_tied_pairs_merge_left_to_right_for_any_pretoken_length(vocabulary, length):
    for text in (
        "a" * length,
        "=" * length,
        " " * length,
        "".join(Random(length).choices("aeinst", k=length)),
    ):
        assert bpe.encode_texts(pa.array([text]), vocabulary)[
            0
        ].tolist() == _expected_ids(text)


def test_pretokenization_matches_reference_across_unicode_versions(vocabulary):
    # An apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding character.
    code_points = [*range(0x80, 0x3000), *range(0x10000, 0x34000, 7)]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bpe.encode_texts(pa.array([text]), vocabulary)[0].tolist() == _expected_ids(
        text
    )


def test_encode_decode_round_trips_edge_case_rows(spark, vocabulary):
    long_text = random_text(Random(1), 150_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "It's <|endoftext|> Zoë"),
        (3, "It's <|endoftext|> Zoë"),
        (None, " x"),
        (4, long_text),
    ]
    encoded_df = bpe.encode(create_corpus_df(spark, rows), vocabulary)
    assert collect_rows(encoded_df) == [
        (doc_id, _expected_ids(text)) for doc_id, text in rows
    ]
    assert collect_rows(bpe.decode(encoded_df, vocabulary)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.decode(
        bpe.encode(create_corpus_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary):
    truncated_ids = _expected_ids("😀 é")[1:]
    df = create_df(
        spark,
        "ids array<int>, text string",
        [(truncated_ids, "old"), ([64, None, 99_999, -1], None), (None, "")],
    )
    assert collect_rows(bpe.decode(df, vocabulary)) == [
        library_tokenizer().decode(truncated_ids),
        "a",
        "",
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
