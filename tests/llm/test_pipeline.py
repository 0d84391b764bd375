"""End-to-end pipeline tests, and query tests on the tiny dataset. All credentials are fake."""

import html
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import create_corpus_df, library_tokenizer, random_text
from tests.support import collect_sorted
from touchline.llm import queries


def _sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return dict(
        collect_sorted(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(10, 40)}
    passage = random_text(rng, 70)
    prefix = random_text(rng, 90)
    secret_prefix = random_text(rng, 600)
    dirty_texts = {
        1: f"{passage} {'buy it now ' * 60}",
        2: None,
        40: clean_texts[10],
        41: f"{clean_texts[11]} ka",
        42: f"{passage} {random_text(rng, 90)}",
        43: f"{prefix} {passage}",
        44: f"{secret_prefix} password=madeUpForThisTest",
    }
    docs = create_corpus_df(
        spark, [*clean_texts.items(), *dirty_texts.items(), (12, clean_texts[12])]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    *stage_dfs, _ = (
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    )
    assert [df.columns for df in stage_dfs] == [docs.columns] * 4
    assert [df.count() for df in stage_dfs] == [36, 33, 33, 33]
    expected = clean_texts | {
        42: dirty_texts[42],
        43: prefix,
        44: f"{secret_prefix} [SECRET]",
    }
    assert collect_sorted(stage_dfs[-1], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    token_ids = {doc_id: [] for doc_id in expected}
    for doc_id, _, piece in collect_sorted(packed_df, "doc_id", "piece", "ids"):
        token_ids[doc_id] += np.frombuffer(piece, "<u4").tolist()
    assert {
        doc_id: library_tokenizer().decode(tokens[:-1])
        for doc_id, tokens in token_ids.items()
    } == expected


@pytest.mark.parametrize(
    ("stage", "odd_ids_left"),
    [
        (corpus_pipeline.filter_quality, [3, 3, 4, None]),
        (corpus_pipeline.deduplicate_documents, [1, 2, 3, 4, None, None]),
        (corpus_pipeline.deduplicate_passages, [1, 2, 3, 3, 4, None, None]),
        (corpus_pipeline.scrub_secrets, [1, 2, 3, 3, 4, None, None]),
        (corpus_pipeline.pack_sequences, [1, 2, 3, 3, 4, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_very_long_text_in_isolation(
    spark, tmp_path, stage, odd_ids_left
):
    rng = Random(2)
    duplicate_text, null_lang_text, null_id_text, *clean_texts = (
        random_text(rng, 150) for _ in range(23)
    )
    clean_texts[0] = random_text(rng, 100_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, null_lang_text, None),
        (None, null_id_text),
        (None, None, None),
    ]
    result = stage(
        spark,
        create_corpus_df(spark, [*edge_cases, *enumerate(clean_texts, 10)]),
        str(tmp_path),
    )
    documents = result.filter("piece = 0") if "piece" in result.columns else result
    assert Counter(row.doc_id for row in documents.collect()) == Counter(
        [*odd_ids_left, *range(10, 30)]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_token_digests_and_piece_checksums(spark, tiny_dir, texts):
    token_ids = {
        doc_id: library_tokenizer().encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            _sha256_hex(",".join(map(str, token_ids[doc_id]))),
            _sha256_hex(text),
        )
        for doc_id, text in texts.items()
    ]
    assert collect_sorted(queries.token_digests(spark, tiny_dir)) == expected

    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(tokens) + 1 for tokens in token_ids.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array([*token_ids[piece.doc_id], 0], "<u4")[
                piece.start : piece.start + piece.length
            ]
        )


def test_secret_findings_reports_spans_and_counts(spark, tmp_path):
    text = "é token=0123456789abcdef AKIAMADEUPFORATEST q7ZxK2vB9wLmT4rYp8Jd0sNc"
    create_corpus_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:2:24,hex:8:24,access:25:43"
    assert collect_sorted(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 1, 1, 1, _sha256_hex(pattern_spans), f"{pattern_spans},random:44:68"),
        (2, 0, 0, 0, _sha256_hex(""), ""),
    ]


def test_page_texts_extracts_article_blocks(spark, tiny_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted(
        queries.read_table(spark, tiny_dir, "pages"), "page_id", "html"
    )
    assert collect_sorted(queries.page_texts(spark, tiny_dir), "page_id", "text") == [
        (page_id, extract_article_text(page)) for page_id, page in pages
    ]
