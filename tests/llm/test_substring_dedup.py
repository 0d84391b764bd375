"""Test compact windows against their definition, and passage deduplication against a brute-force search."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import create_corpus_df, random_text, split_words, words
from tests.support import assert_same_rows, collect_rows, collect_sorted
from touchline.llm import passages as token_arrays
from touchline.llm import queries
from touchline.llm.passages import PassageRules, compact_windows
from touchline.llm.substring_dedup import drop_repeated_passages, find_repeated_passages


def _generate_unique_words(rng, count):
    """Generate words that occur in no other text, so that injected duplicates have exact boundaries."""
    return " ".join(f"é{rng.getrandbits(40):x}" for _ in range(count))


@pytest.mark.parametrize("distinct_tokens", [1, 4, 2**32])
def test_each_eligible_passage_is_in_exactly_one_window_with_min_hash_node(
    distinct_tokens,
):
    hashes = np.random.default_rng(1).integers(distinct_tokens, size=130)
    offsets = np.array([0, 60, 60, 66, 73, 130])
    covered = Counter()
    for row, node, start, end in zip(*compact_windows(hashes, offsets, 7)):
        assert hashes[node] == hashes[start:end].min()
        covered.update(
            (row, a, b)
            for a in range(start, node + 1)
            for b in range(max(node + 1, a + 7), end + 1)
        )
    expected = [
        (row, a, b)
        for row in range(5)
        for a in range(*offsets[row : row + 2])
        for b in range(a + 7, offsets[row + 1] + 1)
    ]
    assert covered == Counter(expected)


def test_exact_duplicate_removal_matches_brute_force(spark):
    rng = Random(2)
    passages = [
        _generate_unique_words(rng, length)
        for length in (30, 49, 50, 50, 51, 64, 130, 400)
    ]
    texts = [
        " ".join(
            f"{_generate_unique_words(rng, rng.randint(8, 70))} {passage}"
            for passage in rng.sample(passages, rng.randint(0, 3))
        )
        for _ in range(120)
    ]
    seen, expected = set(), []
    for tokens in map(split_words, texts):
        ngrams = [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(50)
        }
        expected.append(
            (
                " ".join(
                    word for i, word in enumerate(tokens) if i not in removed_positions
                ),
                len(removed_positions),
            )
        )
        seen.update(ngrams)
    result = find_repeated_passages(
        create_corpus_df(spark, enumerate(texts)).repartition(4)
    ).orderBy("doc_id")
    assert collect_rows(result, "text", "n_removed_words") == expected


def test_handles_near_duplicates_and_edge_case_rows(spark):
    rng = Random(3)
    passage, long_text, intra_doc_repeat, duplicate_row_text = (
        _generate_unique_words(rng, count) for count in (200, 60_000, 60, 60)
    )
    tokens = passage.split()
    lightly_edited = " ".join(
        [*tokens[:60], "changed", *tokens[61:130], "added", *tokens[130:]]
    ).replace("a", "A")
    heavily_edited = " ".join(
        "x" if i % 12 == 0 else word for i, word in enumerate(tokens)
    )
    rows = [
        (1, f"{long_text} {passage}"),
        (2, f"Before it.\n{lightly_edited}\nAfter it."),
        (3, heavily_edited),
        (4, f"{intra_doc_repeat} and {intra_doc_repeat}"),
        (5, duplicate_row_text),
        (5, duplicate_row_text),
        (6, None),
        (7, "ka " * 500),
        (8, "ka " * 300),
        (9, long_text),
        (None, passage),
    ]
    result = find_repeated_passages(create_corpus_df(spark, rows)).collect()
    modified = {
        row.doc_id: (row.text, [tuple(span) for span in row.passages])
        for row in result
        if row.n_removed_words
    }
    assert modified == {
        2: ("Before it.\nAfter it.", [(11, 11 + len(lightly_edited), 1)]),
        8: ("", [(0, 899, 7)]),
        9: ("", [(0, len(long_text), 1)]),
    }
    unchanged = Counter((row.doc_id, row.text) for row in result if not row.passages)
    assert unchanged == Counter(
        (doc_id, text or "") for doc_id, text in rows if doc_id not in modified
    )


def test_drop_repeated_passages_preserves_columns_and_removes_fully_duplicated_documents(
    spark,
):
    passage = _generate_unique_words(Random(4), 70)
    docs = create_corpus_df(
        spark,
        [(1, passage), (2, f"Zoë wrote: {passage}"), (3, passage), (4, None), (5, "")],
    )
    assert_same_rows(
        drop_repeated_passages(docs),
        create_corpus_df(spark, [(1, passage), (2, "Zoë wrote:"), (4, None), (5, "")]),
    )


def test_empty_corpus_has_no_duplicates(spark):
    assert find_repeated_passages(create_corpus_df(spark, [])).isEmpty()


def _word_ngrams(text, length=50):
    tokens = split_words(text)
    return {
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    }


def test_finds_duplicate_despite_earlier_partial_quotations(spark):
    rng = Random(11)
    passage = words(rng, 60)
    prefix = random_text(rng, 70, "bb")
    suffix = random_text(rng, 70, "cc")
    quotations = [
        f"{random_text(rng, 30, 'bb')} {' '.join(passage[start : start + 30])} {random_text(rng, 30, 'cc')}"
        for start in [0, 10, 20, 30] * 20
    ]
    rows = [
        *enumerate(quotations),
        (100, " ".join(passage)),
        (101, f"{prefix} {' '.join(passage)} {suffix}"),
    ]
    modified_rows = (
        find_repeated_passages(create_corpus_df(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.passages[0].source_id) for row in modified_rows
    ] == [(101, f"{prefix} {suffix}", 100)]


def _replace_words(passage, *places):
    return " ".join(
        f"changed{i}" if i in places else word for i, word in enumerate(passage)
    )


def test_finds_near_duplicate_despite_earlier_quotations_and_less_similar_variants(
    spark,
):
    # The passages and their altered words are synthetic.
    rng = Random(11)
    passage = words(rng, 60)
    prefix = random_text(rng, 70, "bb")
    suffix = random_text(rng, 70, "cc")
    quotations = [
        f"{random_text(rng, 30, 'bb')} {' '.join(passage[start : start + 30])} {random_text(rng, 30, 'cc')}"
        for start in [0, 10, 20, 30] * 20
    ]
    rows = [
        *enumerate(quotations),
        (99, _replace_words(passage, 15, 25, 35, 45)),
        (100, " ".join(passage)),
    ]
    rows.append((101, f"{prefix} {_replace_words(passage, 30)} {suffix}"))
    modified_rows = (
        find_repeated_passages(create_corpus_df(spark, rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert [
        (row.doc_id, row.text, row.passages[0].source_id) for row in modified_rows
    ] == [(101, f"{prefix} {suffix}", 100)]


def test_finds_near_duplicate_when_source_quotes_parts_of_passage_much_earlier(spark):
    # The passage and its altered word are synthetic.
    rng = Random(13)
    passage = words(rng, 60)
    parts = [
        f"{' '.join(passage[start : start + 10])} {_generate_unique_words(rng, 400)}"
        for start in range(0, 55, 7)
    ]
    source = " ".join([*parts, *passage])
    rows = [(doc_id, part) for doc_id, part in enumerate(parts[::2])] + [
        (10, source),
        (11, _replace_words(passage, 30)),
    ]
    result = (
        find_repeated_passages(create_corpus_df(spark, rows))
        .filter("doc_id = 11")
        .first()
    )
    assert (result.text, [span.source_id for span in result.passages]) == ("", [10])


def test_no_cross_document_duplicates_remain_when_every_shingle_is_common(spark):
    rng = Random(12)
    passages = [rng.choices("abcd", k=rng.randint(50, 70)) for _ in range(15)]
    filler_docs = [rng.choices("abcd", k=rng.randint(50, 90)) for _ in range(400)]
    quoting_docs = [
        rng.choices("abcd", k=20) + passage + rng.choices("abcd", k=20)
        for passage in passages * 3
    ]
    result = find_repeated_passages(
        create_corpus_df(spark, enumerate(map(" ".join, filler_docs + quoting_docs)))
    ).collect()
    assert (
        max(
            Counter(
                ngram for row in result for ngram in _word_ngrams(row.text)
            ).values()
        )
        == 1
    )
    assert {row.doc_id for row in result if row.n_removed_words} == set(range(415, 445))


def _brute_force_removed_positions(texts):
    """Return the (document index, word index) pairs that an exact Jaccard similarity search would remove.

    Each passage of 48 to 52 words is compared with every earlier 50-word passage with the same first and last shingle.
    """
    passages_by_endpoints = defaultdict(set)
    removed_by_doc = []
    for tokens in (split_words(text.encode().lower().decode()) for text in texts):
        shingles, covered = [
            tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)
        ], set()
        for length in range(44, 49):
            for i in range(len(shingles) - length + 1):
                if sources := passages_by_endpoints.get(
                    (shingles[i], shingles[i + length - 1])
                ):
                    candidate = set(shingles[i : i + length])
                    if any(
                        5 * len(candidate & source) >= 4 * len(candidate | source)
                        for source in sources
                    ):
                        covered.update(range(i, i + length + 4))
        for i in range(len(shingles) - 45):
            passages_by_endpoints[shingles[i], shingles[i + 45]].add(
                frozenset(shingles[i : i + 46])
            )
        removed_by_doc.append(covered)
    return {
        (doc_id, position)
        for doc_id, covered in enumerate(removed_by_doc)
        for position in covered
    }


def _removed_word_positions(result, texts):
    return {
        (doc_id, position)
        for doc_id, passages in collect_rows(result, "doc_id", "passages")
        for passage in passages
        for position in range(
            *(
                len(split_words(texts[doc_id][: passage[boundary]]))
                for boundary in ("start", "end")
            )
        )
    }


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(tile_size=3)], ids=["whole", "in tiles"]
)
def test_no_false_positives_and_high_recall_against_exact_jaccard(spark, rules):
    # The passages and their edits are synthetic.
    rng = Random(5)

    def apply_random_edits(passage):
        edit_rate = rng.choice([0.01, 0.02, 0.04, 0.08])
        edited_words = (
            rng.choice(["", "new", f"{word} new"]) if rng.random() < edit_rate else word
            for word in passage
        )
        return " ".join(filter(None, edited_words))

    passages = [words(rng, rng.randint(50, 220)) for _ in range(30)]
    texts = [
        f"{random_text(rng, n % 90)} {apply_random_edits(rng.choice(passages))} {random_text(rng, n % 7)}"
        for n in range(400)
    ]
    expected = _brute_force_removed_positions(texts)
    actual = _removed_word_positions(
        find_repeated_passages(create_corpus_df(spark, enumerate(texts)), rules), texts
    )
    assert actual <= expected
    assert len(actual) > 0.98 * len(expected) > 20_000


def test_query_has_no_false_positives_and_high_recall_against_exact_jaccard(
    spark, tiny_dir
):
    texts = [
        text
        for _, text in collect_sorted(
            queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = _brute_force_removed_positions(texts)
    actual = _removed_word_positions(
        queries.deduplicated_passages(spark, tiny_dir), texts
    )
    assert actual <= expected
    assert len(actual) > 0.98 * len(expected)


def test_periodic_text_is_not_a_duplicate_of_a_short_quotation(spark):
    # The periodic texts are synthetic.
    rng = Random(6)
    phrases = [words(rng, 8) for _ in range(100)]
    quotations = [
        f"{random_text(rng, 40, 'bb')} {' '.join(phrase * 2)} {random_text(rng, 40, 'bb')}"
        for phrase in phrases
    ]
    texts = [*quotations, *(" ".join(phrase * 25) for phrase in phrases)]
    assert (
        find_repeated_passages(create_corpus_df(spark, enumerate(texts)))
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_templated_documents_avoid_all_pairs_comparison(monkeypatch):
    rng = np.random.default_rng(7)
    rules = PassageRules()
    n_docs = 2000
    tokens = np.tile(np.arange(rules.block_tokens, dtype=np.int32), (n_docs, 1))
    slot_values = rng.integers(1, 1000, (n_docs, 3))
    for slot, start in enumerate((5, 18, 30)):
        tokens[:, start : start + 5] += 1000 * slot_values[:, [slot]].astype(np.int32)
    comparison_counts = []
    original_are_similar = token_arrays._are_similar
    monkeypatch.setattr(
        token_arrays,
        "_are_similar",
        lambda *args: comparison_counts.append(len(args[0]))
        or original_are_similar(*args),
    )

    tokens = np.vstack([tokens, tokens])
    doc_ids = np.tile(np.arange(n_docs), 2)
    is_open = (np.arange(2 * n_docs) < n_docs)[:, None] & (
        np.arange(token_arrays.BLOCK_SIZE) == 0
    )
    passages = token_arrays.list_passages(
        tokens, np.full((len(tokens), 1), 46), is_open, is_open[::-1], rules
    )
    matched, sources = token_arrays.find_sources(
        tokens, passages, np.zeros_like(doc_ids), doc_ids, rules
    )
    differ_in_at_most_one_slot = np.tril(
        (slot_values[:, None] == slot_values).sum(axis=2) >= 2, -1
    )
    assert (
        sorted(passages.line[matched])
        == list(np.flatnonzero(differ_in_at_most_one_slot.any(axis=1)))
        != []
    )
    assert differ_in_at_most_one_slot[passages.line[matched], sources].all()
    assert sum(comparison_counts) < 5 * n_docs


def test_source_is_smallest_doc_id_containing_passage(spark):
    passage = _generate_unique_words(Random(8), 80)
    result = find_repeated_passages(
        create_corpus_df(spark, [(9, passage), (-3, passage), (4, passage)])
    )
    assert collect_sorted(result, "doc_id", "passages.source_id") == [
        (-3, []),
        (4, [-3]),
        (9, [-3]),
    ]
