"""Tests for main-text extraction on synthetic HTML pages."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import create_df, collect_rows
from touchline.llm.html_extraction import (
    ContentWeights,
    find_max_subarray,
    extract_main_text,
    fit_content_weights,
    label_by_markup,
    extract_page_text,
    token_scores,
    train_content_weights,
)
from touchline.llm.html_tokens import parse_page
from touchline.llm.queries import read_table

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "The harbour reopened on Monday after three weeks of repairs."


def _generate_page(rng, marked):
    """Return ``(html, main_text)`` for a page whose boilerplate blocks are identifiable only by their CSS class."""
    blocks = [random_text(rng, num_words) for num_words in (4, 40, 30, 1)]
    content_html = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    before, after = (
        f'<div class="{css_class}"><p>{random_text(rng, 25)}</p></div>'
        for css_class in ("upper", "lower")
    )
    container_tag = "article" if marked else "div"
    return (
        f"<body>{before}<{container_tag}>{content_html}</{container_tag}>{after}</body>",
        "\n".join(blocks),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([-1, 2, 1, -9, 3]) == (1, 3)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("just text", "just text"),
        ("<P>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n\t1 < 2</P>", "a&b <i> éA 1 < 2"),
        (
            "<p>un<b>bro</b>ken <a href='>'>link</a> here<p>next line<br>last</p></b></i>",
            "unbroken link here\nnext line\nlast",
        ),
        (
            f'<title>t</title><script>"</p><p>x"</script><style>p{{}}</style><!-- <p>x --><p>{ARTICLE_TEXT}',
            ARTICLE_TEXT,
        ),
        (
            f"<header>{ARTICLE_TEXT} !</header><nav>{ARTICLE_TEXT} !</nav><p>{ARTICLE_TEXT}</p><form>a b c</form><footer>{ARTICLE_TEXT} !",
            ARTICLE_TEXT,
        ),
        (
            f'<p>{ARTICLE_TEXT}<div class="inline-ad">Buy now</div><aside>More</aside><p>{ARTICLE_TEXT}',
            f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        ),
        (
            f'<body class="sidebar"><div class="has-sidebar"><p>{ARTICLE_TEXT}</div><div id="userComments"><p>Me too',
            ARTICLE_TEXT,
        ),
        (
            f"<article><header><h1>The big day at last</h1></header><p>{ARTICLE_TEXT}</article>",
            f"The big day at last\n{ARTICLE_TEXT}",
        ),
        (
            f"<div><a>Home</a></div><div><a>News</a></div><div><p>{ARTICLE_TEXT}</p></div><div>All rights</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<p>{ARTICLE_TEXT} {ARTICLE_TEXT} {ARTICLE_TEXT}<p><a>Up</a> | <a>Top</a><p>{ARTICLE_TEXT * 4}",
            f"{ARTICLE_TEXT} {ARTICLE_TEXT} {ARTICLE_TEXT}\n{ARTICLE_TEXT * 4}",
        ),
        (
            f"<div><p>{ARTICLE_TEXT} !</div><ul>{'<li><a>Menu entry</a>' * 5}</ul><div><p>{ARTICLE_TEXT * 2}</div>",
            ARTICLE_TEXT * 2,
        ),
        (
            f"<p>{ARTICLE_TEXT}</p><p hidden>x</p><script>never closed <p>x",
            ARTICLE_TEXT,
        ),
        (f"<p>&#{'9' * 5000}; x", "� x"),
    ],
    ids=lambda value: value[:20],
)
def test_strips_markup_and_boilerplate(html, expected):
    assert extract_page_text(html, ContentWeights()) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a ", '<a b="', "<!--", "<", "<script>", "<b></i>"]
)
def test_parses_long_malformed_markup_in_one_pass(unit):
    assert extract_page_text(
        f"<p>{ARTICLE_TEXT}</p>" + unit * 50_000, ContentWeights()
    ).startswith(ARTICLE_TEXT)


def test_weights_fitted_on_marked_pages_generalize_to_unmarked_and_edge_case_pages(
    spark,
):
    rng = Random(1)
    long_page_paragraphs = [random_text(rng, 20) for _ in range(8000)]
    cases = [_generate_page(rng, marked=i < 40) for i in range(60)]
    cases += [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("<p>" + "<p>".join(long_page_paragraphs), "\n".join(long_page_paragraphs)),
    ]
    ids = [*range(len(cases)), 0, None]
    cases += cases[:2]
    pages = with_conflicting_columns(
        create_df(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, html) for page_id, (html, _) in zip(ids, cases)],
        )
    )
    weights = fit_content_weights(label_by_markup(pages))
    assert collect_rows(extract_main_text(pages, weights)) == [
        (page_id, None, text, len(text)) for page_id, (_, text) in zip(ids, cases)
    ]
    assert extract_page_text(cases[50][0], ContentWeights()) != cases[50][1]
    for page in (parse_page(html) for html, _ in cases[:60]):
        scores = token_scores(page.tokens, weights.log_odds(page))
        assert list(np.sign(scores)) == [
            -1 if token.text is None else 1 for token in page.tokens
        ]


@pytest.fixture(scope="module")
def site(spark, tiny_dir):
    """Return labelled pages that all share the same layout."""
    return collect_rows(label_by_markup(read_table(spark, tiny_dir, "pages")))


@pytest.fixture(scope="module", params=["believed", "fitted on another site"])
def weights(request, site):
    return (
        ContentWeights() if request.param == "believed" else train_content_weights(site)
    )


@pytest.mark.parametrize(
    ("middle", "lines"),
    [
        (
            f'<article class="post comments-open"><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></article>',
            [ARTICLE_TEXT] * 2,
        ),
        (
            f"<form><div><article><h1>News</h1><p>{ARTICLE_TEXT}</p></article></div><label>Find</label></form>",
            ["News", ARTICLE_TEXT],
        ),
        (
            f'<div class="content sidebar-right"><h1>News</h1><p>{ARTICLE_TEXT}</p></div>',
            ["News", ARTICLE_TEXT],
        ),
        (
            f'<article><p>{ARTICLE_TEXT}</p><p>The <span class="share-price">price of 12 dollars</span> held.</p></article>',
            [ARTICLE_TEXT, "The price of 12 dollars held."],
        ),
        (
            f'<article><p>{ARTICLE_TEXT}<h2 id="side-effects">Effects</h2><p>{ARTICLE_TEXT}</article>',
            [ARTICLE_TEXT, "Effects", ARTICLE_TEXT],
        ),
        (
            f'<article><p>{ARTICLE_TEXT}</p><section id="related-work"><p>{ARTICLE_TEXT}</p></section></article>',
            [ARTICLE_TEXT] * 2,
        ),
        (f"<article>{f'<div>{ARTICLE_TEXT}</div>' * 5}</article>", [ARTICLE_TEXT] * 5),
        (
            f'<article><h2><a href="#top">Opening</a></h2><p>{ARTICLE_TEXT}</p></article>',
            ["Opening", ARTICLE_TEXT],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<ul><li>1<li>2</ul><table><tr><td>3<td>4</table></article>",
            [ARTICLE_TEXT, *"1234"],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}</p><nav><ul>{'<li><a>More</a></li>' * 30}</ul></nav><p>Bye.</article>",
            [ARTICLE_TEXT, "Bye."],
        ),
        (
            f"<article><h1>News</h1><p>{ARTICLE_TEXT}</article>"
            f"<div id=comments>{f'<article><p>{ARTICLE_TEXT * 3}</article>' * 9}</div>",
            ["News", ARTICLE_TEXT],
        ),
        (
            f"<table><tr><td class=menu>Home and away<td><h1>News</h1>{ARTICLE_TEXT}<br>{ARTICLE_TEXT}</table>",
            ["News", ARTICLE_TEXT, ARTICLE_TEXT],
        ),
    ],
    ids=range(12),
)
def test_extracts_full_article_across_layouts(weights, middle, lines):
    html = f'<body><nav><a>Home</a></nav><div class="ad">Buy it now</div>{middle}<footer>All rights</footer></body>'
    assert extract_page_text(html, weights).split("\n") == lines


def test_learned_weights_remove_boilerplate_without_priors(site):
    empty_prior = ContentWeights({})
    learned_weights = train_content_weights(site[::2], empty_prior)
    assert [extract_page_text(html, learned_weights) for html, _ in site[1::2]] == [
        text for _, text in site[1::2]
    ]
    assert (
        learned_weights.pair("in:footer")[0] < -3
        and learned_weights.pair("in:ad")[0] < -3
    )


def test_training_labels_override_prior_weights():
    rng = Random(2)
    text_pairs = [(random_text(rng, 30), random_text(rng, 40)) for _ in range(21)]
    pages = [
        (
            f"<div class=notice><p>{content}</div><div class=extra><p>{boilerplate}",
            content,
        )
        for content, boilerplate in text_pairs
    ]
    assert extract_page_text(pages[0][0], ContentWeights()) == text_pairs[0][1]
    assert (
        extract_page_text(pages[0][0], train_content_weights(pages[1:]))
        == text_pairs[0][0]
    )


def test_empty_input_returns_default_weights_and_no_rows(spark):
    pages = create_df(spark, PAGES_SCHEMA, [])
    assert fit_content_weights(label_by_markup(pages)) == ContentWeights()
    assert extract_main_text(pages, ContentWeights()).isEmpty()
