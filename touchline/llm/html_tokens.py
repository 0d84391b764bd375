"""Linear-time HTML tokenizer that tolerates malformed markup and produces tag tokens, text tokens and span features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

LINKS, ARTICLE = "links", "article"

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+>?
      | <(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_CHARACTER_PATTERN = re.compile(r"\w")
# A class such as "has-sidebar" describes the surrounding layout rather than a sidebar, so it is not split into words.
_NAME_PART_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+"
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*+")

# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:\s[^>]*+)?(?:>|\Z)|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup svg time tt u var wbr""".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_LANDMARKS = {"article": "article", "articleBody": "article", "main": "main"}
_PAGE_LEVEL_TAGS = frozenset("body html main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose tag name describes their purpose and is treated like a class name.
_SEMANTIC_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
# On a page without an h1, the minimum fraction and number of words for an element to count as a page wrapper.
_WRAPPER_SHARE, _WRAPPER_WORDS = 0.8, 40


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node. ``element`` is the tag name, or for text, the enclosing block's tag name."""

    element: str
    text: str | None
    block: int
    landmark: str | None
    in_link: bool = False


class SpanFeature(NamedTuple):
    """A named feature that covers the tokens in ``[start, end)`` and for which weights are learned.

    ``in:WORD`` is a keyword from an element's class, id or role, or its tag name if that is semantic. For an element that
    wraps the page or its article, the keyword says little about the contents, so ``around:WORD`` is used instead.
    ``LINKS`` marks a block whose words are all link text, and ``ARTICLE`` marks the contents of an article.
    """

    name: str
    start: int
    end: int


class Page(NamedTuple):
    tokens: list[Token]
    cues: list[SpanFeature]


@dataclass(slots=True)
class _Element:
    name: str = ""
    holder: str = "body"
    landmark: str | None = None
    is_landmark: bool = False
    opens_article: bool = False
    is_hidden: bool = False
    in_link: bool = False
    words: list[str] = field(default_factory=list)
    start: int = 0
    end: int = 0
    n_words: int = 0
    has_headline: bool = False


def is_inline(name: str) -> bool:
    return name in _INLINE_TAGS


def parse_page(html: str) -> Page:
    """Tokenize all visible content of a page, skipping scripts, styles, comments, templates and hidden elements.

    ``block`` increments at every non-inline tag. ``landmark`` is ``article`` or ``main`` inside those elements.
    """
    tokens: list[Token] = []
    stack = [_Element()]
    open_tag_counts = Counter()
    closed_elements = []
    position = block = 0

    def close_element(name: str, has_end_tag: bool = False) -> None:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if has_end_tag and element.name == name and not element.is_hidden:
                tokens.append(Token(name, None, block, element.landmark))
            element.end = len(tokens)
            stack[-1].n_words += element.n_words
            stack[-1].has_headline |= element.has_headline
            if element.words or element.is_landmark:
                closed_elements.append(element)
            if element.name == name:
                return

    while position < len(html):
        match = _MARKUP_PATTERN.search(html, position)
        start, end = match.span() if match else (len(html), len(html))
        if position < start and not (parent := stack[-1]).is_hidden:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html[position:start]))
            tokens.append(
                Token(parent.holder, text, block, parent.landmark, parent.in_link)
            )
            parent.n_words += 0 if parent.in_link else len(text.split())
        position = end
        if not match or not match["name"]:
            continue
        name, attributes = match["name"].lower(), match["attributes"]
        if name in _RAW_TEXT_END_PATTERNS:
            if not match["closing"] and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            continue
        block += name not in _INLINE_TAGS
        if match["closing"]:
            if open_tag_counts[name]:
                close_element(name, has_end_tag=True)
            continue
        if open_tag_counts["p"] and name not in _INLINE_TAGS and name not in _VOID_TAGS:
            close_element("p")
        if name in _SIBLING_CLOSED_TAGS and stack[-1].name == name:
            close_element(name)
        element = _create_element(name, attributes, stack[-1], len(tokens))
        if not element.is_hidden:
            tokens.append(Token(name, None, block, element.landmark))
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            stack.append(element)
            open_tag_counts[name] += 1
    while len(stack) > 1:
        close_element(stack[-1].name)
    return Page(
        tokens,
        _extract_element_features(closed_elements, stack[0])
        + _extract_link_features(tokens),
    )


def _create_element(
    name: str, attributes: str, parent: _Element, start: int
) -> _Element:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = _NAME_PART_PATTERN.findall(
        f"{attrs.get('class', '')} {attrs.get('role', '')}"
    )
    id_words = _NAME_PART_PATTERN.findall(attrs.get("id", ""))
    # Ignore heading ids and multi-word ids inside an article: they are link anchors derived from the text.
    if name not in _HEADING_TAGS and (
        parent.landmark != "article" or len(id_words) == 1
    ):
        words += id_words
    words = {word.lower() for word in words} | _SEMANTIC_TAGS.intersection([name])
    if parent.landmark or not words.isdisjoint(["article", "entry", "post", "story"]):
        words.discard("header")
    landmark = next(
        filter(
            None, map(_LANDMARKS.get, (name, attrs.get("role"), attrs.get("itemprop")))
        ),
        None,
    )
    is_hidden = (
        name == "template"
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    return _Element(
        name=name,
        holder=parent.holder if name in _INLINE_TAGS else name,
        landmark=landmark or parent.landmark,
        is_landmark=bool(landmark),
        opens_article=landmark == "article" != parent.landmark,
        is_hidden=parent.is_hidden or is_hidden,
        # Headings often link to their own page or section, so their links do not count as link text.
        in_link=(name == "a" and parent.holder not in _HEADING_TAGS)
        or (parent.in_link and name in _INLINE_TAGS),
        words=sorted(words),
        start=start,
        has_headline=name == "h1",
    )


def _extract_element_features(
    closed_elements: list[_Element], root: _Element
) -> list[SpanFeature]:
    """Build span features from elements in closing order (post-order), so a wrapper is visited before its ancestors."""
    features, wrapper_start = [], -1
    for element in closed_elements:
        num_wrapper_signals = (
            element.is_landmark
            + element.has_headline
            + (2 * element.n_words > root.n_words)
        )
        has_most_words = not root.has_headline and element.n_words >= max(
            _WRAPPER_SHARE * root.n_words, _WRAPPER_WORDS
        )
        is_wrapper = (
            num_wrapper_signals > 1
            or has_most_words
            or element.name in _PAGE_LEVEL_TAGS
            or element.start <= wrapper_start
        )
        if is_wrapper:
            wrapper_start = max(wrapper_start, element.start)
        features += [
            SpanFeature(
                f"{'around' if is_wrapper else 'in'}:{word}", element.start, element.end
            )
            for word in element.words
        ]
        if element.opens_article and element.end - element.start > 2:
            features.append(SpanFeature(ARTICLE, element.start + 1, element.end - 1))
    return features


def _extract_link_features(tokens: list[Token]) -> list[SpanFeature]:
    features, start = [], 0
    for _, group in groupby(tokens, key=lambda token: token.block):
        block_tokens = list(group)
        if {
            token.in_link
            for token in block_tokens
            if token.text and _WORD_CHARACTER_PATTERN.search(token.text)
        } == {True}:
            features.append(SpanFeature(LINKS, start, start + len(block_tokens)))
        start += len(block_tokens)
    return features
