"""Detect and redact credentials using only built-in Spark functions.

Three regular expressions match known secret formats. Any other long token is scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under the
first. The scan is a single expression per row, so it reads each full text once and needs no shuffle.
"""

import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    elt,
    exists,
    explode,
    get,
    greatest,
    initcap,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.corpus import doc_id, sample, text, unwrap_with_text, wrap_rows

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
# A character's Markov state is its 1-based index in this alphabet. State 0 marks the start of a token.
_ALPHABET = string.ascii_letters + string.digits + "+/_-="
_NUM_STATES = len(_ALPHABET) + 1

# Common words in source code identifiers, used as training data because a prose corpus contains no code.
_CODE_WORDS = """
    abstract access account action adapter add address admin api app application array async attribute auth backup
    base batch bean block body buffer build builder button byte cache callback channel check child class client close
    cluster code column command component config connection container content context controller convert count create
    current data database date debug default delete description device directory display document download element
    enabled end engine entry environment error event exception execute export factory field file filter find first
    format function get global group handler header height helper host http id image impl import index info init input
    instance interface internal item java job json key label last layout length library limit line link list listener
    load local lock log main manager map max memory message method min model module name network new next node null
    number object offset open option order output package page parameter parent parse password path pool port position
    process product project property provider proxy public query queue read record register release remove request
    resource response result row run schema search security select server service session set settings share simple
    singleton size socket source start state static status storage stream string style support system table target
    task template test text thread time timeout token total transaction type update url user util valid value version
    view visible width window with worker wrapper write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of random string versus identifier for each state transition.

    A token is classified as random if its total score reaches ``min_bits`` and its mean score reaches
    ``min_bits_per_character``.
    """

    step_bits: tuple[float, ...]
    min_bits: float = 10.0
    min_bits_per_character: float = 0.4

    @cached_property
    def _table(self) -> Column:
        return lit(np.array(self.step_bits))

    def log_likelihood_ratio(self, token: Column) -> Column:
        return aggregate(
            _steps(token),
            lit(0.0),
            lambda acc, transition: acc + self._table[transition],
        )

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.min_bits), length(token) * self.min_bits_per_character
        )
        return self.log_likelihood_ratio(token) >= threshold


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all ``(value, is_secret)`` rows, collecting only the fixed-size transition counts.

    Rows with a null are ignored. With no samples, the two models are identical and no token is classified as random.
    """
    transitions = samples.dropna(subset=["value", "is_secret"]).select(
        col("is_secret").cast("boolean"), explode(_steps(col("value"))).alias("step")
    )
    counts = {
        (row.is_secret, row.step): row["count"]
        for row in transitions.groupBy("is_secret", "step").count().collect()
    }

    def log_probabilities(is_secret: bool, state: int) -> list[float]:
        smoothed = [
            counts.get((is_secret, state * _NUM_STATES + next_state), 0) + 0.5
            for next_state in range(_NUM_STATES)
        ]
        return [math.log2(count / sum(smoothed)) for count in smoothed]

    pairs_by_state = (
        zip(log_probabilities(True, state), log_probabilities(False, state))
        for state in range(_NUM_STATES)
    )
    return RandomnessModel(
        tuple(
            round(secret_logp - identifier_logp, 3)
            for pairs in pairs_by_state
            for secret_logp, identifier_logp in pairs
        )
    )


def default_samples(
    docs: DataFrame, size: int = 6000, max_rows: int = 400, max_chars: int = 1_000_000
) -> DataFrame:
    """Generate labelled ``(value, is_secret)`` training data, so users need not store real keys to fit a model.

    The secrets are ``size`` digests in common key encodings. The identifiers follow common naming conventions:
    ``size`` are built from programming words, and up to ``size`` more from corpus words. The corpus words come from a
    sample of at most ``max_rows`` documents and ``max_chars`` characters.
    """
    ids = docs.sparkSession.range(size, numPartitions=2)
    digest = sha2(col("id").cast("string"), 512)
    base64 = F.base64(unhex(left(digest, lit(96))))
    alphanumeric = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    encodings = [
        digest,
        upper(digest),
        base64,
        url_safe,
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
    secrets = ids.select(
        left(_choose_by_key(encodings, col("id")), lit(40)).alias("value")
    )

    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        code_words[pmod(F.hash("id", lit(index)), lit(len(_CODE_WORDS)))]
        for index in range(3)
    ]
    phrase_pattern = lit("[A-Za-z]{1,40}(?:[^A-Za-z]{1,5}[A-Za-z]{1,40}){0,2}")
    phrases = sample(docs, max_rows, max_chars).select(
        explode(regexp_extract_all("text", phrase_pattern, 0))
    )
    phrases = phrases.distinct().orderBy(xxhash64("col")).limit(size)
    word_lists = ids.select(array(*sampled_words).alias("words")).union(
        phrases.select(split("col", "[^A-Za-z]+"))
    )

    camel_case = array_join(transform("words", lambda word: initcap(word)), "")
    joined = [array_join("words", separator) for separator in ("", "_", "-", "/")]
    suffix_number = pmod(F.hash("words"), lit(2100)).cast("string")
    digits_by_separator = {"": 4, "_v": 1, "-": 4, "/": 2}
    suffixes = [
        concat(lit(separator), right(suffix_number, lit(digits)))
        for separator, digits in digits_by_separator.items()
    ]
    name = _choose_by_key(
        [camel_case, camel_case, *joined, upper(joined[1])], xxhash64("words")
    )
    suffix = _choose_by_key([*suffixes, *[lit("")] * 8], xxhash64(lit(1), "words"))
    identifiers = word_lists.select(concat(name, suffix).alias("value"))
    return secrets.withColumn("is_secret", lit(True)).union(
        identifiers.withColumn("is_secret", lit(False))
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, with each span's ``kind``, ``start`` and exclusive ``end`` in characters.

    ``assign`` is a name such as ``password`` together with an assigned value of 12 or more characters, ``access`` is a
    cloud access key, and ``hex`` is 16 or more hexadecimal digits. These pattern spans may overlap. ``random`` is a
    token that the model classifies as random and that no pattern span contains. Spans are sorted by start, then in
    ``KINDS`` order. A null or empty text has no spans. Duplicate rows and null ids are scanned like any other row,
    extra columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        doc_id(),
        _bind(text(), lambda text_col: _detect_spans(text_col, model)).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each group of overlapping ``find_secrets`` spans with one placeholder, keeping all rows and columns.

    ``n_chars`` is updated when the text changes. Rows without secrets, including those with null text, are unchanged.
    A text with secrets is rebuilt from a character array, which uses about 60 bytes of memory per character.
    """

    def redact(text_col: Column) -> Column:
        return _bind(
            _detect_spans(text_col, model),
            lambda spans: when(
                F.size(spans) > 0, _replace(text_col, spans, placeholder)
            ),
        )

    return unwrap_with_text(
        wrap_rows(docs, _bind(text(), redact).alias("redacted")), "redacted"
    )


def _detect_spans(text_col: Column, model: RandomnessModel) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    rules = [
        (_ASSIGNMENT_PATTERN, is_long_enough),
        (_ACCESS_KEY_PATTERN, None),
        (_HEX_PATTERN, None),
        (_TOKEN_PATTERN, model.is_random),
    ]
    sorted_spans = sort_array(
        concat(*[_matches(text_col, kind, *rule) for kind, rule in enumerate(rules)])
    )

    def drop_contained_random_spans(spans: Column) -> Column:
        def make_keep_predicate(max_ends: Column) -> Callable:
            return lambda span, index: (span["kind"] < len(PATTERN_KINDS)) | (
                span["end"] > _before(max_ends, index)
            )

        return _bind(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(spans, make_keep_predicate(max_ends)),
        )

    def with_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return transform(_bind(sorted_spans, drop_contained_random_spans), with_kind_name)


def _matches(
    text_col: Column,
    kind: int,
    pattern: str,
    predicate: Callable[[Column], Column] | None,
) -> Column:
    """Return the regex matches that satisfy ``predicate`` as ``(start, kind, end)`` structs.

    Spark does not return match positions, so they are computed from cumulative lengths.
    """

    def to_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(kind).alias("kind"),
            end.alias("end"),
        )
        return when(predicate(match), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text_col, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        any_accepted = (
            exists(matches, lambda match: predicate(match))
            if predicate
            else F.size(matches) > 0
        )
        return when(
            any_accepted, array_compact(zip_with(matches, ends, to_span))
        ).otherwise(array())

    return _bind(regexp_extract_all(text_col, lit(pattern), 0), locate_matches)


def _replace(text_col: Column, spans: Column, placeholder: str) -> Column:
    """Replace the spans with ``placeholder``.

    The text is indexed as a character array because each ``substring`` call would rescan it from the start.
    """

    def rebuild_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            selected = transform(
                sequence(start, end - 1), lambda index: characters[index]
            )
            return when(start < end, array_join(selected, "")).otherwise("")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = _before(max_ends, index)
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), F.size(characters)),
        )

    max_ends = _prefix_scan(spans["end"], greatest).alias("reach")
    return _bind(
        struct(split(text_col, "").alias("characters"), max_ends), rebuild_text
    )


def _steps(token: Column) -> Column:
    """Return the token's state transitions as indices into the flattened transition matrix."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(_ALPHABET))
    )
    return _bind(
        states,
        lambda bound_states: transform(
            bound_states,
            lambda state, index: _before(bound_states, index) * _NUM_STATES + state,
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over non-negative integers.

    Doubling the stride takes O(n log n) steps, whereas appending one element at a time would take O(n^2).
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, index: combine(total, _before(totals, index, stride))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(F.size(initial) + 1).cast("int")), initial, scan_step
        )

    return _bind(values, scan)


def _before(values: Column, index: Column, offset: Column | int = 1) -> Column:
    return coalesce(get(values, index - offset), lit(0))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _choose_by_key(options: list[Column], key: Column) -> Column:
    return elt((pmod(key, lit(len(options))) + 1).cast("int"), *options)
