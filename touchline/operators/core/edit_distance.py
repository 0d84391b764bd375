"""Exact similarity self-join for strings within edit distance 2.

Each string is split into segments. Two edits affect at most two segments, so any near match is identical outside some
pair of segments: it has the same prefix, the same suffix, and the same middle shifted by at most one position. Each
string is indexed under one signature per pair of segments, and probes the index with the signatures that a near match
of equal or shorter length would have.

Strings become a candidate pair only if about four fifths of their characters match. Oversized buckets, such as names
with a short stem and a long common suffix, are not compared pairwise. Instead, the shared characters are removed and
the search is repeated on the two remaining segments until the buckets are small enough. The number of signatures does
not grow with string length.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from touchline.operators.core.relational import spread, union_all
from touchline.sources.scratch import Workspace, materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 10

# Possible alignments of a probe string with an indexed string: (length difference, shift of the middle part).
_ALIGNMENTS = ((0, 0), (0, -1), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Return each similar pair of distinct ``text`` values as ``(text_a, text_b, distance)``, ``text_a < text_b``."""
    distances = candidate_pairs(texts).select(
        least("text", "other").alias("text_a"),
        greatest("text", "other").alias("text_b"),
        levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return distances.filter("distance > 0").distinct()


def candidate_pairs(texts: DataFrame, max_bucket_size: int = 64) -> DataFrame:
    """Return ``(text, other)`` for each signature that two strings share.

    Signature buckets with more than ``max_bucket_size`` strings are split further. Rows with a null ``extra`` form
    the index. All other rows probe it for strings that are ``extra`` characters shorter.
    """
    initial_rows = texts.selectExpr(
        "text",
        "text AS rest",
        "0L AS signature",
        "explode(array(NULL, 0, 1, 2)) AS extra",
    )
    pair_batches = []
    with Workspace(texts.sparkSession) as workspace:
        signatures = workspace.store(_extend_signatures(spread(initial_rows, "text")))
        while True:
            indexed = signatures.filter("extra IS NULL")
            # Strings with at most MAX_EDITS characters left to compare all match each other, so need no splitting.
            bucket_sizes = (
                indexed.filter(length("rest") > MAX_EDITS).groupBy("signature").count()
            )
            hot_keys = workspace.store(
                bucket_sizes.filter(col("count") > max_bucket_size).select("signature")
            )
            candidates = indexed.join(hot_keys, "signature", "left_anti").selectExpr(
                "signature", "text AS other"
            )
            pairs = (
                signatures.filter("extra IS NOT NULL")
                .join(candidates, "signature")
                .select("text", "other")
            )
            pair_batches.append(materialize(pairs.filter("text <> other")))
            if hot_keys.isEmpty():
                return union_all(pair_batches)
            signatures = workspace.replace(
                signatures,
                _extend_signatures(
                    spread(signatures.join(hot_keys, "signature", "left_semi"), "text")
                ),
            )


def _extend_signatures(df: DataFrame) -> DataFrame:
    """For each segment pair of ``rest``, hash the text outside it into the signature and keep the pair as ``rest``."""
    segment_pairs = ", ".join(
        f"struct({first}, {second})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
    )
    shift_cases = " ".join(
        f"WHEN {length_diff} THEN array({', '.join(str(shift) for extra, shift in _ALIGNMENTS if extra == length_diff)})"
        for length_diff in range(MAX_EDITS + 1)
    )
    variants = (
        df.selectExpr("*", "length(rest) - coalesce(extra, 0) AS length")
        .selectExpr("*", f"least(greatest(length, 2), {_NUM_SEGMENTS}) AS pieces")
        .filter("length >= 0")
        .selectExpr(
            "*", f"explode(CASE extra {shift_cases} ELSE array(0) END) AS moved"
        )
        .selectExpr("*", f"inline(array({segment_pairs})) AS (first_gap, second_gap)")
        .filter("second_gap < pieces")
    )

    def segment_offset(segment: str, shift: str = "0") -> Column:
        return expr(f"int(({segment}) * length DIV pieces) + {shift}")

    offsets = [
        lit(0),
        segment_offset("first_gap"),
        segment_offset("first_gap + 1", "moved"),
        segment_offset("second_gap", "moved"),
        segment_offset("second_gap + 1", "coalesce(extra, 0)"),
        length("rest"),
    ]
    prefix, first, middle, second, suffix = (
        substr("rest", start + 1, end - start) for start, end in pairwise(offsets)
    )
    signature = xxhash64(
        "signature", "length", "first_gap", "second_gap", prefix, middle, suffix
    )
    return variants.select(
        "text",
        concat(first, second).alias("rest"),
        signature.alias("signature"),
        "extra",
    )
