"""An exact Jaccard self-join over word shingles, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). Shingles are
sorted in one global order, rarest first, which is split into fragments of equal total frequency. Each document's set is
split into one segment per fragment. The overlap of two documents is computed per fragment and summed per pair.

Five steps prune the candidate pairs, none of which introduces false negatives:

* Exact deduplication: documents with identical sets are replaced by one representative.
* Unique-shingle filter: a document with too many shingles that occur nowhere else cannot reach the threshold.
* Prefix filter: two documents can reach the threshold only if their prefixes in the global order share a shingle.
* Component filter: documents already known to be connected are not compared. Each is first compared with one leader per
  prefix shingle, which connects a large cluster of near duplicates without an all-pairs comparison.
* Bitmap filter: the remaining pairs, such as variants of a template, compare 512-bit parity bitmaps during the join.
  Each differing bit implies a differing shingle, so a pair with too many is dropped before it is shuffled.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    log2,
    max_by,
    percentile_approx,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from touchline.errors import ConfigurationError
from touchline.llm.arrays import to_list_array, mix64, lengths_to_offsets, row_sums
from touchline.llm.corpus import (
    doc_id,
    map_batches,
    prefilter_by_ids,
    text,
    text_hash,
    wrap_rows,
)
from touchline.llm.words import lowercase_words, hash_shingles
from touchline.operators.core.graphs import connected_components
from touchline.operators.core.relational import (
    salted_join,
    first_per_key,
    skew_aware_join,
)
from touchline.sources.scratch import Workspace, materialize, workspace

# The prefilter samples this much more of the hash range than the fraction of unique shingles a document may have.
# Fewer shingles are unique in a larger corpus. The margin affects only how early documents are pruned, not the results.
_PREFILTER_MARGIN = 0.25
# A shingle's rank is its frequency bucket followed by this many bits of its hash.
_HASH_BITS = 55
_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]


class SimilarPairs(NamedTuple):
    """``members`` holds ``(doc_id, n_shingles, representative)``, and ``pairs`` ``(a, b, similarity)`` with a < b."""

    members: DataFrame
    pairs: DataFrame


class _PartitionedSets(NamedTuple):
    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    parities: DataFrame
    threshold: Fraction


def find_jaccard_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, n_fragments: int = 8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per document, labelling each connected component by its smallest id.

    A document's set holds its distinct shingles of ``width`` words, ignoring ASCII case. A shorter text has its whole
    word sequence as its only shingle. Documents match if their Jaccard similarity is at least ``similarity``. A text
    that is null or has no words has an empty set and matches nothing. Rows with a null id are dropped. Rows that share
    an id are treated as one document, using the text with the smallest hash. Extra columns are ignored, and empty
    input returns no rows.
    """
    with workspace(docs.sparkSession) as work:
        members, segments, prefixes, parities, threshold = _partition_sets(
            docs, width, similarity, n_fragments, work
        )
        roots = connected_components(
            _links(_pair_with_leaders(prefixes, threshold), segments, threshold)
        )
        cross_pairs = work.store(
            _find_cross_component_pairs(prefixes, parities, roots, threshold, work)
        )
        if not cross_pairs.isEmpty():
            roots = connected_components(
                _links(cross_pairs, segments, threshold).select("a", "b").union(roots)
            )

        with_roots = skew_aware_join(
            members,
            roots.withColumnRenamed("node", "representative"),
            ["representative"],
        )
        component = coalesce("root", "representative").alias("component_id")
        return materialize(
            with_roots.select("doc_id", col("size").alias("n_shingles"), component)
        )


def find_jaccard_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8, n_fragments: int = 8
) -> SimilarPairs:
    """Return each document's representative and every matching pair of representatives.

    Exact duplicates add no pairs. The pair count can be quadratic in the size of a near-duplicate cluster, which
    ``find_jaccard_groups`` avoids.
    """
    with workspace(docs.sparkSession) as work:
        members, segments, prefixes, parities, threshold = _partition_sets(
            docs, width, similarity, n_fragments, work
        )
        empty_roots = members.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
        candidates = work.store(
            _find_cross_component_pairs(
                prefixes, parities, empty_roots, threshold, work
            )
        )
        pairs = _links(candidates, segments, threshold)
        members = members.selectExpr("doc_id", "size AS n_shingles", "representative")
        return SimilarPairs(materialize(members), materialize(pairs))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each ``find_jaccard_groups`` group, and all rows with a null id."""
    canonical_ids = (
        find_jaccard_groups(docs, width, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = wrap_rows(docs, doc_id(), text_hash())
    deduplicated = first_per_key(
        rows.join(canonical_ids, "doc_id", "left_semi"), ["doc_id"], "text_hash"
    )
    return deduplicated.unionByName(rows.filter("doc_id IS NULL")).select("row.*")


def _partition_sets(
    docs: DataFrame, width: int, similarity: float, n_fragments: int, work: Workspace
) -> _PartitionedSets:
    """Rank the shingles of the candidate sets and split those sets into segments."""
    if not 0 < similarity <= 1:
        raise ConfigurationError("The similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    rows = docs.select(doc_id(), text_hash(), text()).dropna(subset="doc_id")
    sketches = work.store(
        _build_shingle_sets(rows, width, 1 - similarity + _PREFILTER_MARGIN)
    )
    members = work.store(_with_representatives(sketches))
    candidate_keys = work.store(
        _prefilter_representatives(members, sketches, threshold)
    )
    work.drop(sketches)

    candidate_rows = prefilter_by_ids(rows, candidate_keys).join(
        candidate_keys, candidate_keys.columns, "left_semi"
    )
    shingle_sets = work.store(
        _build_shingle_sets(
            first_per_key(candidate_rows, candidate_keys.columns, "text_hash"), width
        )
    )
    ranked_sets = work.store(_rank_shingles(shingle_sets, threshold))
    work.drop(shingle_sets)
    prefixes = _explode_prefixes(ranked_sets, threshold)
    return _PartitionedSets(
        members,
        _split_into_segments(ranked_sets, n_fragments),
        prefixes,
        _compute_parity_bitmaps(ranked_sets),
        threshold,
    )


def _build_shingle_sets(
    rows: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each set's size, 128-bit fingerprint and the shingles within ``sample_fraction`` of the hash range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        hashes, offsets = hash_shingles(
            lowercase_words(batch["text"]), width, keep_short=True
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        hashes, offsets = hashes[is_first[:-1]], lengths_to_offsets(
            row_sums(is_first[:-1], offsets)
        )
        fingerprint = [
            row_sums(values, offsets).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        is_sampled = hashes <= max_hash
        shingles = to_list_array(
            hashes[is_sampled].view(np.int64),
            lengths_to_offsets(row_sums(is_sampled, offsets)),
        )
        return (
            batch["doc_id"],
            batch["text_hash"],
            np.diff(offsets),
            *fingerprint,
            shingles,
        )

    schema = "doc_id long, text_hash long, size long, sum_a long, sum_b long, shingles array<long>"
    return map_batches(rows, shingle_batch, schema)


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per id, with its count of ``rows`` and its ``representative``: the smallest id with the same set."""
    version = F.min(struct("text_hash", "size", "sum_a", "sum_b")).alias("version")
    members = (
        sketches.groupBy("doc_id")
        .agg(version, count("*").alias("rows"))
        .select("doc_id", "rows", "version.*")
    )
    representatives = members.groupBy("sum_a", "sum_b").agg(
        F.min("doc_id").alias("first")
    )
    return skew_aware_join(members, representatives, ["sum_a", "sum_b"]).selectExpr(
        "doc_id",
        "text_hash",
        "size",
        "rows",
        "IF(size > 0, first, doc_id) AS representative",
    )


def _prefilter_representatives(
    members: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the representatives that can still reach the threshold, based on a sample of the hash range.

    Most texts have enough unique shingles in the sample alone to be pruned, so their remaining shingles are never
    shuffled. An id with several rows always passes, because its count could mix different texts.
    """
    postings = sketches.select("doc_id", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    candidates = members.filter("doc_id = representative AND size > 0").join(
        unique_counts, "doc_id", "left"
    )
    max_overlap = expr("size - IF(rows = 1, coalesce(own, 0), 0)")
    return candidates.filter(max_overlap >= _min_overlap(threshold)).select(
        "doc_id", "text_hash"
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the threshold."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _meets_threshold(overlap: str, total_size: str, threshold: Fraction) -> Column:
    """Check whether two sets reach the threshold, given their overlap and the sum of their sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return expr(
        f"({overlap}) * {numerator + denominator} >= ({total_size}) * {numerator}"
    )


def _rank_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, size, ranks)``, with the sorted global ranks of the shingles each set shares with another."""
    postings = shingle_sets.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    rank = shiftleft(floor(6 * log2("count")), _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    ranked = skew_aware_join(postings, shared_shingles, ["shingle"], "inner").select(
        "doc_id", "size", rank.alias("rank")
    )
    # Repartition first: a task holds few shingles of any one set, so map-side aggregation would only add work.
    ranked_sets = (
        ranked.repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(collect_list("rank").alias("ranks"))
    )
    return ranked_sets.filter(size("ranks") >= _min_overlap(threshold)).withColumn(
        "ranks", sort_array("ranks")
    )


def _split_into_segments(ranked_sets: DataFrame, n_fragments: int) -> DataFrame:
    """Return ``(doc_id, size, fragment, segment)``. The choice of pivots affects only the balance between fragments."""
    quantiles = [i / n_fragments for i in range(1, n_fragments + 1)]
    pivots = (
        ranked_sets.select(explode("ranks"))
        .agg(percentile_approx("col", quantiles, 100))
        .first()[0]
        or []
    )
    bounds = pairwise([-1, *sorted(set(pivots[:-1])), 2**63 - 1])
    segment_cols = [
        expr(f"filter(ranks, rank -> rank > {low}L AND rank <= {high}L)")
        for low, high in bounds
    ]
    segments = ranked_sets.select(
        "doc_id", "size", posexplode(array(*segment_cols)).alias("fragment", "segment")
    )
    return segments.filter("size(segment) > 0")


def _links(pairs: DataFrame, segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(a, b, similarity)`` for the pairs whose overlap, summed over all fragments, meets the threshold."""
    with_first = skew_aware_join(
        pairs, segments.toDF("a", "size_a", "fragment", "segment_a"), ["a"], "inner"
    )
    with_both = skew_aware_join(
        with_first,
        segments.toDF("b", "size_b", "fragment", "segment_b"),
        ["b", "fragment"],
        "inner",
    )
    partial_overlap = size(array_intersect("segment_a", "segment_b"))
    overlaps = with_both.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    matches = overlaps.filter(_meets_threshold("overlap", "size_a + size_b", threshold))
    return matches.selectExpr(
        "a", "b", "overlap / (size_a + size_b - overlap) AS similarity"
    )


def _explode_prefixes(ranked_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(rank, doc_id, size, rest)`` per prefix shingle: one that can be the first shared by a matching pair.

    ``rest`` counts the set's shingles from this one on, and so is an upper bound on the overlap of such a pair.
    """
    prefix = F.slice(
        "ranks", 1, (size("ranks") - _min_overlap(threshold) + 1).cast("int")
    )
    postings = ranked_sets.select(
        "doc_id", "size", size("ranks").alias("shared"), prefix.alias("early")
    )
    postings = postings.select(
        "doc_id", "size", "shared", posexplode("early").alias("place", "rank")
    )
    return postings.selectExpr("rank", "doc_id", "size", "shared - place AS rest")


def _compute_parity_bitmaps(ranked_sets: DataFrame) -> DataFrame:
    """Return each set's number of ``shared`` shingles and the parity of their count in each of 512 hash buckets."""
    ranks = ranked_sets.select("doc_id", explode("ranks").alias("rank"))
    bit_template = "IF(shiftright(rank, 6) & 7 = {}, shiftleft(1L, int(rank & 63)), 0)"
    parity_words = [
        bit_xor(expr(bit_template.format(word))).alias(name)
        for word, name in enumerate(_PARITY_COLUMNS)
    ]
    return ranks.groupBy("doc_id").agg(count("*").alias("shared"), *parity_words)


def _filter_candidate_pairs(
    prefix_matches: DataFrame, threshold: Fraction
) -> DataFrame:
    passes_positional_filter = _meets_threshold(
        "least(rest, other_rest)", "size + other_size", threshold
    )
    pairs = prefix_matches.filter(
        passes_positional_filter & (col("doc_id") != col("other"))
    )
    return pairs.select(
        least("doc_id", "other").alias("a"), greatest("doc_id", "other").alias("b")
    ).distinct()


def _pair_with_leaders(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each document with the leader of each prefix shingle: the one with the lowest fraction of rarer shingles."""
    leader = expr(
        "min(struct(-rest / size AS oddness, doc_id AS other, size AS other_size, rest AS other_rest))"
    )
    leaders = (
        prefixes.groupBy("rank").agg(leader.alias("leader")).select("rank", "leader.*")
    )
    return _filter_candidate_pairs(
        skew_aware_join(prefixes, leaders, ["rank"], "inner"), threshold
    )


def _find_cross_component_pairs(
    prefixes: DataFrame,
    parities: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
    work: Workspace,
) -> DataFrame:
    """Return the remaining candidate pairs that share a prefix shingle but are in different components.

    Documents in a shingle's largest component are never joined with each other. The rest are joined with all of the
    shingle's documents, using a salted join.
    """
    with_roots = prefixes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
    # The smaller set of a matching pair must have enough shingles left to match a set of its own size.
    with_roots = with_roots.withColumn(
        "may_be_smaller", _meets_threshold("rest", "2 * size", threshold)
    )
    component_sizes = with_roots.groupBy("rank", "root").agg(
        count("*").alias("count"), bool_or("may_be_smaller").alias("leads")
    )
    largest_root = max_by("root", struct("count", "root")).alias("largest")
    cross_ranks = (
        component_sizes.groupBy("rank")
        .agg(largest_root, expr("count(*) > 1 AND bool_or(leads) AS divided"))
        .filter("divided")
    )
    postings = skew_aware_join(with_roots, cross_ranks, ["rank"], "inner").withColumn(
        "inside", expr("root = largest")
    )
    postings = work.store(postings.drop("largest", "divided").join(parities, "doc_id"))
    other_postings = postings.selectExpr(
        "rank",
        "explode(IF(inside, array(false), array(false, true))) AS inside",
        "doc_id AS other",
        *[
            f"{name} AS other_{name}"
            for name in ("size", "rest", "root", "shared", *_PARITY_COLUMNS)
        ],
    )
    prefix_matches = salted_join(
        postings.filter("may_be_smaller"), other_postings, ["rank", "inside"]
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    passes_bitmap_filter = _meets_threshold(
        f"(shared + other_shared - ({hamming_distance})) DIV 2",
        "size + other_size",
        threshold,
    )
    return _filter_candidate_pairs(
        prefix_matches.filter("root <> other_root AND size <= other_size").filter(
            passes_bitmap_filter
        ),
        threshold,
    )
