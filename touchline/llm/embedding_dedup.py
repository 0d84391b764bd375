"""Near-duplicate detection for embeddings using spherical-cap locality-sensitive filters.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching" (2016). A filter is a random
direction that matches the unit vectors whose inner product with it exceeds a threshold. Similar vectors are likely to
share a filter, while dissimilar ones rarely do. The directions of a product code are all sums of one codeword from each
of a few small codebooks, so a vector's filters can be enumerated without scanning the millions that do not match.

Vectors are joined on their filters and verified by exact cosine similarity, with each pair checked in only one shared
filter. Identical vectors are deduplicated before comparison. Large filter buckets are split into tiles, and each tile
emits link counts and a spanning forest instead of all matching pairs.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    flatten_list_array,
)
from touchline.llm.corpus import map_batches
from touchline.operators.core.graphs import connected_components
from touchline.operators.core.relational import first_per_key, skew_aware_join
from touchline.sources.scratch import Workspace, materialize, workspace

_CODEBOOK_SIZE = 256
_FILTERS_PER_CODE = 4
_DIRECTIONS_PER_VECTOR = 1 << 14


@dataclass(frozen=True)
class CapFilters:
    """A set of independent product codes. Codewords are Gaussian, so recall does not depend on the dimension."""

    books: int
    codes: int

    @classmethod
    def tuned(cls, n_vectors: int, similarity: float, recall: float) -> "CapFilters":
        """Choose enough codebooks to separate unrelated vectors and enough codes for ``recall`` at ``similarity``."""
        n_codebooks = max(
            3,
            math.ceil(
                math.log(max(n_vectors, 1) * _DIRECTIONS_PER_VECTOR, _CODEBOOK_SIZE)
            ),
        )
        single_code = cls(n_codebooks, 1)
        queries, noise = (
            _l2_normalize(sample)
            for sample in np.random.default_rng(0).standard_normal((2, 1000, 64))
        )
        noise = _l2_normalize(
            noise - queries * (queries * noise).sum(axis=1, keepdims=True)
        )
        neighbors = similarity * queries + math.sqrt(1 - similarity**2) * noise
        collisions = set.intersection(
            *(set(zip(*single_code.decode(side))) for side in (queries, neighbors))
        )
        recall_per_code = (len({row for row, _ in collisions}) + 1) / (len(queries) + 2)
        return replace(
            single_code,
            codes=math.ceil(math.log(1 - recall) / math.log(1 - recall_per_code)),
        )

    @property
    def threshold(self) -> float:
        return -NormalDist(sigma=math.sqrt(self.books)).inv_cdf(
            _FILTERS_PER_CODE / _CODEBOOK_SIZE**self.books
        )

    def words(self, code: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([code, dimensions]).standard_normal(
            (self.books, dimensions, _CODEBOOK_SIZE)
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with one entry per filter a unit vector matches.

        Directions are built one codebook at a time. A prefix is pruned once even the best codewords of the remaining
        codebooks cannot raise its score to the threshold.
        """
        matches = []
        for code in range(self.codes):
            scores = vectors @ self.words(code, vectors.shape[1])
            max_scores = scores.max(axis=2)
            margin = max_scores.sum(axis=0) - self.threshold
            row = np.arange(len(vectors))
            filter_id = np.full(len(vectors), code)
            slack = margin
            for score_gaps in max_scores[:, :, None] - scores:
                candidate_row, codeword = np.nonzero(score_gaps <= margin[:, None])
                counts = np.bincount(candidate_row, minlength=len(vectors))
                parent = np.repeat(np.arange(len(row)), counts[row])
                codeword = codeword[
                    concat_ranges(lengths_to_offsets(counts)[row], counts[row])
                ]
                slack = slack[parent] - score_gaps[row[parent], codeword]
                keep = slack >= 0
                row = row[parent[keep]]
                filter_id = filter_id[parent[keep]] * _CODEBOOK_SIZE + codeword[keep]
                slack = slack[keep]
            matches.append((row, filter_id))
        return tuple(map(np.concatenate, zip(*matches)))


def find_embedding_groups(
    vectors: DataFrame,
    similarity: float = 0.98,
    recall: float = 0.9999,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors with the same label and dimension are linked if their cosine similarity is at least ``similarity``. A pair
    at the threshold is found with probability ``recall``, and closer pairs with higher probability. ``n_links`` counts
    a vector's direct links, ``component_id`` is the smallest id in its connected component, and the vector with that
    id is ``kept``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite element.
    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the first by label and embedding.
    Extra columns are ignored, and empty input returns no rows.
    """
    # Single-precision input is upcast only inside the tasks, which halves the shuffle size.
    embedding_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type), "label"
    )
    rows = first_per_key(
        rows.dropna(subset="vec_id"),
        ["vec_id"],
        *map(asc_nulls_last, ("label", "embedding")),
    )
    is_valid = expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    content_hash = when(
        is_valid,
        struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))),
    )
    blocking_key = xxhash64("label", size("embedding"))
    with workspace(vectors.sparkSession) as scratch:
        rows = scratch.store(
            rows.select(
                "vec_id",
                "embedding",
                content_hash.alias("content"),
                blocking_key.alias("scope"),
            )
        )
        exact_groups = rows.dropna(subset="content").groupBy("content")
        exact_groups = scratch.store(
            exact_groups.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        distinct_vectors = rows.select(
            col("vec_id").alias("node"), "scope", "embedding"
        ).join(exact_groups.drop("content"), "node")
        with_filters = scratch.store(
            _assign_filters(
                distinct_vectors,
                CapFilters.tuned(exact_groups.count(), similarity, recall),
            )
        )
        tile_results = scratch.store(
            _verify(_build_tiles(with_filters, tile_size, scratch), similarity)
        )

        components = connected_components(
            tile_results.select(col("node").alias("a"), col("anchor").alias("b"))
        )
        link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = exact_groups.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        groups = skew_aware_join(
            rows.select("vec_id", "content"), node_stats, ["content"]
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
            "vec_id = component_id AS kept",
        )
        return materialize(groups)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length in double precision, dividing by the largest magnitude first to avoid overflow."""
    vectors = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _assign_filters(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> tuple:
        values, offsets = flatten_list_array(batch["embedding"])
        lengths, matches = np.diff(offsets), []
        for dimensions in np.unique(lengths):
            rows = np.flatnonzero(lengths == dimensions)
            row, filter_id = filters.decode(
                _l2_normalize(
                    values.to_numpy()[offsets[rows, None] + np.arange(dimensions)]
                )
            )
            matches.append((rows[row], filter_id))
        row, filter_id = map(np.concatenate, zip(*matches))
        filter_lists = to_list_array(
            filter_id[np.lexsort((filter_id, row))],
            lengths_to_offsets(np.bincount(row, minlength=len(batch))),
        )
        return (
            batch["node"],
            batch["scope"],
            batch["copies"],
            batch["embedding"],
            filter_lists,
        )

    schema = f"node long, scope long, copies long, embedding {dict(vectors.dtypes)['embedding']}, filters array<long>"
    return map_batches(vectors, assign_batch, schema, "embedding", 1 << 17)


def _build_tiles(vectors: DataFrame, tile_size: int, scratch: Workspace) -> DataFrame:
    """Return ``(filter, is_one_part, members)`` for each tile.

    Each filter bucket is hash-partitioned into parts of about ``tile_size`` vectors, and each pair of parts is a tile.

    Only ids are joined on the filters. A vector's ``home`` is its largest bucket, and vectors with the same home are
    compared there. A cluster of near-duplicates is therefore shuffled to its other buckets only if they also contain
    a vector with a different home.
    """
    bucket_key = ["scope", "filter"]
    memberships = vectors.select("node", "scope", explode("filters").alias("filter"))
    bucket_sizes = memberships.groupBy(*bucket_key).count().filter("count > 1")
    home = (
        F.max(struct("count", "filter")).over(Window.partitionBy("node")).alias("home")
    )
    candidates = scratch.store(
        skew_aware_join(memberships, bucket_sizes, bucket_key, "inner").select(
            "node", *bucket_key, home
        )
    )

    # ``visitors`` counts the members that share the largest home in a bucket, unless that home is the bucket itself.
    home_counts = candidates.groupBy(*bucket_key, "home").count().groupBy(*bucket_key)
    layouts = home_counts.agg(
        F.max(struct("home", "count")).alias("top"), F.sum("count").alias("size")
    ).selectExpr(
        *bucket_key,
        "nullif(top.home.filter, filter) AS visitors_home",
        "nvl2(visitors_home, top.count, 0) AS visitors",
        f"ceil((size - visitors) / {tile_size}) AS parts",
        f"ceil(visitors / {tile_size}) AS visitor_parts",
    )
    partitioned = skew_aware_join(
        candidates, layouts.filter("parts > 0"), bucket_key, "inner"
    ).selectExpr(
        *(
            "node",
            "filter",
            "home.filter AS home_filter",
            "home.filter <=> visitors_home AS visits",
        ),
        "IF(visits, parts + pmod(xxhash64(node), visitor_parts), pmod(xxhash64(node), parts)) AS part",
        "IF(visits, parts, parts + visitor_parts) AS parts_to_meet",
    )
    replicated = partitioned.withColumn(
        "other", expr("explode(sequence(0, parts_to_meet - 1))")
    ).join(vectors, "node")
    is_high = (col("part") > col("other")).alias("is_high")
    member = struct(
        "node", is_high, "copies", "home_filter", "embedding", "filters"
    ).alias("member")
    replicated = replicated.select(
        *bucket_key, sort_array(array("part", "other")).alias("pair"), member
    )
    tiles = (
        replicated.repartition(*bucket_key, "pair")
        .groupBy(*bucket_key, "pair")
        .agg(collect_list("member").alias("members"))
    )
    return tiles.selectExpr("filter", "pair[0] = pair[1] AS is_one_part", "members")


def _verify(tiles: DataFrame, similarity: float) -> DataFrame:
    """Return ``(node, links, anchor)``: a node's link count in a tile and the smallest id in its component there."""

    def verify_batch(batch: pa.RecordBatch) -> tuple:
        members, offsets = flatten_list_array(batch["members"])
        scalar_fields = ("node", "is_high", "copies", "home_filter")
        nodes, is_high, copies, homes = (
            members.field(name).to_numpy(zero_copy_only=False) for name in scalar_fields
        )
        values, value_offsets = flatten_list_array(members.field("embedding"))
        filter_ids, filter_offsets = flatten_list_array(members.field("filters"))
        values = values.to_numpy()
        filter_ids = filter_ids.to_numpy()
        member_idx = offsets_to_row_indices(filter_offsets)
        link_counts = np.zeros_like(nodes)
        anchors = nodes.copy()
        tile_specs = zip(
            batch["filter"].to_pylist(),
            batch["is_one_part"].to_pylist(),
            pairwise(offsets),
        )
        for filter_id, is_one_part, (start, end) in tile_specs:
            span = slice(filter_offsets[start], filter_offsets[end])
            is_earlier = filter_ids[span] < filter_id
            is_first_shared = _first_shared_filter_mask(
                member_idx[span][is_earlier] - start,
                filter_ids[span][is_earlier],
                end - start,
            )
            adjacency = np.where(
                homes[start:end, None] == homes[start:end],
                homes[start:end] == filter_id,
                is_first_shared,
            )
            np.fill_diagonal(adjacency, False)
            if not is_one_part:
                adjacency &= is_high[start:end, None] != is_high[start:end]
            if adjacency.any():
                unit_vectors = _l2_normalize(
                    values[value_offsets[start] : value_offsets[end]].reshape(
                        end - start, -1
                    )
                )
                adjacency &= unit_vectors @ unit_vectors.T >= similarity
                link_counts[start:end] = adjacency @ copies[start:end]
                anchors[start:end] = _label_components(adjacency, nodes[start:end])
        return (
            nodes[link_counts > 0],
            link_counts[link_counts > 0],
            anchors[link_counts > 0],
        )

    return map_batches(
        tiles, verify_batch, "node long, links long, anchor long", "members", 1 << 16
    )


def _first_shared_filter_mask(
    member_idx: np.ndarray, earlier_filters: np.ndarray, n_members: int
) -> np.ndarray:
    """Flag pairs that share no earlier filter. Pairs with different homes are compared in their first shared filter."""
    distinct_filters, column_idx = np.unique(earlier_filters, return_inverse=True)
    incidence = np.zeros((n_members, len(distinct_filters)), np.float32)
    incidence[member_idx, column_idx] = 1
    return incidence @ incidence.T == 0


def _label_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    component_ids = nodes.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)
        frontier = frontier[[nodes[frontier].argmin()]]
        root = nodes[frontier[0]]
        while len(frontier):
            component_ids[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids
