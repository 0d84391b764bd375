"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Anchors are scored against all rows with a block cross join, in tiles of bounded size. Each score is packed into a
composite key that sorts by anchor, descending score and id, and a single shuffle sorts the keys. An iterator then scans
each anchor's ranking. Every positive defines a score window, and every negative is checked against the windows seen so
far, so no anchor's ranking is ever held in memory.

Each tile prunes its output to the candidate pairs: its top positives, and its top negatives in each window. An earlier
pass computes the positives' scores to determine the windows. Only a few keys per anchor and tile are shuffled, and the
result is the same as sorting every pair.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import ConfigurationError
from touchline.llm.arrays import to_byte_string_array, flatten_list_array
from touchline.operators.core.relational import first_per_key, union_all
from touchline.sources.scratch import materialize, workspace

_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_SORT_KEY_FORMAT = ">3Q"
# Adding this bias to a signed integer makes its big-endian bytes sort in numeric order.
_SIGN_BIAS = 1 << 63
_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORES_IN_MEMORY = 1 << 19
_KEYS_PER_TASK = 500_000


@dataclass(frozen=True)
class MiningRules:
    """Mining parameters: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's score. Higher-scoring rows
    are excluded, as they may be mislabelled positives. Each vector component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent < self.highest_percent <= 100
        ):
            raise ConfigurationError(
                "Counts must be positive, and the percentages ascend from 0 to 100"
            )

    def window(self, score: int | np.ndarray) -> tuple:
        """Return the inclusive score bounds for negatives, given a positive's score. The arithmetic cannot overflow."""
        hundreds, remainder = divmod(score, 100)
        min_score = (
            hundreds * self.lowest_percent
            + (remainder * self.lowest_percent + 99) // 100
        )
        return (
            min_score,
            hundreds * self.highest_percent + remainder * self.highest_percent // 100,
        )


class _ScoreChunk(NamedTuple):
    """Scores for a slice of a tile's anchors against all of the tile's rows, which are sorted by ``ids``."""

    anchors: pa.Table
    ids: np.ndarray
    scores: np.ndarray
    is_positive: np.ndarray
    is_negative: np.ndarray


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rules: MiningRules = MiningRules(),
    block_size: int = 2_000_000,
) -> DataFrame:
    """Mine hard negatives from ``(vec_id, embedding, label)``, scoring each row matching ``is_anchor`` against all rows.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``. Scores are exact integer
    inner products. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives are
    the top other rows with the same label. Each positive is paired with the top rows of another label in its score
    window, ranked from 1. A positive with an empty window or a score below 0 produces no rows. Each side of a tile holds
    about ``block_size`` vector components; this does not affect the result.

    Rows are dropped if their id, label, vector or any component is null, if a component is not finite, or if the scaled
    vector's norm reaches 2**31, beyond which a score might overflow 64 bits. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the first by label and vector. Extra columns are ignored, and empty
    input returns no rows.
    """
    spark = embeddings.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    with workspace(spark) as scratch:
        rows = scratch.store(_quantize_embeddings(embeddings, is_anchor, rules.scale))
        anchors = rows.where("is_anchor")
        num_anchor_blocks = _compute_num_blocks(anchors, block_size)
        grid = num_anchor_blocks, max(
            _compute_num_blocks(rows, block_size), parallelism // num_anchor_blocks
        )

        anchors = scratch.store(
            anchors.join(_compute_positive_scores(anchors, rows, grid, rules), "vec_id")
        )
        pairs = _map_tiles(
            anchors,
            rows,
            grid,
            partial(_select_candidate_keys, rules=rules),
            "key binary, positive boolean",
        )
        max_keys = anchors.count() * grid[1] * rules.positives * (rules.negatives + 1)
        ranked = pairs.rdd.map(tuple).repartitionAndSortWithinPartitions(
            max(parallelism, max_keys // _KEYS_PER_TASK),
            partitionFunc=lambda key: crc32(key[:8]),
        )
        return materialize(
            spark.createDataFrame(
                ranked.mapPartitions(partial(triplets, rules=rules)), _TRIPLETS_SCHEMA
            )
        )


def pack_sort_keys(
    anchor_ids: np.ndarray, scores: np.ndarray, row_ids: np.ndarray
) -> pa.Array:
    """Build binary keys that sort by anchor id, then descending score, then row id."""
    fields = (
        np.column_stack([anchor_ids, -scores, row_ids]).view(np.uint64)
        + np.uint64(_SIGN_BIAS)
    ).astype(">u8")
    return to_byte_string_array(
        fields.ravel().view(np.uint8),
        np.arange(len(fields) + 1) * struct.calcsize(_SORT_KEY_FORMAT),
    )


def triplets(
    ranked: Iterable[tuple[bytes, bool]], rules: MiningRules
) -> Iterator[tuple[int, ...]]:
    """Stream triplet rows from sorted ``(key, is_positive)`` pairs, keeping only per-window state in memory."""

    def unpack(key: bytes, is_positive: bool) -> tuple[int, int, int, bool]:
        anchor_id, negated_score, row_id = struct.unpack(_SORT_KEY_FORMAT, key)
        return (
            anchor_id - _SIGN_BIAS,
            _SIGN_BIAS - negated_score,
            row_id - _SIGN_BIAS,
            is_positive,
        )

    for anchor_id, ranking in groupby(
        (unpack(*pair) for pair in ranked), key=itemgetter(0)
    ):
        positive_scores: dict[int, int] = {}
        negative_counts: dict[int, int] = {}
        for score, tied_rows in groupby(ranking, key=itemgetter(1)):
            # A window can include its positive's own score, so buffer tied negatives that sort first due to a smaller id.
            tied_negatives: list[int] = []
            for *_, row_id, is_positive in tied_rows:
                candidate_pairs = []
                if not is_positive:
                    candidate_pairs = [
                        (positive_id, row_id) for positive_id in positive_scores
                    ]
                    tied_negatives = [*tied_negatives, row_id][: rules.negatives]
                elif len(positive_scores) < rules.positives:
                    positive_scores[row_id], negative_counts[row_id] = score, 0
                    candidate_pairs = [
                        (row_id, negative_id) for negative_id in tied_negatives
                    ]
                for positive_id, negative_id in candidate_pairs:
                    min_score, max_score = rules.window(positive_scores[positive_id])
                    if (
                        negative_counts[positive_id] < rules.negatives
                        and min_score <= score <= max_score
                    ):
                        negative_counts[positive_id] += 1
                        yield anchor_id, positive_id, negative_counts[
                            positive_id
                        ], negative_id, positive_scores[positive_id], score


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, deduplicate by id and quantize the vectors. Returns ``(vec_id, label, is_anchor, vector)``."""
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        "label",
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # A null or non-finite component propagates to the sum, so the comparison below filters the row out.
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x * scale) + 1, 2)
    )
    valid_rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL").where(
        squared_norm < 2.0**62
    )
    deduplicated = first_per_key(
        valid_rows, ["vec_id"], "label", "vector", desc("is_anchor")
    )
    return deduplicated.withColumn(
        "vector", transform("vector", lambda x: floor(x * scale))
    )


def _compute_num_blocks(rows: DataFrame, block_size: int) -> int:
    return (rows.agg(F.sum(size("vector") + 1)).first()[0] or 0) // block_size + 1


def _compute_positive_scores(
    anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], rules: MiningRules
) -> DataFrame:
    """Return the top positive scores as ``(vec_id, positive_scores)`` for each anchor that has a positive."""

    def select_top_positives(strip: _ScoreChunk) -> tuple:
        anchor_idx, row_idx = _top_k_indices(
            strip.scores, strip.is_positive, rules.positives
        )
        return (
            strip.anchors["vec_id"].to_numpy()[anchor_idx],
            strip.scores[anchor_idx, row_idx],
        )

    tile_scores = _map_tiles(
        anchors, rows, grid, select_top_positives, "vec_id long, score long"
    )
    rank = row_number().over(Window.partitionBy("vec_id").orderBy(desc("score")))
    top_scores = tile_scores.withColumn("place", rank).where(
        col("place") <= rules.positives
    )
    return top_scores.groupBy("vec_id").agg(
        collect_list("score").alias("positive_scores")
    )


def _select_candidate_keys(strip: _ScoreChunk, rules: MiningRules) -> tuple:
    """Return sort keys and positive flags for each anchor's top positives and top negatives per window in a chunk."""
    is_candidate = np.zeros_like(strip.is_positive)
    is_candidate[_top_k_indices(strip.scores, strip.is_positive, rules.positives)] = (
        True
    )
    positive_scores, offsets = flatten_list_array(
        strip.anchors["positive_scores"].combine_chunks()
    )
    for i in range(rules.positives):
        min_scores, max_scores = rules.window(
            positive_scores.to_numpy()[np.minimum(offsets[:-1] + i, offsets[1:] - 1)]
        )
        in_window = (
            strip.is_negative
            & (strip.scores >= min_scores[:, None])
            & (strip.scores <= max_scores[:, None])
        )
        is_candidate[_top_k_indices(strip.scores, in_window, rules.negatives)] = True
    anchor_idx, row_idx = np.nonzero(is_candidate)
    keys = pack_sort_keys(
        strip.anchors["vec_id"].to_numpy()[anchor_idx],
        strip.scores[anchor_idx, row_idx],
        strip.ids[row_idx],
    )
    return keys, strip.is_positive[anchor_idx, row_idx]


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top ``k`` scores per row where ``mask`` is true. Ties go to the leftmost column."""
    remaining = np.where(mask, scores, _NO_SCORE)
    row_idx = np.arange(len(scores))
    indices = []
    for _ in range(k):
        col_idx = remaining.argmax(axis=1)
        indices.append(
            np.stack([row_idx, col_idx])[:, remaining[row_idx, col_idx] != _NO_SCORE]
        )
        remaining[row_idx, col_idx] = _NO_SCORE
    return tuple(np.concatenate(indices, axis=1))


def _map_tiles(
    anchors: DataFrame,
    rows: DataFrame,
    grid: tuple[int, int],
    chunk_fn: Callable[[_ScoreChunk], tuple],
    schema: str,
) -> DataFrame:
    """Cross join anchor blocks with row blocks and return the columns that ``chunk_fn`` produces for each score chunk."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def replicate_to_tiles(df: DataFrame, axis: int) -> DataFrame:
        block_ids = [
            explode(sequence(lit(0), lit(num_blocks - 1))) for num_blocks in grid
        ]
        block_ids[axis] = pmod(xxhash64("vec_id"), lit(grid[axis])).cast("int")
        tile_key = block_ids[0].alias("anchor_block"), block_ids[1].alias("row_block")
        return df.withColumn("is_anchor", lit(axis == 0)).select("*", *tile_key)

    def process_tile(tile: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(list(chunk_fn(strip)), schema=arrow_schema)
            for strip in _iter_score_chunks(tile)
        ]
        return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

    replicated = union_all(
        [replicate_to_tiles(anchors, 0), replicate_to_tiles(rows, 1)]
    )
    # Derive the partition count from the tile count, because AQE would size partitions by input bytes, not compute cost.
    tiles = replicated.repartition(
        2 * grid[0] * grid[1], "anchor_block", "row_block"
    ).groupBy("anchor_block", "row_block")
    return tiles.applyInArrow(process_tile, schema)


def _iter_score_chunks(tile: pa.Table) -> Iterator[_ScoreChunk]:
    tile = tile.sort_by([("is_anchor", "descending"), ("vec_id", "ascending")])
    num_anchors = pc.sum(tile["is_anchor"]).as_py()
    if num_anchors == len(tile):
        return
    ids = tile["vec_id"].to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    row_slice = slice(num_anchors, None)
    anchors_per_chunk = _MAX_SCORES_IN_MEMORY // (len(tile) - num_anchors) + 1
    for start in range(0, num_anchors, anchors_per_chunk):
        anchor_slice = slice(start, min(start + anchors_per_chunk, num_anchors))
        scores = (vectors[anchor_slice] @ vectors[row_slice].T).astype(np.int64)
        same_label = labels[anchor_slice, None] == labels[row_slice]
        yield _ScoreChunk(
            tile[anchor_slice],
            ids[row_slice],
            scores,
            same_label & (ids[anchor_slice, None] != ids[row_slice]),
            ~same_label,
        )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, using float64 for faster multiplication if all products stay exact."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    float_matrix = matrix.astype(np.float64)
    return (
        float_matrix
        if np.einsum("ij,ij->i", float_matrix, float_matrix).max() < 2.0**52
        else matrix
    )
