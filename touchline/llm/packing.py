"""Pack tokenized documents into fixed-length training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of a few thousand, regardless of source or length, and each pool is packed by bin
completion. Packing the pools independently costs at most one partially filled sequence per pool.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    to_byte_string_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from touchline.llm.bin_completion import EXTRA_SEARCH_STEPS, pack_bins
from touchline.llm.bpe import Vocabulary, encode_texts
from touchline.llm.corpus import map_batches, select_texts, wrap_rows
from touchline.sources.scratch import materialize, workspace

SEQUENCE_LENGTH = 2048
_POOLS_PER_TASK = 64


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces ``(doc_id, piece, start, length, ids)``.

    Only a document longer than ``capacity`` has several pieces, all of them full except the first. ``start`` is the
    piece's token offset in the document. ``ids`` holds little-endian unsigned 32-bit integers, as data loaders expect.
    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and null ids are processed like
    any other row.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        ids, offsets = encode_texts(batch["text"], vocabulary)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_index = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_index = concat_ranges(0, piece_counts)
        ends = (
            doc_lengths[row_index]
            - (piece_counts[row_index] - 1 - piece_index) * capacity
        )
        lengths = np.minimum(ends, capacity)
        return (
            batch["doc_id"].take(row_index),
            piece_index,
            ends - lengths,
            lengths,
            to_byte_string_array(ids, 4 * lengths_to_offsets(lengths)),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs), tokenize_batch, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_size: int = 4096,
    extra_steps: int | None = EXTRA_SEARCH_STEPS,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on ``length``. Other columns are preserved.

    The pieces of a sequence are contiguous from offset 0, longest first. Sequence ids are unique but not consecutive.
    Each pool's search budget is one step per piece plus ``extra_steps``. With None, the search runs until the pool's
    packing is proven optimal, which can take exponential time.

    A row whose length is null, below 1 or above ``capacity`` cannot be packed and gets nulls. Duplicate rows are
    assigned separately, existing ``sequence_id`` and ``offset`` columns are overwritten, and empty input returns no rows.
    """
    length = col("length").cast("long").alias("length")
    row_id = monotonically_increasing_id().alias("number")
    # Materializing the pieces triggers tokenization, which needs the workspace's small batch size to send texts to Python.
    with workspace(pieces.sparkSession):
        indexed = materialize(wrap_rows(pieces, length, row_id))
    is_partial = coalesce(col("length").between(1, capacity - 1), lit(False))
    is_full = col("length") == capacity
    full_or_invalid = indexed.filter(~is_partial).select(
        "row",
        when(is_full, col("number")).alias("sequence_id"),
        when(is_full, 0).cast("long").alias("offset"),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("number", "descending")])
        lengths = pool["length"].to_pylist()
        row_ids = pool["number"].to_pylist()
        indices_by_size = defaultdict(list)
        for index, size in enumerate(lengths):
            indices_by_size[size].append(index)
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        for sizes in pack_bins(lengths, capacity, extra_steps):
            indices = [indices_by_size[size].pop() for size in sizes]
            sequence_ids[indices], offsets[indices] = row_ids[indices[0]], np.cumsum(
                [0, *sizes[:-1]]
            )
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Send only the lengths to the search. The full rows, which may hold every token, are joined back afterwards.
    partial_pieces = indexed.filter(is_partial)
    n_pools = partial_pieces.count() // pool_size + 1
    pooled_lengths = partial_pieces.select(
        "number", "length", pmod(xxhash64("number"), lit(n_pools)).alias("pool")
    )
    # Repartition explicitly: adaptive query execution would size tasks by the small input, not by the search cost.
    n_tasks = max(
        2 * pieces.sparkSession.sparkContext.defaultParallelism,
        n_pools // _POOLS_PER_TASK,
    )
    pools = pooled_lengths.repartition(n_tasks, "pool").groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    assigned_pieces = (
        partial_pieces.join(assignments, "number")
        .select(*full_or_invalid.columns)
        .union(full_or_invalid)
    )
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assigned_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into training rows ``(sequence_id, ids, lengths)``; ``lengths`` marks attention boundaries."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    sequences = (
        assigned_pieces.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )
