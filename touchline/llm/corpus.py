"""Shared Spark helpers for reading, batch processing and sampling a corpus.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; the quality rules and language ID also need
``lang``. Operators select the columns they need before adding their own and carry the rest in a single struct, so
extra input columns cannot cause name collisions.

Texts are never split or truncated. A task needs up to 40 times the size of its longest text in memory, so an executor
with 2 GB per core supports texts of up to 50 MB.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.core.relational import first_per_key

BATCH_SIZE = 2 << 20
_OUTPUT_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD = 128
_MAX_BITMAP_BITS = 1 << 26


def doc_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text()).alias("text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text())


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``columns``. Use ``select("row.*")`` to unwrap it."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_with_text(rows: DataFrame, new_text_col: str) -> DataFrame:
    """Unwrap rows, replacing ``text`` with ``new_text_col`` where it is not null and updating any ``n_chars``."""
    row = col("row").withField("text", coalesce(new_text_col, "row.text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars",
            coalesce(
                length(new_text_col).cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return rows.select(row.alias("row")).select("row.*")


def iter_batch_slices(column: pa.Array, size: int = BATCH_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` text bytes or list elements each. A single row is never split.

    An integer column is interpreted as the size of each row.
    """
    if not pa.types.is_integer(column.type):
        column = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
    cumulative_sizes = np.cumsum(
        column.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_sizes // size)) + 1),
        len(column),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    size_col: str = "text",
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Transform each batch into the columns of ``schema``. Task memory scales with ``size``, not partition size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, size_col, size):
            yield from split_output_batch(
                pa.record_batch(list(transform(batch)), schema=arrow_schema)
            )
        release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def _rebatch(
    batches: Iterable[pa.RecordBatch], size_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine the incoming batches into batches of about ``size``."""
    pending = []
    for batch in filter(len, batches):
        if pending:
            [batch] = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
        *full_slices, last_slice = iter_batch_slices(batch[size_col], size)
        yield from (batch[row_slice] for row_slice in full_slices)
        pending = [batch[last_slice]]
    yield from pending


def split_output_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a result into small batches, because the executor loads each batch entirely into off-heap memory."""
    rows_per_batch = max(len(batch) * _OUTPUT_BATCH_BYTES // max(batch.nbytes, 1), 1)
    return (
        batch[start : start + rows_per_batch]
        for start in range(0, len(batch), rows_per_batch)
    )


def release_freed_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise hold it through later jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def prefilter_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop most rows whose integer ``key`` is not in the materialized ``ids``, so that a later join shuffles less.

    The filter is a broadcast bitmap of at most about a million 64-bit words. It has no false negatives, and its false
    positive rate grows as the bitmap fills up.
    """
    bit_index = f"pmod({key}, {min(32 * ids.count(), _MAX_BITMAP_BITS) + 1})"
    bits = expr(f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS _bits")
    bitmap = ids.groupBy(expr(f"{bit_index} DIV 64 AS _word")).agg(bits)
    is_bit_set = expr(
        f"_word = {bit_index} DIV 64 AND getbit(_bits, int({bit_index} % 64)) = 1"
    )
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> DataFrame:
    """Return a deterministic training sample of ``(doc_id, label, text)``, roughly balanced across labels.

    ``labels`` holds ``(doc_id, label)``. The sample never exceeds ``max_rows`` rows or ``max_chars`` characters. Ids
    are sampled first, so only the selected texts are shuffled. Null ids, null labels, empty texts and texts longer
    than ``max_chars // 10`` bytes are excluded, and the remaining texts are deduplicated.
    """
    labels = labels.select(doc_id(), "label").dropna()
    label_counts = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").limit(max_rows)
    )
    return _sample_round_robin(
        docs, labels.join(broadcast(label_counts), "label"), max_rows, max_chars
    )


def sample(docs: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Sample unlabeled documents with the same rules as ``stratified_sample``."""
    ids = docs.select(doc_id()).withColumns(
        {"label": lit(0), "count": lit(docs.count())}
    )
    return _sample_round_robin(docs, ids.dropna(), max_rows, max_chars).drop("label")


def _sample_round_robin(
    docs: DataFrame, ids: DataFrame, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample ids round-robin by label and join their texts. ``ids`` must include ``label`` and its row ``count``."""
    # ``turn`` approximates a random rank within the label, so the filter drops most rows before the global limit.
    ranked_ids = ids.withColumn(
        "turn", (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    )
    sort_cols = ["turn", "doc_id", "label"]
    sampled_ids = (
        ranked_ids.where(col("turn") <= max_rows).orderBy(*sort_cols).limit(max_rows)
    )
    sampled_docs = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_ids), "doc_id")
        .select(*sort_cols, text())
    )
    sampled_docs = first_per_key(
        sampled_docs.where(octet_length("text").between(1, max_chars // 10)),
        ["text"],
        *sort_cols,
    )
    cumulative_chars = F.sum(length("text")).over(Window.orderBy(*sort_cols, "text"))
    with_totals = (
        sampled_docs.orderBy(*sort_cols, "text")
        .limit(max_rows)
        .withColumn("so_far", cumulative_chars)
    )
    return with_totals.where(col("so_far") <= max_chars).select(
        "doc_id", "label", "text"
    )
