"""The ``kneser_ney`` model for word bigrams, whose number grows almost linearly with the corpus.

There are too many bigrams to store one per row, so they are packed into binary records and shuffled to the cells of a
2D partition grid: the first word determines the row and the second the column. Each cell counts its own bigrams, and
Spark aggregates the per-word statistics across cells. No bigrams or words are pruned.

For scoring, each batch of texts looks up the bits (negative log2 probability) of its distinct bigrams in those cells,
and each cell needs only the vocabulary of its row and column. The results are then grouped by batch and summed. Lookups
carry no per-text information, so the cost of scoring a text does not depend on how many cells its bigrams span.

The grid grows with the corpus so that one cell's counts fit in a task. Cells are processed in several passes to bound
disk usage.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.errors import SourceError
from touchline.llm.arrays import factorize, lengths_to_offsets, row_sums
from touchline.llm.corpus import (
    split_output_batch,
    map_batches,
    release_freed_memory,
    text,
)
from touchline.llm.kneser_ney import (
    NGRAM_BITS,
    Alphabet,
    discounts_by_count,
    language_key,
    extract_tagged_ngrams,
)
from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.sources.scratch import Workspace

WORD_BITS = NGRAM_BITS // 2
_LAST_WORD = 2**WORD_BITS - 1
_LAST_PAIR = 2**NGRAM_BITS - 1
_PAIR_BYTES = NGRAM_BITS // 8
_COUNTING_TURNS, _SCORING_TURNS = 2, 8
_SCORING_CHUNK_BYTES = 2 << 20
_PAIRS_PER_STORED_ROW = 512
_PACKED_SCHEMA = "language long, cell long, records binary"
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "place": pa.int64(),
        "records": pa.binary(),
        "owners": pa.binary(),
    }
)
# For the bigrams that start with a word: total count, distinct count, and how many occur exactly 1 to 4 times.
# The last column is the continuation count, the number of distinct bigrams that end with the word.
_STAT_COLUMNS = ("followers", "kinds", "n1", "n2", "n3", "n4", "count")
# Row types sent to a cell for scoring, in the order they are read.
_CONSTANTS, _WORDS, _COUNTS, _QUESTIONS = range(4)


class _GridPass(NamedTuple):
    """One pass over a ``side`` by ``side`` grid, covering every ``step``-th cell starting at ``first``."""

    side: int
    first: int
    step: int

    def cells_of(self, bigrams: np.ndarray) -> np.ndarray:
        row, column = (
            (words & _LAST_WORD).astype(np.uint32) % self.side
            for words in (bigrams >> WORD_BITS, bigrams)
        )
        return row * self.side + column

    def has(self, cells: np.ndarray | Column) -> np.ndarray | Column:
        return cells % self.step == self.first


def compute_bigram_bits(
    docs: DataFrame,
    key: Column,
    alphabet: Alphabet,
    workspace: Workspace,
    cell_bytes: int,
    reference_docs: DataFrame | None = None,
) -> DataFrame:
    """Return ``(key, bits, n_predicted)``: each key's negative log2 probability and count of word and end tokens.

    One model per ``lang`` is fitted on ``reference_docs`` if given, otherwise on ``docs``. Languages missing from that
    corpus produce no rows. The grid has one cell per ``cell_bytes`` of text in the largest language; its size does not
    affect the results.
    """
    corpus = docs if reference_docs is None else reference_docs
    # When a corpus is scored against itself, every bigram occurs at least once, so singletons need not be stored.
    unlisted_count = int(reference_docs is None)
    side = max(
        _grid_side_length(df, cell_bytes)
        for df in (docs, reference_docs)
        if df is not None
    )

    partial_counts = (
        _partition_counts(corpus, alphabet, grid_pass)
        for grid_pass in _plan_passes(side, _COUNTING_TURNS)
    )
    cell_counts = [
        workspace.store(_count_cells(df, unlisted_count)) for df in partial_counts
    ]
    word_stats = (
        union_all(cell_counts).where("word IS NOT NULL").groupBy("language", "word")
    )
    word_stats = workspace.store(
        word_stats.agg(*[F.sum(name).alias(name) for name in _STAT_COLUMNS])
    )
    constants = workspace.store(_language_constants(word_stats))
    vocabulary = workspace.replace(
        word_stats, _build_vocabulary(word_stats, constants, side)
    )

    axis_sql = f"sequence(0L, {side - 1})"
    row_and_column_sql = f"array_union(transform({axis_sql}, n -> cell * {side} + n), transform({axis_sql}, n -> n * {side} + cell))"
    all_cells_sql = f"explode(sequence(0L, {side**2 - 1})) AS cell"
    scores = []
    for grid_pass in _plan_passes(side, _SCORING_TURNS):
        parts = {
            _CONSTANTS: constants.selectExpr(
                "language", all_cells_sql, "pair_discounts", "unseen"
            ),
            _WORDS: vocabulary.selectExpr(
                "language", f"explode({row_and_column_sql}) AS cell", "records"
            ),
            _COUNTS: union_all(cell_counts)
            .where("word IS NULL")
            .select("language", "cell", "records"),
            _QUESTIONS: _partition_lookups(docs, key, alphabet, grid_pass),
        }
        cell_inputs = union_all(
            df.withColumn("part", lit(part)) for part, df in parts.items()
        )
        partitioned = cell_inputs.where(grid_pass.has(col("cell"))).repartition(
            "language", "cell"
        )
        lookup_results = partitioned.sortWithinPartitions(
            "language", "cell", "part"
        ).mapInArrow(
            partial(_score_cells, unlisted_count=unlisted_count),
            from_arrow_schema(_LOOKUP_RESULT_SCHEMA),
        )
        pass_scores = lookup_results.groupBy("batch").applyInArrow(
            _score_texts, "key long, bits double, n_predicted long"
        )
        scores.append(workspace.store(pass_scores))
    workspace.drop(*cell_counts, constants, vocabulary)
    return (
        union_all(scores)
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in ("bits", "n_predicted")])
    )


def _grid_side_length(docs: DataFrame, cell_bytes: int) -> int:
    sizes = docs.groupBy(language_key()).agg(
        F.sum(octet_length(col("text").cast("string"))).alias("size")
    )
    return math.isqrt((sizes.agg(F.max("size")).first()[0] or 0) // cell_bytes) + 1


def _plan_passes(side: int, max_passes: int) -> list[_GridPass]:
    return [
        _GridPass(side, first, max_passes) for first in range(min(side**2, max_passes))
    ]


def _partition_counts(
    docs: DataFrame, alphabet: Alphabet, grid_pass: _GridPass
) -> DataFrame:
    """Count the bigrams of one pass within each batch of texts, and pack the partial counts by cell."""

    def pack_counts(batch: pa.RecordBatch) -> tuple:
        tagged = extract_tagged_ngrams(batch["language"], batch["text"], alphabet, 2)[
            1
        ].view(np.int64)
        tagged, counts = np.unique(
            tagged[grid_pass.has(grid_pass.cells_of(tagged))], return_counts=True
        )
        languages = factorize(batch["language"].to_numpy())[0]
        *partition_keys, order, offsets = _group_by_cell(
            languages, tagged >> NGRAM_BITS, grid_pass.cells_of(tagged)
        )
        return *partition_keys, _pack_records(
            np.column_stack([tagged[order] & _LAST_PAIR, counts[order]]), offsets
        )

    return map_batches(docs.select(language_key(), text()), pack_counts, _PACKED_SCHEMA)


def _partition_lookups(
    docs: DataFrame, key: Column, alphabet: Alphabet, grid_pass: _GridPass
) -> DataFrame:
    """Pack the distinct bigrams of each ``batch`` in one pass by cell, indexed consecutively from ``place``.

    Each batch also emits an index row, whose ``place`` follows the last bigram, that encodes the texts as those indices.
    Only this row has ``owners``, which holds the number of indices per ``key``. It belongs to no language and passes
    unchanged through an arbitrary task.
    """

    def pack_lookups(batch: pa.RecordBatch) -> tuple:
        _, tagged, text_offsets = extract_tagged_ngrams(
            batch["language"], batch["text"], alphabet, 2
        )
        in_pass = grid_pass.has(grid_pass.cells_of(tagged))
        tagged, codes = factorize(tagged[in_pass])
        languages = factorize(batch["language"].to_numpy())[0]
        languages, cells, order, offsets = _group_by_cell(
            languages, tagged >> NGRAM_BITS, grid_pass.cells_of(tagged)
        )
        bigrams = tagged[order].view(np.uint8).reshape(-1, 8)[:, :_PAIR_BYTES]
        positions = np.empty(len(order), np.min_scalar_type(len(order)))
        positions[order] = np.arange(len(order))
        records = pa.concat_arrays(
            [_pack_records(bigrams, offsets), pa.array([positions[codes].tobytes()])]
        )
        key_counts = [None] * len(cells) + [
            np.column_stack([batch["key"], row_sums(in_pass, text_offsets)]).tobytes()
        ]
        batch_id = np.bitwise_xor.reduce(batch["mark"].to_numpy())
        return (
            np.append(languages, batch_id),
            np.append(cells, grid_pass.first),
            records,
            [batch_id] * len(records),
            offsets,
            key_counts,
        )

    # Derive the batch ID from the rows and their order, so lookup results are never attributed to another batch.
    row_hash = xxhash64(key, monotonically_increasing_id()).alias("mark")
    keyed_docs = docs.select(key.alias("key"), row_hash, language_key(), text())
    return map_batches(
        keyed_docs,
        pack_lookups,
        f"{_PACKED_SCHEMA}, batch long, place long, owners binary",
    )


def _group_by_cell(
    languages: np.ndarray, language_index: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group records by language and cell. Return each group's language and cell, the sort order and the group offsets."""
    partition_keys, codes = factorize(language_index.astype(np.int64) << 32 | cells)
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(partition_keys))), kind="stable"
    )
    return (
        languages[partition_keys >> 32],
        partition_keys & 0xFFFFFFFF,
        order,
        lengths_to_offsets(np.bincount(codes)),
    )


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = offsets.astype(np.int64) * records.itemsize * records.shape[1]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_records(
    blobs: Iterable[bytes], dtype: type = np.int64, width: int = 2
) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype).reshape(-1, width).T.copy()


def _count_cells(partial_counts: DataFrame, unlisted_count: int) -> DataFrame:
    """For each cell, return one row of ``_STAT_COLUMNS`` per ``word``, plus null-word rows of packed bigram counts."""

    def count_cell(cell: pa.Table) -> pa.Table:
        bigrams, batch_counts = _unpack_records(cell["records"].to_pylist())
        bigrams, codes = np.unique(bigrams, return_inverse=True)
        counts = np.bincount(codes, batch_counts).astype(np.int64)
        words, codes = factorize(
            np.concatenate([bigrams >> WORD_BITS, bigrams & _LAST_WORD])
        )
        first, second = np.split(codes, 2)
        count_by_word = partial(np.bincount, minlength=len(words))
        counts_of_counts = [
            count_by_word(first[counts == freq]) for freq in range(1, 5)
        ]
        word_stats = [
            count_by_word(first, counts).astype(np.int64),
            count_by_word(first),
            *counts_of_counts,
            count_by_word(second),
        ]
        stored_counts = np.column_stack([bigrams, counts])[counts > unlisted_count]
        blobs = _pack_records(
            stored_counts,
            np.append(
                np.arange(0, len(stored_counts), _PAIRS_PER_STORED_ROW),
                len(stored_counts),
            ),
        )
        tables = pa.table([blobs], ["records"]), pa.table(
            [words, *word_stats], ["word", *_STAT_COLUMNS]
        )
        result = pa.concat_tables(tables, promote_options="default")
        for name in ("cell", "language"):
            result = result.add_column(0, name, pa.repeat(cell[name][0], len(result)))
        return pa.Table.from_batches(
            [
                chunk
                for batch in result.to_batches()
                for chunk in split_output_batch(batch)
            ],
            result.schema,
        )

    schema = f"{_PACKED_SCHEMA}, word long, " + ", ".join(
        f"{name} long" for name in _STAT_COLUMNS
    )
    return partial_counts.groupBy("language", "cell").applyInArrow(count_cell, schema)


def _discount_mass_sql(discounts: str, n1: str, n2: str, n_distinct: str) -> str:
    """Build SQL for the total mass discounted from ``n_distinct`` n-grams, of which ``n1`` occur once and ``n2`` twice."""
    return f"({discounts}[0] * {n1} + {discounts}[1] * {n2} + {discounts}[2] * ({n_distinct} - {n1} - {n2}))"


def _language_constants(word_stats: DataFrame) -> DataFrame:
    """Compute each language's discounts, distinct bigram count and ``unseen`` word probability."""
    totals = word_stats.groupBy("language").agg(
        *[F.sum(f"n{freq}").alias(f"n{freq}") for freq in range(1, 5)],
        *[count_if(col("count") == freq).alias(f"words{freq}") for freq in range(1, 5)],
        expr("count_if(count > 0) AS n_words"),
        F.sum("count").alias("n_pairs"),
    )
    totals = totals.withColumns(
        {
            "pair_discounts": discounts_by_count("n"),
            "word_discounts": discounts_by_count("words"),
        }
    )
    unseen_sql = f"{_discount_mass_sql('word_discounts', 'words1', 'words2', 'n_words')} / n_pairs / {2**WORD_BITS} AS unseen"
    return totals.selectExpr(
        "language", "pair_discounts", "word_discounts", "n_pairs", unseen_sql
    )


def _build_vocabulary(
    word_stats: DataFrame, constants: DataFrame, side: int
) -> DataFrame:
    """Compute each word's context count, back-off weight and unigram probability, packed by grid row/column index."""

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, words, *stats = (column.to_numpy() for column in batch.columns)
            *partition_keys, order, offsets = _group_by_cell(
                *factorize(languages), words % side
            )
            records = _pack_records(np.column_stack([words, *stats])[order], offsets)
            yield pa.record_batch(
                [*partition_keys, records], ["language", "cell", "records"]
            )

    vocabulary = skew_aware_join(word_stats, constants, ["language"]).selectExpr(
        *("language", "word"),
        "double(greatest(followers, 1)) AS total",
        f"coalesce(try_divide({_discount_mass_sql('pair_discounts', 'n1', 'n2', 'kinds')}, followers), 1) AS backoff",
        "IF(count > 0, count - word_discounts[int(least(count, 3)) - 1], 0) / n_pairs + unseen AS probability",
    )
    return vocabulary.mapInArrow(pack_words, _PACKED_SCHEMA)


def _score_cells(
    batches: Iterator[pa.RecordBatch], unlisted_count: int
) -> Iterator[pa.RecordBatch]:
    """Load one cell's model shard at a time and stream its lookups, so memory use does not grow with their number."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, cell_rows in groupby(rows, itemgetter("language", "cell")):
        model = {_CONSTANTS: [], _WORDS: [], _COUNTS: []}
        for part, part_rows in groupby(cell_rows, itemgetter("part")):
            if part != _QUESTIONS:
                model[part] = list(part_rows)
                continue
            results = (
                _score_lookups(part_rows, model, unlisted_count)
                if model[_CONSTANTS]
                else map(_fallback_result, part_rows)
            )
            yield from (
                pa.RecordBatch.from_pylist(chunk, _LOOKUP_RESULT_SCHEMA)
                for chunk in _chunk_rows(results)
            )
    release_freed_memory()


def _score_lookups(
    lookups: Iterable[dict], model: dict[int, list[dict]], unlisted_count: int
) -> Iterator[dict]:
    """Yield the lookup rows with each bigram replaced by its negative log2 probability."""
    [constants], get_blobs = model[_CONSTANTS], partial(map, itemgetter("records"))
    discounts = np.array([0, *constants["pair_discounts"]])
    oov_defaults = (1, 1, constants["unseen"])
    vocabulary = _unpack_sorted(get_blobs(model.pop(_WORDS)), np.float64, 4)
    stored_counts = _unpack_sorted(get_blobs(model.pop(_COUNTS)), np.int64, 2)
    for chunk in _chunk_rows(lookups):
        packed = np.frombuffer(b"".join(get_blobs(chunk)), np.uint8).reshape(
            -1, _PAIR_BYTES
        )
        bigrams = np.pad(packed, [(0, 0), (0, 8 - _PAIR_BYTES)]).view(np.int64).ravel()
        bigrams, codes = np.unique(bigrams, return_inverse=True)
        [counts] = _lookup_sorted(stored_counts, bigrams, [unlisted_count])
        context_counts, backoff, _ = _lookup_sorted(
            vocabulary, bigrams >> WORD_BITS, oov_defaults
        )
        _, _, unigram_probs = _lookup_sorted(
            vocabulary, bigrams & _LAST_WORD, oov_defaults
        )
        bits = -np.log2(
            (counts - discounts[np.minimum(counts, 3)]) / context_counts
            + backoff * unigram_probs
        )
        ends = np.cumsum([len(blob) // _PAIR_BYTES for blob in get_blobs(chunk)])
        yield from (
            row | {"records": row_bits.tobytes()}
            for row, row_bits in zip(chunk, np.split(bits[codes], ends))
        )


def _fallback_result(row: dict) -> dict:
    """Pass index rows through unchanged, and return NaN for the bigrams of a language missing from the model."""
    return (
        row
        if row["owners"]
        else row
        | {"records": np.full(len(row["records"]) // _PAIR_BYTES, np.nan).tobytes()}
    )


def _score_texts(batch: pa.Table) -> pa.Table:
    """Sum one batch's lookup results per text, omitting texts with no scored bigrams."""
    *results, index_row = batch.sort_by("place").to_pylist()
    bits = np.frombuffer(b"".join(row["records"] for row in results))
    if not index_row["owners"] or len(bits) != index_row["place"]:
        raise SourceError(
            "The texts came in another order when a task was run again. Store them first"
        )
    keys, n_bigrams = _unpack_records([index_row["owners"]])
    sums = row_sums(
        bits[np.frombuffer(index_row["records"], np.min_scalar_type(len(bits)))],
        lengths_to_offsets(n_bigrams),
    )
    return pa.table([keys, sums, n_bigrams], ["key", "bits", "n_predicted"]).filter(
        (n_bigrams > 0) & ~np.isnan(sums)
    )


def _unpack_sorted(blobs: Iterable[bytes], dtype: type, width: int) -> np.ndarray:
    table = _unpack_records(blobs, dtype, width)
    return table.take(np.argsort(table[0]), axis=1)


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield the rows in chunks of about ``_SCORING_CHUNK_BYTES``."""
    chunk, size = [], 0
    for row in rows:
        if size >= _SCORING_CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += len(row["records"])
    yield chunk


def _lookup_sorted(
    table: np.ndarray, lookup_keys: np.ndarray, defaults: Sequence[float]
) -> list[np.ndarray]:
    """Binary-search the table's sorted first column and return the other columns, using ``defaults`` for missing keys."""
    keys, *columns = table
    if not len(keys):
        return [np.full(len(lookup_keys), default) for default in defaults]
    positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    is_found = keys[positions] == lookup_keys
    return [
        np.where(is_found, column[positions], default)
        for column, default in zip(columns, defaults)
    ]
