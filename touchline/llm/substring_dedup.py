"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale" (2023). Tokens are word shingles. For a given
hash function, each node in the Cartesian tree of a text's token hashes defines a compact window: every passage that
contains the node and lies within its subtree has that token as its min-hash. Only subtrees at least as long as a
passage are needed, which leaves about two windows per passage length and hash function.

1. Join each window to the earliest window with the same min-hash, so the number of matches is linear rather than
   quadratic in the number of documents that share a passage.
2. Combine the matched windows' intervals across hash functions, and prune passages covered by too few of them.
3. Verify the candidates for which enough windows point to the same earlier passage. This resolves nearly all repeats.
4. Run an exact search for the unresolved ("open") passages, because the earliest documents may contain only parts of a
   passage that a later one contains in full. The search covers all earlier passages that remain after step 2, with
   identical ones deduplicated. Passages are grouped by first and last token, and each is compared only with those in
   its group that contain its rarest tokens, stopping at the first similar one.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.llm import passages
from touchline.llm.arrays import (
    to_byte_string_array,
    factorize,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    flatten_list_array,
    utf8,
)
from touchline.llm.corpus import (
    doc_id,
    map_batches,
    prefilter_by_ids,
    text,
    text_hash,
    select_texts,
    unwrap_with_text,
    wrap_rows,
)
from touchline.llm.passages import BLOCK_SIZE, PassageRules, compact_windows
from touchline.llm.words import lowercase_words, hash_shingles
from touchline.operators.core.relational import (
    first_per_key,
    skew_aware_join,
    union_all,
)
from touchline.sources.scratch import Workspace, materialize, workspace

_TEXT_KEY = ["doc_id", "text_hash"]
_BLOCK_KEY = [*_TEXT_KEY, "block"]
_ROLE_COLUMNS = ["open", "citable"]
_LOCATION_SCHEMA = "doc_id long, text_hash long, block int, offset int, length int"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CUT_SCHEMA = "text string, n_removed_words long, passages array<struct<start: long, end: long, source_id: long>>"
_PASSAGE_BATCH_SIZE = 1 << 17


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return ``(doc_id, text, n_removed_words, passages)`` per row, with repeated passages removed from ``text``.

    A word is removed only if it belongs to a passage verified under ``rules`` against a single passage of a document
    with a smaller id. Overlapping or adjacent repeats are merged into one entry of ``passages``, at least ``min_words``
    long. Each entry has a ``start`` and exclusive ``end`` as character offsets into the original text, and a
    ``source_id``, the smallest id against which its beginning was verified. The first document containing a passage
    keeps it, no sequence of ``min_words`` words remains in two documents, and repeats within one document are kept.

    Null text is treated as empty. Rows with a null id are never modified or used as a source. Rows that share an id are
    each deduplicated, but not against each other. Extra columns are ignored, and empty input returns no rows.
    """
    return _with_cuts(docs.select("doc_id", "text"), rules).select(
        "doc_id",
        coalesce("cut.text", text("row.text")).alias("text"),
        coalesce("cut.n_removed_words", lit(0)).alias("n_removed_words"),
        coalesce("cut.passages", array()).alias("passages"),
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping all columns.

    Rows that consist entirely of repeated passages are dropped.
    """
    rows = _with_cuts(docs, rules).select("row", "cut.text")
    return unwrap_with_text(
        rows.filter(col("text").isNull() | (col("text") != "")), "text"
    )


def _with_cuts(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the wrapped rows with a ``cut`` struct, which is null for texts without repeats."""

    def process_batch(batch: pa.RecordBatch) -> tuple:
        return *batch.select(_TEXT_KEY).columns, _remove_spans(
            batch["text"], batch["spans"], rules.min_words
        )

    spans = _find_repeated_spans(docs, rules)
    # Remove the spans eagerly, in small batches. The caller's job would send Python thousands of texts at a time.
    with workspace(docs.sparkSession):
        texts_with_spans = (
            prefilter_by_ids(select_texts(docs), spans)
            .select("*", text_hash())
            .join(spans, _TEXT_KEY)
        )
        distinct_texts = first_per_key(texts_with_spans, _TEXT_KEY, "text_hash")
        cuts = materialize(
            map_batches(
                distinct_texts,
                process_batch,
                f"doc_id long, text_hash long, cut struct<{_CUT_SCHEMA}>",
            )
        )
    return (
        wrap_rows(docs, doc_id(), text_hash())
        .join(cuts, _TEXT_KEY, "left")
        .select("doc_id", "row", "cut")
    )


def _find_repeated_spans(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return ``(doc_id, text_hash, spans)`` for texts with repeats. Spans are ``(start, source, end)`` in words."""
    texts = select_texts(docs).dropna(subset="doc_id")
    with workspace(docs.sparkSession) as scratch:
        windows = scratch.store(_windows(texts, rules))
        earliest = scratch.store(_earliest_windows(windows))
        matches = scratch.store(
            _matched_intervals(windows.join(earliest, "signature"), rules)
        )
        scratch.drop(windows, earliest)
        blocks = scratch.store(
            _read_blocks(texts, scratch.store(_shared_passages(matches, rules)), rules)
        )
        verified = scratch.store(
            _verify(_candidate_block_pairs(matches, rules), blocks, rules)
        )
        unresolved = scratch.store(_unresolved_blocks(blocks, verified))
        scratch.drop(matches, blocks)

        span_dfs = [
            verified.select(*_TEXT_KEY, "source", inline("spans")),
            *_search_all_sources(unresolved, rules, scratch),
        ]
        spans_agg = collect_set(struct("start", "source", "end")).alias("spans")
        return materialize(union_all(span_dfs).groupBy(*_TEXT_KEY).agg(spans_agg))


def _windows(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each compact window's min-hash (``signature``) and token position (``place``).

    A window's shortest passages start between ``far`` and ``near`` tokens before that position. ``leads`` is true for
    exactly one window per text and signature.
    """
    multipliers = mix64(np.arange(1, rules.hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def process_batch(batch: pa.RecordBatch) -> tuple:
        tokens, offsets = hash_shingles(
            lowercase_words(batch["text"]), rules.shingle_words
        )
        windows = []
        for hash_index, multiplier in enumerate(multipliers):
            hashes = tokens * multiplier
            row, node, start, end = compact_windows(
                hashes >> 32, offsets, rules.min_tokens
            )
            max_lookback = np.minimum(node - start, rules.min_tokens - 1)
            min_lookback = np.maximum(node + rules.min_tokens - end, 0)
            signature = hashes[node].view(np.int64)
            windows.append(
                np.stack(
                    [
                        row,
                        signature,
                        np.full_like(row, hash_index),
                        node - offsets[row],
                        max_lookback,
                        min_lookback,
                    ]
                )
            )
        windows = np.concatenate(windows, axis=1)
        row, signature, *columns = windows.take(
            np.argsort(windows[0], kind="stable"), axis=1
        )
        is_first = (
            np.diff(np.maximum.accumulate(factorize(signature + row)[1]), prepend=-1)
            > 0
        )
        return batch["doc_id"].take(row), is_first, signature, *columns

    schema = "doc_id long, leads boolean, signature long, hash_no int, place int, far int, near int"
    return map_batches(texts, process_batch, schema)


def _earliest_windows(windows: DataFrame) -> DataFrame:
    """Return the earliest document (``source``) and position (``origin``) per ``signature`` shared across documents."""
    earliest = (
        windows.filter("leads")
        .groupBy("signature")
        .agg(
            F.min("doc_id").alias("source"),
            min_by("place", "doc_id").alias("origin"),
            F.max("doc_id").alias("last"),
        )
    )
    return earliest.filter("source < last").drop("last")


def _matched_intervals(matched_windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Return a bitmask of matched start positions per hash function, grouped by block, ``source`` and ``shift``.

    ``shift`` is the offset from a position in the document to the matching position in the source.
    """
    first_bit = f"greatest(place - far - block * {BLOCK_SIZE}, 0)"
    last_bit = f"least(place - near - block * {BLOCK_SIZE}, {BLOCK_SIZE - 1})"
    intervals = matched_windows.selectExpr(
        "*",
        f"explode(sequence(int((place - far) DIV {BLOCK_SIZE}), int((place - near) DIV {BLOCK_SIZE}))) AS block",
    ).selectExpr(
        *("doc_id", "block", "source", "origin - place AS shift", "hash_no"),
        f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, {BLOCK_SIZE - 1} - {last_bit}) AS starts",
    )
    mask_aggs = [
        expr(f"bit_or(IF(hash_no = {hash_index}, starts, 0)) AS {name}")
        for hash_index, name in _hash_start_columns(rules)
    ]
    # Repartition first: each task has few windows per block, so map-side aggregation would only add overhead.
    return (
        intervals.repartition("doc_id", "block")
        .groupBy("doc_id", "block", "source", "shift")
        .agg(*mask_aggs)
    )


def _hash_start_columns(rules: PassageRules) -> list[tuple[int, str]]:
    return [(hash_index, f"starts_{hash_index}") for hash_index in range(rules.hashes)]


def _min_overlap_sql(min_count: int, masks: Sequence[str]) -> str:
    """Build a SQL expression for the bits that are set in at least ``min_count`` of the ``masks``."""
    if min_count == 0 or min_count > len(masks):
        return "0L" if min_count else "-1L"
    return f"({masks[0]} & {_min_overlap_sql(min_count - 1, masks[1:])} | {_min_overlap_sql(min_count, masks[1:])})"


def _starts_with_min_matches(template: str, rules: PassageRules) -> Column:
    return expr(
        _min_overlap_sql(
            rules.min_matches,
            [template.format(name) for _, name in _hash_start_columns(rules)],
        )
    )


def _shared_passages(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Collect each document's ``blocks`` that contain passage starts whose min-hashes occur in other documents.

    The ``shared`` bitmask covers matches with any document, and ``seen`` only those with earlier documents.
    """
    blocks = matches.groupBy("doc_id", "block").agg(
        _starts_with_min_matches("bit_or({})", rules).alias("shared"),
        _starts_with_min_matches("bit_or(IF(source < doc_id, {}, 0))", rules).alias(
            "seen"
        ),
    )
    blocks_agg = collect_list(struct("block", "shared", "seen")).alias("blocks")
    return blocks.filter("shared <> 0").groupBy("doc_id").agg(blocks_agg)


def _read_blocks(
    texts: DataFrame, requested_blocks: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the requested blocks with their ``tokens``, once per distinct text of each document."""

    def process_batch(batch: pa.RecordBatch) -> tuple:
        tokens, offsets = hash_shingles(
            lowercase_words(batch["text"]), rules.shingle_words
        )
        blocks, block_offsets = flatten_list_array(batch["blocks"])
        row = offsets_to_row_indices(block_offsets)
        starts = offsets[row] + blocks.field("block").to_numpy() * BLOCK_SIZE
        lengths = np.clip(offsets[row + 1] - starts, 0, rules.block_tokens)
        token_bytes = to_byte_string_array(
            tokens[concat_ranges(starts, lengths)].astype("<u4"),
            4 * lengths_to_offsets(lengths),
        )
        return (
            batch["doc_id"].take(row),
            batch["text_hash"].take(row),
            *blocks.flatten(),
            token_bytes,
        )

    texts_with_blocks = (
        prefilter_by_ids(texts, requested_blocks)
        .join(requested_blocks, "doc_id")
        .select("*", text_hash())
    )
    schema = (
        "doc_id long, text_hash long, block int, shared long, seen long, tokens binary"
    )
    return map_batches(texts_with_blocks, process_batch, schema).distinct()


def _candidate_block_pairs(matches: DataFrame, rules: PassageRules) -> DataFrame:
    """Pair each block with its source blocks where enough hash functions agree on the same earlier passage."""
    candidates = matches.filter("source < doc_id").filter(
        _starts_with_min_matches("{}", rules) != 0
    )
    block_steps_sql = f"explode(sequence(floor(shift / {BLOCK_SIZE}), ceil(shift / {BLOCK_SIZE}))) AS step"
    return candidates.selectExpr("*", block_steps_sql).selectExpr(
        "doc_id",
        "block",
        "source",
        "int(block + step) AS source_block",
        f"shift - step * {BLOCK_SIZE} AS shift",
    )


def _verify(pairs: DataFrame, blocks: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ``spans`` and the ``repeated`` and ``exact`` start bitmasks for each block pair with repeats."""

    def process_batch(batch: pa.RecordBatch) -> tuple:
        lengths, is_exact = passages.compare_blocks(
            batch["tokens"], batch["theirs"], batch["shift"].to_numpy(), rules
        )
        row, *bounds = passages.merge_repeat_spans(lengths, rules)
        first_word = batch["block"].to_numpy()[row] * BLOCK_SIZE
        spans = pa.StructArray.from_arrays(
            [first_word + bound for bound in bounds], ["start", "end"]
        )
        start_masks = passages.pack_bitmask(lengths > 0), passages.pack_bitmask(
            is_exact
        )
        span_lists = to_list_array(
            spans, np.searchsorted(row, np.arange(len(batch) + 1))
        )
        return *batch.select([*_BLOCK_KEY, "source"]).columns, *start_masks, span_lists

    source_blocks = blocks.selectExpr(
        "doc_id AS source", "block AS source_block", "tokens AS theirs"
    )
    pairs_with_tokens = pairs.join(source_blocks, ["source", "source_block"]).join(
        blocks.drop("shared", "seen"), ["doc_id", "block"]
    )
    schema = f"doc_id long, text_hash long, block int, source long, repeated long, exact long, spans {_SPANS_SCHEMA}"
    return map_batches(pairs_with_tokens, process_batch, schema, "tokens").filter(
        "repeated <> 0"
    )


def _unresolved_blocks(blocks: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the blocks with passage starts that may be unresolved or are ``citable``.

    A citable passage is a candidate source: it is shared and is not an exact copy of an earlier passage.
    """
    neighbour_results = verified.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS side"
    ).withColumn("block", expr("block - side"))
    verified_masks = neighbour_results.groupBy(*_BLOCK_KEY).agg(
        expr("bit_or(IF(side = 0, exact, 0)) AS exact"),
        expr("bit_or(IF(side < 0, repeated, 0)) AS repeated_before"),
        expr("bit_or(IF(side = 0, repeated, 0)) AS repeated"),
        expr("bit_or(IF(side > 0, repeated, 0)) AS repeated_after"),
    )
    blocks_with_masks = (
        blocks.join(verified_masks, _BLOCK_KEY, "left")
        .fillna(0)
        .withColumn("citable", expr("shared & ~exact"))
    )
    return blocks_with_masks.filter("seen & ~repeated | citable <> 0").drop(
        "shared", "exact"
    )


def _search_all_sources(
    blocks: DataFrame, rules: PassageRules, scratch: Workspace
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(doc_id, text_hash, start, end, source)`` for open passages that repeat a citable one."""
    colliding_ends = scratch.store(
        _colliding_ends(
            _locate_passages(blocks, rules, "doc_id", "ends", "is_open", "is_citable")
        )
    )
    if colliding_ends.isEmpty():
        return
    candidates = scratch.store(
        prefilter_by_ids(_locate_passages(blocks, rules), colliding_ends, "ends").join(
            colliding_ends, "ends"
        )
    )
    earliest_sources = (
        candidates.filter("is_citable")
        .groupBy("ends", "content")
        .agg(F.min("doc_id").alias("source"))
    )
    candidates = scratch.replace(
        candidates, skew_aware_join(candidates, earliest_sources, ["ends", "content"])
    )
    is_exact_duplicate = expr("coalesce(source < doc_id, false)")
    near_duplicates = _search_tiles(
        _build_tiles(candidates.filter(~is_exact_duplicate), blocks, rules, scratch),
        rules,
    )

    start = col("block").cast("long") * BLOCK_SIZE + col("offset")
    end = start + col("length") + rules.shingle_words - 1
    for duplicates in (
        candidates.filter(is_exact_duplicate & col("is_open")),
        near_duplicates,
    ):
        yield duplicates.select(
            *_TEXT_KEY, start.alias("start"), end.alias("end"), "source"
        )


def _locate_passages(
    blocks: DataFrame, rules: PassageRules, *column_names: str
) -> DataFrame:
    """Return one row per open or citable passage, with only ``column_names`` if any are given."""
    full_schema = StructType.fromDDL(
        f"{_LOCATION_SCHEMA}, ends long, content long, is_open boolean, is_citable boolean"
    )
    column_indices = [
        full_schema.names.index(name) for name in column_names or full_schema.names
    ]

    def process_batch(batch: pa.RecordBatch) -> list:
        start_masks = passages.unresolved_starts(batch, rules), passages.unpack_bitmask(
            batch["citable"]
        )
        row, *passage_columns = passages.list_passages(
            *passages.token_matrix(batch["tokens"], rules), *start_masks, rules
        )
        columns = [*batch.select(_BLOCK_KEY).take(row).columns, *passage_columns]
        return [columns[index] for index in column_indices]

    return map_batches(
        blocks,
        process_batch,
        StructType([full_schema[index] for index in column_indices]),
        "tokens",
        1 << 18,
    )


def _colliding_ends(passages_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the ``ends`` keys shared by an open passage and a citable passage of an earlier document."""
    has_collision = expr(
        "min(IF(is_citable, doc_id, NULL)) < max(IF(is_open, doc_id, NULL)) AS is_disputed"
    )
    return (
        passages_df.groupBy("ends")
        .agg(has_collision, *aggregates)
        .filter("is_disputed")
        .drop("is_disputed")
    )


def _build_tiles(
    candidates: DataFrame, blocks: DataFrame, rules: PassageRules, scratch: Workspace
) -> DataFrame:
    """Group the blocks of candidate passages into tiles, each a row with a ``members`` array.

    Passages with the same ``ends`` share a bucket key (``home``), derived from the block of the earliest citable one.
    Neighbouring passages usually share a bucket, so each block is replicated only about twice. Large buckets are
    hash-partitioned, and each pair of an open and a citable partition forms a tile.
    """
    # Rounding can at worst merge two buckets. Unlike arbitrary tie-breaking, it is deterministic across task retries.
    bucket_key = expr(
        "xxhash64(min(IF(is_citable, doc_id + block / pow(2, 20), NULL))) AS home"
    )
    start_masks = [
        expr(f"bit_or(IF(is_{role}, shiftleft(1L, offset), 0)) AS {role}")
        for role in _ROLE_COLUMNS
    ]
    members = (
        skew_aware_join(
            candidates, _colliding_ends(candidates, bucket_key), ["ends"], "inner"
        )
        .groupBy("home", *_BLOCK_KEY)
        .agg(*start_masks)
    )
    members = scratch.store(members)
    partition_counts = [
        expr(f"ceil(count_if({role} <> 0) / {rules.tile_size}) AS {role}_part")
        for role in _ROLE_COLUMNS
    ]
    members = skew_aware_join(
        members, members.groupBy("home").agg(*partition_counts), ["home"], "inner"
    )

    def assign_tiles(role: str, other_role: str) -> DataFrame:
        partition_id = pmod(xxhash64(*_BLOCK_KEY), f"{role}_part")
        partitioned = members.filter(f"{role} <> 0").withColumns(
            {f"{role}_part": partition_id, other_role: lit(0).cast("long")}
        )
        return partitioned.withColumn(
            f"{other_role}_part", expr(f"explode(sequence(0, {other_role}_part - 1))")
        )

    assignments = (
        assign_tiles(*_ROLE_COLUMNS)
        .union(assign_tiles(*reversed(_ROLE_COLUMNS)))
        .join(blocks.select(*_BLOCK_KEY, "tokens"), _BLOCK_KEY)
    )
    tile_key = ["home", *(f"{role}_part" for role in _ROLE_COLUMNS)]
    members_agg = collect_list(struct(*_BLOCK_KEY, *_ROLE_COLUMNS, "tokens")).alias(
        "members"
    )
    return (
        assignments.repartition(*tile_key)
        .groupBy(*tile_key)
        .agg(members_agg)
        .select("members")
    )


def _search_tiles(tiles: DataFrame, rules: PassageRules) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> tuple:
        members, offsets = flatten_list_array(batch["members"])
        tokens, sizes = passages.token_matrix(members.field("tokens"), rules)
        start_masks = (
            passages.unpack_bitmask(members.field(role)) for role in _ROLE_COLUMNS
        )
        candidates = passages.list_passages(tokens, sizes, *start_masks, rules)
        doc_ids = members.field("doc_id").to_numpy()
        matched, sources = passages.find_sources(
            tokens, candidates, offsets_to_row_indices(offsets), doc_ids, rules
        )
        keys = (
            members.field(name).take(candidates.line[matched]) for name in _BLOCK_KEY
        )
        return *keys, candidates.start[matched], candidates.length[matched], sources

    # Size batches by passage count: memory use scales with it, and it ranges from one to hundreds per member.
    member_size_sql = f"{BLOCK_SIZE} + {len(rules.lengths)} * bit_count(member.open) + bit_count(member.citable)"
    sized_tiles = tiles.withColumn(
        "size",
        expr(f"aggregate(members, 0L, (total, member) -> total + {member_size_sql})"),
    )
    return map_batches(
        sized_tiles,
        process_batch,
        f"{_LOCATION_SCHEMA}, source long",
        "size",
        _PASSAGE_BATCH_SIZE,
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, min_words: int
) -> list[dict | None]:
    """Return a ``_CUT_SCHEMA`` record for each text, or ``None`` if no words are removed from it."""
    words = lowercase_words(texts)
    data, offsets = utf8(texts)
    flat_spans, span_offsets = flatten_list_array(spans)
    span_tuples = list(zip(*(column.to_pylist() for column in flat_spans.flatten())))

    cuts: list[dict | None] = [None] * len(texts)
    for row in np.flatnonzero(np.diff(span_offsets)):
        byte_slice, word_slice, span_slice = (
            slice(*row_offsets[row : row + 2])
            for row_offsets in (offsets, words.offsets, span_offsets)
        )
        word_bounds = (
            bounds[word_slice] - offsets[row] for bounds in (words.starts, words.ends)
        )
        if merged_spans := _merge_spans(span_tuples[span_slice], min_words):
            cuts[row] = _remove_passages(data[byte_slice], *word_bounds, merged_spans)
    return cuts


def _merge_spans(spans: list[tuple[int, int, int]], min_words: int) -> list[list[int]]:
    """Merge overlapping or adjacent spans into ``[start, end, source]`` passages, keeping those of ``min_words`` or more."""
    merged: list[list[int]] = []
    for start, source, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, source])
    return [passage for passage in merged if passage[1] - passage[0] >= min_words]


def _remove_passages(
    data: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    merged_spans: list[list[int]],
) -> dict:
    """Remove the given word spans from a text, along with the whitespace that follows each."""
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    keep_mask = np.ones(len(data), bool)
    for start, end, _ in merged_spans:
        if end < len(word_starts):
            keep_mask[word_starts[start] : word_starts[end]] = False
        else:
            keep_mask[word_ends[start - 1] if start else 0 :] = False
    return {
        "text": data[keep_mask].tobytes().decode(),
        "n_removed_words": sum(end - start for start, end, _ in merged_spans),
        "passages": [
            (char_offsets[word_starts[start]], char_offsets[word_ends[end - 1]], source)
            for start, end, source in merged_spans
        ],
    }
