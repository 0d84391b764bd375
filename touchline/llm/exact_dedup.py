"""Exact deduplication that shuffles a few bytes per document, and the full text only for duplicate candidates.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013).

1. Each partition sorts the short fingerprints of its texts and sends each range, Golomb-coded, to that range's owner.
2. Each owner replies to every message with a bitmap of the fingerprints it received more than once.
3. A row whose bit is unset is unique and is resolved within its partition. The rest are duplicate candidates.
4. Candidates are shuffled and grouped by their bytes, so a fingerprint collision costs time but never drops a row.

A partition sends each fingerprint at most twice and pre-aggregates duplicates before the final shuffle, so even a text
that makes up a third of the corpus causes no task skew. The bitmaps are zipped with their source partitions, because a
join would shuffle every text. Only that step requires the RDD API.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)

from touchline.llm import golomb
from touchline.llm.corpus import doc_id, wrap_rows
from touchline.operators.core.relational import first_per_key, skew_aware_join
from touchline.sources.scratch import checkpoint, materialize, workspace

Normalizer = Callable[[Column], Column]
# A message is (sender, owner, count, code). An outbox is a partition's row count and its messages, sorted by owner.
Message = tuple[int, int, int, bytes]
Outbox = tuple[int, list[Message]]

_SCREENED_SCHEMA = "doc_id long, text_sha256 string, is_suspect boolean, text binary"


def find_duplicate_groups(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    spare_bits: int = 10,
    owner_size: int = 2_000_000,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row, keeping the largest id among equal texts.

    Texts are compared byte for byte, after applying ``normalize`` if provided. About one in ``2 ** spare_bits`` unique
    texts is shuffled as a false positive, and each owner holds about ``owner_size`` fingerprints. Neither setting
    affects the result.

    Null text is treated as empty, and empty texts form a regular group. Texts are compared in full regardless of
    length. Every row counts towards ``group_size`` and is ``kept`` if its id equals ``keep_id``, so identical rows get
    the same result. Rows with a null id are kept only if every id in their group is null. Extra columns are ignored,
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    content = _normalized_content(normalize)
    n_rows = docs.count()
    hash_range = min(n_rows << spare_bits, 2**62)
    rows = docs.select(doc_id(), content.alias("text"))
    with workspace(spark) as scratch:
        if n_rows:
            fingerprinted = rows.withColumn(
                "fingerprint", pmod(xxhash64("text"), lit(hash_range))
            )
            screened = _screen_for_duplicates(
                spark,
                fingerprinted.rdd,
                owner_span=min(owner_size << spare_bits, hash_range),
            )
        else:
            screened = spark.createDataFrame([], _SCREENED_SCHEMA)
        return materialize(_verify(scratch.store(screened)))


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``find_duplicate_groups``."""
    key_cols = ["doc_id", "text_sha256"]
    kept_keys = find_duplicate_groups(docs, normalize).filter("kept").select(*key_cols)
    rows = wrap_rows(
        docs, doc_id(), sha2(_normalized_content(normalize), 256).alias("text_sha256")
    )
    return first_per_key(
        skew_aware_join(rows, kept_keys, key_cols, "left_semi", nulls_match=True),
        key_cols,
        "doc_id",
    ).select("row.*")


def build_fingerprint_messages(
    sender: int, fingerprints: np.ndarray, owner_span: int
) -> list[Message]:
    """Range-partition the fingerprints by ``owner_span`` and build a message for the owner of each non-empty range."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    owners, offsets = np.divmod(np.repeat(distinct, np.minimum(counts, 2)), owner_span)
    recipients, starts = np.unique(owners, return_index=True)
    chunks = zip(recipients.tolist(), np.split(offsets, starts[1:]))
    return [
        (sender, owner, len(chunk), golomb.encode(chunk)) for owner, chunk in chunks
    ]


def answer_messages(messages: pa.Table) -> pa.Table:
    """Return one owner's ``(sender, owner, bitmap)`` replies, flagging each fingerprint received more than once."""
    counts = messages["count"].to_numpy()
    received = np.concatenate(
        list(map(golomb.decode, messages["code"].to_pylist(), counts.tolist()))
    )
    _, inverse, occurrences = np.unique(
        received, return_inverse=True, return_counts=True
    )
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(occurrences[inverse] > 1, np.cumsum(counts[:-1]))
    ]
    return messages.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )


def _normalized_content(normalize: Normalizer | None) -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    return coalesce(normalize(text) if normalize else text, lit("")).cast("binary")


def _screen_for_duplicates(
    spark: SparkSession, rows: RDD[Row], owner_span: int
) -> DataFrame:
    """Exchange fingerprints and return one ``_SCREENED_SCHEMA`` row per input row. Only candidates keep their text."""

    def build_outbox(sender: int, partition: Iterable[Row]) -> Iterator[Outbox]:
        fingerprints = np.fromiter((row.fingerprint for row in partition), np.int64)
        yield len(fingerprints), build_fingerprint_messages(
            sender, fingerprints, owner_span
        )

    # Persisting preserves lineage, so an outbox can be recomputed if its executor is lost.
    outboxes = rows.mapPartitionsWithIndex(build_outbox).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        message_rdd = outboxes.flatMap(lambda outbox: outbox[1])
        messages = spark.createDataFrame(
            message_rdd, "sender int, owner long, count long, code binary"
        )
        replies = messages.groupBy("owner").applyInArrow(
            answer_messages, "sender int, owner long, bitmap binary"
        )
        inboxes = replies.repartitionById(rows.getNumPartitions(), "sender").rdd.glom()
        decoded_replies = outboxes.zip(inboxes).map(
            partial(_read_replies, owner_span=owner_span)
        )
        partition_results = checkpoint(
            spark.createDataFrame(decoded_replies, "n_rows long, suspects binary")
        )
    finally:
        outboxes.unpersist()
    # zip requires partitions of equal length, so attach the candidates to the first row and pad the rest with None.
    padded = partition_results.rdd.flatMap(
        lambda result: islice(chain([result.suspects], repeat(None)), result.n_rows)
    )
    return spark.createDataFrame(
        rows.zip(padded).mapPartitions(_flag_duplicate_candidates),
        _SCREENED_SCHEMA,
        verifySchema=False,
    )


def _read_replies(
    boxes: tuple[Outbox, list[Row]], owner_span: int
) -> tuple[int, bytes]:
    """Return a partition's row count and the fingerprints that the owners flagged as duplicates."""
    (n_rows, messages), replies = boxes
    bitmaps = {reply.owner: np.frombuffer(reply.bitmap, np.uint8) for reply in replies}
    flagged = (
        golomb.decode(code, count)[np.unpackbits(bitmaps[owner], count=count) == 1]
        + owner * owner_span
        for _, owner, count, code in messages
    )
    return n_rows, b"".join(fingerprints.tobytes() for fingerprints in flagged)


def _flag_duplicate_candidates(
    partition: Iterable[tuple[Row, bytes | None]],
) -> Iterator[tuple]:
    candidates: set[int] = set()
    for (row_id, text, fingerprint), packed_candidates in partition:
        if packed_candidates:
            candidates = set(np.frombuffer(packed_candidates, np.int64).tolist())
        is_candidate = fingerprint in candidates
        yield row_id, sha256(text).hexdigest(), is_candidate, (
            text if is_candidate else None
        )


def _verify(screened: DataFrame) -> DataFrame:
    """Group candidates by their bytes and join the groups back on SHA-256, raising an error on a digest collision."""
    candidates = screened.filter("is_suspect")
    groups = candidates.groupBy("text_sha256", "text").agg(
        struct(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ).alias("group")
    )
    single_group = when(F.count("*") == 1, F.max("group")).otherwise(
        raise_error("Different texts have the same SHA-256")
    )
    groups_by_digest = (
        groups.groupBy("text_sha256")
        .agg(single_group.alias("group"))
        .select("text_sha256", "group.*")
    )
    grouped_rows = skew_aware_join(
        candidates.select("doc_id", "text_sha256"),
        groups_by_digest,
        ["text_sha256"],
        "inner",
    )
    unique_rows = screened.filter("NOT is_suspect").selectExpr(
        "doc_id", "text_sha256", "doc_id AS keep_id", "1L"
    )
    return grouped_rows.union(unique_rows).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )
