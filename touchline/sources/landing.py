"""List and read the landing zone, a directory tree of raw documents stored as fetched.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, but ingestion must report empty downloads.
The tree is therefore listed and read on the executors using Arrow file systems.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split,
    substr,
)

from touchline.config import DEFAULT_SOURCES, SourceLayout
from touchline.functions.paths import (
    file_format,
    infer_document_kind,
    infer_source_name,
    top_folder,
)
from touchline.schemas import INT, LANDED_DOCUMENTS, LONG, make_struct, drop_fields
from touchline.sources import folders
from touchline.sources.filesystem import resolve_arrow_filesystem
from touchline.sources.scratch import checkpoint

MANIFEST_SCHEMA = drop_fields(LANDED_DOCUMENTS, "body")

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_ns long"

# One directory level each for source, dataset and fetch.
_DISTRIBUTED_LISTING_LEVELS = 3

_MAX_ENTRIES_IN_MEMORY = 10_000
# A task holds several copies of each batch: as Python strings, as an Arrow array, and serialized for Spark.
_BATCH_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 << 10


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under ``root`` with their relative ``file_path``, ``size_bytes`` and ``modified_at``.

    The top levels are listed one at a time, repartitioning after each, and the final pass lists the remaining subtrees.
    Paths are streamed in batches and their metadata is fetched after repartitioning, so even a single flat directory is
    processed in parallel. A missing root returns no rows.
    """
    filesystem, base_path = resolve_arrow_filesystem(spark, root)

    def expand_level(entries_df: DataFrame, is_last: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = folders.expand_folders(
                    filesystem,
                    (folders.FileEntry(**row) for row in batch.to_pylist()),
                    is_last,
                )
                while chunk := list(islice(entries, _MAX_ENTRIES_IN_MEMORY)):
                    rows = folders.stat_files(filesystem, chunk) if is_last else chunk
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(batch.schema))
                    )

        return entries_df.mapInArrow(list_partition, _ENTRY_SCHEMA)

    entries_df = spark.range(1, numPartitions=1).select(
        lit(base_path).alias("path"),
        lit(True).alias("is_folder"),
        *[lit(None).cast("long").alias(name) for name in ("size_bytes", "modified_ns")],
    )
    for _ in range(_DISTRIBUTED_LISTING_LEVELS):
        entries_df = expand_level(entries_df, is_last=False).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return expand_level(entries_df, is_last=True).select(
        substr("path", lit(len(base_path.rstrip("/")) + 2)).alias("file_path"),
        "size_bytes",
        expr("timestamp_micros(modified_ns div 1000) AS modified_at"),
    )


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the CSV and JSON files under ``root``, ordered by path. Extensions are matched case-insensitively."""
    path = col("file_path")
    return (
        list_files(spark, root)
        .select(
            path,
            top_folder().alias("top_folder"),
            file_format().alias("file_format"),
            "size_bytes",
        )
        .filter("file_format <> ''")
        # Checkpoint first: orderBy samples its input, which would otherwise list the tree twice.
        .transform(checkpoint)
        .orderBy(path)
    )


def infer_manifest_from_paths(
    spark: SparkSession, root: str, sources: SourceLayout = DEFAULT_SOURCES
) -> DataFrame:
    """Infer a manifest for a landing zone that has none, from paths like ``source/dataset/.../teams.json``.

    Each file's modification time is used as ``fetched_at``, and document IDs are assigned in that order.
    """
    manifest_df = (
        checkpoint(list_files(spark, root))
        .orderBy("modified_at", "file_path")
        .select(
            (monotonically_increasing_id() + 1).alias("doc_id"),
            infer_source_name(sources).alias("source_name"),
            regexp_extract("file_path", "^[^/]+/([^/]+)/", 1).alias("dataset"),
            coalesce(infer_document_kind(sources), lit("other")).alias("doc_kind"),
            "file_path",
            col("modified_at").alias("fetched_at"),
        )
    )
    return checkpoint(manifest_df)


def read_documents(
    manifest_df: DataFrame, root: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Add each file's raw contents to its manifest row as ``body``. Rows for missing files are dropped.

    Files are balanced across tasks by size, so each task reads roughly the same number of bytes. A task loads at most
    ``batch_bytes`` at a time, unless a single file is larger.
    """
    spark = manifest_df.sparkSession
    filesystem, base_path = resolve_arrow_filesystem(spark, root)
    n_tasks = spark.sparkContext.defaultParallelism

    def assign_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balancer = folders.FileBalancer(n_tasks, first=TaskContext.get().partitionId())
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            )
            sizes = [info.size for info in file_infos if info.is_file]
            task_ids = pa.array(
                balancer.deal([size + _OPEN_COST_BYTES for size in sizes]), pa.int32()
            )
            batch = batch.filter([info.is_file for info in file_infos])
            yield batch.append_column(
                "size_bytes", pa.array(sizes, pa.int64())
            ).append_column("task", task_ids)

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in folders.batch_by_size(
                batch["size_bytes"].to_pylist(), batch_bytes
            ):
                rows = batch[row_slice].drop_columns(["size_bytes", "task"])
                bodies = [
                    folders.read_text(filesystem, f"{base_path}/{path}")
                    for path in rows["file_path"].to_pylist()
                ]
                yield rows.append_column("body", pa.array(bodies, pa.string()))

    return (
        manifest_df.select(*MANIFEST_SCHEMA.names)
        # Prevent path traversal outside the landing zone.
        .filter(~array_contains(split("file_path", "/"), ".."))
        # Use a deterministic order so a retried task produces the same file assignments.
        .repartition(n_tasks, "file_path")
        .sortWithinPartitions(*MANIFEST_SCHEMA.names)
        .mapInArrow(
            assign_tasks, make_struct(MANIFEST_SCHEMA, size_bytes=LONG, task=INT)
        )
        .repartitionById(n_tasks, "task")
        # Cluster by source and kind so each normalizer can skip unrelated row groups in the stored output.
        .sortWithinPartitions("source_name", "doc_kind")
        .mapInArrow(read_bodies, LANDED_DOCUMENTS)
        .filter("body IS NOT NULL")
    )
