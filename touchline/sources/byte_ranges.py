"""Split files into byte ranges so that even a single large file can be read in parallel."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    regexp_substr,
    when,
)

from touchline.sources.byte_streams import (
    ByteRange,
    ParserState,
    FormatSyntax,
    summarize_range,
)
from touchline.sources.filesystem import StoragePath, resolve_arrow_filesystem

# Takes a file path, a function that opens the file, and the byte range to read.
RangeReader = Callable[
    [str, Callable[[], pa.NativeFile], ByteRange], Iterator[pa.RecordBatch]
]

_SMALLEST_RANGE = 4 << 20
_LARGEST_RANGE = 128 << 20
# Estimated cost of opening a file, expressed as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 20
_COMPRESSED_EXTENSIONS = (".bz2", ".gz", ".lz4", ".zst")
_PARSER_STATE_SCHEMA = "struct<quoted: boolean, depth: long>"


def read_ranges(
    spark: SparkSession,
    path: str,
    syntax: FormatSyntax,
    reader: RangeReader,
    schema: str,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a file or directory by applying ``reader`` to each byte range. A missing path yields an empty DataFrame.

    Only range metadata is shuffled, never the records. Unless ``range_bytes`` is given, there is roughly one range
    per core, of 4 to 128 MB each. Compressed files are not splittable, so each is read as a single range.
    """
    total_bytes, num_files = StoragePath(spark, path).size()
    if not total_bytes:
        return spark.range(0).selectExpr(
            f"inline(CAST(NULL AS array<struct<{schema}>>))"
        )
    bytes_per_core = -(-total_bytes // spark.sparkContext.defaultParallelism)
    range_bytes = range_bytes or min(
        max(bytes_per_core, _SMALLEST_RANGE), _LARGEST_RANGE
    )
    num_partitions = -(
        -(total_bytes + (num_files - 1) * min(_OPEN_COST_BYTES, range_bytes))
        // range_bytes
    )
    filesystem, base_path = resolve_arrow_filesystem(spark, path)
    uri_prefix = StoragePath(spark, path).qualified()

    def open_file(file_uri: str) -> pa.NativeFile:
        opener = (
            filesystem.open_input_stream
            if file_uri.endswith(_COMPRESSED_EXTENSIONS)
            else filesystem.open_input_file
        )
        return opener(base_path + file_uri.removeprefix(uri_prefix))

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in (row for row in rows if row["end"] is not None):
                row |= summarize_range(
                    open_file(row["file"]), ByteRange(row["start"], row["end"]), syntax
                )._asdict()
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            byte_range = ByteRange(
                row["start"], row["end"], ParserState(row["quoted"], row["depth"])
            )
            yield from reader(row["file"], partial(open_file, row["file"]), byte_range)

    ranges = _split_into_ranges(spark.read.format("binaryFile").load(path), range_bytes)
    if total_bytes > range_bytes:
        ranges = _with_parser_states(
            ranges.repartition(num_partitions).mapInArrow(add_summaries, ranges.schema)
        ).repartition(num_partitions)
    return ranges.mapInArrow(read_partition, schema)


def _split_into_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Return one row per byte range of each file, with the initial parser state and null summary columns."""
    is_compressed = regexp_substr("path", lit(r"\.\w+$")).isin(*_COMPRESSED_EXTENSIONS)
    last_start = when(is_compressed, 0).otherwise(
        expr(f"(length - 1) DIV {range_bytes} * {range_bytes}")
    )
    last_offsets = files.select(col("path").alias("file"), last_start.alias("last"))
    return last_offsets.selectExpr(
        "*", f"explode(sequence(0, last, {range_bytes}L)) AS start"
    ).selectExpr(
        "file",
        "start",
        f"IF(start < last, start + {range_bytes}, NULL) AS end",
        "false AS quoted",
        "0L AS depth",
        *[
            f"CAST(NULL AS {_PARSER_STATE_SCHEMA}) AS {summary_col}"
            for summary_col in ("outside", "inside")
        ],
    )


def _with_parser_states(ranges: DataFrame) -> DataFrame:
    """Compute each range's starting parser state by accumulating the summaries of the preceding ranges in its file.

    The window covers only one row per range, or 8,192 rows for a terabyte. A range either toggles the quote state,
    preserves it, or ends in the same state regardless of how it started. The last case resets the toggle count.
    """
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_count = count_if("outside.quoted").over(preceding_window)
    toggles_before_reset = F.max(
        when(expr("outside.quoted = inside.quoted"), col("flips"))
    ).over(preceding_window)
    depth = F.sum(expr("IF(quoted, inside.depth, outside.depth)")).over(
        preceding_window
    )
    return (
        ranges.withColumn("flips", toggle_count)
        .withColumn(
            "quoted", (col("flips") - coalesce(toggles_before_reset, lit(0))) % 2 == 1
        )
        .select(
            "file", "start", "end", "quoted", coalesce(depth, lit(0)).alias("depth")
        )
    )
