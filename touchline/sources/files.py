"""Readers and writers for CSV and JSON files."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    map_keys,
    raise_error,
    size,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from touchline.functions.json_values import JSON_OBJECT_TYPE, with_parsed_json
from touchline.functions.text import comparable
from touchline.operators.core.relational import literal_keys
from touchline.schemas import INT, LONG, STRING, WHOLE_RECORD, make_struct
from touchline.sources.byte_ranges import read_ranges
from touchline.sources.byte_streams import (
    CSV,
    JSON_ARRAY,
    ByteRange,
    iter_array_elements,
    csv_rows,
)
from touchline.sources.filesystem import StoragePath

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# RFC 4180: a header row, quotes escaped by doubling, and line breaks and surrounding whitespace preserved in values.
# An explicit line separator stops the reader from normalizing carriage returns inside values.
_CSV_EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    **_TIMESTAMP_OPTIONS,
}

# Most readers cannot split multiline CSV files, so keep each file small enough for a single task.
_ROWS_PER_CSV_FILE = 250_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Export ``rows`` as CSV files that round-trip through ``read_csv_export``, overwriting any previous export."""
    rows.write.mode("overwrite").options(
        **_CSV_EXPORT_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_CSV_FILE
    ).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``write_csv`` export. Empty strings become null; a header that does not match the schema is an error."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_EXPORT_OPTIONS, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, range_bytes: int | None = None
) -> DataFrame:
    """Read a CSV file or directory, matching schema columns by name against each file's header.

    Extra columns are ignored. Missing columns and values that cannot be cast are null. A missing file returns no rows.
    Large files are read in parallel in splits of ``range_bytes``, even if they contain multiline values.
    """
    names = schema.names

    def read_range(
        _: str, open_file: Callable[[], pa.NativeFile], part: ByteRange
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for table in csv_rows(open_file, names, part)
            for batch in table.to_batches()
        )

    def cast_field(field: StructField) -> Column:
        text = make_valid_utf8(col(field.name).cast("string"))
        # Spreadsheets and pandas write 2 as 2.0 when a column contains nulls.
        candidates = (
            [text, comparable(text)] if field.dataType in (INT, LONG) else [text]
        )
        return coalesce(
            *[candidate.try_cast(field.dataType) for candidate in candidates]
        ).alias(field.name)

    raw_df = read_ranges(
        spark,
        path,
        CSV,
        read_range,
        ", ".join(f"`{name}` binary" for name in names),
        range_bytes,
    )
    return raw_df.select(*map(cast_field, schema))


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``file_path`` of each data file under ``paths``, skipping missing or empty paths."""
    if non_empty_paths := [
        path for path in paths if StoragePath(spark, path).has_data()
    ]:
        return (
            spark.read.format("binaryFile")
            .load(non_empty_paths)
            .select(col("path").alias("file_path"))
        )
    return literal_keys(spark, "file_path", [])


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType, range_bytes: int | None = None
) -> DataFrame:
    """Read a file or directory in which each file contains a single JSON array of records.

    Any other content fails the job with an error naming the file. Values of the wrong type become null. Records with a
    type mismatch or an undeclared key are also preserved as raw JSON in the extra ``WHOLE_RECORD`` column. Large files
    are read in parallel in splits of ``range_bytes``, and each record is parsed by the task that read it.
    """

    def read_range(
        file: str, open_file: Callable[[], pa.NativeFile], part: ByteRange
    ) -> Iterator[pa.RecordBatch]:
        for elements in iter_array_elements(open_file(), part=part):
            yield pa.record_batch(
                [pa.repeat(file, len(elements)), pa.array(elements, pa.binary())],
                ["file", "text"],
            )

    elements_df = read_ranges(
        spark, path, JSON_ARRAY, read_range, "file string, text binary", range_bytes
    )
    records_df = with_parsed_json(
        elements_df.withColumn("text", col("text").cast("string")),
        "text",
        JSON_OBJECT_TYPE,
    )
    parse_error = raise_error(
        concat(lit("Expected a JSON array of records in "), "file")
    )
    is_non_object = ~col("text").rlike(r"^\s*\{") & try_parse_json("text").isNotNull()
    validated_json = (
        when(col("is_json"), col("text"))
        .when(is_non_object, "{}")
        .otherwise(parse_error)
    )
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "_unfit"}
    parsed_record = from_json(
        validated_json, make_struct(schema, _unfit=STRING), options
    )
    keys = map_keys("json")
    schema_keys = lit(schema.names)
    # Compare the arrays first so the common case short-circuits without building a set.
    has_schema_mismatch = col("_unfit").isNotNull() | (
        (keys != schema_keys) & (size(array_except(keys, schema_keys)) > 0)
    )
    parsed_df = records_df.select(
        "json", col("text").alias("_text"), inline(array(parsed_record))
    )
    return parsed_df.select(
        *schema.names, when(has_schema_mismatch, col("_text")).alias(WHOLE_RECORD)
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines with explicit nulls, overwriting any existing output."""
    rows.write.mode("overwrite").options(
        **_TIMESTAMP_OPTIONS, ignoreNullFields=False
    ).json(path)
