"""The output directory that stores a build's tables and passes them between stages."""

import json
from collections.abc import Mapping, Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from touchline.errors import OutputNotReady
from touchline.operators.serving import drop_filter_keys
from touchline.sources.filesystem import StoragePath
from touchline.sources.layouts import LAYOUTS, DEFAULT_LAYOUT, TableLayout
from touchline.sources.scratch import new_output_path


def write_table(
    rows: DataFrame, path: str, layout: TableLayout = DEFAULT_LAYOUT
) -> None:
    """Write a Parquet table, followed by the completion marker that makes it readable.

    The marker stores the table's schema, its row count and a version unique to this write.
    """
    rows = layout.arranged(rows)
    [row_count] = _write_files(rows, path, layout, lit(True))
    _mark_complete(rows, path, row_count)


def _write_files(
    rows: DataFrame, path: str, layout: TableLayout, *conditions: Column
) -> list[int]:
    """Overwrite the files at ``path`` and return the row count for each condition, observed during the write."""
    observation = Observation()
    if conditions:
        rows = rows.observe(
            observation,
            *[
                count_if(cond).alias(f"n{index}")
                for index, cond in enumerate(conditions)
            ],
        )
    layout.writer(rows).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return [observation.get[f"n{index}"] for index in range(len(conditions))]


def _mark_complete(rows: DataFrame, path: str, row_count: int) -> None:
    metadata = rows.schema.jsonValue() | {"rows": row_count, "version": uuid4().hex}
    _marker_path(rows.sparkSession, path).create_text(json.dumps(metadata))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` completed at this path."""
    return _marker_path(spark, path).exists()


def read_complete_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``, preserving its schema even if it is empty."""
    schema = StructType.fromJson(_read_marker_metadata(spark, path))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def get_row_count(spark: SparkSession, path: str) -> int:
    """Return the row count from the completion marker, falling back to counting the table if it has none."""
    row_count = _read_marker_metadata(spark, path).get("rows")
    return read_complete_table(spark, path).count() if row_count is None else row_count


def _read_marker_metadata(spark: SparkSession, path: str) -> dict:
    marker = _marker_path(spark, path)
    if not marker.exists():
        raise OutputNotReady(
            f"{path} has not been written completely; run the job that builds it"
        )
    return json.loads(marker.read_text())


def _marker_path(spark: SparkSession, path: str) -> StoragePath:
    return StoragePath(spark, f"{path}/_COMPLETE")


class OutputFolder:
    """Named tables under one root directory. Writes overwrite the table, and partial writes are never read.

    ``inputs`` are external tables, such as an existing event log, that are read by name like any other table.
    If ``root`` is omitted, a new directory in the cluster's shared storage is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root or new_output_path(spark, "outputs")
        self._inputs = dict(inputs or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table, using its layout from ``LAYOUTS`` if defined, and return it read back from storage.

        Raw tables use small row groups because each raw row expands into much larger event log rows.
        """
        layout = LAYOUTS.get(
            name, TableLayout(partition_by, is_split_finely=name.startswith("raw/"))
        )
        write_table(rows, self.path(name), layout)
        self._inputs.pop(name, None)
        return self.read(name)

    def write_split(
        self,
        name: str,
        remainder_name: str,
        rows: DataFrame,
        condition: Column,
        *sort_columns: str,
    ) -> None:
        """Write the rows matching ``condition`` to ``name`` and all others to ``remainder_name`` in a single pass.

        Both are written as partitions of one table, and the remainder partition is then moved to its own path.
        Each task sorts its rows by ``sort_columns``.
        """
        path = self.path(name)
        remainder_path = self.path(remainder_name)
        layout = TableLayout(["part"], order=sort_columns, is_split_finely=True)
        tagged_df = rows.withColumn(
            "part", when(condition, name).otherwise(remainder_name)
        )
        row_counts = _write_files(
            tagged_df, path, layout, col("part") == remainder_name, col("part") == name
        )
        _write_files(
            self.spark.read.schema(tagged_df.schema).parquet(path).limit(0),
            remainder_path,
            layout,
        )
        if (
            remainder_partition := StoragePath(
                self.spark, f"{path}/part={remainder_name}"
            )
        ).exists():
            remainder_partition.move_to(f"{remainder_path}/part={remainder_name}")
        for table_name, row_count in zip((remainder_name, name), row_counts):
            _mark_complete(rows, self.path(table_name), row_count)
            self._inputs.pop(table_name, None)

    def read(self, name: str) -> DataFrame:
        return drop_filter_keys(self.read_for_filtering(name))

    def read_for_filtering(self, name: str) -> DataFrame:
        """Read a table including its filter key columns, which ``serving.apply_filters`` uses and then drops."""
        if name in self._inputs:
            return self._inputs[name]
        return read_complete_table(self.spark, self.path(name))

    def row_count(self, name: str) -> int | None:
        """Return the row count recorded at write time, or ``None`` for an external input."""
        return (
            None if name in self._inputs else get_row_count(self.spark, self.path(name))
        )

    def version(self, name: str) -> str | None:
        """Return a version that changes on every write, or ``None`` for an external input, whose changes are untracked."""
        return (
            None
            if name in self._inputs
            else _read_marker_metadata(self.spark, self.path(name)).get("version")
        )

    def current(self) -> Self:
        """Return the tables to serve a request from. An output folder has only one set, so it returns itself."""
        return self
