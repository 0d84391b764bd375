"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import ConfigurationError
from touchline.session import is_local_mode, session_settings
from touchline.sources.filesystem import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOW_FOOTPRINT_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Vectored I/O reads a whole row group through one native buffer, which each of its many threads then retains.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Parquet codecs retain native buffers as large as the largest page. By default the page size is checked only every
    # 100 to 10,000 rows, regardless of row size.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``, which is optional only in local mode.

    A local session without it gets a temporary directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        StoragePath(spark, f"file:{tempfile.gettempdir()}").new_temporary_folder()
    )
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job with no configured output directory."""
    return f"{get_shared_folder(spark)}/touchline-{purpose}-{uuid4().hex}"


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. The path is deleted when the application exits."""
    return f"{_create_temporary_folder(spark, get_shared_folder(spark))}/{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Faster than ``materialize`` if the result is read in full."""
    spark = rows.sparkSession
    shared_dir = StoragePath(spark, get_shared_folder(spark)).qualified()
    if not (spark.sparkContext.getCheckpointDir() or "").startswith(shared_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, the table supports column and partition pruning and gives the optimizer its actual size.
    """
    return _stored(rows, new_temporary_path(rows.sparkSession), partition_by)


class Workspace:
    """Temporary tables scoped to a ``with`` block. Results needed afterwards must be written before it exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the workspace exits."""
        path = new_temporary_path(self._spark)
        table = _stored(rows, path, partition_by)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            StoragePath(self._spark, self._paths.pop(table)).remove()

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's ``rows``, then delete the ``table`` they were derived from."""
        next_table = self.store(rows)
        self.drop(table)
        return next_table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from workspace cleanup, giving it the same lifetime as a ``materialize`` result."""
        del self._paths[table]
        return table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._paths)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a ``Workspace`` in which Spark cleans up a table's shuffle files as soon as the table is written.

    It also uses smaller Arrow batches and Parquet I/O buffers, because executors hold several off-heap copies of both.
    These settings are session-wide, so do not use this for jobs that run concurrently with others.
    """
    with session_settings(spark, _LOW_FOOTPRINT_CONFIG), Workspace(spark) as scratch:
        yield scratch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _create_temporary_folder(spark: SparkSession, parent: str) -> str:
    return StoragePath(spark, parent).new_temporary_folder()
