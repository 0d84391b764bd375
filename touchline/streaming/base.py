"""Source, checkpoint and trigger handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchline.errors import ConfigurationError, OutputNotReady, SourceError
from touchline.session import SHUFFLE_PARTITIONS_KEY, session_settings
from touchline.sources.filesystem import StoragePath
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputFolder

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State is never evicted, so keep it on disk instead of on the heap unless the cluster configures its own state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A plain rename is atomic on a mounted filesystem. Spark's default manager spawns several subprocesses per file.
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_MOUNTED_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_MANAGER
}


class StreamJob(ABC):
    """Base class for streaming jobs that can be stopped and restarted at any point with exactly-once semantics."""

    name: str
    input_schema: StructType

    def __init__(self, arrivals_dir: str, outputs: OutputFolder):
        self.spark = outputs.spark
        self.outputs = outputs
        self.arrivals_dir = arrivals_dir
        self.tables: list[KeyedTable] = []

    def arrivals(self, max_files_per_batch: int) -> DataFrame:
        """Return the job's input stream."""
        return self.read_files(
            self.arrivals_dir, self.input_schema, max_files_per_batch
        )

    def read_files(
        self, path: str, schema: StructType, max_files_per_batch: int
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        # By default Spark ignores files over a week older than the newest one, such as files restored from a backup.
        return reader.option("maxFileAge", "36500d").parquet(path)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        interval: str | None = None,
        max_files_per_batch: int = 1000,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. With a trigger ``interval`` such as ``30 seconds``, it runs until stopped.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
        """
        if not StoragePath(self.spark, self.arrivals_dir).exists():
            raise SourceError(f"The folder {self.arrivals_dir} does not exist")
        writer = self.writer(self.arrivals(max_files_per_batch)).option(
            "checkpointLocation", self._checkpoint_dir()
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(self.spark, self._settings(state_partitions)):
            # The query copies the session config when it starts.
            return writer.start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(state_partitions=state_partitions).awaitTermination()

    def _settings(self, state_partitions: int | None) -> dict[str, str]:
        """Return the Spark config for the query. Values already set on the session override the defaults."""
        is_mounted = (
            StoragePath(self.spark, self.outputs.root).qualified().startswith("file:")
        )
        defaults = _ROCKSDB_STATE_CONFIG | (
            _MOUNTED_CHECKPOINT_CONFIG if is_mounted else {}
        )
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if state_partitions:
            settings[SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        return settings

    def _checkpoint_dir(self) -> str:
        checkpoint_dir = self.outputs.path(f"checkpoints/{self.name}")
        if not StoragePath(self.spark, checkpoint_dir).exists() and self._has_output():
            # Batch IDs would restart from 0, and the sink would skip those batches as already committed.
            raise ConfigurationError(
                f"{checkpoint_dir} is missing but its tables are not; use a new output folder"
            )
        return checkpoint_dir

    def _has_output(self) -> bool:
        sink_path = StoragePath(self.spark, self.outputs.path(self.name))
        return sink_path.exists() or any(table.version() >= 0 for table in self.tables)

    def table(
        self, name: str, keys: Sequence[str], lookup_keys: Sequence[str] = ()
    ) -> KeyedTable:
        """Register a keyed table for this job, versioned by micro-batch ID."""
        self.tables.append(
            KeyedTable(self.spark, self.outputs.path(name), keys, lookup_keys)
        )
        return self.tables[-1]

    def read_appended(self, schema: StructType) -> DataFrame:
        """Read the rows committed by the file sink at the output path named after the job."""
        path = self.outputs.path(self.name)
        if not StoragePath(self.spark, path).exists():
            raise OutputNotReady(f"{path} has not been written yet")
        return self.spark.read.schema(schema).parquet(path)


def upsert_micro_batch(table: KeyedTable, updates_df: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch of streaming aggregation output into ``table``.

    A replayed batch that is already in the table must still be evaluated so that Spark commits its state.
    """
    if batch_id <= table.version():
        updates_df.write.format("noop").mode("append").save()
    else:
        table.upsert(updates_df, version=batch_id)
