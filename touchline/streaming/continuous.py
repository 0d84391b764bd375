"""The end-to-end build as a single streaming job, from source records through the event log to the marts."""

from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from touchline.config import DEFAULT_RULES, Rules
from touchline.errors import OutputNotReady
from touchline.operators.core.relational import union_all
from touchline.operators.feeds.documents import prepare_documents
from touchline.operators.feeds.event_log import events_at_arrival_time
from touchline.operators.feeds.rejects import inspect_documents, provider_rejects
from touchline.operators.model.matches import fact_match_event
from touchline.plans.concurrency import run_concurrently
from touchline.plans.incremental import IncrementalBuild
from touchline.sources.filesystem import StoragePath
from touchline.sources.outputs import OutputFolder, is_complete, read_complete_table
from touchline.sources.raw import RawTables
from touchline.sources.scratch import Workspace
from touchline.sources.tables import INPUT_SCHEMAS
from touchline.streaming.base import StreamJob

ARCHIVED_AT = datetime(2026, 1, 1, tzinfo=UTC)
# Append-only tables. Each micro-batch adds one immutable directory to each of them.
APPENDED_TABLES = (
    "event_log",
    "unidentified_records",
    "provider_rejects",
    "fact_match_event",
)


class ContinuousBuild(StreamJob):
    """Incrementally maintains the event log, canonical tables, state tables and marts to match a full rebuild.

    Each raw table's Parquet files arrive in a subdirectory named after it, which need not exist yet. Only new files are
    normalized, and only the affected teams, players, matches and groups are recomputed. Events are logged with their
    record's arrival time, or ``archived_at``, so the output does not depend on when the job runs. The one exception is
    a provider team, whose group comes from the standings in the same micro-batch.

    ``Lookups`` can read the tables while the job runs. Each table is updated atomically, but one may be a
    micro-batch ahead of another.
    """

    name = "continuous_build"

    def __init__(
        self,
        arrivals_dir: str,
        outputs: OutputFolder,
        rules: Rules = DEFAULT_RULES,
        archived_at: datetime = ARCHIVED_AT,
    ):
        super().__init__(arrivals_dir, outputs)
        self._rules = rules
        self._archived_at = archived_at
        self._build = IncrementalBuild(outputs, rules)
        self.tables += [self._build.matches, self._build.teams]

    def arrivals(self, max_files_per_batch: int) -> DataFrame:
        """Union all raw tables into one stream with one checkpoint. Each record is a struct named after its table."""

        def read_tagged_stream(name: str) -> DataFrame:
            # Use a glob: Spark accepts a pattern with no matches but fails on a missing literal path.
            stream_df = self.read_files(
                f"{self.arrivals_dir}/{{{name}}}",
                INPUT_SCHEMAS[name],
                max_files_per_batch,
            )
            return stream_df.select(lit(name).alias("table"), struct("*").alias(name))

        return union_all(map(read_tagged_stream, RawTables.names()))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.read("mart_team_performance")

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a build table or a table of rejected records."""
        if name not in APPENDED_TABLES:
            return self._build.read(name)
        root = self.outputs.path(self.name)
        paths = (
            f"{root}/{batch_dir}/{name}"
            for batch_dir in StoragePath(self.spark, root).child_names()
        )
        if not (
            complete_paths := [path for path in paths if is_complete(self.spark, path)]
        ):
            raise OutputNotReady(f"{root} has no {name} yet")
        schema = read_complete_table(self.spark, complete_paths[0]).schema
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*complete_paths)
        )

    read_for_filtering = read

    def current(self) -> Self:
        return self

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently: replays skip completed steps, and later steps read the persisted log."""
        batch_outputs = OutputFolder(
            self.spark, self.outputs.path(f"{self.name}/{batch_id:012d}")
        )
        if not is_complete(self.spark, batch_outputs.path("event_log")):
            self._log(batch_df, batch_outputs, f"increment-{batch_id}")
        event_log_df = batch_outputs.read("event_log")

        def write_match_events() -> None:
            if not is_complete(self.spark, batch_outputs.path("fact_match_event")):
                batch_outputs.write("fact_match_event", fact_match_event(event_log_df))

        run_concurrently(
            self.spark,
            write_match_events,
            lambda: self._build.apply(event_log_df, batch_id),
        )

    def _log(
        self, batch_df: DataFrame, batch_outputs: OutputFolder, log_batch_id: str
    ) -> None:
        with Workspace(self.spark) as scratch:
            # A micro-batch cannot be pruned, so stage it by table to keep each normalizer from scanning every source.
            staged_df = scratch.store(batch_df, ["table"])
            raw_dfs = {
                name: staged_df.filter(col("table") == name).select(f"{name}.*")
                for name in RawTables.names()
            }
            raw_dfs["landed_documents"] = scratch.store(
                prepare_documents(raw_dfs["landed_documents"]),
                ["source_name", "doc_kind"],
            )
            rejects_df = provider_rejects(
                inspect_documents(raw_dfs["landed_documents"])
            )
            events_df, _ = run_concurrently(
                self.spark,
                lambda: events_at_arrival_time(
                    RawTables(**raw_dfs), log_batch_id, self._archived_at, self._rules
                ),
                lambda: batch_outputs.write("provider_rejects", rejects_df),
            )
            batch_outputs.write_split(
                "event_log",
                "unidentified_records",
                events_df,
                col("is_valid"),
                "event_type",
            )
