"""Streaming jobs that monitor the live feed for late records and inactivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.text import tidy_id
from touchline.functions.times import parse_instant
from touchline.schemas import FEED_MATCH_EVENTS
from touchline.sources.outputs import OutputFolder
from touchline.streaming.base import StreamJob, upsert_micro_batch

_MICROS_PER_MINUTE = 60_000_000


class EventWindows(StreamJob):
    """Counts records per UTC hour of event time and per type. Late records are counted as late, not dropped."""

    name = "event_windows"
    input_schema = FEED_MATCH_EVENTS

    def __init__(
        self, input_dir: str, outputs: OutputFolder, late_after_minutes: int = 10
    ):
        super().__init__(input_dir, outputs)
        self._allowed_delay = late_after_minutes * _MICROS_PER_MINUTE
        self._windows = self.table(self.name, ["window_start", "event_type"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_late = (
            unix_micros("received_at") - unix_micros("event_time") > self._allowed_delay
        )
        counts_df = (
            stream_df.withColumn("event_time", parse_instant("source_timestamp"))
            .select("record_no", "event_type", "received_at", "event_time")
            .filter("event_time IS NOT NULL")
            .dropDuplicates(["record_no"])
            .groupBy(
                window("event_time", "1 hour")["start"].alias("window_start"),
                "event_type",
            )
            .agg(
                count_if(~is_late).alias("on_time_records"),
                count_if(is_late).alias("late_records"),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(self._windows, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class FeedSessions(StreamJob):
    """Sessionizes each match's feed. A session with MATCH_STARTED but no MATCH_FINISHED is flagged as stalled.

    Records are pre-aggregated into tumbling windows (cells) the length of the session gap, so a cell never spans
    two sessions. A match's cells are then merged into sessions; the number of cells is bounded by elapsed time,
    regardless of record volume. A late record can therefore merge two sessions, which Spark's session windows
    only allow until the watermark passes.
    """

    name = "feed_sessions"
    input_schema = FEED_MATCH_EVENTS

    def __init__(self, input_dir: str, outputs: OutputFolder, gap_minutes: int = 60):
        super().__init__(input_dir, outputs)
        self._gap_minutes = gap_minutes
        self._cells = self.table(
            "feed_activity", ["match_id", "cell"], lookup_keys=["match_id"]
        )
        self._sessions = self.table(self.name, ["match_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cells_df = (
            stream_df.select(
                "record_no",
                tidy_id("match_id").alias("match_id"),
                "event_type",
                "received_at",
            )
            .filter("match_id IS NOT NULL")
            .dropDuplicates(["record_no"])
            .groupBy(
                "match_id",
                window("received_at", f"{self._gap_minutes} minutes")["start"].alias(
                    "cell"
                ),
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("records"),
                count_if(col("event_type") == "MATCH_STARTED").alias("starts"),
                count_if(col("event_type") == "MATCH_FINISHED").alias("finishes"),
            )
        )
        return cells_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(self._cells, batch_df, batch_id)
        self._sessions.refresh(
            self._cells.written_in(batch_id), self._cells, self._join_cells, batch_id
        )

    def _join_cells(self, cells_df: DataFrame) -> DataFrame:
        match_window = Window.partitionBy("match_id").orderBy("cell")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(match_window)
        )
        return (
            cells_df.withColumn(
                "after_gap", gap_micros > self._gap_minutes * _MICROS_PER_MINUTE
            )
            .withColumn("session_no", count_if("after_gap").over(match_window))
            .groupBy("match_id", "session_no")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                F.sum("records").alias("record_count"),
                ((F.sum("starts") > 0) & (F.sum("finishes") == 0)).alias("stalled"),
            )
            .drop("session_no")
        )

    def result(self) -> DataFrame:
        return self._sessions.read()
