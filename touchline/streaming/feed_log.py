"""Streaming job that appends live match events to the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from touchline.operators.feeds.envelope import flag_unidentified, stamp_stream_events
from touchline.operators.feeds.live_feed import in_match_events
from touchline.schemas import EVENT_LOG, FEED_MATCH_EVENTS, LONG, STRING, make_struct
from touchline.streaming.base import StreamJob


class FeedToLog(StreamJob):
    """Writes each record to the event log exactly once, no matter how late a duplicate arrives.

    Corrections are logged as separate records. Records missing an id or a type are quarantined in another
    partition of the same sink, so a single commit covers both outputs.
    """

    name = "feed_to_log"
    input_schema = FEED_MATCH_EVENTS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = flag_unidentified(
            stamp_stream_events(
                in_match_events(stream_df.dropDuplicates(["record_no"]))
            )
        )
        routed_df = events_df.withColumn(
            "part", when(col("is_valid"), "log").otherwise("unidentified")
        )
        return (
            routed_df.writeStream.format("parquet")
            .partitionBy("part")
            .option("path", self.outputs.path(self.name))
        )

    def result(self) -> DataFrame:
        return self._part("log")

    def set_aside(self) -> DataFrame:
        """Return the records quarantined for a missing id or type."""
        return self._part("unidentified")

    def _part(self, partition: str) -> DataFrame:
        sink_df = self.read_appended(
            make_struct(EVENT_LOG, record_no=LONG, part=STRING)
        )
        return sink_df.filter(col("part") == partition).drop("part")
