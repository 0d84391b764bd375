"""Alerts generated by a stream-stream join of two live event types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, pmod, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.text import tidy_id
from touchline.functions.times import parse_instant
from touchline.schemas import FEED_MATCH_EVENTS, LONG, STRING, make_struct
from touchline.sources.outputs import OutputFolder
from touchline.streaming.base import StreamJob

_ALERT_SCHEMA = make_struct(
    card_record_no=LONG,
    goal_record_no=LONG,
    match_id=STRING,
    carded_team_id=STRING,
    seconds_after=LONG,
)
_NUM_SALT_BUCKETS = 16


class GoalsAfterRedCard(StreamJob):
    """Appends an alert for each goal a team concedes shortly after a red card, regardless of arrival order.

    The join key includes the match and a time bucket, so each card is compared only with goals close in time, even if
    a match's events are unbounded. To handle skew from bursts of goals, goals are salted and cards are replicated to
    every salt bucket.
    """

    name = "goals_after_red_card"
    input_schema = FEED_MATCH_EVENTS

    def __init__(
        self, arrivals_dir: str, outputs: OutputFolder, within_seconds: int = 900
    ):
        super().__init__(arrivals_dir, outputs)
        self._within_seconds = within_seconds

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        goal_salt = pmod(F.hash("goal_record_no"), lit(_NUM_SALT_BUCKETS))
        all_salts = explode(lit(list(range(_NUM_SALT_BUCKETS))))
        goals_df = self._records(stream_df, "GOAL_SCORED", "goal").withColumn(
            "salt", goal_salt
        )
        cards_df = self._records(stream_df, "RED_CARD", "card").withColumn(
            "salt", all_salts
        )
        alerts_df = (
            cards_df.withColumn("period", explode(array("period", col("period") + 1)))
            .join(goals_df, ["match_id", "period", "salt"])
            .withColumn("seconds_after", col("goal_second") - col("card_second"))
            .filter(
                col("seconds_after").between(1, self._within_seconds)
                & (col("goal_team") != col("card_team"))
            )
            .withColumnRenamed("card_team", "carded_team_id")
            .select(*_ALERT_SCHEMA.names)
        )
        return alerts_df.writeStream.format("parquet").option(
            "path", self.outputs.path(self.name)
        )

    def _records(self, stream_df: DataFrame, event_type: str, prefix: str) -> DataFrame:
        return (
            stream_df.filter(col("event_type") == event_type)
            .select(
                tidy_id("match_id").alias("match_id"),
                col("record_no").alias(f"{prefix}_record_no"),
                tidy_id("team_id").alias(f"{prefix}_team"),
                unix_seconds(parse_instant("source_timestamp")).alias(
                    f"{prefix}_second"
                ),
            )
            .dropna()
            .dropDuplicates([f"{prefix}_record_no"])
            .withColumn("period", floor(col(f"{prefix}_second") / self._within_seconds))
        )

    def result(self) -> DataFrame:
        return self.read_appended(_ALERT_SCHEMA)
