"""Jobs that look after a stored event log: logging the live feed alone, compaction, upserts and quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from touchline.config import DEFAULT_RULES, Batch, Rules, SourceLayout
from touchline.operators.core.relational import first_per_key
from touchline.operators.feeds.envelope import has_id_and_type, stamp
from touchline.operators.feeds.live_feed import feed_events
from touchline.operators.model.teams import dim_team
from touchline.operators.quality.checks import validated_log
from touchline.schemas import EVENT_LOG
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputFolder
from touchline.sources.raw import FEEDS, read_source


def write_live_feed_log(
    input_dir: str,
    sources: SourceLayout,
    outputs: OutputFolder,
    batch: Batch,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return a log of the live feed's files alone. Each payload is a whole record, declared or not."""
    events = feed_events(
        *[read_source(outputs.spark, input_dir, name, sources) for name in FEEDS], rules
    )
    return outputs.write(
        "live_feed_log",
        stamp(events.filter(has_id_and_type()), batch).select(*EVENT_LOG.names),
    )


def get_current_log_table(outputs: OutputFolder) -> KeyedTable:
    """The log with one row per event id. Earlier versions stay readable while the next is written."""
    return KeyedTable(outputs.spark, outputs.path("current_event_log"), ["event_id"])


def upsert_feed_events(
    log: KeyedTable, feed_events: DataFrame, batch: Batch
) -> DataFrame:
    """Merge a batch of live-feed events into the stored log, writing only the batch's own rows.

    Returns the whole log afterwards, with the ``action`` that the merge took on each row. Of several records with
    one event id, the latest counts.
    """
    latest = first_per_key(
        feed_events.filter(has_id_and_type()),
        ["event_id"],
        desc("record_no"),
        "payload_json",
    )
    known = log.lookup(feed_events).select("event_id", lit(True).alias("was_known"))
    version = log.version() + 1
    log.upsert(stamp(latest, batch).select(*EVENT_LOG.names), version=version)
    actions = (
        log.written_in(version)
        .join(known, "event_id", "left")
        .select(
            "event_id",
            when(col("was_known"), "updated").otherwise("inserted").alias("action"),
        )
    )
    return log.read().join(actions, "event_id", "left").fillna({"action": "kept"})


def quarantine_invalid_events(
    log: DataFrame, outputs: OutputFolder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split the log into a clean part and a quarantine, and return the quarantined rows.

    The two are the partitions ``part=clean`` and ``part=quarantine`` of one table, so the log is judged only once.
    """
    part = when(col("is_valid"), "clean").otherwise("quarantine")
    judged = validated_log(log, dim_team(log, rules)).withColumn("part", part)
    return (
        outputs.write("validated_log", judged, partition_by=["part"])
        .filter("part = 'quarantine'")
        .drop("part")
    )
