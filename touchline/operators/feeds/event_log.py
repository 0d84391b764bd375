"""Combine all five sources into a single event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from touchline.config import DEFAULT_RULES, Batch, Rules
from touchline.operators.core.relational import union_all_parallel
from touchline.operators.feeds.archive import archive_events
from touchline.operators.feeds.envelope import flag_unidentified, stamp, stamp_events
from touchline.operators.feeds.live_feed import feed_events
from touchline.operators.feeds.providers import provider_events
from touchline.operators.feeds.schedule import schedule_events
from touchline.schemas import EVENT_LOG
from touchline.sources.raw import RawTables


def all_events(raw: RawTables, batch: Batch, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert all source records to event log rows, setting ``is_valid`` to false where the id or type is missing.

    The output is not deduplicated or sorted. Invalid provider items are rejected upstream and do not appear here.
    """
    events_df = union_all_parallel(
        lambda: feed_events(
            raw.feed_teams, raw.feed_fixtures, raw.feed_match_events, rules
        ),
        lambda: schedule_events(raw.landed_documents, rules),
        lambda: archive_events(
            raw.archive_teams, raw.archive_players, raw.archive_matches
        ),
        lambda: provider_events(raw.landed_documents, rules),
    )
    return flag_unidentified(stamp(events_df, batch)).select(*EVENT_LOG.names)


def events_at_arrival_time(
    raw: RawTables, batch_id: str, archived_at: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like ``all_events``, but use each record's arrival time as ingestion time, so later versions take precedence."""
    events_df = union_all_parallel(
        lambda: feed_events(
            raw.feed_teams,
            raw.feed_fixtures,
            raw.feed_match_events,
            rules,
            "received_at",
        ),
        lambda: schedule_events(raw.landed_documents, rules, "fetched_at"),
        lambda: archive_events(
            raw.archive_teams, raw.archive_players, raw.archive_matches
        ),
        lambda: provider_events(raw.landed_documents, rules, "fetched_at"),
    )
    arrived_at = coalesce("received_at", "fetched_at", lit(archived_at))
    return flag_unidentified(stamp_events(events_df, arrived_at, lit(batch_id))).select(
        *EVENT_LOG.names
    )
