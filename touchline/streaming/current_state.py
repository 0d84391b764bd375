"""Current-state tables that apply corrections: the live scoreboard, provider matches and group standings.

A correction can move a fact from one key to another, and a streaming aggregation cannot retract it. Each job therefore
stores the latest version of its facts and recomputes both the old and new keys of any changed fact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.text import tidy_id
from touchline.operators.analytics.live import scoreboard
from touchline.operators.feeds.documents import ITEM_KEY
from touchline.operators.feeds.live_feed import (
    fixture_sides,
    latest_versions,
    with_fixture_sides,
)
from touchline.operators.feeds.providers import latest_matches, provider_matches
from touchline.operators.feeds.rejects import inspect_documents, provider_rejects
from touchline.plans.concurrency import run_concurrently
from touchline.plans.incremental import IncrementalModel
from touchline.schemas import EVENT_LOG, FACT_MATCH, FEED_MATCH_EVENTS, LANDED_DOCUMENTS
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import materialize
from touchline.streaming.base import StreamJob


class LiveScoreboard(StreamJob):
    """Maintains each match's status, goals and cards, retracting the earlier contribution of a corrected event.

    The fixtures are read once, when the job is created.
    """

    name = "live_scoreboard"
    input_schema = FEED_MATCH_EVENTS

    def __init__(self, arrivals_dir: str, outputs: OutputFolder, fixtures: DataFrame):
        super().__init__(arrivals_dir, outputs)
        self._sides = materialize(fixture_sides(fixtures))
        self._events = self.table("live_events", ["source_event_id"])
        self._by_match = self.table(
            "live_events_by_match",
            ["match_id", "source_event_id"],
            lookup_keys=["match_id"],
        )
        self._board = self.table(self.name, ["match_id"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = stream_df.drop("event_detail").withColumn(
            "match_id", tidy_id("match_id")
        )
        return events_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        before_df, after_df = self._events.merge(batch_df, latest_versions, batch_id)
        self._by_match.upsert(after_df, clear=before_df, version=batch_id)
        self._board.refresh(
            before_df.unionByName(after_df),
            self._by_match,
            lambda events_df: scoreboard(with_fixture_sides(events_df, self._sides)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._board.read()


class ProviderMatches(StreamJob):
    """Normalizes newly landed documents and upserts the latest record per match. Older documents never overwrite it."""

    name = "provider_matches"
    input_schema = LANDED_DOCUMENTS

    def __init__(self, arrivals_dir: str, outputs: OutputFolder):
        super().__init__(arrivals_dir, outputs)
        self._matches = self.table(self.name, ["match_id"])
        self._rejects = self.table("landed_rejects", ITEM_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def _store(self, documents_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._matches.merge(
                provider_matches(documents_df), latest_matches, batch_id
            ),
            lambda: self._rejects.upsert(
                provider_rejects(inspect_documents(documents_df)), version=batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self._matches.read().select(*FACT_MATCH.names, "doc_id", "fetched_at")

    def rejects(self) -> DataFrame:
        """Return the rejected documents and elements from all batches."""
        return self._rejects.read()


class GroupStandings(StreamJob):
    """Incrementally maintains the standings to match a full rebuild, even when event log rows arrive out of order."""

    name = "group_standings"
    input_schema = EVENT_LOG

    def __init__(
        self, arrivals_dir: str, outputs: OutputFolder, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(arrivals_dir, outputs)
        self._model = IncrementalModel(outputs, rules)
        self.tables += [self._model.matches, self._model.teams, self._model.standings]

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._model.apply)

    def result(self) -> DataFrame:
        return self._model.standings.read()
