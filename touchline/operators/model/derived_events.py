"""Events derived from tournament state changes, wrapped in the standard event log envelope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from touchline.config import Batch
from touchline.functions.json_values import to_payload
from touchline.operators.feeds.envelope import wrap_in_envelope, stamp
from touchline.operators.model.standings import STANDING_KEY

SOURCE_NAME = "state_engine"


def standing_events(changes: DataFrame, batch: Batch) -> DataFrame:
    """Build a STANDING_UPDATED event for each row returned by ``diff_standings``."""
    return _events(changes, "STANDING_UPDATED", "STANDING", STANDING_KEY, batch)


def qualification_events(outlook: DataFrame, batch: Batch) -> DataFrame:
    """Build a TEAM_QUALIFIED or TEAM_ELIMINATED event for each decided row of ``compute_qualification_outlook``."""
    decided = outlook.filter("outlook <> 'IN_CONTENTION'")
    return _events(
        decided, concat(lit("TEAM_"), "outlook"), "TEAM", STANDING_KEY, batch
    )


def bracket_events(slots: DataFrame, batch: Batch) -> DataFrame:
    """Build a BRACKET_UPDATED event for each filled slot of ``bracket_state``."""
    return _events(
        slots.filter("team_id IS NOT NULL"),
        "BRACKET_UPDATED",
        "MATCH",
        ["match_id", "side"],
        batch,
    )


def _events(
    df: DataFrame,
    event_type: Column | str,
    entity_type: str,
    key_columns: Sequence[str],
    batch: Batch,
) -> DataFrame:
    records = df.withColumn("source_name", lit(SOURCE_NAME))
    events = wrap_in_envelope(
        records,
        event_type=event_type,
        entity_type=entity_type,
        entity_id=concat_ws("/", *key_columns),
        payload=to_payload(records.columns),
    )
    return stamp(events, batch)
