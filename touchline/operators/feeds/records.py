"""Build the canonical team and match records that both providers' data is normalized into.

Each record has the ``PROVENANCE_COLUMNS``, which identify its source, followed by the columns of its model table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, struct

from touchline.config import Rules
from touchline.functions.football import (
    canonical_status,
    is_host,
    provider_id,
    winner_by_score,
)
from touchline.operators.core.relational import skew_aware_join
from touchline.schemas import DIM_TEAM, FACT_MATCH

PROVENANCE_COLUMNS = ("doc_id", "item_no", "dataset", "file_path", "fetched_at")


def latest_team_groups(memberships: DataFrame, *position_columns: str) -> DataFrame:
    """Return each team's latest group per dataset, ordered by document, item and then ``position_columns``."""
    return (
        memberships.dropna(subset=["source_entity_id", "group_id"])
        .groupBy("source_name", "dataset", "source_entity_id")
        .agg(
            max_by("group_id", struct("doc_id", "item_no", *position_columns)).alias(
                "group_id"
            )
        )
    )


def team_records(
    team_fields: DataFrame, groups: DataFrame, provider: str, rules: Rules
) -> DataFrame:
    """Enrich a provider's cleaned team fields with the prefixed id, host flag and group."""
    return (
        skew_aware_join(
            team_fields.filter("source_entity_id IS NOT NULL"),
            groups,
            ["source_name", "dataset", "source_entity_id"],
        )
        .withColumn("team_id", provider_id(provider, "TEAM", "source_entity_id"))
        .withColumn("is_host", is_host("team_name", rules))
        .select(*PROVENANCE_COLUMNS, *DIM_TEAM.names)
    )


def match_records(match_fields: DataFrame, provider: str) -> DataFrame:
    """Enrich a provider's cleaned match fields with prefixed ids, the tournament id, status and winner."""
    tournament_id_parts = [
        coalesce(col(name).cast("string"), lit("None"))
        for name in ("competition_id", "competition_year")
    ]
    return (
        match_fields.withColumns(
            {
                "match_id": provider_id(provider, "MATCH", "source_entity_id"),
                "tournament_id": concat_ws(
                    "-", lit(provider.upper()), *tournament_id_parts
                ),
                "home_team_id": provider_id(provider, "TEAM", "home_team_id"),
                "away_team_id": provider_id(provider, "TEAM", "away_team_id"),
                "status": canonical_status("first_code", "second_code"),
            }
        )
        .withColumn("winner_team_id", winner_by_score())
        .select(*PROVENANCE_COLUMNS, *FACT_MATCH.names)
    )
