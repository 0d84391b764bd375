"""The team dimension and its history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, timestamp_micros

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.core import running
from touchline.operators.core.relational import first_per_key
from touchline.operators.model.payloads import (
    decode_valid_payloads,
    precedence_sort_key,
)
from touchline.schemas import DIM_TEAM, drop_fields


def extract_team_registrations(
    log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the dimension columns and ``precedence`` from every team registration with a valid payload."""
    events = log.filter("event_type = 'TEAM_REGISTERED'")
    decoded = decode_valid_payloads(
        events,
        drop_fields(DIM_TEAM, "source_name"),
        "source_name",
        precedence_sort_key(rules),
    )
    return decoded.fillna({"is_host": False})


def winning_registrations(registrations: DataFrame) -> DataFrame:
    """Keep the highest-precedence registration per team. Can be reapplied to its output plus later registrations."""
    return first_per_key(registrations, ["team_id"], "precedence")


def dim_team(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per team from its highest-precedence registration. Nulls are not filled from the others."""
    return winning_registrations(extract_team_registrations(log, rules)).select(
        *DIM_TEAM.names
    )


def build_dim_team_history(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the SCD Type 2 team history, with each version valid from its ingestion time until the next version.

    A registration creates no version if an earlier one takes precedence or if it repeats the current values.
    """
    registrations = first_per_key(
        extract_team_registrations(log, rules)
        .filter("team_id IS NOT NULL")
        .withColumn("valid_from", timestamp_micros(-col("precedence.age"))),
        ["team_id", "valid_from"],
        "precedence",
    ).select(
        "team_id",
        "valid_from",
        struct("precedence", struct(*DIM_TEAM.names).alias("team")).alias("claim"),
    )
    with_previous_best = running.with_running(
        registrations,
        ["team_id"],
        ["valid_from"],
        {"holder": running.running_min("claim")},
        include_current=False,
    )
    versions = with_previous_best.filter(
        "holder IS NULL OR (claim < holder AND NOT claim.team <=> holder.team)"
    )
    with_valid_to = running.with_running(
        versions.select("claim.team.*", "valid_from"),
        ["team_id"],
        [desc("valid_from")],
        {"valid_to": running.running_min("valid_from")},
        include_current=False,
    )
    return with_valid_to.withColumn("is_current", col("valid_to").isNull())
