"""Source profiling: contribution, coverage, payload schemas, cross-source conflicts and feed latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.json_values import explode_json_members
from touchline.functions.times import parse_instant, utc_month
from touchline.operators.core.relational import combine_counts, literal_keys
from touchline.operators.model.matches import match_reports, rank_reports
from touchline.schemas import SOURCE_CONTRIBUTION
from touchline.vocabulary import IN_MATCH_TYPES

COMPARED_FIELDS = (
    "tournament_id",
    "home_team_id",
    "away_team_id",
    "stadium",
    "group_id",
    "home_score",
    "away_score",
    "winner_team_id",
)

# 2**14 buckets give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
_COVERAGE_COLUMNS = {
    "distinct_events": "event_id",
    "distinct_matches": "match_id",
    "distinct_players": "player_id",
}
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def compute_event_counts(log: DataFrame) -> DataFrame:
    """Compute the event id counts used by the reports, with a single scan and a single shuffle of the ids.

    Sum a source's ``credited`` rows to get its ``event_log_count`` and ``match_events_count``. Each duplicate id gets
    a separate row with ``is_repeated`` set, the id in ``repeated_id`` and its number of occurrences in ``row_count``.

    Ids are prefixed with their source name, so grouping by id almost always groups by source too. Only rows whose
    prefix does not match are shuffled a second time, flagged ``is_guest`` and keyed by their actual source.
    """
    id_prefix = substring_index("event_id", ":", 1)
    flagged_events = log.select(
        "event_id",
        "source_name",
        col("event_type").isin(*IN_MATCH_TYPES).alias("in_match"),
        col("source_name").eqNullSafe(id_prefix).alias("is_own"),
    ).selectExpr(
        "*", "explode(IF(is_own, array(false), array(false, true))) AS is_guest"
    )
    id_counts = flagged_events.groupBy(
        "event_id", "is_guest", expr("IF(is_guest, source_name, NULL) AS guest")
    ).agg(
        expr("count_if(NOT is_guest) AS copies"),
        expr("bool_or(is_own OR is_guest) AS credited"),
        expr("bool_or((is_own OR is_guest) AND in_match) AS in_match"),
    )
    return id_counts.groupBy(
        when(col("is_guest"), col("guest")).otherwise(id_prefix).alias("source_name"),
        "credited",
        expr("copies > 1 AS is_repeated"),
        expr("IF(copies > 1, event_id, NULL) AS repeated_id"),
    ).agg(
        F.sum("copies").alias("row_count"),
        count("event_id").alias("event_log_count"),
        count_if("in_match").alias("match_events_count"),
    )


def compute_source_contribution(
    log: DataFrame,
    teams: DataFrame,
    matches: DataFrame,
    expected_sources: Sequence[str] = (),
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Count each source's distinct events, and the teams and matches for which it took precedence.

    Sources without events are omitted unless listed in ``expected_sources``. Pass the result of
    ``compute_event_counts`` as ``tallies`` to avoid recomputing it.
    """
    credited_counts = (
        compute_event_counts(log) if tallies is None else tallies
    ).filter("credited")
    event_counts = credited_counts.select(
        "source_name", "event_log_count", "match_events_count"
    )
    team_counts = teams.groupBy("source_name").agg(
        count("team_id").alias("teams_count")
    )
    match_counts = matches.groupBy("source_name").agg(
        count("match_id").alias("matches_count"),
        *[
            count_if(col("status") == status).alias(f"{status.lower()}_matches_count")
            for status in ("FINISHED", "SCHEDULED", "LIVE")
        ],
    )
    count_dfs = [
        event_counts,
        team_counts,
        match_counts,
        literal_keys(log.sparkSession, "source_name", expected_sources),
    ]
    return combine_counts(count_dfs, ["source_name"]).select(*SOURCE_CONTRIBUTION.names)


def estimate_source_coverage(log: DataFrame) -> DataFrame:
    """Estimate distinct events, matches and players per source and month, with totals under the month ``all``.

    The log is scanned once to build monthly HyperLogLog sketches, which are merged for the totals.
    """
    sketches = [
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_PRECISION_BITS
        ).alias(name)
        for name, column in _COVERAGE_COLUMNS.items()
    ]
    return (
        log.groupBy("source_name", utc_month("ingestion_timestamp").alias("month"))
        .agg(count("*").alias("row_count"), *sketches)
        .withColumn("log_month", explode(array("month", lit("all"))))
        .groupBy("source_name", "log_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _COVERAGE_COLUMNS
            ],
        )
    )


def profile_payloads(log: DataFrame) -> DataFrame:
    """Profile top-level payload keys and JSON types per source and event type, with first and last seen timestamps."""
    return (
        explode_json_members(log, "payload_json")
        .groupBy(
            "source_name", "event_type", col("key").alias("payload_key"), "value_type"
        )
        .agg(
            count("*").alias("row_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )


def find_source_conflicts(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the match fields with conflicting values across sources, along with the value chosen by the merge.

    Each source's events are first resolved to one value per field using the merge's precedence, so corrections within
    a source do not count as conflicts.
    """
    ranked_reports = rank_reports(
        match_reports(log, rules).filter("match_id IS NOT NULL"), "source_name"
    )
    source_values = (
        ranked_reports.withColumns(
            {name: col(name).cast("string") for name in COMPARED_FIELDS}
        )
        .unpivot(
            ["match_id", "source_name", "place"],
            list(COMPARED_FIELDS),
            "field_name",
            "value",
        )
        .filter("value IS NOT NULL")
        .groupBy("match_id", "field_name", "source_name")
        .agg(min_by("value", "place").alias("value"), F.min("place").alias("place"))
    )
    return (
        source_values.groupBy("match_id", "field_name")
        .agg(
            count("*").alias("source_count"),
            count_distinct("value").alias("value_count"),
            min_by("value", "place").alias("chosen_value"),
        )
        .filter("value_count > 1")
    )


def estimate_feed_latency(match_events: DataFrame) -> DataFrame:
    """Compute approximate latency quantiles in milliseconds per live event type, deduplicating redelivered records."""
    latency_micros = unix_micros("received_at") - unix_micros(
        parse_instant("source_timestamp")
    )
    return (
        match_events.select("record_no", "event_type", latency_micros.alias("micros"))
        .filter("micros IS NOT NULL")
        .distinct()
        .withColumn("latency", expr("(micros - pmod(micros, 1000)) div 1000"))
        .groupBy("event_type")
        .agg(
            count("*").alias("record_count"),
            percentile_approx("latency", list(_QUANTILES.values())).alias("quantiles"),
            F.max("latency").alias("max_ms"),
        )
        .select(
            "event_type",
            "record_count",
            *[
                col("quantiles")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ],
            "max_ms",
        )
    )
